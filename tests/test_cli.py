"""End-to-end CLI tests, from raw input files to query results."""

import json

import pytest
from pyspark.sql.streaming import DataStreamWriter

from jobweave import cli
from jobweave.sources.delimited_files import EVENTS, STATIONS
from jobweave.store import Store
from tests.tables import append_part_file, to_multiset, make_change, make_row_image


@pytest.fixture
def jobweave(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run


@pytest.fixture
def loose_files(tmp_path):
    board_offers = [
        {"id": 1, "title": "Cariste", "location": "10 - Ys", "sector": "Logistique"}
    ]
    file_contents = {
        "board_files/offers.json": json.dumps(board_offers, indent=2),
        "agency_files/offers.json": '{"resultats": [{"id": "A1", "entreprise": {"nom": "Sud"}}]}',
        "event_files/events.csv": ",".join(EVENTS.headers.values())
        + "\n5,Salon du quai,,,2025-05-20,logistique\n",
        "station_files/traffic.csv": ";".join(STATIONS.headers.values())
        + "\nGARE;12;9;;;;;Ys\n",
    }
    for relative_path, content in file_contents.items():
        path = tmp_path / "in" / relative_path
        path.parent.mkdir(parents=True)
        path.write_text(content, encoding="utf-8")
    return tmp_path / "in"


def test_load_apply_changes_and_query(spark, jobweave, loose_files, tmp_path):
    store_dir = tmp_path / "store"
    load_output = jobweave(
        "load", "--input", loose_files, "--loose", "--store", store_dir
    )
    assert "|offres|2|" in load_output.replace(" ", "")
    assert "views_rebuilt=0" in jobweave("check", "--store", store_dir)

    change = make_change(
        1,
        "A1",
        "UPDATE",
        new=make_row_image(intitule="Grutier", lieu_travail_libelle="YS"),
    )
    append_part_file(loose_files, "offre_changes", [change])
    assert "views_rebuilt=8" in jobweave(
        "apply-changes", "--input", loose_files, "--store", store_dir
    )

    request = json.dumps(
        {"view": "offres_transport_view", "columns": ["intitule", "station"]}
    )
    assert "|Grutier|GARE|" in jobweave("ask", request, "--input", store_dir).replace(
        " ", ""
    )

    statement = "SELECT action, intitule FROM trigger_log, offres_view WHERE offres_view.id = 'A1'"
    assert "|UPDATE|Grutier|" in jobweave(
        "sql", statement, "--store", store_dir
    ).replace(" ", "")

    append_part_file(loose_files, "offre_changes", [make_change(2, "1", "DELETE")])
    jobweave("stream", "apply-changes", "--input", loose_files, "--store", store_dir)
    jobweave("refresh", "--store", store_dir, "--only", "offres_view")
    assert Store(spark, store_dir).read("offres_view").count() == 1
    assert "/data/offres-" in jobweave("compact", "offres", "--store", store_dir)

    jobweave(
        "query",
        "offer_transport_access",
        "--input",
        store_dir,
        "--output",
        tmp_path / "out",
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        [("A1", 1, 12, 1)]
    )
    upsert_output = jobweave(
        "upsert", "--input", loose_files, "--loose", "--store", store_dir
    )
    assert "inserted" in upsert_output and "updated" in upsert_output


def test_run_date_determines_recent_events(jobweave, loose_files):
    def run_direct_query(run_date):
        return jobweave(
            "direct", "--input", loose_files, "--loose", "--run-date", run_date
        )

    assert "Salon du quai" in run_direct_query("2025-06-19")
    assert "Salon du quai" not in run_direct_query("2025-06-20")


def test_rejects_unknown_query(jobweave, tmp_path):
    with pytest.raises(SystemExit):
        jobweave("query", "no_such_query", "--input", tmp_path)


@pytest.mark.parametrize("name", cli.STREAMS)
def test_every_stream_builds_a_writer(
    jobweave, awkward_dir, tmp_path, monkeypatch, name
):
    writers = []
    monkeypatch.setattr(cli, "drain", writers.append)
    jobweave(
        "stream",
        name,
        "--input",
        awkward_dir,
        "--store",
        tmp_path,
        "--seed",
        awkward_dir,
    )
    assert list(map(type, writers)) == [DataStreamWriter]
