"""Tests for the load jobs. The malformed files are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import localtimestamp, xxhash64

from jobweave.jobs import load, upkeep
from jobweave.plans.views import VIEWS
from jobweave.schemas import INTEGRATED_TABLES
from jobweave.sources.delivery import SourceFileReader
from jobweave.store import Update
from tests.tables import (
    SimulatedCrash,
    to_multiset,
    snapshot_store,
    files,
    inject_crash_once,
    write_tables,
)

RUN_DATE = date(2025, 6, 1)


@pytest.fixture
def repeats(spark, tmp_path):
    """Return a reader over source files in which id 7 appears three times."""
    board = files("[{", '[{"id": 7, "title": "kept"}, {"title": "no id"}, {"id": "7"}]')
    agency = files('{"resultats": [{"id": "7", "intitule": "agency"}, {"id": "8"}]}')
    return SourceFileReader(
        spark, write_tables(tmp_path / "in", board_files=board, agency_files=agency)
    )


def test_board_takes_precedence_and_rejected_records_are_quarantined(
    repeats, empty_store
):
    load.load_tables(repeats, empty_store, ["offres"])

    titles = empty_store.read("offres").select("id", "intitule")
    assert to_multiset(titles) == to_multiset([("7", "kept"), ("8", None)])
    assert to_multiset(empty_store.read("offres_duplicate_keys")) == to_multiset(
        [("offres", "7", 3, 2, 3)]
    )
    assert to_multiset(empty_store.read("offres_quarantine")) == to_multiset(
        [
            ("board", 1, None, None, "unreadable", "[{"),
            ("board", 2, 2, None, "no_key", '{"intitule":"no id"}'),
            ("board", 2, 3, "7", "duplicate", '{"id":"7"}'),
            ("agency", 1, 1, "7", "duplicate", '{"id":"7","intitule":"agency"}'),
        ]
    )


def test_first_policy_loads_same_rows_and_drops_stale_report(repeats, empty_store):
    load.load_tables(repeats, empty_store, ["offres"])
    report_policy_rows = to_multiset(empty_store.read("offres"))
    load.load_tables(repeats, empty_store, ["offres"], "first")
    assert to_multiset(empty_store.read("offres")) == report_policy_rows
    assert empty_store.snapshot().names() == [
        "offres",
        "offres_origins",
        "offres_quarantine",
    ]


def test_fail_policy_loads_nothing_on_duplicate_key(repeats, empty_store):
    with pytest.raises(
        load.DuplicateKeyError, match="3 records for offres have the key '7'"
    ):
        load.load_tables(repeats, empty_store, ["offres", "transports"], "fail")
    assert empty_store.snapshot().names() == []


@pytest.mark.parametrize(
    "names, policy", [(["offers"], "report"), (["offres"], "last")]
)
def test_rejects_unknown_tables_and_policies(repeats, empty_store, names, policy):
    with pytest.raises(ValueError):
        load.load_tables(repeats, empty_store, names, policy)


def test_full_load_is_atomic_and_idempotent(
    spark, awkward_dir, awkward_store, monkeypatch
):
    reader = SourceFileReader(spark, awkward_dir)
    initial_state = snapshot_store(awkward_store)
    inject_crash_once(
        monkeypatch, Update, "replace", lambda _, name, df: name == "offres_view"
    )
    with pytest.raises(SimulatedCrash):
        load.integrate_sources(reader, awkward_store, RUN_DATE)
    assert snapshot_store(awkward_store) == initial_state

    load.integrate_sources(reader, awkward_store, RUN_DATE)
    loaded_state = snapshot_store(awkward_store)
    load.integrate_sources(reader, awkward_store, RUN_DATE)

    assert snapshot_store(awkward_store) == loaded_state
    assert loaded_state["trigger_log"] == initial_state["trigger_log"]
    assert loaded_state["offres_view"].total() == loaded_state["offres"].total()
    assert (
        to_multiset(spark.sql("SELECT * FROM offres_view"))
        == loaded_state["offres_view"]
    )


def test_direct_source_queries_match_loaded_tables(
    spark, awkward_dir, empty_store, capsys
):
    reader = SourceFileReader(spark, awkward_dir)
    load.integrate_sources(reader, empty_store, RUN_DATE)
    loaded_state = snapshot_store(empty_store)

    pairs = load.query_sources_directly(reader, RUN_DATE)

    assert capsys.readouterr().out.count("|2025-") == min(10, pairs.count())
    for name in (*INTEGRATED_TABLES, *VIEWS):
        assert to_multiset(spark.table(name)) == loaded_state[name]
        assert all("_files.parquet" in path for path in spark.table(name).inputFiles())


def test_applying_captured_changes_matches_full_reload(
    spark, awkward_dir, awkward_store, empty_store
):
    reader = SourceFileReader(spark, awkward_dir)
    load.load_tables(reader, empty_store, ["offres"])

    changes_df = load.capture_offer_changes(reader, awkward_store)
    cdc_columns = {"change_id": xxhash64("offre_id"), "changed_at": localtimestamp()}
    feed = changes_df.withColumns(cdc_columns)
    upkeep.apply_changes(feed, awkward_store)

    assert to_multiset(awkward_store.read("offres")) == to_multiset(
        empty_store.read("offres")
    )


def test_company_gets_max_url_including_rejected_records(spark, tmp_path, empty_store):
    records = [
        ("1", "A", None),
        ("1", "A", "http://a"),
        (None, "A", "http://b"),
        ("2", "", None),
    ]
    body = json.dumps(
        [dict(zip(("id", "companyName", "companyUrl"), record)) for record in records]
    )
    reader = SourceFileReader(
        spark, write_tables(tmp_path / "in", board_files=files(body, "[{}]"))
    )

    load.load_tables(reader, empty_store, ["entreprise"])

    assert snapshot_store(empty_store) == {
        "entreprise": to_multiset([("A", "http://b"), ("", None)])
    }
