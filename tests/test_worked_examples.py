"""Test queries against hand-calculated results on a small synthetic job market dataset."""

from datetime import date, datetime

import pytest

from jobweave.queries import changes, loading, offers, seekers
from tests.tables import (
    to_multiset,
    make_change,
    make_row_image,
    make_offer,
    write_tables,
)


def make_job_offer(offer_id, sector, location, company, contract_type, annual_salary):
    return make_offer(
        offer_id,
        intitule="Cariste",
        secteur=sector,
        lieu_travail_libelle=location,
        entreprise_nom=company,
        type_contrat=contract_type,
        salaire_libelle=annual_salary and f"{annual_salary} € par an",
    )


def make_event(event_id, name, start_date, category):
    return {
        "id": event_id,
        "nom": name,
        "date_debut": start_date,
        "categorie": category,
    }


def make_may_timestamp(day):
    return datetime(2025, 5, day)


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("market"),
        offres=[
            make_job_offer("1", "Vente", "10 - Ys", "Nord SA", "CDI", 30000),
            make_job_offer("2", "VENTE", "Kerl", "Sud", " mis", 40000),
            make_job_offer("3", "vente", "YS", "nord sa ", "cdi", None),
            make_job_offer("4", "Vente", "Kerl", "Sud", "CDI", 20000),
            make_job_offer("5", "Droit", None, None, "Libéral", 50000),
            make_job_offer("6", None, "Ys", "Ouest", "", None),
        ],
        entreprise=[
            {"nom": "Sud", "url": ""},
            {"nom": "nord sa ", "url": "https://nord.example/"},
        ],
        transports=[{"station": "Gare", "trafic": 7, "ville": "Ys"}],
        living_costs=[{"ville": "Ys", "indice": 150}, {"ville": "Kerl", "indice": 100}],
        networking=[
            make_event("a", "Nord", "2025-07-01", "Concert"),
            make_event("b", "Salon", "2025-06-01", "vente"),
            make_event("c", "Foire", "2025-05-31", "Vente"),
            make_event("d", "Forum", "2025-07-01", "VENTE"),
            make_event("e", "Congrès", "2025-08-01", "vente"),
            make_event("f", "Colloque", "2025-06-31", "droit"),
        ],
        seekers=[
            {"seeker_id": 1, "secteur": "vente", "ville": "kerl", "salaire_min": 25000},
            {
                "seeker_id": 2,
                "secteur": "Vente",
                "type_contrat": "cdi",
                "candidatures": ["1", "x"],
            },
            {"seeker_id": 3, "candidatures": [None, "3"]},
        ],
    )


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    def make_sector_change(
        change_id, day, offer_id, action, old_sector=None, new_sector=None
    ):
        images = (
            make_row_image(secteur=old_sector),
            make_row_image(secteur=new_sector),
        )
        return make_change(change_id, offer_id, action, *images) | {
            "changed_at": make_may_timestamp(day)
        }

    return write_tables(
        tmp_path_factory.mktemp("feed"),
        offres=[make_offer("a", secteur="X"), make_offer("quiet", secteur="x")],
        offre_changes=[
            make_sector_change(1, 1, "a", "UPDATE", "X", "Y"),
            make_sector_change(1, 1, "a", "UPDATE", "X", "Y"),
            make_sector_change(3, 2, "a", "DELETE", "Y"),
            make_sector_change(2, 4, "a", "INSERT", new_sector="Z"),
            make_sector_change(4, 2, "b", "UPDATE"),
            make_sector_change(5, 9, "b", "MERGE"),
        ],
    )


def test_ranks_recommended_offers_per_seeker(spark, market):
    # Seeker 1: offer 1 scores on station, salary and event; offer 2 on city and salary;
    # offer 3 has no salary.
    seeker_1_rows = [(1, 1, "1", 3), (1, 2, "2", 2), (1, 3, "3", 2), (1, 4, "4", 1)]
    seeker_2_rows = [(2, 1, "1", 3), (2, 2, "3", 2), (2, 3, "4", 1)]
    assert to_multiset(seekers.recommend_offers(spark, market)) == to_multiset(
        seeker_1_rows + seeker_2_rows
    )


def test_ranks_recommended_events_per_seeker(spark, market):
    june, july, august = (date(2025, month, 1) for month in (6, 7, 8))
    assert sorted(seekers.recommend_events(spark, market).collect()) == [
        (1, 1, "b", june, False),
        (1, 2, "d", july, False),
        (1, 3, "e", august, False),
        (2, 1, "b", june, False),
        (2, 2, "a", july, True),
        (2, 3, "d", july, False),
        (3, 1, "a", july, True),
    ]


def test_counts_saved_search_matches(spark, market):
    expected = [(1, 1, 40000), (2, 3, 30000), (3, 6, 50000)]
    assert to_multiset(seekers.saved_search_counts(spark, market)) == to_multiset(
        expected
    )


def test_scores_offers_and_ranks_top_offers_per_sector(spark, market):
    # Points for traffic, purchasing power and events: 3+3+2, 0+5+2, 3+0+2, 0+3+2, 0+0+0, 3+0+0.
    assert sorted(offers.offer_scorecard(spark, market).collect()) == [
        ("1", 7, 20000, 4, 8),
        ("2", 0, 40000, 4, 7),
        ("3", 7, None, 4, 5),
        ("4", 0, 20000, 4, 5),
        ("5", 0, None, 0, 0),
        ("6", 7, None, 0, 3),
    ]
    assert sorted(
        offers.best_offers_per_sector(spark, market).drop("intitule").collect()
    ) == [
        ("droit", 1, "5", 0),
        ("vente", 1, "1", 8),
        ("vente", 2, "2", 7),
        ("vente", 3, "3", 5),
    ]


def test_computes_match_coverage_per_sector(spark, market):
    expected = [
        ("vente", 4, 3, 2, 4, 4, 2),
        ("droit", 1, 0, 0, 0, 1, 0),
        (None, 1, 0, 1, 1, 0, 0),
    ]
    assert to_multiset(offers.match_coverage(spark, market)) == to_multiset(expected)


def test_harmonizes_contract_codes_and_flags_unknown_values(spark, market):
    rows = sorted(offers.harmonized_offers(spark, market).collect())
    assert [row.contrat for row in rows] == [
        "cdi",
        "intérim",
        "cdi",
        "cdi",
        "libéral",
        None,
    ]
    assert [row.id for row in rows if row.has_unknown] == ["5"]


def test_publishes_deduplicated_job_catalog(spark, market):
    offers.publish_job_catalog(spark, market)
    columns = (
        "job_id n_ids n_stations contrat entreprise_url yearly_pay disputed".split()
    )
    assert sorted(spark.table("job_catalog").select(columns).collect()) == [
        ("1", 2, 1, "cdi", "https://nord.example/", 30000, False),
        ("2", 2, 0, "intérim", None, 40000, True),
        ("5", 1, 0, "libéral", None, 50000, False),
        ("6", 1, 1, None, None, None, False),
    ]


def test_detects_change_feed_conflicts(spark, feed):
    status_df = changes.change_feed_conflicts(spark, feed).select("change_id", "status")
    assert sorted(status_df.collect()) == [
        (1, "ok"),
        (2, "exists"),
        (3, "stale"),
        (4, "missing"),
    ]


def test_builds_offer_version_history(spark, feed):
    history_df = changes.offer_version_history(spark, feed)
    actual_df = history_df.select("id", "version", "secteur", "valid_from", "valid_to")
    assert sorted(actual_df.collect()) == [
        ("a", 1, "X", None, make_may_timestamp(1)),
        ("a", 2, "Y", make_may_timestamp(1), make_may_timestamp(4)),
        ("a", 3, "Z", make_may_timestamp(4), make_may_timestamp(2)),
        ("b", 1, None, make_may_timestamp(2), None),
        ("quiet", 1, "x", None, None),
    ]


def test_counts_open_offers_over_time(spark, feed):
    # The May 4th insert precedes the May 2nd delete by change_id, so it does not reopen the offer.
    later_rows = [(day, sector, 1, 0, 0) for day in (4, 9) for sector in ("x", None)]
    rows = [(1, "x", 1, 0, 1), (1, "y", 1, 1, 0), (2, "x", 1, 0, 0), (2, "y", 0, 0, 1)]
    expected = [
        (make_may_timestamp(day).date(), *rest)
        for day, *rest in [*rows, (2, None, 1, 1, 0), *later_rows]
    ]
    assert to_multiset(changes.open_offers_over_time(spark, feed)) == to_multiset(
        expected
    )


def test_reports_daily_deliveries_and_source_fields(spark, tmp_path):
    payloads = [
        (1, '[{"id": 1, "x": {"y": [1]}}, {"id": null}]'),
        (1, "[]"),
        (3, '[{"id": 2}'),
    ]
    board_files = [
        {"file_id": i, "fetched_at": make_may_timestamp(day), "body": body}
        for i, (day, body) in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, board_files=board_files)

    report = sorted(loading.delivery_daily_report(spark, data_dir).collect())
    fields = sorted(loading.source_field_inventory(spark, data_dir).collect())

    zero_counts = (0, 0, 0, 0, 0)
    assert [row[2:] for row in report[3:6]] == [
        (2, 0, 1, 2, 1),
        zero_counts,
        (1, 1, 0, 0, 0),
    ]
    assert [row[2:] for row in report if row.source != "board"] == [zero_counts] * 9
    assert fields == [
        (
            "board",
            path,
            json_type,
            1,
            1,
            make_may_timestamp(1),
            make_may_timestamp(1),
            path == "id",
        )
        for path, json_type in [
            ("id", "null"),
            ("id", "number"),
            ("x", "object"),
            ("x.y", "array"),
        ]
    ]
