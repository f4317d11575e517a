from datetime import date

import pytest

from jobweave.jobs.refresh import check_and_refresh, refresh_views
from jobweave.plans import views
from jobweave.queries import views as queries
from jobweave.store import Store, Update
from tests.tables import (
    DEFAULT_CHANGED_AT,
    SimulatedCrash,
    to_multiset,
    snapshot_store,
    make_df,
    make_offer,
    inject_crash_once,
    write_tables,
)

RUN_DATE = date(2025, 6, 1)


def test_sector_match_is_case_insensitive_and_accent_sensitive(spark):
    sectors = {"1": "ÉTÉ", "2": "ETE", "3": None}
    offers = make_df(
        spark, "offres", [make_offer(i, secteur=name) for i, name in sectors.items()]
    )
    events = make_df(
        spark, "networking", [{"id": "e", "categorie": "été"}, {"id": "notice"}]
    )
    assert [
        row.id for row in views.offers_with_sector_events(offers, events).collect()
    ] == ["1"]


def test_station_join_requires_location_label_to_contain_town(spark):
    labels = {"1": "75 - VALDORÉE 12, Valdorée", "2": "Val"}
    offers = make_df(
        spark,
        "offres",
        [make_offer(i, lieu_travail_libelle=x) for i, x in labels.items()],
    )
    stations = make_df(spark, "transports", [{"station": "GARE", "ville": "Valdorée"}])
    assert [
        row.id for row in views.offers_with_stations(offers, stations).collect()
    ] == ["1"]


def test_join_fan_out_inflates_pair_counts_but_not_distinct_counts(spark):
    offers = make_df(
        spark,
        "offres",
        [make_offer("1", secteur="A"), make_offer("2", secteur="A"), make_offer("3")],
    )
    events = make_df(
        spark, "networking", [{"id": str(n), "categorie": "a"} for n in range(3)]
    )
    assert to_multiset(views.sector_pair_counts(offers, events)) == to_multiset(
        [("A", 6, 6), (None, 1, 0)]
    )
    assert to_multiset(views.compute_sector_counts(offers, events)) == to_multiset(
        [("A", 2, 3), (None, 1, 0)]
    )


def test_recent_events_use_30_day_lookback_from_run_date(spark):
    start_dates = ["2023-12-31", "2024-01-01", "2030-01-01", "2024-02-30", None]
    events = [
        {"id": str(day), "categorie": "a", "date_debut": day} for day in start_dates
    ]
    pairs = views.offers_with_recent_events(
        make_df(spark, "offres", [make_offer("1", secteur="a")]),
        make_df(spark, "networking", events),
        run_date=date(2024, 1, 31),
    )
    assert {row.date_debut for row in pairs.collect()} == {
        date(2024, 1, 1),
        date(2030, 1, 1),
    }


@pytest.mark.parametrize(
    "query, keys",
    [
        (queries.offres_transport_view, ["trafic"]),
        (queries.sector_networking_view, ["nombre_offres", "nombre_evenements"]),
        (queries.sector_distinct_counts, ["nombre_offres", "nombre_evenements"]),
        (queries.company_sector_city_view, ["nombre_villes", "nombre_secteurs"]),
    ],
)
def test_views_are_sorted_descending_with_nulls_last(spark, awkward_dir, query, keys):
    rows = query(spark, awkward_dir).collect()
    values = [
        [float("-inf") if row[key] is None else row[key] for key in keys]
        for row in rows
    ]
    assert values == sorted(values, reverse=True)


def test_refresh_replaces_views_without_modifying_base_tables(
    spark, awkward_dir, awkward_store
):
    before_refresh = snapshot_store(awkward_store)
    refresh_views(awkward_store, RUN_DATE, ["offres_transport_view"])
    after_single_refresh = snapshot_store(awkward_store)
    refresh_views(awkward_store, RUN_DATE)
    after_full_refresh = snapshot_store(awkward_store)

    assert after_single_refresh.keys() == {*before_refresh, "offres_transport_view"}
    assert after_full_refresh.keys() == {*before_refresh, *views.VIEWS}
    assert (
        before_refresh.items()
        <= after_single_refresh.items()
        <= after_full_refresh.items()
    )
    expected_rows = queries.offres_transport_view(spark, awkward_dir).collect()
    assert spark.sql("SELECT * FROM offres_transport_view").collect() == expected_rows


def test_refresh_rejects_unknown_view(awkward_store):
    with pytest.raises(ValueError, match="unknown view 'offres'"):
        refresh_views(awkward_store, RUN_DATE, ["offres"])


def test_log_entries_are_consumed_once_and_only_by_a_successful_refresh(
    spark, tmp_path, monkeypatch
):
    def make_log_entry(entry_id, table_name):
        return {
            "id": entry_id,
            "table_name": table_name,
            "action": "INSERT",
            "trigger_time": DEFAULT_CHANGED_AT,
        }

    def reopen_store():
        return Store(spark, tmp_path / "store", seed_dir)

    seed_dir = write_tables(
        tmp_path / "seed",
        trigger_log=[make_log_entry(5, "offres"), make_log_entry(9, "OFFRES")],
    )
    inject_crash_once(
        monkeypatch, Update, "replace", lambda _, name, df: name == "offres_view"
    )
    with pytest.raises(SimulatedCrash):
        check_and_refresh(reopen_store(), RUN_DATE)

    assert check_and_refresh(reopen_store(), RUN_DATE) == (1, 5, 8, 1)
    assert check_and_refresh(reopen_store(), RUN_DATE) == (0, None, 0, 1)
    assert reopen_store().snapshot().version == 1

    with reopen_store().update() as update:
        update.append(
            "trigger_log", make_df(spark, "trigger_log", [make_log_entry(3, "offres")])
        )
    assert check_and_refresh(reopen_store(), RUN_DATE) == (1, 3, 8, 1)
    assert reopen_store().read("trigger_log").count() == 3
