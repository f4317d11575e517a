"""Store jobs compute shared intermediate results once, including on data with nulls and duplicates."""

import json
from datetime import date

import pytest

from jobweave.jobs import companies, log, refresh
from jobweave.operators.containment import MAX_BROADCAST_TERMS_SETTING
from jobweave.operators.frames import row_counts
from jobweave.operators.joins import lookup, null_safe_anti_join
from jobweave.operators.sieve import apply_bloom_filter
from jobweave.plans.changes import get_latest_changes
from jobweave.plans.loading import OFFERS, deduplicate_records, with_merge_status
from jobweave.plans.views import VIEWS
from jobweave.queries.operations import MERGED_SIZES_SQL, merge_delivery_and_refresh
from jobweave.scratch import materialize
from jobweave.sources.delivery import SourceFileReader
from jobweave.store import Store
from tests.tables import (
    DEFAULT_CHANGED_AT,
    to_multiset,
    make_change,
    files,
    make_df,
    make_offer,
    get_physical_plan,
    measure_rows_read,
    run_sql,
    write_tables,
)

RUN_DATE = date(2025, 6, 1)
BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
NO_BROADCAST_SETTINGS = {
    BROADCAST_THRESHOLD_SETTING: "-1",
    MAX_BROADCAST_TERMS_SETTING: "0",
}
N_ROWS = 10_000


@pytest.fixture
def market_dir(tmp_path):
    """Write a large offers table and small other tables, so rows read approximate the offer scan count."""
    offers = [
        make_offer(
            str(n),
            entreprise_nom=f"firm {n % 9}" if n else None,
            secteur=f"Trade {n % 4}",
        )
        for n in range(N_ROWS)
    ]
    events = [
        {
            "id": str(n),
            "nom": f"Firm {n}",
            "categorie": category,
            "date_debut": "2025-07-01",
        }
        for n, category in enumerate(["trade 1", "formation", None])
    ]
    company_rows = [
        {"nom": name, "url": "site"} for name in ("firm 1", "firm 1", "unused", None)
    ]
    return write_tables(
        tmp_path / "market", offres=offers, networking=events, entreprise=company_rows
    )


def count_scans(spark, action):
    return round(measure_rows_read(spark, action) / N_ROWS)


def test_refresh_shares_offer_counts_across_views(spark, configure, market_dir):
    store = Store(spark, market_dir)
    configure(NO_BROADCAST_SETTINGS)
    assert count_scans(spark, lambda: refresh.refresh_views(store, RUN_DATE)) <= 11
    assert store.read("formation_events_view").count() == N_ROWS // 9


def test_shared_counts_do_not_change_view_results(configure, awkward_store):
    expected = {
        name: to_multiset(view.build(awkward_store.read, RUN_DATE))
        for name, view in VIEWS.items()
    }
    configure(NO_BROADCAST_SETTINGS)
    published = refresh.refresh_views(awkward_store, RUN_DATE)
    assert {name: to_multiset(df) for name, df in published.items()} == expected


def test_prune_companies_scans_offers_once(spark, market_dir):
    def prune():
        removed = companies.prune_companies(Store(spark, market_dir))
        assert to_multiset(removed) == to_multiset(
            [("unused", "site", False), (None, "site", False)]
        )

    assert count_scans(spark, prune) == 1


def test_consuming_pending_entries_does_not_recount_them(spark, tmp_path):
    entry = {
        "table_name": "offres",
        "action": "INSERT",
        "trigger_time": DEFAULT_CHANGED_AT,
    }
    entries = [entry | {"id": n} for n in range(N_ROWS)]
    store = Store(spark, write_tables(tmp_path, trigger_log=entries))
    assert count_scans(spark, lambda: refresh.check_and_refresh(store, RUN_DATE)) == 3
    assert store.read(log.CONSUMED_ENTRIES).count() == N_ROWS


def test_null_safe_anti_join_scans_full_rows_once(spark, configure):
    left = materialize(
        spark.range(300_000).selectExpr("id", "nullif(id % 20000, 1) AS key")
    )
    right = materialize(spark.range(10_000).selectExpr("id * 3 AS key"))
    expected = lookup(left, right, "key", "anti", nulls_match=True)
    assert not apply_bloom_filter(expected, right, ["key"]).isEmpty()
    expected_rows = to_multiset(expected)
    configure({BROADCAST_THRESHOLD_SETTING: "16k"})

    def run_anti_join():
        assert to_multiset(null_safe_anti_join(left, right, ["key"])) == expected_rows

    assert measure_rows_read(spark, run_anti_join) < 2.5 * left.count()


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_latest_changes_include_only_changes_newer_than_applied(
    spark, configure, limit
):
    change_ids = {
        "a": [1],
        "b": [3, 2, 2],
        "c": [5, 4, 5],
        "d": [None, 6],
        "e": [None] * 2,
        None: [7, 1],
    }
    change_ids |= {"f": [None], "g": [8, 8], "h": [9], "new": [10]}
    feed = [
        (n, offer_id, "UPDATE", f"image {n}")
        for offer_id in change_ids
        for n in change_ids[offer_id]
    ]
    feed = spark.createDataFrame(feed, ["change_id", "offre_id", "action", "new_row"])
    last_applied_ids = {
        "a": 1,
        "b": 2,
        "c": 4,
        "d": 7,
        "e": None,
        None: 9,
        "f": 1,
        "g": 8,
        "h": None,
    }
    applied = spark.createDataFrame(
        list(last_applied_ids.items()), ["offre_id", "change_id"]
    )
    configure({BROADCAST_THRESHOLD_SETTING: limit})
    expected_ids = {"b": 3, "c": 5, "e": None, None: 7, "h": 9, "new": 10}
    assert to_multiset(
        get_latest_changes(feed, applied).select(*feed.columns)
    ) == to_multiset(
        [(n, offer_id, "UPDATE", f"image {n}") for offer_id, n in expected_ids.items()]
    )


def test_already_applied_feed_is_filtered_out_in_one_scan(spark, configure):
    changes = [make_change(n, str(n % 50), "DELETE") for n in range(N_ROWS)]
    feed = materialize(make_df(spark, "offre_changes", changes))
    applied = materialize(get_latest_changes(feed).select("offre_id", "change_id"))
    configure(NO_BROADCAST_SETTINGS)

    def replay_feed():
        assert get_latest_changes(feed, applied).collect() == []

    assert count_scans(spark, replay_feed) == 1


@pytest.fixture
def delivery(spark, tmp_path):
    """Return a reader for offer records with a duplicate id, a new id and a null id."""
    records = [
        {"id": offer_id, "companyName": "newcomer"}
        for offer_id in ("1", "1", "new", None)
    ]
    return SourceFileReader(
        spark, write_tables(tmp_path / "in", board_files=files(json.dumps(records)))
    )


def test_view_row_counts_share_offer_counts(spark, configure, market_dir):
    def count_view_rows():
        row_counts(
            refresh.define_views(spark, Store(spark, market_dir).read, RUN_DATE)
        ).collect()

    configure(NO_BROADCAST_SETTINGS)
    assert count_scans(spark, count_view_rows) <= 11


def test_merge_deduplicates_records_once(spark, configure, market_dir, delivery):
    records = materialize(delivery.offers())
    stored = Store(spark, market_dir).read("offres")
    configure(NO_BROADCAST_SETTINGS)
    result = with_merge_status(
        deduplicate_records(records, OFFERS), stored, OFFERS, records
    )
    assert get_physical_plan(result).count("Window [") == 1
    assert to_multiset(result.select("id", "status")) == to_multiset(
        [("1", "updated"), ("new", "inserted")]
    )


def test_view_row_count_is_cached_until_view_is_modified(spark, market_dir):
    store = Store(spark, market_dir)
    counts = {
        name: df.count() for name, df in refresh.refresh_views(store, RUN_DATE).items()
    }
    assert store.snapshot().known_counts() == counts and 0 in counts.values()
    with store.update() as update:
        update.append("offres_view", update.read("offres_view"))
        update.merge(
            "formation_events_view", update.read("formation_events_view"), ["id"]
        )
    del counts["offres_view"], counts["formation_events_view"]
    assert store.snapshot().known_counts() == counts


def test_merge_row_counts_match_sql_with_broadcast_disabled(
    spark, configure, awkward_dir
):
    configure(NO_BROADCAST_SETTINGS)
    counts = merge_delivery_and_refresh(spark, awkward_dir)
    assert not any("offres_transport_view" in path for path in counts.inputFiles())
    assert to_multiset(counts) == run_sql(awkward_dir, MERGED_SIZES_SQL)[1]
