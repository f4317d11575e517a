"""Streaming results match batch results regardless of micro-batch boundaries, order and restarts."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobweave.jobs.refresh import refresh_views
from jobweave.plans.views import VIEWS
from jobweave.queries import streams
from jobweave.queries import views as view_queries
from jobweave.queries.common import RUN_DATE
from jobweave.sources.tables import read_table, stream_table
from jobweave.store import Update
from jobweave.streaming import monitors, views
from jobweave.streaming.sink import drain
from tests.query_sql import QUERY_SQL
from tests.tables import (
    append_part_file,
    to_multiset,
    make_offer,
    run_sql,
    inject_crash_once,
    write_tables,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def run_roughly(spark, awkward, inbox, monkeypatch):
    """Stream the edge-case tables to a job in three randomized micro-batches, crashing it twice.

    The first crash occurs just after a batch is committed, the second just before a commit.
    """

    def run(job, *table_names):
        rng = random.Random(6)
        shuffled = {
            name: rng.sample(awkward[name], len(awkward[name])) for name in table_names
        }

        def run_stream():
            drain(job(*(stream_table(spark, inbox, name) for name in table_names)))

        for batch_id in range(3):
            for name, rows in shuffled.items():
                append_part_file(inbox, name, rows[batch_id::3])
            if batch_id < 2:
                is_current_batch = partial(contains_batch, batch_id)
                inject_crash_once(
                    monkeypatch,
                    Update,
                    "commit",
                    is_current_batch,
                    afterwards=batch_id == 0,
                )
                with pytest.raises(StreamingQueryException, match="simulated stop"):
                    run_stream()
            run_stream()

    def contains_batch(batch_id, update):
        return batch_id in update.marks.values()

    return run


@pytest.fixture
def expected(awkward_dir):
    return lambda sql: run_sql(awkward_dir, sql)[1]


def test_state_store_uses_rocksdb_changelog_checkpointing(
    spark, awkward_dir, empty_store, tmp_path
):
    drain(
        monitors.announce_companies(
            stream_table(spark, awkward_dir, "offres"), empty_store
        )
    )
    assert list(tmp_path.rglob("*.changelog")) and not list(tmp_path.rglob("*.delta"))


@pytest.mark.parametrize("view", views.PER_OFFER_VIEWS)
def test_appended_view_rows_match_batch_result(
    run_roughly, awkward_store, expected, view
):
    job = partial(
        views.append_view_rows, store=awkward_store, table="live", run_date=RUN_DATE
    )
    run_roughly(partial(job, view=view), "offres")
    assert to_multiset(awkward_store.read("live")) == expected(
        QUERY_SQL[getattr(view_queries, view)]
    )


def test_append_view_rows_rejects_aggregate_views(spark, awkward_dir, awkward_store):
    offers = stream_table(spark, awkward_dir, "offres")
    with pytest.raises(ValueError, match="only these views"):
        views.append_view_rows(
            offers, awkward_store, "sector_networking_view", "live", RUN_DATE
        )


def test_stream_stream_join_matches_batch_result(run_roughly, empty_store, expected):
    job = partial(
        views.pair_offers_and_events, store=empty_store, table="live", run_date=RUN_DATE
    )
    run_roughly(job, "offres", "networking")
    assert to_multiset(empty_store.read("live")) == expected(
        view_queries.RECENT_SECTOR_EVENTS_SQL
    )


def test_log_entry_counts_match_batch_result(run_roughly, empty_store, expected):
    run_roughly(partial(monitors.count_log_entries, store=empty_store), "trigger_log")
    assert to_multiset(empty_store.read(monitors.CHANGE_COUNTS)) == expected(
        streams.CHANGE_COUNTS_SQL
    )


def test_hourly_change_counts_match_batch_result(run_roughly, empty_store, expected):
    run_roughly(
        partial(monitors.count_hourly_changes, store=empty_store), "offre_changes"
    )
    assert to_multiset(empty_store.read(monitors.HOURLY_CHANGES)) == expected(
        streams.HOURLY_CHANGES_SQL
    )


def test_company_reach_matches_batch_result(run_roughly, empty_store, expected):
    run_roughly(partial(monitors.track_company_reach, store=empty_store), "offres")

    # Sketch estimates are exact at this low cardinality (about a dozen values).
    estimates = empty_store.read(monitors.COMPANY_REACH)
    counts_sql = "SELECT entreprise_nom, count(*) FROM offres GROUP BY ALL"
    assert to_multiset(estimates.drop("n_offres")) == expected(
        view_queries.COMPANY_REACH_SQL
    )
    assert to_multiset(estimates.select("entreprise_nom", "n_offres")) == expected(
        counts_sql
    )


def test_seeker_alerts_match_batch_result(
    spark, run_roughly, awkward_dir, empty_store, expected
):
    seekers = read_table(spark, awkward_dir, "seekers")
    run_roughly(
        lambda feed: monitors.alert_seekers(feed, seekers, empty_store), "offre_changes"
    )

    alerts = empty_store.read(monitors.SEEKER_ALERTS)
    result = alerts.select("seeker_id", "n_alerts", "newest.offre_id")
    assert to_multiset(result) == expected(streams.SEEKER_ALERTS_SQL)


def test_each_company_is_emitted_once_with_one_of_its_offers(
    run_roughly, empty_store, expected
):
    run_roughly(partial(monitors.announce_companies, store=empty_store), "offres")

    first_seen = empty_store.read(monitors.FIRST_SEEN_COMPANIES)
    names_sql = (
        "SELECT DISTINCT entreprise_nom FROM offres WHERE entreprise_nom IS NOT NULL"
    )
    assert to_multiset(first_seen.select("nom")) == expected(names_sql)
    assert to_multiset(first_seen) <= expected("SELECT entreprise_nom, id FROM offres")


def test_first_seen_companies_use_min_offer_id_within_a_batch(
    spark, awkward_dir, expected
):
    min_id_sql = "SELECT entreprise_nom, min(id) FROM offres WHERE entreprise_nom IS NOT NULL GROUP BY 1"
    assert to_multiset(
        streams.stream_first_seen_companies(spark, awkward_dir)
    ) == expected(min_id_sql)


def test_first_seen_offer_is_not_overwritten_by_later_batches(
    spark, inbox, empty_store
):
    for batch in ({"9": "A"}, {"1": "A", "2": "a"}):
        append_part_file(
            inbox,
            "offres",
            [make_offer(i, entreprise_nom=name) for i, name in batch.items()],
        )
        drain(
            monitors.announce_companies(
                stream_table(spark, inbox, "offres"), empty_store
            )
        )
    assert to_multiset(empty_store.read(monitors.FIRST_SEEN_COMPANIES)) == to_multiset(
        [("A", "9"), ("a", "2")]
    )


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_apply_changes,
        streams.stream_company_upkeep,
        streams.stream_refresh_on_change,
        streams.stream_hourly_changes,
        streams.stream_seeker_alerts,
    ],
)
def test_handles_empty_change_feed_directory(spark, awkward, tmp_path, query):
    reference_dir = write_tables(tmp_path / "a", **awkward | {"offre_changes": []})
    (tmp_path / "b" / "offre_changes.parquet").mkdir(parents=True)
    for name in awkward.keys() - {"offre_changes"}:
        append_part_file(tmp_path / "b", name, awkward[name])

    assert (
        to_multiset(query(spark, str(tmp_path / "b")))
        == run_sql(reference_dir, QUERY_SQL[query])[1]
    )
