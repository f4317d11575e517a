"""Streaming queries that run until all available input has been processed.

Streams without their own SQL produce the same final result as the equivalent batch query.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobweave.jobs import refresh, upkeep
from jobweave.operators.frames import row_counts
from jobweave.queries.changes import SIZES_BEFORE_AND_AFTER_SQL
from jobweave.queries.common import CHANGES, RUN_DATE, contains_sql
from jobweave.sources.tables import read_table, stream_table
from jobweave.store import Store
from jobweave.streaming import monitors, tables, views
from jobweave.streaming.sink import drain, create_empty_batch


def stream_load_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load offer files from both sources as they arrive, deduplicating by id."""
    store = Store.temporary(spark)
    board_files = stream_table(spark, data_dir, "board_files")
    drain(
        tables.load_offers(
            board_files, stream_table(spark, data_dir, "agency_files"), store
        )
    )
    return store.read("offres")


def stream_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event exports as they arrive, deduplicating by id."""
    store = Store.temporary(spark)
    drain(tables.load_events(stream_table(spark, data_dir, "event_files"), store))
    return store.read("networking")


def stream_offres_networking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the offer stream to stored events by sector."""
    return _run_append_view_stream(spark, data_dir, "offres_networking_view")


def stream_offres_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the offer stream to stations whose town appears in the workplace label."""
    return _run_append_view_stream(spark, data_dir, "offres_transport_view")


def stream_formation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the offer stream to training events whose name appears in the company name."""
    return _run_append_view_stream(spark, data_dir, "formation_events_view")


def stream_recent_networking(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run a stream-stream join of offers and recent or upcoming events by sector."""
    store = Store.temporary(spark)
    table = "live_recent_networking"
    offers = stream_table(spark, data_dir, "offres")
    events = stream_table(spark, data_dir, "networking")
    drain(views.pair_offers_and_events(offers, events, store, table, run_date))
    return store.read(table)


CHANGE_COUNTS_SQL = """
SELECT table_name, action, count(*) AS n_entries, max(id) AS last_id, max(trigger_time) AS last_time
FROM trigger_log GROUP BY ALL"""


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of change log entries per table and action."""
    store = Store.temporary(spark)
    drain(
        monitors.count_log_entries(stream_table(spark, data_dir, "trigger_log"), store)
    )
    return store.read(monitors.CHANGE_COUNTS)


HOURLY_CHANGES_SQL = """
SELECT date_trunc('hour', changed_at) AS hour_start, action,
       count(DISTINCT change_id) AS n_changes, count(DISTINCT offre_id) AS n_offres
FROM offre_changes GROUP BY ALL"""


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per hour of event time, handling late and duplicate rows."""
    store = Store.temporary(spark)
    drain(
        monitors.count_hourly_changes(
            stream_table(spark, data_dir, "offre_changes"), store
        )
    )
    return store.read(monitors.HOURLY_CHANGES)


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the offer table, handling late and duplicate changes."""
    store = Store.temporary(spark, data_dir, "offres")
    drain(tables.apply_changes(stream_table(spark, data_dir, "offre_changes"), store))
    return store.read("offres")


def stream_company_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the company table in sync with a stream of offer changes."""
    store = Store.temporary(spark, data_dir, "offres", "entreprise")
    feed = stream_table(spark, data_dir, "offre_changes")
    drain(tables.apply_changes(feed, store))
    if not store.snapshot().marks:
        # No micro-batch ran, so the stored table has not been deduplicated yet.
        upkeep.apply_changes(create_empty_batch(feed), store)
    return store.read("entreprise")


def stream_first_seen_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each company once, when its first offer arrives."""
    store = Store.temporary(spark)
    drain(monitors.announce_companies(stream_table(spark, data_dir, "offres"), store))
    return store.read(monitors.FIRST_SEEN_COMPANIES)


FINAL_VIEW_SIZES_SQL = f"""
SELECT name, rows_after AS n_rows FROM ({SIZES_BEFORE_AND_AFTER_SQL}) WHERE name LIKE '%view'"""


def stream_refresh_on_change(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh the views whenever offer changes arrive and return their final row counts."""
    store = Store.temporary(spark, data_dir)
    feed = stream_table(spark, data_dir, "offre_changes")
    drain(tables.refresh_on_change(feed, store, run_date))
    refresh.refresh_stale_views(store, run_date)
    return row_counts(refresh.register_views(store))


SEEKER_ALERTS_SQL = f"""
SELECT seeker_id, count(*) AS n_alerts, arg_max(offre_id, change_id) AS last_offre_id
FROM seekers JOIN {CHANGES}
  ON lower(secteur) = lower(new_row.secteur) AND {contains_sql("new_row.lieu_travail_libelle", "ville")}
WHERE action = 'INSERT' GROUP BY seeker_id"""


def stream_seeker_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of new offers in each seeker's sector and town, and the latest offer id."""
    store = Store.temporary(spark)
    feed = stream_table(spark, data_dir, "offre_changes")
    drain(monitors.alert_seekers(feed, read_table(spark, data_dir, "seekers"), store))
    alerts = store.read(monitors.SEEKER_ALERTS)
    return alerts.selectExpr(
        "seeker_id", "n_alerts", "newest.offre_id AS last_offre_id"
    )


def stream_company_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain approximate distinct counts of workplaces and sectors per company."""
    store = Store.temporary(spark)
    drain(monitors.track_company_reach(stream_table(spark, data_dir, "offres"), store))
    return store.read(monitors.COMPANY_REACH)


def _run_append_view_stream(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    store = Store.temporary(spark, data_dir)
    table = f"live_{view}"
    offers = stream_table(spark, data_dir, "offres")
    drain(views.append_view_rows(offers, store, view, table, RUN_DATE))
    return store.read(table)
