"""Routine store operations: incremental loads and sequential job runs."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from jobweave.jobs import companies, merge, refresh, upkeep
from jobweave.operators.frames import row_counts, union_all
from jobweave.plans.views import VIEWS
from jobweave.queries.changes import MAINTAINED_COMPANIES_SQL, REPLAYED_OFFERS_SQL
from jobweave.queries.common import CHANGES, RUN_DATE
from jobweave.queries.loading import (
    LOADED_COMPANIES_SQL,
    LOADED_EVENTS_SQL,
    LOADED_STATIONS_SQL,
    OFFER_RECORDS,
)
from jobweave.queries.views import OFFERS_WITH_SITE_SQL, VIEW_SIZES_SQL
from jobweave.schemas import OFFER_FIELDS, STORED_TABLES
from jobweave.scratch import materialize
from jobweave.session import run_concurrently
from jobweave.sources.delivery import SourceFileReader
from jobweave.sources.tables import read_table, stream_table, make_table_reader
from jobweave.store import Store
from jobweave.streaming import tables
from jobweave.streaming.sink import drain, create_empty_batch

_URL_COLUMNS = {"entreprise": "url", "offres_view": "entreprise_url"}


def _row_struct_sql(table_alias: str) -> str:
    return (
        "struct_pack("
        + ", ".join(f"{name} := {table_alias}.{name}" for name in OFFER_FIELDS)
        + ")"
    )


_DELIVERED_CHANGES = f"""
SELECT row_number() OVER (ORDER BY source = 'agency', file_id, record_no) AS change_id,
       delivered.id AS offre_id, if(offres.id IS NULL, 'INSERT', 'UPDATE') AS action,
       {_row_struct_sql("offres")} AS old_row, {_row_struct_sql("delivered")} AS new_row
FROM (FROM {OFFER_RECORDS} WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id
                                 ORDER BY source = 'agency', file_id, record_no) = 1)
     delivered
LEFT JOIN offres ON delivered.id = offres.id
WHERE offres.id IS NULL OR old_row IS DISTINCT FROM new_row"""

# CTEs for the offers and companies after the delivery is merged.
_MERGE_CTES = f"""
    written AS MATERIALIZED ({_DELIVERED_CHANGES}),
    merged_offers AS (WITH offre_changes AS (FROM written) {REPLAYED_OFFERS_SQL}),
    merged_companies AS (
        SELECT nom, coalesce(given.url, kept.url) AS url
        FROM (WITH offre_changes AS (FROM written) {MAINTAINED_COMPANIES_SQL}) kept
        LEFT JOIN ({LOADED_COMPANIES_SQL}) given USING (nom))"""

_ALL_SIZES = " UNION ALL ".join(
    [
        VIEW_SIZES_SQL,
        *(f"SELECT '{name}', count(*) FROM {name}" for name in STORED_TABLES),
    ]
)

MERGED_SIZES_SQL = f"""
WITH {_MERGE_CTES},
     new_events AS ({LOADED_EVENTS_SQL}), new_stations AS ({LOADED_STATIONS_SQL}),
     merged_events AS (FROM networking ANTI JOIN new_events USING (id) UNION ALL FROM new_events),
     merged_stations AS (
         FROM transports ANTI JOIN new_stations USING (station) UNION ALL FROM new_stations),
     longer_log AS (SELECT id FROM trigger_log UNION ALL SELECT change_id FROM written)
SELECT name, was.n_rows AS rows_before, now.n_rows AS rows_after, with_url
FROM ({_ALL_SIZES}) was
JOIN (WITH offres AS (FROM merged_offers), entreprise AS (FROM merged_companies),
           networking AS (FROM merged_events), transports AS (FROM merged_stations),
           trigger_log AS (FROM longer_log)
      SELECT *, CASE name
                WHEN 'entreprise' THEN (SELECT count(url) FROM entreprise)
                WHEN 'offres_view' THEN (SELECT count(entreprise_url) FROM ({OFFERS_WITH_SITE_SQL}))
                END AS with_url
      FROM ({_ALL_SIZES})) now USING (name)"""


def merge_delivery_and_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the incremental load and return before/after row counts and company URL counts."""
    store = Store.temporary(spark, data_dir)

    def count_rows_before_merge() -> DataFrame:
        read = make_table_reader(spark, data_dir)
        views = refresh.define_views(spark, read, run_date)
        return materialize(
            row_counts({name: read(name) for name in STORED_TABLES} | views)
        )

    merge_job = partial(
        merge.merge_delivery_and_refresh,
        SourceFileReader(spark, data_dir),
        store,
        run_date,
    )
    counts_before, _ = run_concurrently(spark, [count_rows_before_merge, merge_job])
    snapshot = store.snapshot()
    known_counts = snapshot.known_counts()
    counts_after = _count_rows_and_urls(
        {name: snapshot.read(name) for name in (*STORED_TABLES, *VIEWS)}, known_counts
    )
    counts_after = counts_after.toDF("name", "rows_after", "with_url")
    return counts_before.toDF("name", "rows_before").join(counts_after, "name")


def _stage_sql(stage: str, pending_count_sql: str, logged_count_sql: str) -> str:
    return f"""
        SELECT stage, pending, if(pending > 0, 8, 0) AS views_rebuilt,
               (SELECT count(*) FROM entreprise) AS n_entreprises,
               (SELECT count(*) FROM trigger_log) + {logged_count_sql} AS n_log, view_rows, view_with_url
        FROM (SELECT stage, {pending_count_sql} AS pending FROM (SELECT {stage} AS stage)),
             (SELECT count(*) AS view_rows, count(entreprise_url) AS view_with_url
              FROM ({OFFERS_WITH_SITE_SQL}))"""


_N_CHANGES = f"(SELECT count(*) FROM {CHANGES})"
_N_WRITTEN = "(SELECT count(*) FROM written)"

STAGE_FIGURES_SQL = f"""
WITH replayed AS MATERIALIZED ({REPLAYED_OFFERS_SQL}),
     maintained AS MATERIALIZED ({MAINTAINED_COMPANIES_SQL})
FROM (
    WITH offres AS (FROM replayed), entreprise AS (SELECT nom, url FROM maintained), {_MERGE_CTES}
    {_stage_sql("1", _N_CHANGES, _N_CHANGES)}
    UNION ALL FROM (
        WITH offres AS (FROM merged_offers), entreprise AS (FROM merged_companies)
        {_stage_sql("unnest([2, 3, 4])", f"if(stage = 2, {_N_WRITTEN}, 0)",
                    f"{_N_CHANGES} + {_N_WRITTEN}")}))"""


def operate_kept_store(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run four jobs sequentially on one store and return metrics after each job's refresh check.

    The jobs stream the change feed, upsert the delivered offers, prune the companies, and replay
    the feed. Each job reopens the store, and only the refresh checks rebuild views.
    """
    open_store = partial(Store, spark, Store.temporary(spark).root.location, data_dir)

    def stream_feed(store: Store) -> None:
        feed = stream_table(spark, data_dir, "offre_changes")
        drain(tables.apply_changes(feed, store))
        if not companies.has_offer_counts(store.snapshot()):
            upkeep.apply_changes(create_empty_batch(feed), store)

    def compute_stage_metrics(
        stage: int, refresh_result: refresh.RefreshResult
    ) -> DataFrame:
        snapshot = open_store().snapshot()
        # Use scalar subqueries in one plan so tables unchanged between stages are counted only once.
        n_companies, n_entries = (
            snapshot.read(name).agg(count("*")).scalar()
            for name in ("entreprise", "trigger_log")
        )
        return snapshot.read("offres_view").agg(
            lit(stage).alias("stage"),
            lit(refresh_result.pending).cast("long").alias("pending"),
            lit(refresh_result.views_rebuilt).alias("views_rebuilt"),
            n_companies.alias("n_entreprises"),
            n_entries.alias("n_log"),
            count("*").alias("view_rows"),
            count("entreprise_url").alias("view_with_url"),
        )

    refresh.check_and_refresh(open_store(), run_date)
    refresh.refresh_stale_views(open_store(), run_date)
    jobs = (
        stream_feed,
        partial(merge.upsert_offers, SourceFileReader(spark, data_dir)),
        companies.prune_companies,
        partial(upkeep.apply_changes, read_table(spark, data_dir, "offre_changes")),
    )
    stage_metrics = []
    for stage, job in enumerate(jobs, 1):
        job(open_store())
        stage_metrics.append(
            compute_stage_metrics(
                stage, refresh.check_and_refresh(open_store(), run_date)
            )
        )
    return union_all(stage_metrics)


def _count_rows_and_urls(
    dfs: Mapping[str, DataFrame], known_counts: Mapping[str, int]
) -> DataFrame:
    """Return each DataFrame's name, row count and, where applicable, non-null company URL count.

    DataFrames listed in `known_counts` are scanned only if their URLs need to be counted.
    """

    def compute_counts(name: str) -> DataFrame:
        url_count = (
            count(_URL_COLUMNS[name])
            if name in _URL_COLUMNS
            else lit(None).cast("long")
        )
        if name in known_counts and name not in _URL_COLUMNS:
            one_row = dfs[name].sparkSession.range(1, numPartitions=1)
            counts = one_row.select(
                lit(name), lit(known_counts[name]).cast("long"), url_count
            )
        else:
            counts = dfs[name].agg(lit(name), count("*"), url_count)
        return counts.toDF("name", "n_rows", "n_sites")

    return union_all(map(compute_counts, dfs))
