"""Queries that apply, log and analyze the offer change data capture (CDC) feed."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobweave.jobs import companies, log, refresh, upkeep
from jobweave.operators.frames import row_counts
from jobweave.plans import change_log, changes, market
from jobweave.plans.views import VIEWS
from jobweave.queries.common import CHANGES, FIELD_LIST, RUN_DATE, row_image_sql
from jobweave.queries.views import OFFER_STATIONS_SQL, VIEW_SIZES_SQL
from jobweave.scratch import materialize
from jobweave.session import run_concurrently
from jobweave.sources.tables import read_table, read_tables, make_table_reader
from jobweave.store import Store

REPLAYED_OFFERS_SQL = f"""
SELECT * FROM offres WHERE id NOT IN (SELECT offre_id FROM {CHANGES})
UNION ALL
SELECT offre_id, new_row.* FROM {CHANGES}
QUALIFY change_id = max(change_id) OVER (PARTITION BY offre_id) AND action <> 'DELETE'"""


def replay_offer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the offer table and return the merged table."""
    feed, store = _load_feed_and_store(spark, data_dir, "offres")
    upkeep.apply_changes(feed, store)
    return store.read("offres")


MISSING_COMPANIES_SQL = """
SELECT nom, NULL::VARCHAR AS url
FROM (SELECT new_row.entreprise_nom AS nom FROM offre_changes WHERE action = 'INSERT'
      EXCEPT SELECT nom FROM entreprise)
WHERE nom IS NOT NULL"""


def company_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing companies referenced by newly inserted offers and return the new rows."""
    return companies.insert_missing_companies(*_load_feed_and_store(spark, data_dir))


UNUSED_COMPANIES_SQL = """
SELECT nom, url, coalesce(nom NOT IN (SELECT entreprise_nom FROM offres), false) AS strict
FROM entreprise ANTI JOIN offres ON nom = entreprise_nom"""


def company_prune(
    spark: SparkSession, data_dir: str, cautious: bool = False
) -> DataFrame:
    """Delete companies not referenced by any offer and return the deleted rows."""
    return companies.prune_companies(Store.temporary(spark, data_dir), cautious)


RENAMED_COMPANIES_SQL = f"""
WITH RECURSIVE
updates AS (SELECT change_id, old_row.entreprise_nom AS was, new_row.entreprise_nom AS becomes
            FROM {CHANGES} WHERE action = 'UPDATE'),
walk(old_nom, nom, since, steps) AS (
    SELECT DISTINCT nom, nom, NULL::BIGINT, 0 FROM entreprise
    UNION ALL
    SELECT old_nom, arg_min_null(becomes, change_id), min(change_id), steps + 1
    FROM walk JOIN updates ON nom = was WHERE since IS NULL OR change_id > since
    GROUP BY old_nom, steps),
ends AS (SELECT old_nom, arg_max_null(nom, steps) AS nom FROM walk GROUP BY old_nom)
SELECT entreprise.nom AS old_nom, ends.nom, url
FROM entreprise LEFT JOIN ends ON entreprise.nom = ends.old_nom"""


def company_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate renames from offer updates to the company table, including chains and cycles."""
    return companies.rename_companies(*_load_feed_and_store(spark, data_dir))


MAINTAINED_COMPANIES_SQL = f"""
SELECT entreprise_nom AS nom, any_value(url) AS url, count(*) AS n_offres
FROM ({REPLAYED_OFFERS_SQL})
LEFT JOIN (SELECT nom AS entreprise_nom, max(url) AS url FROM ({RENAMED_COMPANIES_SQL}) GROUP BY 1)
USING (entreprise_nom)
WHERE entreprise_nom IS NOT NULL GROUP BY 1"""


def company_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename, insert and delete companies to match the updated offers and return the table."""
    feed, store = _load_feed_and_store(spark, data_dir, "offres", "entreprise")
    upkeep.apply_changes(feed, store)
    return store.read("entreprise")


NEW_LOG_ENTRIES_SQL = f"""
SELECT change_id,
       (SELECT coalesce(max(id), 0) FROM trigger_log)
       + row_number() OVER (ORDER BY change_id) AS id,
       'offres' AS table_name, action, changed_at AS trigger_time
FROM {CHANGES}"""


def append_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each insert, update and delete in the feed once and return the new entries."""
    return log.log_changes(*_load_feed_and_store(spark, data_dir))


DAILY_COUNTS_SQL = """
SELECT trigger_time::DATE AS log_day, table_name, action,
       count(*) AS n_entries, min(id) AS first_id, max(id) AS last_id
FROM trigger_log GROUP BY ALL"""


def change_log_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change log entries per day, table and action."""
    return change_log.count_daily_entries(read_table(spark, data_dir, "trigger_log"))


FEED_CONFLICTS_SQL = f"""
SELECT change_id, offre_id, action,
       CASE WHEN action = 'INSERT' THEN if(state IS NULL, 'ok', 'exists')
            WHEN state IS NULL THEN 'missing'
            WHEN state IS DISTINCT FROM {row_image_sql("old_row")} THEN 'stale'
            ELSE 'ok' END AS status
FROM (SELECT feed.*,
             lag(CASE WHEN action <> 'DELETE' THEN {row_image_sql("new_row")} END, 1,
                 CASE WHEN id IS NOT NULL THEN {row_image_sql("offres")} END)
             OVER (PARTITION BY offre_id ORDER BY change_id) AS state
      FROM {CHANGES} feed LEFT JOIN offres ON offre_id = id)"""


def change_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each change against the offer's prior state to detect lost or invalid changes."""
    return changes.detect_feed_conflicts(
        *read_tables(spark, data_dir, "offres", "offre_changes")
    )


VERSION_HISTORY_SQL = f"""
SELECT id, count(*) FILTER (action <> 'DELETE') OVER steps AS version, {FIELD_LIST},
       changed_at AS valid_from, lead(changed_at) OVER steps AS valid_to
FROM (SELECT offre_id AS id, new_row.*, change_id, action, changed_at FROM {CHANGES}
      UNION ALL SELECT *, NULL, 'STORED', NULL FROM offres)
WINDOW steps AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
QUALIFY action <> 'DELETE'"""


def offer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 offer history: one row per version, with its validity interval."""
    return upkeep.write_history(*_load_feed_and_store(spark, data_dir))


TRANSPORT_DELTA_SQL = f"""
WITH replayed AS ({REPLAYED_OFFERS_SQL}),
     was AS ({OFFER_STATIONS_SQL}),
     now AS (WITH offres AS (FROM replayed) {OFFER_STATIONS_SQL})
SELECT *, -1 AS delta FROM (FROM was EXCEPT FROM now)
UNION ALL SELECT *, 1 FROM (FROM now EXCEPT FROM was)"""


def transport_view_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the materialized transport view and return removed and added rows."""
    feed, store = _load_feed_and_store(spark, data_dir, "offres", "transports")
    refresh.refresh_views(store, RUN_DATE, [upkeep.TRANSPORT_VIEW])
    return upkeep.patch_transport_view(feed, store, RUN_DATE)


OPEN_OFFERS_SQL = f"""
WITH days AS (SELECT day, lag(day, 1, DATE '-infinity') OVER (ORDER BY day) AS day_before
              FROM (SELECT DISTINCT changed_at::DATE AS day FROM offre_changes)),
states AS (
    SELECT day, is_today, id, lower(secteur) AS secteur
    FROM (SELECT day, day AS up_to, true AS is_today FROM days
          UNION ALL SELECT day, day_before, false FROM days)
    JOIN (SELECT offre_id AS id, new_row.secteur, change_id, action, changed_at::DATE AS dated
          FROM {CHANGES}
          UNION ALL SELECT id, secteur, NULL, 'STORED', DATE '-infinity' FROM offres)
    ON dated <= up_to
    QUALIFY row_number() OVER (PARTITION BY day, is_today, id
                               ORDER BY change_id DESC NULLS LAST) = 1
            AND action <> 'DELETE')
SELECT day, secteur, count(*) FILTER (today) AS n_open, count(*) FILTER (NOT earlier) AS n_entered,
       count(*) FILTER (NOT today) AS n_left
FROM (SELECT day, secteur, id, bool_or(is_today) AS today, bool_or(NOT is_today) AS earlier
      FROM states GROUP BY ALL)
GROUP BY ALL"""


def open_offers_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, added and removed offers per sector for each day in the change feed."""
    return market.count_open_offers_by_day(
        *read_tables(spark, data_dir, "offres", "offre_changes")
    )


_SIZES_SQL = f"""{VIEW_SIZES_SQL}
UNION ALL SELECT 'offres', count(*) FROM offres
UNION ALL SELECT 'entreprise', count(*) FROM entreprise
UNION ALL SELECT 'trigger_log', count(*) FROM trigger_log"""

SIZES_BEFORE_AND_AFTER_SQL = f"""
WITH replayed AS ({REPLAYED_OFFERS_SQL}),
     maintained AS ({MAINTAINED_COMPANIES_SQL}),
     longer_log AS (SELECT id FROM trigger_log UNION ALL SELECT id FROM ({NEW_LOG_ENTRIES_SQL}))
SELECT name, was.n_rows AS rows_before, now.n_rows AS rows_after
FROM ({_SIZES_SQL}) was
JOIN (WITH offres AS (FROM replayed), entreprise AS (FROM maintained),
           trigger_log AS (FROM longer_log)
      {_SIZES_SQL}) now USING (name)"""


def apply_changes_and_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the maintenance job and return table and view row counts from before and after it."""
    tables = ("offres", "entreprise", "trigger_log")
    feed, store = _load_feed_and_store(spark, data_dir)

    def count_rows_before() -> DataFrame:
        read = make_table_reader(spark, data_dir)
        views = refresh.define_views(spark, read, run_date)
        return materialize(row_counts({name: read(name) for name in tables} | views))

    job = partial(upkeep.apply_changes_and_refresh, feed, store, run_date)
    counts_before, _ = run_concurrently(spark, [count_rows_before, job])
    snapshot = store.snapshot()
    counts_after = row_counts({name: snapshot.read(name) for name in (*tables, *VIEWS)})
    return counts_before.toDF("name", "rows_before").join(
        counts_after.toDF("name", "rows_after"), "name"
    )


def _load_feed_and_store(
    spark: SparkSession, data_dir: str, *only: str
) -> tuple[DataFrame, Store]:
    return read_table(spark, data_dir, "offre_changes"), Store.temporary(
        spark, data_dir, *only
    )
