"""Streaming monitors for running counts, first-seen companies and alerts.

None of these streams uses a watermark, because late rows must not be dropped. Their state grows
with the number of distinct keys and is kept in RocksDB.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import DataStreamWriter

from jobweave.functions.dates import truncate_to_hour
from jobweave.plans.reach import estimate_reach, build_reach_summaries
from jobweave.plans.seekers import seeker_alerts
from jobweave.store import Store, Update
from jobweave.streaming.sink import ensure_table_exists, build_store_writer
from jobweave.streaming.state import (
    deduplicate_stream,
    build_upsert_writer,
    build_incremental_aggregate_writer,
)

CHANGE_COUNTS = "change_counts"
HOURLY_CHANGES = "hourly_changes"
FIRST_SEEN_COMPANIES = "first_seen_companies"
COMPANY_REACH = "company_reach"
SEEKER_ALERTS = "seeker_alerts"


def count_log_entries(log: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the log entry count, latest ID and latest timestamp per table and action."""
    key = ["table_name", "action"]
    counts = log.groupBy(*key).agg(
        count("*").alias("n_entries"),
        F.max("id").alias("last_id"),
        F.max("trigger_time").alias("last_time"),
    )
    return build_upsert_writer(counts, store, CHANGE_COUNTS, key)


def count_hourly_changes(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain exact distinct counts of changes and offers per clock hour and action.

    Structured Streaming does not support distinct counts. Each change is instead unpivoted into
    two rows, one for its change ID and one for its offer ID, which are deduplicated and counted.
    """
    key = ["hour_start", "action"]
    unpivoted = feed.select(
        truncate_to_hour("changed_at").alias("hour_start"),
        "action",
        expr("stack(2, change_id, NULL, NULL, offre_id) AS (change_id, offre_id)"),
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*key).agg(
            count("change_id").alias("n_changes"), count("offre_id").alias("n_offres")
        )

    deduplicated = deduplicate_stream(unpivoted, unpivoted.columns)
    combiners = {"n_changes": F.sum, "n_offres": F.sum}
    return build_incremental_aggregate_writer(
        deduplicated, store, HOURLY_CHANGES, aggregate_batch, key, combiners
    )


def announce_companies(offers: DataFrame, store: Store) -> DataStreamWriter:
    """Append each company once, with its minimum offer ID in the batch where it first appears."""

    def append_companies(update: Update, batch: DataFrame) -> None:
        update.append(FIRST_SEEN_COMPANIES, batch)

    company_offers = offers.selectExpr("entreprise_nom AS nom", "id").filter(
        "nom IS NOT NULL"
    )
    new_companies = deduplicate_stream(
        company_offers, ["nom"], F.min("id").alias("offre_id")
    )
    ensure_table_exists(store, FIRST_SEEN_COMPANIES, new_companies)
    return build_store_writer(
        new_companies, store, FIRST_SEEN_COMPANIES, append_companies
    )


def track_company_reach(offers: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain approximate distinct workplace and sector counts per company, using sketches."""
    estimates = estimate_reach(build_reach_summaries(offers))
    return build_upsert_writer(estimates, store, COMPANY_REACH, ["entreprise_nom"])


def alert_seekers(
    feed: DataFrame, seekers: DataFrame, store: Store
) -> DataStreamWriter:
    """Count the inserted offers matching each seeker's sector and town, and track the latest."""
    inserts = feed.filter(col("action") == "INSERT").select(
        "change_id", "offre_id", "new_row.secteur", "new_row.lieu_travail_libelle"
    )
    deduplicated = inserts.dropDuplicates(["change_id"])
    build_alerts = partial(seeker_alerts, seekers)
    combiners = {"n_alerts": F.sum, "newest": F.max}
    return build_incremental_aggregate_writer(
        deduplicated, store, SEEKER_ALERTS, build_alerts, ["seeker_id"], combiners
    )
