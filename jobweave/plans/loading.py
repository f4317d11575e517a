"""Validate, deduplicate and quarantine source records to build the integrated tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    struct,
    to_json,
    when,
)

from jobweave.functions.text import fingerprint
from jobweave.operators.joins import lookup, lookup_small_batch, lookup_sparse
from jobweave.operators.ranking import first_per_group
from jobweave.plans.companies import get_company_urls
from jobweave.schemas import EVENT_COLUMNS, OFFER_COLUMNS, STATION_COLUMNS
from jobweave.scratch import materialize
from jobweave.sources.offer_files import AGENCY, BOARD
from jobweave.sources.records import LINEAGE_COLUMNS, is_record


@dataclass(frozen=True)
class TargetTable:
    """An integrated table whose first column is its primary key."""

    name: str
    columns: tuple[str, ...]
    needs_name: bool = False

    @property
    def key(self) -> str:
        return self.columns[0]


OFFERS = TargetTable("offres", OFFER_COLUMNS)
# Vendor notices in the event exports look like records with an id and nothing else.
EVENTS = TargetTable("networking", EVENT_COLUMNS, needs_name=True)
STATIONS = TargetTable("transports", STATION_COLUMNS)


def build_target_table(records: DataFrame, target: TargetTable) -> DataFrame:
    """Build the target table from the first valid record per key, by source, file and position."""
    return deduplicate_records(records, target).select(*target.columns)


def deduplicate_records(records: DataFrame, target: TargetTable) -> DataFrame:
    """Return the first valid record per key, including its lineage columns."""
    valid_records = records.filter(_rejection_reason(target).isNull()).select(
        *target.columns, *LINEAGE_COLUMNS
    )
    return first_per_group(valid_records, [target.key], LINEAGE_COLUMNS)


def with_merge_status(
    incoming: DataFrame,
    stored: DataFrame,
    target: TargetTable,
    records: DataFrame | None = None,
) -> DataFrame:
    """Add the matching `stored` row and the upsert `status`: inserted, updated or unchanged.

    Pass the source `records` of `incoming` to avoid deduplicating a large batch more than once.
    """
    row = struct(*target.columns)
    stored = stored.select(target.key, row.alias("stored"))
    # The stored table may hold its dates as strings.
    stored_type = stored.schema["stored"].dataType.toNullable()
    status = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == row.cast(stored_type), "unchanged")
        .otherwise("updated")
    )
    return lookup_small_batch(incoming, stored, target.key, records).withColumn(
        "status", status
    )


def find_invalid_records(records: DataFrame, target: TargetTable) -> DataFrame:
    """Return quarantine rows for unreadable files and records missing a key or required name."""
    return _to_quarantine_rows(records, target, _rejection_reason(target))


def find_duplicate_key_winners(records: DataFrame, target: TargetTable) -> DataFrame:
    """Return each duplicate key with the lineage (`origin`) of the record that is loaded."""
    by_key = records.filter(_rejection_reason(target).isNull()).groupBy(target.key)
    winners = by_key.agg(
        F.min(struct(*LINEAGE_COLUMNS)).alias("origin"), count("*").alias("n_records")
    )
    return winners.filter("n_records > 1").drop("n_records")


def drop_known_duplicates(
    records: DataFrame, target: TargetTable, winners: DataFrame
) -> DataFrame:
    """Deduplicate valid records using the output of `find_duplicate_key_winners`.

    Avoids a shuffle when there are few duplicate keys.
    """
    joined = lookup(
        records.filter(_rejection_reason(target).isNull()), winners, target.key
    )
    return joined.filter(
        col("origin").isNull() | (col("origin") == struct(*LINEAGE_COLUMNS))
    )


def find_rejected_records(
    records: DataFrame, target: TargetTable, winners: DataFrame | None = None
) -> DataFrame:
    """Return quarantine rows for everything `build_target_table` drops, including duplicates."""
    winners = (
        materialize(find_duplicate_key_winners(records, target))
        if winners is None
        else winners
    )
    is_duplicate = struct(*LINEAGE_COLUMNS) > col("origin")
    reason = coalesce(_rejection_reason(target), when(is_duplicate, "duplicate"))
    return _to_quarantine_rows(
        lookup_sparse(records, winners, target.key), target, reason
    )


def summarize_duplicate_keys(records: DataFrame, target: TargetTable) -> DataFrame:
    """Count the records, files and distinct versions of each duplicate key."""
    valid_records = records.filter(_rejection_reason(target).isNull()).select(
        lit(target.name).alias("target"),
        col(target.key).alias("key_value"),
        "source",
        "file_id",
        fingerprint(*target.columns).alias("version"),
    )
    counts = valid_records.groupBy("target", "key_value").agg(
        count("*").alias("n_records"),
        count_distinct("source", "file_id").alias("n_files"),
        count_distinct("version").alias("n_versions"),
    )
    return counts.filter("n_records > 1")


def extract_company_mentions(offer_records: DataFrame) -> DataFrame:
    """Extract the company (`nom`, `url`) from every offer record, including rejected ones."""
    return offer_records.filter(is_record()).select(
        col("entreprise_nom").alias("nom"), col("entreprise_url").alias("url")
    )


def build_company_table(offer_records: DataFrame) -> DataFrame:
    """Build the company table: one row per name, with a URL if any record provides one."""
    return get_company_urls(extract_company_mentions(offer_records))


def compute_source_completeness(offer_records: DataFrame) -> DataFrame:
    """Count null, empty and distinct values per offer source and column."""
    unpivoted = offer_records.filter(is_record()).unpivot(
        "source", list(OFFER_COLUMNS), "column_name", "value"
    )
    # Zero-weight placeholder rows keep sources with no records in the report.
    placeholders = offer_records.sparkSession.range(1, numPartitions=1).select(
        explode(lit([BOARD.name, AGENCY.name])).alias("source"),
        explode(lit(list(OFFER_COLUMNS))).alias("column_name"),
        lit(0).alias("weight"),
    )
    weighted = unpivoted.withColumn("weight", lit(1)).unionByName(
        placeholders, allowMissingColumns=True
    )
    # Hash long values for the distinct count to avoid shuffling full descriptions.
    value_or_hash = expr("if(octet_length(value) < 64, value, sha2(value, 256))")
    return weighted.groupBy("source", "column_name").agg(
        F.sum("weight").alias("n_records"),
        (F.sum("weight") - count("value")).alias("n_null"),
        count_if(col("value") == "").alias("n_empty"),
        count_distinct(value_or_hash).alias("n_distinct"),
    )


def summarize_daily_deliveries(
    files: DataFrame, records: DataFrame, target: TargetTable
) -> DataFrame:
    """Compute file counts and data quality metrics per fetch date for one source.

    `records` must come from `files`. A file is empty if it is readable but has no records, and a
    record is defective if it is missing its key or required name.
    """
    per_file = records.groupBy("file_id").agg(
        count("record_no").alias("n_records"),
        count_if(is_record() & _rejection_reason(target).isNotNull()).alias(
            "n_defective"
        ),
    )
    fetch_dates = files.select(
        "file_id", col("fetched_at").cast("date").alias("fetch_day")
    )
    by_day = fetch_dates.join(per_file, "file_id", "left").groupBy("fetch_day")
    return by_day.agg(
        count("*").alias("n_files"),
        count_if(col("n_records") == 0).alias("n_unreadable"),
        count_if(col("n_records").isNull()).alias("n_empty"),
        F.sum("n_records").alias("n_records"),
        F.sum("n_defective").alias("n_defective"),
    ).fillna(0)


def fill_missing_days(daily_counts: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Add zero-filled rows for each source and day with no files, across the overall date range."""
    date_range = daily_counts.agg(
        sequence(F.min("fetch_day"), F.max("fetch_day")).alias("all_days")
    )
    date_spine = date_range.select(
        explode(lit(list(sources))).alias("source"), "all_days"
    )
    date_spine = date_spine.select("source", explode("all_days").alias("fetch_day"))
    return date_spine.join(daily_counts, ["source", "fetch_day"], "left").fillna(0)


def _rejection_reason(target: TargetTable) -> Column:
    """Return the reason a row fails row-level validation, or null if it is valid."""
    reason = when(~is_record(), "unreadable").when(col(target.key).isNull(), "no_key")
    return reason.when(col("nom").isNull(), "no_name") if target.needs_name else reason


def _to_quarantine_rows(
    records: DataFrame, target: TargetTable, reason: Column
) -> DataFrame:
    record_json = to_json(struct(*target.columns))
    return records.filter(reason.isNotNull()).select(
        "source",
        "file_id",
        "record_no",
        col(target.key).alias("key_value"),
        reason.alias("reason"),
        when(is_record(), record_json)
        .otherwise(col("unreadable_body"))
        .alias("content"),
    )
