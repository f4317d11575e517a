"""Equi-joins optimized for skewed keys, small batches against large tables, and wide rows."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    struct,
)

from jobweave.operators.sieve import apply_bloom_filter, with_may_match
from jobweave.operators.sizes import (
    estimate_broadcast_fraction,
    is_broadcastable,
    is_size_estimation_enabled,
)
from jobweave.scratch import materialize


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `table` with the same key columns.

    Spark splits a skewed join only if both sides come directly from a shuffle. A table that was
    just grouped by the join key keeps its partitioning instead, so all rows for a hot key end up
    in one task. Null-safe equality partitions on expressions other than the bare key, so the join
    gets its own shuffles and stays splittable regardless of the surrounding plan. Small tables are
    still broadcast, subject to Spark's broadcast threshold.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        table = table.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    aliases = {key: f"_table_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup_small_batch(
    df: DataFrame, table: DataFrame, on: str, source: DataFrame | None = None
) -> DataFrame:
    """Left-join the batch `df` to a much larger `table` without shuffling the whole table.

    Spark cannot broadcast the left side of a left join, so the table is first filtered to the
    batch's keys, using a Bloom filter if there are too many to broadcast. `df` is read several
    times. If it is expensive to compute, pass a `source` containing all of its keys to build the
    Bloom filter from instead.
    """
    keys = df.select(on)
    source = keys if source is None else source
    filtered_table = (
        table.join(keys, on, "semi")
        if is_broadcastable(keys)
        else apply_bloom_filter(table, source, [on])
    )
    return df.join(filtered_table, on, "left")


def lookup_sparse(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a `lookup` where most rows of `df` have no match, skipping the shuffle for those rows.

    If `table` is too large to broadcast, both sides are read several times.
    """
    if is_broadcastable(table):
        return lookup(df, table, on, how, nulls_match=nulls_match)
    flagged = with_may_match(df, table, [on] if isinstance(on, str) else on, "_moves")
    joined = lookup(flagged.filter("_moves"), table, on, how, nulls_match=nulls_match)
    if how in ("left", "anti"):
        joined = joined.unionByName(
            flagged.filter("NOT _moves"), allowMissingColumns=True
        )
    return joined.drop("_moves")


def null_safe_anti_join(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a null-safe anti join for a DataFrame that is expensive to shuffle.

    Nearly all rows that pass the Bloom filter have a match and would be shuffled only to be
    dropped, so only their keys are shuffled to find the false positives. `df` is read once for its
    keys and once in full, or twice in full if there are too many false positives to broadcast.
    """
    keys = table.select(*on)
    if not is_broadcastable(keys):
        keys = materialize(keys, df.sparkSession)
    if is_broadcastable(keys):
        return lookup(df, keys, on, "anti", nulls_match=True)
    flagged = with_may_match(df, keys, on, "_doubtful")
    candidates = flagged.filter("_doubtful")
    false_positive_keys = materialize(
        lookup(candidates.select(*on), keys, on, "anti", nulls_match=True)
    )
    if is_broadcastable(false_positive_keys):
        false_positive_flags = false_positive_keys.distinct().withColumn(
            "_cleared", lit(True)
        )
        joined = lookup(flagged, broadcast(false_positive_flags), on, nulls_match=True)
        return joined.filter("NOT _doubtful OR _cleared").drop("_doubtful", "_cleared")
    false_positive_rows = lookup_sparse(
        candidates, false_positive_keys, on, "semi", nulls_match=True
    )
    return false_positive_rows.unionByName(flagged.filter("NOT _doubtful")).drop(
        "_doubtful"
    )


def lookup_wide(
    df: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a left or inner `lookup` when `df` has repeated keys and is expensive to shuffle.

    The most frequently matched rows of `table` are broadcast, up to Spark's broadcast threshold.
    Only rows that may match the rest of the table are shuffled. `df` is read up to three times.
    Join keys must be strings or integers.

    To save one pass, provide precomputed `counts` with two columns: the key and its row count. It
    must include every non-null key in `df` and may contain duplicate keys.
    """
    can_estimate_size = is_size_estimation_enabled() and not (
        df.isStreaming or table.isStreaming
    )
    if not can_estimate_size or is_broadcastable(table) or is_broadcastable(df):
        return lookup(df, table, on, how)
    # Group keys into a few dozen buckets by row count. Counting by 32-bit hash is safe because a
    # collision only overestimates a key's frequency.
    key_hash = F.hash(col(on).cast("string")).alias("_hash")
    counts = (df.select(on, lit(1)) if counts is None else counts).toDF(on, "_rows")
    frequency_buckets = counts.groupBy(key_hash).agg(
        floor(4 * log2(F.sum("_rows"))).alias("_demand")
    )
    filtered_table = lookup(
        table.dropna(subset=on).select("*", key_hash),
        frequency_buckets,
        "_hash",
        "inner",
    )
    filtered_table = materialize(
        filtered_table.drop("_hash").sortWithinPartitions(on), df.sparkSession
    )
    if is_broadcastable(filtered_table.drop("_demand")):
        return lookup(df, filtered_table.drop("_demand"), on, how)
    is_hot = col("_demand").isin(_select_broadcast_buckets(filtered_table))
    hot_table = filtered_table.filter(is_hot)
    cold_table = filtered_table.filter(~is_hot).drop("_demand")

    flagged = with_may_match(
        lookup(df, broadcast(hot_table), on), cold_table, [on], "_may_match"
    )
    has_hot_match = col("_demand").isNotNull()
    needs_shuffle = col("_may_match") & ~has_hot_match
    unshuffled = flagged.filter(
        ~needs_shuffle if how == "left" else has_hot_match
    ).drop("_demand", "_may_match")
    return unshuffled.unionByName(
        lookup(flagged.filter(needs_shuffle).select(*df.columns), cold_table, on, how)
    )


def _select_broadcast_buckets(df: DataFrame) -> list[int]:
    """Return the highest `_demand` buckets whose combined size fits the broadcast threshold."""
    size_bytes = F.sum(octet_length(struct("*").cast("string")))
    bucket_sizes = dict(
        sorted(df.groupBy("_demand").agg(size_bytes).collect(), reverse=True)
    )
    max_bytes = estimate_broadcast_fraction(df) * sum(bucket_sizes.values())
    return [
        bucket
        for bucket, total in zip(bucket_sizes, accumulate(bucket_sizes.values()))
        if total <= max_bytes
    ]
