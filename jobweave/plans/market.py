"""Daily job market metrics derived from the change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from jobweave.operators.joins import lookup, lookup_small_batch
from jobweave.operators.ranking import with_rank
from jobweave.plans.changes import filter_valid_actions
from jobweave.scratch import materialize


def count_open_offers_by_day(offers: DataFrame, feed: DataFrame) -> DataFrame:
    """Count open, added and removed offers per feed date and lowercased sector.

    A day's state reflects all changes up to that date, with the highest `change_id` taking
    precedence. A sector has a row for each day on which it has an open offer or loses one. Counts
    are running sums of deltas, so no snapshots are built and each window partition has at most
    one row per day.
    """
    day = col("changed_at").cast("date").alias("day")
    days = materialize(with_rank(feed.select(day).distinct(), [], ["day"]))
    deltas = lookup(
        _compute_sector_deltas(
            offers, filter_valid_actions(feed).withColumn("day", day)
        ),
        days,
        "day",
    )
    daily_deltas = deltas.groupBy("secteur", "rank").agg(
        F.sum("step").alias("net"),
        count_if(col("step") > 0).alias("n_entered"),
        count_if(col("step") < 0).alias("n_left"),
    )
    initial_counts = offers.groupBy(lower("secteur").alias("secteur")).agg(
        count("*").alias("net"), lit(0).cast("long").alias("rank")
    )

    sector_window = Window.partitionBy("secteur").orderBy("rank")
    intervals = daily_deltas.unionByName(
        initial_counts, allowMissingColumns=True
    ).select(
        "secteur",
        "n_entered",
        "n_left",
        col("rank").alias("since"),
        lead("rank", default=days.count() + 1).over(sector_window).alias("until"),
        F.sum("net").over(sector_window).alias("n_open"),
    )
    end_rank = when(col("n_open") > 0, col("until") - 1).otherwise(col("since"))
    daily_counts = intervals.withColumn("rank", explode(sequence("since", end_rank)))
    is_change_day = col("rank") == col("since")
    change_counts = (
        when(is_change_day, col(name)).otherwise(0).alias(name)
        for name in ("n_entered", "n_left")
    )
    return lookup(daily_counts, days, "rank", "inner").select(
        "day", "secteur", "n_open", *change_counts
    )


def _compute_sector_deltas(offers: DataFrame, changes: DataFrame) -> DataFrame:
    """Emit a `step` of 1 or -1 for each `day` on which an offer enters or leaves a `secteur`."""
    # A null state means the offer does not exist; an existing offer can still have a null sector.
    exists = col("action") != "DELETE"
    state = when(exists, struct(lower("new_row.secteur").alias("secteur")))
    daily_changes = changes.groupBy(col("offre_id").alias("id"), "day")
    daily_changes = materialize(
        daily_changes.agg(
            F.max(struct("change_id", state.alias("state"))).alias("last")
        )
    )
    stored = offers.select(
        "id", struct(lower("secteur").alias("secteur")).alias("stored")
    )

    offer_window = Window.partitionBy("id").orderBy("day")
    previous_change = F.max("last").over(
        offer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    transitions = lookup_small_batch(daily_changes, stored, "id").withColumn(
        "earlier", previous_change
    )
    transitions = transitions.filter(
        "earlier IS NULL OR last.change_id > earlier.change_id"
    ).selectExpr(
        "day",
        "if(earlier IS NULL, stored, earlier.state) AS was",
        "last.state AS becomes",
    )
    deltas = transitions.filter("NOT was <=> becomes").selectExpr(
        "day", "stack(2, was, -1, becomes, 1) AS (state, step)"
    )
    return deltas.filter("state IS NOT NULL").select("day", "state.secteur", "step")
