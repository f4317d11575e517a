"""Change data capture (CDC) for offers: apply, derive and validate feeds, and build history.

Feeds are ordered by `change_id`. Rows with the same `change_id` are duplicates and count once,
actions outside `ACTIONS` are ignored, and a null row image is treated as all-null fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    equal_null,
    lit,
    struct,
    when,
)

from jobweave.functions.text import fingerprint
from jobweave.operators.joins import (
    lookup,
    lookup_small_batch,
    lookup_sparse,
    null_safe_anti_join,
)
from jobweave.operators.ranking import first_per_group, top_per_group
from jobweave.operators.running import (
    agg_following,
    agg_preceding,
    with_running_aggregates,
)
from jobweave.operators.sizes import is_broadcastable, is_size_estimation_enabled
from jobweave.plans.views import offers_with_stations
from jobweave.schemas import DELETED_COLUMN, OFFER_FIELDS
from jobweave.scratch import materialize

ACTIONS = ("INSERT", "UPDATE", "DELETE")


def filter_valid_actions(feed: DataFrame) -> DataFrame:
    """Drop changes with unknown actions. Does not deduplicate."""
    return feed.filter(col("action").isin(*ACTIONS))


def get_latest_changes(feed: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Return the latest change for each offer.

    `applied` optionally holds the last applied `change_id` per `offre_id`. Offers with no newer
    change in the feed are then excluded.

    A large feed is read several times and deduplicated on its id columns, so row images are
    shuffled only for offers whose latest change has duplicates.
    """
    changes = filter_valid_actions(feed).select(
        "change_id", "offre_id", "action", "new_row"
    )
    offer_key = ["offre_id"]
    latest_first = [desc("change_id")]
    if not is_size_estimation_enabled() or is_broadcastable(changes):
        latest_changes = first_per_group(changes, offer_key, latest_first)
        return (
            _with_due_flag(latest_changes, "change_id", applied)
            .filter("due")
            .drop("due")
        )

    ids = changes.select("offre_id", "change_id")
    latest_two = top_per_group(ids, offer_key, latest_first, 2).groupBy(offer_key)
    latest_id = F.max("change_id")
    offer_stats = latest_two.agg(
        count("*").alias("n"),
        latest_id.alias("last"),
        latest_id.eqNullSafe(F.min("change_id")).alias("tied"),
    )
    offer_stats = _with_due_flag(offer_stats, "last", applied)
    if applied is None:
        offers_to_filter = materialize(offer_stats.filter("n > 1").drop("n"))
    else:
        offer_stats = materialize(offer_stats)
        if offer_stats.filter("due").isEmpty():
            return changes.limit(0)
        offers_to_filter = offer_stats.filter("n > 1 OR NOT due")
    candidate_ids = lookup(ids, offers_to_filter, offer_key, "inner", nulls_match=True)
    excluded_ids = candidate_ids.filter("NOT due OR tied OR NOT change_id <=> last")
    tied_offers = offers_to_filter.filter("due AND tied").select(offer_key)
    changes_to_dedupe = lookup_sparse(
        changes, tied_offers, offer_key, "semi", nulls_match=True
    )
    unique_latest = null_safe_anti_join(changes, excluded_ids, ids.columns)
    return unique_latest.unionByName(
        first_per_group(changes_to_dedupe, offer_key, latest_first)
    )


def build_offer_patch(changes: DataFrame) -> DataFrame:
    """Convert changes (at most one per offer) to rows to merge into the offer table on `id`."""
    return changes.select(
        col("offre_id").alias("id"), "new_row.*", _is_delete().alias(DELETED_COLUMN)
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changes between two offer snapshots, with before and after images.

    `n_changed` is the number of columns modified by an update.
    """
    joined = _to_row_images(old, "old_row").join(
        _to_row_images(new, "new_row"), "offre_id", "full"
    )
    n_changed = sum(
        (~equal_null(f"old_row.{name}", f"new_row.{name}")).cast("int")
        for name in OFFER_FIELDS
    )
    action = (
        when(col("old_row").isNull(), "INSERT")
        .when(col("new_row").isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    changed = joined.filter(~equal_null("old_row", "new_row")).withColumn(
        "action", action
    )
    return changed.withColumn("n_changed", when(col("action") == "UPDATE", n_changed))


def with_before_after_images(changes: DataFrame, offers: DataFrame) -> DataFrame:
    """Set `old_row` and `new_row` to the offer's state before and after each change.

    Expects at most one change per offer. `old_row` is read from `offers` because the feed's
    before image may be stale. An image is null exactly when the offer does not exist.
    """
    new_row = when(~_is_delete(), struct("new_row.*"))
    before_images = _to_row_images(offers, "old_row")
    return lookup_small_batch(
        changes.withColumn("new_row", new_row), before_images, "offre_id"
    )


def detect_feed_conflicts(offers: DataFrame, feed: DataFrame) -> DataFrame:
    """Validate each change against the offer's previous state and return its `status`.

    'exists' marks an insert of an existing offer and 'missing' an update or delete of an absent
    one. 'stale' marks a before image that differs from the state, which indicates a lost change.
    """
    changes = filter_valid_actions(feed).select(
        "change_id",
        "offre_id",
        "action",
        fingerprint("old_row.*").alias("expected"),
        when(~_is_delete(), fingerprint("new_row.*")).alias("state"),
    )
    # Represent each stored offer as a change with a null `change_id`, so it sorts first.
    initial_states = offers.join(_get_changed_ids(feed), "id", "semi").select(
        col("id").alias("offre_id"), fingerprint(*OFFER_FIELDS).alias("state")
    )
    history = materialize(
        changes.distinct().unionByName(initial_states, allowMissingColumns=True)
    )
    previous = agg_preceding(F.max, struct("change_id", "state"))
    with_previous = with_running_aggregates(
        history, ["offre_id"], "change_id", {"previous": previous}
    )

    previous_state = col("previous.state")
    status = (
        when(
            col("action") == "INSERT",
            when(previous_state.isNull(), "ok").otherwise("exists"),
        )
        .when(previous_state.isNull(), "missing")
        .when(previous_state != col("expected"), "stale")
        .otherwise("ok")
    )
    return with_previous.filter(col("change_id").isNotNull()).select(
        "change_id", "offre_id", "action", status.alias("status")
    )


def build_version_history(offers: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in which each `version` is valid until the offer's next change.

    `valid_from` is null for the stored version and `valid_to` is null for the current one. Offers
    absent from the feed skip the sort. `offers` and `feed` are each read twice.
    """
    changes = filter_valid_actions(feed).select(
        "change_id",
        col("offre_id").alias("id"),
        "new_row.*",
        col("changed_at").alias("valid_from"),
        (~_is_delete()).alias("is_version"),
    )
    changed_ids = materialize(_get_changed_ids(feed))
    initial_versions = offers.join(changed_ids, "id", "semi").withColumn(
        "is_version", lit(True)
    )
    history = changes.dropDuplicates(["change_id"]).unionByName(
        initial_versions, allowMissingColumns=True
    )
    aggregates = {
        "earlier_versions": agg_preceding(F.sum, col("is_version").cast("long")),
        "next": agg_following(F.min, struct("change_id", "valid_from")),
    }
    changed = with_running_aggregates(
        materialize(history), ["id"], "change_id", aggregates
    ).filter("is_version")
    versions = changed.unionByName(
        offers.join(changed_ids, "id", "anti"), allowMissingColumns=True
    )
    return versions.select(
        "id",
        (coalesce("earlier_versions", lit(0)) + 1).alias("version"),
        *OFFER_FIELDS,
        "valid_from",
        col("next.valid_from").alias("valid_to"),
    )


def compute_transport_view_delta(
    offers: DataFrame, feed: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the rows a feed removes from (`delta` -1) or adds to (+1) the offer-station view.

    Only offers that are inserted, deleted or updated in a view column are joined to stations.
    """
    view_fields = struct("intitule", "lieu_travail_libelle")
    after_images = build_offer_patch(get_latest_changes(feed)).select(
        "id", when(~col(DELETED_COLUMN), view_fields).alias("new")
    )
    joined = lookup_small_batch(
        after_images, offers.select("id", view_fields.alias("old")), "id"
    )
    deltas = joined.filter("NOT old <=> new").selectExpr(
        "id", "stack(2, old, -1, new, 1) AS (shown, delta)"
    )
    return offers_with_stations(
        deltas.select("id", "shown.*", "delta"), stations, "delta"
    )


def _with_due_flag(
    latest: DataFrame, change_id_col: str, applied: DataFrame | None
) -> DataFrame:
    """Add `due`: whether `change_id_col` is newer than the offer's last applied change.

    Expects one row per offer.
    """
    if applied is None:
        return latest.withColumn("due", lit(True))
    high_water_marks = applied.withColumnRenamed("change_id", "applied")
    joined = lookup_small_batch(
        materialize(latest, applied.sparkSession), high_water_marks, "offre_id"
    )
    is_newer = coalesce(col(change_id_col) > col("applied"), col("applied").isNull())
    return joined.withColumn("due", is_newer).drop("applied")


def _is_delete() -> Column:
    return col("action") == "DELETE"


def _to_row_images(offers: DataFrame, output_col: str) -> DataFrame:
    return offers.select(
        col("id").alias("offre_id"), struct(*OFFER_FIELDS).alias(output_col)
    )


def _get_changed_ids(feed: DataFrame) -> DataFrame:
    return filter_valid_actions(feed).select(col("offre_id").alias("id")).distinct()
