"""Jobs that keep the company table in sync with the offers.

The `n_offres` column marks the table as in sync: it has one row per company in the offers. From
then on, updates are incremental and write only the affected rows. A job that breaks this invariant
drops the column, forcing a full recount on the next sync.

A late-arriving rename belongs in the middle of a rename chain, so URLs are derived from a baseline
plus all renames seen since. A load, delivery or prune starts a new baseline and checkpoints the
renames seen so far: they remain visible to every job but are never reapplied.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobweave.jobs.refresh import invalidate_views
from jobweave.plans import companies as plans
from jobweave.plans.reach import (
    merge_reach_summaries,
    estimate_reach,
    build_reach_summaries,
)
from jobweave.scratch import materialize
from jobweave.store import Snapshot, Store, Update

BASELINE = "entreprise_baseline"
RENAMES = "entreprise_renames"
APPLIED_RENAMES = "entreprise_settled_renames"
# URL override (possibly null) for every company name involved in a rename since the baseline.
MOVED_SITES = "entreprise_moved_sites"

REACH_SUMMARIES = "company_reach_summaries"


def insert_missing_companies(feed: DataFrame, store: Store) -> DataFrame:
    """Append missing companies referenced by inserted offers and return the new rows."""
    with store.update() as update:
        existing_df = update.read("entreprise").select("nom", "url")
        missing_df = materialize(plans.find_missing_companies(existing_df, feed))
        if not has_offer_counts(update):
            update.append("entreprise", missing_df)
        elif not missing_df.isEmpty():
            update.replace("entreprise", existing_df.union(missing_df))
    return missing_df


def prune_companies(store: Store, cautious: bool = False) -> DataFrame:
    """Delete companies not referenced by any offer and return them with their `strict` flag.

    If `cautious` is set, null names are treated as unknown and only `strict` rows are deleted.
    """
    should_delete = col("strict" if cautious else "unused")
    with store.update() as update:
        flagged_df = materialize(
            plans.with_prune_flags(update.read("entreprise"), update.read("offres"))
        )
        if not flagged_df.filter(should_delete).isEmpty():
            update.replace(
                "entreprise", flagged_df.filter(~should_delete).select("nom", "url")
            )
            checkpoint_renames(update)
    return flagged_df.filter(should_delete).drop("unused")


def rename_companies(feed: DataFrame, store: Store) -> DataFrame:
    """Apply unprocessed renames and return every company row with its old and new name."""
    with store.update() as update:
        renames = _get_new_renames(update, feed)
        renamed_df = materialize(
            plans.apply_renames(update.read("entreprise"), renames)
        )
        if not renames.isEmpty():
            _record_renames(update, renames)
            update.replace("entreprise", renamed_df.drop("old_nom"))
            invalidate_views(update)
    return renamed_df


def add_reach_summaries(offers: DataFrame, store: Store, load_id: str) -> DataFrame:
    """Merge a load's offers into the company reach summaries and return cumulative estimates.

    Idempotent per `load_id`: a previously merged load is not counted again.
    """
    marker_key = f"{REACH_SUMMARIES}/{load_id}"
    with store.update() as update:
        if marker_key not in update.marks:
            summaries = build_reach_summaries(offers)
            if update.has(REACH_SUMMARIES):
                summaries = merge_reach_summaries(
                    summaries.union(update.read(REACH_SUMMARIES))
                )
            update.replace(REACH_SUMMARIES, summaries)
            update.marks[marker_key] = update.version + 1
    return estimate_reach(update.read(REACH_SUMMARIES))


def has_offer_counts(snapshot: Snapshot) -> bool:
    return (
        snapshot.has("entreprise") and "n_offres" in snapshot.read("entreprise").columns
    )


def checkpoint_renames(update: Update) -> None:
    """Mark renames as applied so later syncs use this update's company table as their baseline."""
    if update.has(RENAMES):
        update.append(APPLIED_RENAMES, update.read(RENAMES).select("change_id"))
    update.forget(BASELINE, RENAMES, MOVED_SITES)


def follow_renames(update: Update, feed: DataFrame) -> bool:
    """Record the feed's new renames and rebuild stale URL overrides. Return True if rebuilt.

    Handles out-of-order and duplicate renames, both within and across calls.
    """
    _ensure_baseline(update)
    renames = _get_new_renames(update, feed)
    if not renames.isEmpty():
        _record_renames(update, renames)
    if update.has(MOVED_SITES) or not update.has(RENAMES):
        return False
    update.replace(
        MOVED_SITES,
        plans.get_urls_after_renames(update.read(BASELINE), update.read(RENAMES)),
    )
    return True


def sync_companies_from_feed(
    update: Update, offer_changes: DataFrame, has_renames: bool
) -> DataFrame | None:
    """Sync the company table after `follow_renames` and return the result of `write_companies`."""
    urls = update.read(BASELINE)
    url_overrides = (
        update.read(MOVED_SITES) if update.has(MOVED_SITES) else urls.limit(0)
    )
    urls = plans.apply_url_overrides(urls, url_overrides)
    return write_companies(
        update,
        offer_changes,
        urls,
        url_overrides if has_renames else url_overrides.limit(0),
    )


def sync_companies_from_delivery(
    update: Update, offer_changes: DataFrame, incoming_df: DataFrame
) -> None:
    """Sync the company table after merging a delivery. Incoming URLs take precedence.

    `offer_changes` must also include `action` and a `change_id` that orders the delivery's rows.
    """
    existing_df = update.read("entreprise")
    renames = materialize(plans.extract_company_renames(offer_changes))
    url_overrides = (
        existing_df.limit(0)
        if renames.isEmpty()
        else plans.get_urls_after_renames(existing_df, renames)
    )
    url_overrides = materialize(
        plans.apply_url_overrides(url_overrides, incoming_df.filter("url IS NOT NULL"))
    )
    was_in_sync = has_offer_counts(update)
    patch = write_companies(
        update,
        offer_changes,
        plans.apply_url_overrides(existing_df, url_overrides),
        url_overrides,
    )
    if not was_in_sync or not patch.isEmpty():
        checkpoint_renames(update)


def write_companies(
    update: Update, offer_changes: DataFrame, urls: DataFrame, url_overrides: DataFrame
) -> DataFrame | None:
    """Sync the company table with the offers, using `old_row` and `new_row` in `offer_changes`.

    `urls` contains all company URLs, and `url_overrides` the companies whose URL may have changed.
    Returns the written rows with their `stored_url`, or None if the whole table was overwritten.
    """
    if not has_offer_counts(update):
        update.replace(
            "entreprise", plans.get_hiring_companies(urls, update.read("offres"))
        )
        invalidate_views(update)
        return None
    patch = materialize(
        plans.build_company_patch(
            update.read("entreprise"), offer_changes, urls, url_overrides
        )
    )
    if not patch.isEmpty():
        update.merge("entreprise", patch, ["nom"])
        invalidate_views(update)
    return patch


def _get_new_renames(update: Update, feed: DataFrame) -> DataFrame:
    renames = materialize(plans.extract_company_renames(feed), update.spark)
    for processed_df in (
        update.read(name) for name in (RENAMES, APPLIED_RENAMES) if update.has(name)
    ):
        duplicate_ids = processed_df.select("change_id").join(
            renames, "change_id", "semi"
        )
        renames = materialize(renames.join(duplicate_ids, "change_id", "anti"))
    return renames


def _record_renames(update: Update, renames: DataFrame) -> None:
    _ensure_baseline(update)
    update.append(RENAMES, renames)
    update.forget(MOVED_SITES)


def _ensure_baseline(update: Update) -> None:
    if not update.has(BASELINE):
        update.copy("entreprise", BASELINE)
