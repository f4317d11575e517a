"""Idempotent jobs that apply an offer change feed to a store.

Every write to the offers is logged and synced to the company table, if there is one, in the same
commit. The next change log check therefore rebuilds the views.
"""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from jobweave.jobs import companies, log, refresh
from jobweave.plans import changes as plans
from jobweave.scratch import materialize, scratch_scope
from jobweave.session import run_concurrently
from jobweave.store import Store, Update

# Tracks the last applied change id per offer, including deleted offers, so that a late-arriving or
# replayed change cannot overwrite a newer one.
LAST_APPLIED = "offres_last_change"

HISTORY = "offres_history"
TRANSPORT_VIEW = "offres_transport_view"

# A batch job rewrites the offer table if its feed affects more than this fraction of the rows.
_REWRITE_THRESHOLD = 0.05


class WriteResult(NamedTuple):
    """Result of applying a change feed to a store.

    `moves` has each changed offer's `old_row` and `new_row`, and `entries` the feed's log entries.
    `companies` has the changed company rows, or is None if the whole table was written.
    """

    moves: DataFrame
    entries: DataFrame
    companies: DataFrame | None


def apply_changes_and_refresh(
    feed: DataFrame, store: Store, run_date: date
) -> refresh.RefreshResult:
    """Merge and log the changes, sync the company table, and rebuild the views.

    If the job fails before the views are committed, the next run picks up the unconsumed log
    entries and completes the rebuild.
    """
    apply_changes(feed, store)
    result = refresh.check_and_refresh(store, run_date)
    refresh.refresh_stale_views(store, run_date)
    return result


def apply_changes(feed: DataFrame, store: Store) -> None:
    """Merge and log the offer changes, and rename, insert or delete companies to match."""
    with scratch_scope(), store.update() as update:
        write_changes(update, feed, may_rewrite=True)


def write_history(feed: DataFrame, store: Store) -> DataFrame:
    """Write and return the offer version history, using the stored offers as the baseline."""
    with scratch_scope(), store.update() as update:
        update.replace(
            HISTORY, plans.build_version_history(update.read("offres"), feed)
        )
    return update.read(HISTORY)


def patch_transport_view(feed: DataFrame, store: Store, run_date: date) -> DataFrame:
    """Apply the changes and incrementally refresh the materialized offer-station view.

    Only rows for changed offers are written. Returns the deleted and inserted rows, with `delta`.
    """
    with store.update() as update:
        if not update.has(TRANSPORT_VIEW):
            raise LookupError(f"publish {TRANSPORT_VIEW} before patching it")
        offers = update.read("offres")
        change_images = write_changes(update, feed).moves
        refresh.patch_views(update, run_date, change_images, names=[TRANSPORT_VIEW])
    return plans.compute_transport_view_delta(
        offers, change_images, update.read("transports")
    )


def write_changes(
    update: Update, feed: DataFrame, *, may_rewrite: bool = False
) -> WriteResult:
    """Apply the latest change for each offer, unless a newer one has already been applied.

    The first call syncs the company table even if the feed is empty.
    """
    has_companies = update.has("entreprise")
    steps = [
        partial(_write_offers, update, feed, may_rewrite),
        partial(log.log_feed, update, feed),
    ]
    if has_companies:
        steps.append(partial(companies.follow_renames, update, feed))
    change_images, log_entries, *renamed = run_concurrently(update.spark, steps)
    if companies.has_offer_counts(update):
        change_images = materialize(change_images)
    company_changes = (
        companies.sync_companies_from_feed(update, change_images, *renamed)
        if has_companies
        else None
    )
    return WriteResult(change_images, log_entries, company_changes)


def write_changes_and_views(update: Update, feed: DataFrame, run_date: date) -> None:
    """Apply a change feed and refresh the views, incrementally if they were current."""
    views_were_current = refresh.views_are_current(update, run_date)
    result = write_changes(update, feed, may_rewrite=not views_were_current)
    if not views_were_current or result.companies is None:
        refresh.write_views(update, run_date)
    elif not refresh.views_are_current(update, run_date):
        url_changes = result.companies.filter("NOT url <=> stored_url").select("nom")
        refresh.patch_views(update, run_date, result.moves, url_changes)
    log.consume(update, result.entries)


def _write_offers(update: Update, feed: DataFrame, may_rewrite: bool) -> DataFrame:
    existing_offers = update.read("offres")
    changes = _get_unapplied_changes(update, feed)
    if num_changes := changes.count():
        rewrite = (
            may_rewrite and num_changes > _REWRITE_THRESHOLD * existing_offers.count()
        )
        last_applied = changes.select("offre_id", "change_id")
        writes = [
            partial(
                update.merge,
                "offres",
                plans.build_offer_patch(changes),
                ["id"],
                rewrite=rewrite,
            ),
            partial(update.merge, LAST_APPLIED, last_applied, ["offre_id"]),
        ]
        run_concurrently(update.spark, writes)
        refresh.invalidate_views(update)
    return plans.with_before_after_images(changes, existing_offers)


def _get_unapplied_changes(update: Update, feed: DataFrame) -> DataFrame:
    last_applied = update.read(LAST_APPLIED) if update.has(LAST_APPLIED) else None
    return materialize(plans.get_latest_changes(feed, last_applied), update.spark)
