"""Materialize views in the store and register them as Spark temp views."""

from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobweave.jobs import log
from jobweave.operators.joins import lookup
from jobweave.operators.sizes import is_broadcastable, is_size_estimation_enabled
from jobweave.plans.views import VIEWS, View, get_view
from jobweave.schemas import DELETED_COLUMN
from jobweave.scratch import materialize, scratch_scope
from jobweave.session import run_concurrently
from jobweave.store import Snapshot, Store, Update

# Holds the run date of the materialized views. Removed when they become stale.
_VIEWS_RUN_DATE_KEY = "views/run_date"
# Compact before a rebuild if patches exceed this fraction of a table, so they are merged only once.
_COMPACTION_THRESHOLD = 0.05


class RefreshResult(NamedTuple):
    """Summary of a change log check and any view rebuild it triggered."""

    pending: int
    last_id: int | None
    views_rebuilt: int
    other_entries: int


def refresh_views(
    store: Store, run_date: date, names: Iterable[str] = tuple(VIEWS)
) -> dict[str, DataFrame]:
    """Rebuild the named views in a single commit and return all published views."""
    with store.update() as update:
        write_views(update, run_date, names)
    return register_views(store)


def refresh_stale_views(store: Store, run_date: date) -> None:
    """Rebuild the views if they are missing, stale, or built for a different run date."""
    if not views_are_current(store.snapshot(), run_date):
        refresh_views(store, run_date)


def check_and_refresh(store: Store, run_date: date) -> RefreshResult:
    """Rebuild the views if the change log has unconsumed offer changes.

    The rebuilt views and the consumed ids are committed atomically. No Spark job is triggered if
    the log is unchanged since the last job.
    """
    with store.update() as update:
        pending = log.get_pending_entries(update)
        if pending.count:
            consume = partial(log.consume, update, pending)
            steps = [partial(write_views, update, run_date), consume]
            run_concurrently(store.spark, steps)
        other_entries = log.get_log_totals(update).other_entries
    register_views(store)
    return RefreshResult(
        pending.count,
        pending.last_id,
        len(VIEWS) if pending.count else 0,
        other_entries,
    )


def views_are_current(snapshot: Snapshot, run_date: date) -> bool:
    return snapshot.marks.get(_VIEWS_RUN_DATE_KEY) == run_date.isoformat()


def invalidate_views(update: Update) -> None:
    """Mark the views as stale after a source table has changed."""
    update.marks.pop(_VIEWS_RUN_DATE_KEY, None)


def compact_patched_tables(update: Update, tables: Iterable[str]) -> None:
    """Compact any of the given tables whose patches are too large to merge on every read."""
    to_compact = [table for table in sorted(tables) if _needs_compaction(update, table)]
    run_concurrently(
        update.spark, (partial(update.compact, table) for table in to_compact)
    )


def write_views(
    update: Update, run_date: date, names: Iterable[str] = tuple(VIEWS)
) -> None:
    """Rebuild the named views within `update`, including its uncommitted table changes."""
    views = {name: get_view(name) for name in names}
    compact_patched_tables(
        update, {table for view in views.values() for table in view.tables}
    )
    read_table = cache(update.read)

    def write_view(name: str) -> None:
        view = views[name]
        update.replace(
            name,
            view.build(read_table, run_date, counts.get(view.counter)),
            counted=True,
        )

    with scratch_scope():
        counts = _compute_shared_counts(update.spark, read_table, views.values())
        run_concurrently(update.spark, (partial(write_view, name) for name in views))
    _update_view_freshness(update, run_date, views)


def patch_views(
    update: Update,
    run_date: date,
    change_images: DataFrame,
    url_changes: DataFrame | None = None,
    names: Collection[str] = tuple(VIEWS),
) -> None:
    """Incrementally refresh views that were current before the changes, writing only affected rows.

    `change_images` has the `offre_id`, `old_row` and `new_row` of each changed offer.
    `url_changes` has the names (`nom`) of the companies whose website URL changed.
    """
    read_table = cache(update.read)
    before, after = (
        change_images.filter(col(image).isNotNull()).select(
            col("offre_id").alias("id"), f"{image}.*"
        )
        for image in ("old_row", "new_row")
    )

    def patch_view(name: str) -> None:
        view, offers = VIEWS[name], after
        if (
            url_changes is not None
            and "entreprise" in view.tables
            and not url_changes.isEmpty()
        ):
            affected = lookup(
                read_table("offres"),
                url_changes.toDF("entreprise_nom"),
                "entreprise_nom",
                "semi",
            )
            offers = materialize(after.unionByName(affected.join(after, "id", "anti")))
        keys = materialize(before.unionByName(offers).select(view.key).distinct())
        if view.key != "id":
            offers = lookup(
                read_table("offres"), keys, view.key, "semi", nulls_match=True
            )
        patch = view.build(
            lambda table: offers if table == "offres" else read_table(table), run_date
        )
        tombstones = keys.withColumn(DELETED_COLUMN, lit(True))
        patch = patch.unionByName(tombstones, allowMissingColumns=True).fillna(
            {DELETED_COLUMN: False}
        )
        update.merge(name, patch, [view.key])

    run_concurrently(update.spark, (partial(patch_view, name) for name in names))
    _update_view_freshness(update, run_date, names)


def register_views(store: Store) -> dict[str, DataFrame]:
    """Register the store's materialized views as temp views in its Spark session."""
    snapshot = store.snapshot()
    views = {name: snapshot.read(name) for name in VIEWS if snapshot.has(name)}
    return register_temp_views(views)


def register_store(store: Store) -> None:
    """Register all tables and views from a single store snapshot as temp views."""
    snapshot = store.snapshot()
    for name in snapshot.names():
        df = snapshot.read(name)
        (VIEWS[name].ordered(df) if name in VIEWS else df).createOrReplaceTempView(name)


def define_views(
    spark: SparkSession, read_table: Callable[[str], DataFrame], run_date: date
) -> dict[str, DataFrame]:
    """Build the query plan of every view using `read_table`, without storing the views."""
    counts = _compute_shared_counts(spark, read_table, VIEWS.values())
    steps = (
        partial(v.build, read_table, run_date, counts.get(v.counter))
        for v in VIEWS.values()
    )
    return dict(zip(VIEWS, run_concurrently(spark, steps)))


def register_temp_views(views: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply each view's sort order, then create or replace its temp view."""
    ordered = {name: VIEWS[name].ordered(df) for name, df in views.items()}
    for name, df in ordered.items():
        df.createOrReplaceTempView(name)
    return ordered


def _compute_shared_counts(
    spark: SparkSession, read_table: Callable[[str], DataFrame], views: Collection[View]
) -> dict[Callable, DataFrame]:
    """Materialize each `counter` shared by multiple views to avoid recomputing it per view."""

    def is_shared(counter: Callable) -> bool:
        consumers = [view for view in views if view.counter is counter]
        # Broadcast joins are planned without counts.
        all_large = (
            not any(is_broadcastable(read_table(table)) for table in view.tables)
            for view in consumers
        )
        return len(consumers) > 1 and is_size_estimation_enabled() and any(all_large)

    counters = list(filter(is_shared, {view.counter for view in views if view.counter}))
    steps = (
        partial(materialize, counter(read_table("offres"))) for counter in counters
    )
    return dict(zip(counters, run_concurrently(spark, steps)))


def _needs_compaction(snapshot: Snapshot, name: str) -> bool:
    return snapshot.has(name) and snapshot.patch_share(name) > _COMPACTION_THRESHOLD


def _update_view_freshness(
    update: Update, run_date: date, names: Collection[str]
) -> None:
    if VIEWS.keys() <= set(names):
        update.marks[_VIEWS_RUN_DATE_KEY] = run_date.isoformat()
    elif not views_are_current(update, run_date):
        invalidate_views(update)
