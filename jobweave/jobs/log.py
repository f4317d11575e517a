"""Append to a store's change log and track which entries the views have consumed.

The log is append-only, so job cost must not scale with its total size. Totals are cached in the
store's `marks` metadata along with a hash of the log's file names, and are recomputed only if
another writer has added or rewritten files.
"""

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from jobweave.plans.change_log import (
    OFFER_TABLE,
    build_log_entries,
    find_unlogged_changes,
)
from jobweave.plans.changes import filter_valid_actions
from jobweave.schemas import TABLE_SCHEMAS
from jobweave.scratch import materialize
from jobweave.store import Store, Update

LOG = "trigger_log"
CONSUMED_ENTRIES = "trigger_log_consumed"


class LogTotals(NamedTuple):
    """Entry counts for offers and for other tables, plus the maximum entry ID."""

    offer_entries: int
    other_entries: int
    last_id: int | None


class PendingEntries(NamedTuple):
    """Count, maximum ID and IDs of the offer entries not yet consumed by a view refresh."""

    count: int
    last_id: int | None
    ids: DataFrame | None


def log_changes(feed: DataFrame, store: Store) -> DataFrame:
    """Append an entry for each unlogged change and return the new entries."""
    with store.update() as update:
        return log_feed(update, feed)


def log_feed(update: Update, feed: DataFrame) -> DataFrame:
    """Append unlogged changes within `update` in `change_id` order and return the new entries."""
    columns = ("change_id", "action", "changed_at")
    changes = materialize(
        filter_valid_actions(feed).select(*columns).distinct(), update.spark
    )
    if get_log_totals(update).offer_entries:
        min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
        # The range filter lets Parquet min/max statistics skip entries logged for other feeds.
        entries_in_range = _read_log(update).filter(
            col("change_id").between(min_id, max_id)
        )
        changes = find_unlogged_changes(entries_in_range, changes)
    return log_writes(update, changes, "change_id")


def log_writes(update: Update, changes: DataFrame, order: str) -> DataFrame:
    """Log each (`change_id`, `action`, `changed_at`) row, sorted by the integer column `order`."""
    prev_totals = get_log_totals(update)
    entries = materialize(build_log_entries(changes, order, prev_totals.last_id or 0))
    if count := entries.count():
        update.append(LOG, entries)
        last_id = (prev_totals.last_id or 0) + count
        _cache_totals(
            update,
            LOG,
            LogTotals(
                prev_totals.offer_entries + count, prev_totals.other_entries, last_id
            ),
        )
    return entries


def get_log_totals(update: Update) -> LogTotals:
    return _get_totals(update, LOG, _read_log(update))


def get_pending_entries(update: Update) -> PendingEntries:
    """Return unconsumed offer entries. Consumed IDs are scanned only if an entry arrived late."""
    entries = _read_log(update).filter(col("table_name") == OFFER_TABLE).select("id")
    consumed_totals = _get_consumed_totals(update)
    pending_count = get_log_totals(update).offer_entries - consumed_totals.offer_entries
    if not pending_count:
        return PendingEntries(0, None, None)
    new_entries = (
        entries
        if consumed_totals.last_id is None
        else entries.filter(col("id") > consumed_totals.last_id)
    )
    pending = _summarize_pending(new_entries)
    if pending.count != pending_count:
        pending = _summarize_pending(
            entries.join(update.read(CONSUMED_ENTRIES), "id", "anti")
        )
    return pending


def consume(update: Update, entries: DataFrame | PendingEntries) -> None:
    """Mark entries as consumed by the views. The entries must not already be consumed."""
    prev_totals = _get_consumed_totals(update)
    pending = (
        entries
        if isinstance(entries, PendingEntries)
        else _summarize_pending(entries.select("id"))
    )
    if pending.count:
        update.append(CONSUMED_ENTRIES, pending.ids)
        last_id = (
            pending.last_id
            if prev_totals.last_id is None
            else max(prev_totals.last_id, pending.last_id)
        )
        _cache_totals(
            update,
            CONSUMED_ENTRIES,
            LogTotals(prev_totals.offer_entries + pending.count, 0, last_id),
        )


def _read_log(update: Update) -> DataFrame:
    update.declare(LOG, TABLE_SCHEMAS[LOG])
    return update.read(LOG)


def _summarize_pending(ids: DataFrame) -> PendingEntries:
    return PendingEntries(*ids.agg(F.count("*"), F.max("id")).first(), ids)


def _get_consumed_totals(update: Update) -> LogTotals:
    if not update.has(CONSUMED_ENTRIES):
        return LogTotals(0, 0, None)
    entries = update.read(CONSUMED_ENTRIES).withColumn("table_name", lit(OFFER_TABLE))
    return _get_totals(update, CONSUMED_ENTRIES, entries)


def _get_totals(update: Update, table: str, entries: DataFrame) -> LogTotals:
    if update.marks.get(f"{table}/files") == _hash_input_files(entries):
        return LogTotals(*update.marks[f"{table}/totals"])
    is_offer_entry = col("table_name") == OFFER_TABLE
    totals_df = entries.agg(
        count_if(is_offer_entry), count_if(~is_offer_entry), F.max("id")
    )
    totals = (
        LogTotals(*totals_df.first()) if entries.inputFiles() else LogTotals(0, 0, None)
    )
    _cache_totals(update, table, totals)
    return totals


def _cache_totals(update: Update, table: str, totals: LogTotals) -> None:
    update.marks[f"{table}/files"] = _hash_input_files(update.read(table))
    update.marks[f"{table}/totals"] = list(totals)


def _hash_input_files(df: DataFrame) -> str:
    return hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()
