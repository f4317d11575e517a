"""Run full loads of source files into a store, or query the files in place."""

from collections.abc import Collection
from datetime import date
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from jobweave.jobs.companies import has_offer_counts, checkpoint_renames
from jobweave.jobs.refresh import (
    define_views,
    invalidate_views,
    register_temp_views,
    register_views,
    write_views,
)
from jobweave.operators.frames import union_all
from jobweave.operators.joins import lookup
from jobweave.operators.sizes import unmeasured_plans
from jobweave.plans import loading
from jobweave.plans.changes import diff_snapshots
from jobweave.plans.companies import get_hiring_companies
from jobweave.plans.loading import EVENTS, OFFERS, STATIONS, TargetTable
from jobweave.schemas import INTEGRATED_TABLES
from jobweave.scratch import materialize, scratch_scope
from jobweave.session import run_concurrently
from jobweave.sources.delivery import SourceFileReader
from jobweave.sources.records import LINEAGE_COLUMNS
from jobweave.store import Store, Update

CAPTURED_CHANGES = "offres_captured_changes"

RECORD_READERS = {
    OFFERS: SourceFileReader.offers,
    EVENTS: SourceFileReader.events,
    STATIONS: SourceFileReader.stations,
}


class OnDuplicate(StrEnum):
    """Policy for handling duplicate keys during a load."""

    FAIL = "fail"
    KEEP_FIRST = "first"
    # Keep the first record and write the duplicate keys to `<target>_duplicate_keys`.
    REPORT = "report"


class DuplicateKeyError(ValueError):
    """Raised when the source data has a duplicate key and the policy is `OnDuplicate.FAIL`."""


def integrate_sources(
    reader: SourceFileReader,
    store: Store,
    run_date: date,
    on_duplicate: str = OnDuplicate.REPORT,
) -> dict[str, DataFrame]:
    """Run a full load, overwriting the four tables and eight views in a single commit.

    The change log and the history of applied changes are preserved, so replaying an earlier
    feed is a no-op. Returns the published views.
    """
    with store.update() as update:
        _write_tables(update, reader, INTEGRATED_TABLES, OnDuplicate(on_duplicate))
        write_views(update, run_date)
    return register_views(store)


def load_tables(
    reader: SourceFileReader,
    store: Store,
    table_names: Collection[str],
    on_duplicate: str = OnDuplicate.REPORT,
) -> None:
    """Overwrite the given integrated tables, writing rejected records to `<name>_quarantine`."""
    if unknown_tables := sorted(set(table_names).difference(INTEGRATED_TABLES)):
        raise ValueError(
            f"cannot load {unknown_tables}; the tables are {', '.join(INTEGRATED_TABLES)}"
        )
    with store.update() as update:
        _write_tables(update, reader, table_names, OnDuplicate(on_duplicate))


def quarantine_delivery(reader: SourceFileReader, store: Store) -> DataFrame:
    """Quarantine and return the records a load would reject, without loading the target tables."""

    def write_quarantine(target: TargetTable) -> None:
        records = materialize(RECORD_READERS[target](reader))
        update.replace(
            quarantine_table(target), loading.find_rejected_records(records, target)
        )

    with scratch_scope(), store.update() as update:
        run_concurrently(
            store.spark,
            (partial(write_quarantine, target) for target in RECORD_READERS),
        )
    return union_all(update.read(quarantine_table(target)) for target in RECORD_READERS)


def find_duplicate_keys(reader: SourceFileReader) -> DataFrame:
    """Return the duplicate keys for all three keyed tables, for review before a load."""
    return union_all(
        loading.summarize_duplicate_keys(read_records(reader), target)
        for target, read_records in RECORD_READERS.items()
    )


def report_deliveries(reader: SourceFileReader) -> DataFrame:
    """Return daily health metrics per `source` to detect malformed or missing deliveries."""
    targets = {
        "board": OFFERS,
        "agency": OFFERS,
        "events": EVENTS,
        "stations": STATIONS,
    }

    def summarize_source(source: str) -> DataFrame:
        files = reader.files(source)
        daily_stats = loading.summarize_daily_deliveries(
            files, reader.records(source, files), targets[source]
        )
        return daily_stats.select(lit(source).alias("source"), "*")

    return loading.fill_missing_days(
        materialize(union_all(map(summarize_source, targets))), list(targets)
    )


def capture_offer_changes(reader: SourceFileReader, store: Store) -> DataFrame:
    """Write and return the changes an offer reload would make, with before and after images."""
    with store.update() as update:
        incoming_df = loading.build_target_table(reader.offers(), OFFERS)
        update.replace(
            CAPTURED_CHANGES, diff_snapshots(update.read("offres"), incoming_df)
        )
    return update.read(CAPTURED_CHANGES)


def register_source_views(
    reader: SourceFileReader, run_date: date
) -> dict[str, DataFrame]:
    """Register the four tables and eight views as temp views directly over the source files.

    Nothing is loaded and the views are evaluated lazily, so every query reparses the files.
    Returns the views.
    """
    records = {
        target: read_records(reader) for target, read_records in RECORD_READERS.items()
    }
    tables = {
        target.name: loading.build_target_table(records[target], target)
        for target in records
    }
    tables["entreprise"] = loading.build_company_table(records[OFFERS])
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    with unmeasured_plans():
        return register_temp_views(define_views(reader.spark, tables.get, run_date))


def query_sources_directly(reader: SourceFileReader, run_date: date) -> DataFrame:
    """Register the source views and return offers joined to recent events, printing ten rows."""
    offer_event_pairs = register_source_views(reader, run_date)[
        "recent_networking_offres_view"
    ]
    offer_event_pairs.show(10, truncate=False)
    return offer_event_pairs


def quarantine_table(target: TargetTable) -> str:
    """Return the table name for a target's rejected files and records."""
    return f"{target.name}_quarantine"


def duplicates_table(target: TargetTable) -> str:
    """Return the table name for the duplicate keys found in a target's last load."""
    return f"{target.name}_duplicate_keys"


def lineage_table(target: TargetTable) -> str:
    """Return the table name for a target's row lineage, used to rank late-arriving files."""
    return f"{target.name}_origins"


def _write_tables(
    update: Update,
    reader: SourceFileReader,
    table_names: Collection[str],
    on_duplicate: OnDuplicate,
) -> None:
    def write_companies(offer_records: DataFrame) -> None:
        update.replace("entreprise", loading.build_company_table(offer_records))

    def write_keyed_table(target: TargetTable) -> None:
        # Materialize because parsing is the most expensive step and several outputs reuse it.
        records = materialize(RECORD_READERS[target](reader))
        update.forget(duplicates_table(target))
        outputs = _build_keyed_outputs(records, target, on_duplicate)
        write_tasks = [
            partial(update.replace, name, df) for name, df in outputs.items()
        ]
        if target is OFFERS and "entreprise" in table_names:
            write_tasks.append(partial(write_companies, records))
        run_concurrently(update.spark, write_tasks)

    load_tasks = [
        partial(write_keyed_table, target)
        for target in RECORD_READERS
        if target.name in table_names
    ]
    if "entreprise" in table_names and OFFERS.name not in table_names:
        load_tasks.append(partial(write_companies, reader.offers()))
    with scratch_scope():
        run_concurrently(update.spark, load_tasks)
    if OFFERS.name in table_names and has_offer_counts(update):
        companies = update.read("entreprise")
        offers = update.read(OFFERS.name)
        update.replace("entreprise", get_hiring_companies(companies, offers))
    if {OFFERS.name, "entreprise"} & set(table_names):
        checkpoint_renames(update)
    invalidate_views(update)


def _build_keyed_outputs(
    records: DataFrame, target: TargetTable, on_duplicate: OnDuplicate
) -> dict[str, DataFrame]:
    """Build a keyed table, its lineage and quarantine tables, and an optional duplicate report."""
    duplicate_winners = materialize(loading.find_duplicate_key_winners(records, target))
    deduplicated_df = loading.drop_known_duplicates(records, target, duplicate_winners)
    outputs = {
        target.name: deduplicated_df.select(*target.columns),
        lineage_table(target): deduplicated_df.select(
            target.key, struct(*LINEAGE_COLUMNS).alias("origin")
        ),
        quarantine_table(target): loading.find_rejected_records(
            records, target, duplicate_winners
        ),
    }
    duplicate_records = lookup(
        records, duplicate_winners.select(target.key), target.key, "semi"
    )
    duplicate_summary = loading.summarize_duplicate_keys(duplicate_records, target)
    if on_duplicate is OnDuplicate.FAIL and (example := duplicate_summary.first()):
        raise DuplicateKeyError(
            f"{example.n_records} records for {target.name} have the key {example.key_value!r}"
        )
    if on_duplicate is OnDuplicate.REPORT:
        outputs[duplicates_table(target)] = duplicate_summary
    return outputs
