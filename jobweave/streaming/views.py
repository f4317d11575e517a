"""Streams that maintain views incrementally by appending rows for newly arrived offers."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from jobweave.plans.events import filter_recent_events
from jobweave.plans.views import VIEWS, offers_with_sector_events
from jobweave.scratch import materialize
from jobweave.session import run_concurrently
from jobweave.store import Snapshot, Store, Update
from jobweave.streaming.sink import (
    ensure_table_exists,
    build_store_writer,
    create_empty_batch,
)

# Views in which an offer's rows do not depend on any other offer.
PER_OFFER_VIEWS = (
    "offres_view",
    "offres_networking_view",
    "offres_transport_view",
    "recent_networking_offres_view",
    "formation_events_view",
)


def append_view_rows(
    offers: DataFrame, store: Store, view: str, table: str, run_date: date
) -> DataStreamWriter:
    """Compute the rows of `view` for each incoming offer and append them to `table`.

    Each batch is joined with the current version of the store's other tables, using the same plan
    as the batch view, including its size checks and skew handling.
    """
    if view not in PER_OFFER_VIEWS:
        raise ValueError(
            f"only these views can be appended to: {', '.join(PER_OFFER_VIEWS)}"
        )

    def build_view_rows(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
        def read(name: str) -> DataFrame:
            return batch if name == "offres" else snapshot.read(name)

        return VIEWS[view].build(read, run_date)

    ensure_table_exists(
        store, table, build_view_rows(store.snapshot(), create_empty_batch(offers))
    )
    return build_store_writer(
        offers,
        store,
        table,
        lambda update, batch: update.append(table, build_view_rows(update, batch)),
    )


def pair_offers_and_events(
    offers: DataFrame, events: DataFrame, store: Store, table: str, run_date: date
) -> DataStreamWriter:
    """Join streams of offers and recent events on sector and append the matches to `table`.

    Matching rows can arrive arbitrarily far apart, so neither side can be evicted. Both are kept
    in store tables rather than join state, where a skewed sector would overload one partition.
    """
    offers_table = f"{table}_offers"
    events_table = f"{table}_events"
    offer = struct("id", "intitule", "secteur").alias("offer")
    event = struct("nom", "url", "date_debut", "categorie").alias("event")
    combined_stream = (
        offers.filter("secteur IS NOT NULL")
        .select(offer)
        .unionByName(
            filter_recent_events(events, run_date).select(event),
            allowMissingColumns=True,
        )
    )

    def join_on_sector(offers_df: DataFrame, events_df: DataFrame) -> DataFrame:
        return offers_with_sector_events(offers_df, events_df).drop("event_url")

    def append_batch(update: Update, batch: DataFrame) -> None:
        batch = materialize(batch, update.spark)
        new_offers = batch.filter("offer IS NOT NULL").select("offer.*")
        new_events = batch.filter("event IS NOT NULL").select("event.*")
        new_pairs = join_on_sector(new_offers, new_events)
        if update.has(offers_table):
            new_pairs = new_pairs.union(
                join_on_sector(new_offers, update.read(events_table))
            )
            if not new_events.isEmpty():
                new_pairs = new_pairs.union(
                    join_on_sector(update.read(offers_table), new_events)
                )
        rows_by_table = {
            table: new_pairs,
            offers_table: new_offers,
            events_table: new_events,
        }
        run_concurrently(
            update.spark,
            (partial(update.append, *item) for item in rows_by_table.items()),
        )

    ensure_table_exists(store, table, join_on_sector(offers, events))
    return build_store_writer(combined_stream, store, table, append_batch)
