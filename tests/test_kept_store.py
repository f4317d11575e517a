"""Test that jobs run in any order on a persistent store apply each change exactly once."""

import json
import random
from datetime import date

import pytest

from jobweave.jobs import companies, load, refresh, upkeep
from jobweave.plans.changes import build_version_history
from jobweave.sources.delivery import SourceFileReader
from jobweave.sources.tables import read_tables
from jobweave.store import Store
from tests.tables import (
    to_multiset,
    files,
    make_df,
    jobs_started,
    make_offer,
    get_physical_plan,
    rename,
    write_tables,
)

RUN_DATE = date(2025, 6, 1)


@pytest.fixture
def store_of(spark, tmp_path):
    return lambda **tables: Store(spark, write_tables(tmp_path / "store", **tables))


@pytest.fixture
def feed_of(spark):
    return lambda *changes: make_df(spark, "offre_changes", changes)


@pytest.fixture
def delivery_of(spark, tmp_path_factory):
    def make_reader(*records):
        keys = ("id", "companyName", "companyUrl")
        body = json.dumps([dict(zip(keys, record)) for record in records])
        return SourceFileReader(
            spark, write_tables(tmp_path_factory.mktemp("in"), board_files=files(body))
        )

    return make_reader


def read_company_urls(store):
    return to_multiset(store.read("entreprise").select("nom", "url"))


def test_replaying_feed_after_reload_is_noop(empty_store, delivery_of, feed_of):
    reader = delivery_of(("1", "A", "a"))
    feed = feed_of(rename(1, "A", "B", offer_id="1"))
    load.integrate_sources(reader, empty_store, RUN_DATE)
    upkeep.apply_changes(feed, empty_store)
    load.load_tables(reader, empty_store, ["offres", "entreprise"])

    upkeep.apply_changes_and_refresh(feed, empty_store, RUN_DATE)

    view_df = empty_store.read("offres_view").select("entreprise_nom", "entreprise_url")
    assert (
        read_company_urls(empty_store)
        == to_multiset(view_df)
        == to_multiset([("A", "a")])
    )


def test_renames_are_not_reapplied_after_prune_or_rename_job(store_of, feed_of):
    company_rows = [{"nom": "A", "url": "a"}, {"nom": "Unused", "url": "u"}]
    store = store_of(
        offres=[make_offer("renamed", entreprise_nom="B")], entreprise=company_rows
    )
    feed = feed_of(rename(1, "B", "C"), rename(2, "A", "B"))

    for job in (companies.rename_companies, upkeep.apply_changes):
        job(feed, store)
        companies.prune_companies(store)
        job(feed, store)
        assert read_company_urls(store) == to_multiset([("B", "a")])


def test_refresh_check_without_pending_changes_starts_no_spark_job(
    spark, awkward_store
):
    first = refresh.check_and_refresh(awkward_store, RUN_DATE)
    with jobs_started(spark) as jobs:
        second = refresh.check_and_refresh(awkward_store, RUN_DATE)
    assert first.pending and second == (0, None, 0, first.other_entries)
    assert jobs == []


def test_registering_source_views_starts_no_spark_job(spark, awkward_dir):
    with jobs_started(spark) as jobs:
        load.register_source_views(SourceFileReader(spark, awkward_dir), RUN_DATE)
    assert jobs == []


def test_version_history_avoids_redundant_offer_scans(spark, awkward_dir):
    history = build_version_history(
        *read_tables(spark, awkward_dir, "offres", "offre_changes")
    )
    plan = get_physical_plan(history)
    assert plan.count("FileScan parquet [id#") <= 2 and "new_row" not in plan


class ReferenceStore:
    """In-memory model that computes the expected store state by replaying operations row by row."""

    def __init__(self, offers, company_rows):
        self.offers = offers
        self.listed = company_rows
        self.baseline = company_rows
        self.applied = {}
        self.renames = []
        self.seen = set()
        self.logged = set()
        self.merged = 0

    def apply(self, feed):
        self._learn(feed)
        for change_id, offer_id, action, _, name in sorted(feed):
            self.logged.add(change_id)
            if change_id > self.applied.get(offer_id, -1):
                self.applied[offer_id] = change_id
                self.offers.pop(offer_id, None)
                self.offers |= {} if action == "DELETE" else {offer_id: name}
        self._count(self._renamed(self.baseline, self.renames))

    def rename(self, feed):
        self.listed = self._renamed(self.listed, self._learn(feed))

    def prune(self):
        referenced = [row for row in self.listed if row[0] in self.offers.values()]
        if referenced != self.listed:
            self._settle(referenced)

    def upsert(self, records):
        changed = [(i, name) for i, name, _ in records if self.offers.get(i) != name]
        renames = [
            (n, self.offers.get(i, "none"), name) for n, (i, name) in enumerate(changed)
        ]
        source_urls = {
            name: url for _, name, url in sorted(records, key=lambda record: record[2])
        }
        retained = [
            row
            for row in self._renamed(self.listed, renames)
            if row[0] not in source_urls
        ]
        self.offers |= dict(changed)
        self.merged += len(changed)
        self._count([*retained, *source_urls.items()])
        self._settle(self.listed)

    def reload(self, records):
        self.offers = {offer_id: name for offer_id, name, _ in records}
        self._count([(name, url) for _, name, url in records])
        self._settle(self.listed)

    def _learn(self, feed):
        updates = [
            (n, old_name, name)
            for n, _, action, old_name, name in feed
            if action == "UPDATE"
        ]
        updates = [update for update in updates if update[0] not in self.seen]
        self.seen |= {change_id for change_id, *_ in updates}
        self.renames += updates
        return updates

    def _count(self, rows):
        self.listed = [
            (
                name,
                max(
                    (url for row_name, url in rows if row_name == name and url),
                    default=None,
                ),
            )
            for name in set(self.offers.values())
        ]

    def _settle(self, rows):
        self.listed, self.baseline, self.renames = rows, rows, []

    @staticmethod
    def _renamed(rows, renames):
        for _, old_name, new_name in sorted(renames):
            rows = [(new_name if name == old_name else name, url) for name, url in rows]
        return rows
