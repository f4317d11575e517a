import random
from datetime import date

import pytest
from pyspark import TaskContext

from jobweave.jobs import companies, load, log, upkeep
from jobweave.jobs.refresh import refresh_views
from jobweave.plans.companies import extract_company_renames, apply_renames
from jobweave.queries import changes as queries
from jobweave.sources.delivery import SourceFileReader
from jobweave.store import Store, Update
from tests.tables import (
    SimulatedCrash,
    to_multiset,
    make_change,
    snapshot_store,
    files,
    make_df,
    make_row_image,
    make_offer,
    rename,
    run_sql,
    inject_crash_once,
    write_tables,
)

RUN_DATE = date(2025, 6, 1)


@pytest.fixture
def store_of(spark, tmp_path):
    return lambda **tables: Store(spark, write_tables(tmp_path / "store", **tables))


@pytest.fixture
def feed_of(spark):
    return lambda changes: make_df(spark, "offre_changes", changes)


def listed(*names):
    return [{"nom": name, "url": f"https://{name}.example/"} for name in names]


def make_company_offer_insert(company_name, change_id):
    return make_change(
        change_id,
        f"new{change_id}",
        "INSERT",
        new=make_row_image(entreprise_nom=company_name),
    )


def test_apply_renames_matches_sequential_application(spark, feed_of):
    rng = random.Random(8)
    names = ["", "hot", *(f"n{n}" for n in range(150))]
    weights = [1, 40, *[1] * 150, 1]
    renames = [rng.choices([*names, None], weights, k=2) for _ in range(400)]
    feed = [rename(n * 3**15, old, new) for n, (old, new) in enumerate(renames, -200)]
    expected = {name: name for name in [*names, None]}
    for old, new in renames:
        if old is not None:
            expected = {
                original: new if current == old else current
                for original, current in expected.items()
            }

    renamed = apply_renames(
        make_df(spark, "entreprise", listed(*expected)),
        extract_company_renames(feed_of(rng.sample(feed * 2, len(feed) * 2))),
    )

    assert to_multiset(renamed.select("old_nom", "nom")) == to_multiset(
        list(expected.items())
    )


def test_rename_companies_persists_new_names(store_of, feed_of):
    store = store_of(entreprise=listed("A", "A", "C"))
    companies.rename_companies(
        feed_of([rename(2, "A", "B"), rename(1, "B", "C")]), store
    )
    assert sorted(row.nom for row in store.read("entreprise").collect()) == [
        "B",
        "B",
        "C",
    ]


def test_old_name_still_referenced_is_reinserted_without_url(store_of, feed_of):
    offers = [
        make_offer("renamed", entreprise_nom="A"),
        make_offer("stays", entreprise_nom="A"),
    ]
    store = store_of(offres=offers, entreprise=listed("A", "Unused"))
    upkeep.apply_changes(feed_of([rename(1, "A", "Z")]), store)
    assert to_multiset(store.read("entreprise")) == to_multiset(
        [("A", None, 1), ("Z", "https://A.example/", 1)]
    )


def test_late_arriving_rename_is_applied_in_change_id_order(store_of, feed_of):
    store = store_of(
        offres=[make_offer("renamed", entreprise_nom="A")], entreprise=listed("A")
    )
    upkeep.apply_changes(feed_of([rename(2, "B", "C")]), store)
    assert to_multiset(store.read("entreprise")) == to_multiset([("C", None, 1)])
    upkeep.apply_changes(feed_of([rename(1, "A", "B")]), store)
    assert to_multiset(store.read("entreprise")) == to_multiset(
        [("C", "https://A.example/", 1)]
    )


def test_apply_changes_after_reload_uses_reloaded_urls(spark, store_of, feed_of):
    body = '[{"id": "1", "companyName": "A", "companyUrl": "https://new.example/"}]'
    store = store_of(entreprise=listed("A"), board_files=files(body))
    upkeep.apply_changes(feed_of([rename(1, "A", "B")]), store)

    load.load_tables(
        SourceFileReader(spark, store.root.location), store, ["offres", "entreprise"]
    )
    upkeep.apply_changes(feed_of([make_company_offer_insert("A", change_id=2)]), store)

    assert to_multiset(store.read("entreprise")) == to_multiset(
        [("A", "https://new.example/", 2)]
    )


def test_missing_companies_are_appended_once(store_of, feed_of):
    store = store_of(entreprise=listed("A", "A", None))
    names = ["A", "a", "a", None]
    feed = feed_of(
        [
            make_company_offer_insert(name, change_id)
            for change_id, name in enumerate(names)
        ]
    )
    initial_rows = to_multiset(store.read("entreprise"))

    assert to_multiset(companies.insert_missing_companies(feed, store)) == to_multiset(
        [("a", None)]
    )
    assert companies.insert_missing_companies(feed, store).isEmpty()
    assert to_multiset(store.read("entreprise")) == initial_rows + to_multiset(
        [("a", None)]
    )


@pytest.mark.parametrize(
    "employers, cautious, left",
    [
        (["A", None], False, {"A"}),
        (["A", None], True, {"A", "B", None}),
        (["A"], True, {"A", None}),
        ([], True, set()),
    ],
)
def test_prune_companies_null_handling_modes(store_of, employers, cautious, left):
    offers = [
        make_offer(str(n), entreprise_nom=name) for n, name in enumerate(employers)
    ]
    store = store_of(offres=offers, entreprise=listed("A", "B", None))

    removed = companies.prune_companies(store, cautious)

    assert {row.nom for row in store.read("entreprise").collect()} == left
    assert {row.nom for row in removed.collect()} == {"A", "B", None} - left


def test_log_deduplicates_changes_and_appends_late_arrivals(empty_store, feed_of):
    first_batch = [
        make_change(30, "a", "DELETE"),
        make_change(20, "a", "INSERT"),
        make_change(25, "a", "MERGE"),
    ]
    log.log_changes(feed_of(first_batch * 2), empty_store)
    new_entries = log.log_changes(
        feed_of([*first_batch, make_change(10, "b", "UPDATE")]), empty_store
    )

    assert to_multiset(new_entries.select("change_id", "id")) == to_multiset([(10, 3)])
    assert dict(
        empty_store.read("trigger_log").select("change_id", "id").collect()
    ) == {
        20: 1,
        30: 2,
        10: 3,
    }


def test_apply_changes_and_refresh_recovers_from_crash_and_is_idempotent(
    awkward, awkward_dir, awkward_store, feed_of, monkeypatch
):
    feed = awkward["offre_changes"]
    upkeep.apply_changes_and_refresh(feed_of(feed[:50]), awkward_store, RUN_DATE)
    inject_crash_once(
        monkeypatch, Update, "replace", lambda _, name, df: name == "offres_view"
    )
    with pytest.raises(SimulatedCrash):
        upkeep.apply_changes_and_refresh(feed_of(feed[40:]), awkward_store, RUN_DATE)

    resumed = upkeep.apply_changes_and_refresh(
        feed_of(feed[40:]), awkward_store, RUN_DATE
    )
    snapshot = snapshot_store(awkward_store)
    replayed = upkeep.apply_changes_and_refresh(feed_of(feed), awkward_store, RUN_DATE)

    assert (resumed.views_rebuilt, replayed.views_rebuilt) == (8, 0)
    assert snapshot_store(awkward_store) == snapshot
    assert snapshot["offres"] == run_sql(awkward_dir, queries.REPLAYED_OFFERS_SQL)[1]
    assert (
        snapshot["entreprise"]
        == run_sql(awkward_dir, queries.MAINTAINED_COMPANIES_SQL)[1]
    )
    for name, _, rows_after in run_sql(awkward_dir, queries.SIZES_BEFORE_AND_AFTER_SQL)[
        1
    ]:
        assert snapshot[name].total() == rows_after


def test_incremental_transport_view_update_matches_full_refresh(
    awkward, awkward_store, feed_of
):
    feed = awkward["offre_changes"]
    view = upkeep.TRANSPORT_VIEW
    with pytest.raises(LookupError):
        upkeep.patch_transport_view(feed_of(feed), awkward_store, RUN_DATE)

    refresh_views(awkward_store, RUN_DATE, [view])
    upkeep.patch_transport_view(feed_of(feed[:60]), awkward_store, RUN_DATE)
    upkeep.patch_transport_view(feed_of(feed[50:]), awkward_store, RUN_DATE)
    patched = to_multiset(awkward_store.read(view))

    assert upkeep.patch_transport_view(feed_of(feed), awkward_store, RUN_DATE).isEmpty()
    assert to_multiset(refresh_views(awkward_store, RUN_DATE, [view])[view]) == patched


def test_task_retries_do_not_apply_changes_twice(
    awkward, awkward_dir, awkward_store, feed_of
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("simulated loss of an executor")

    feed = feed_of(awkward["offre_changes"]).repartition(3)
    entries = log.log_changes(
        feed.mapInArrow(fail_first_attempt, feed.schema), awkward_store
    )
    upkeep.apply_changes(
        feed.mapInArrow(fail_first_attempt, feed.schema), awkward_store
    )

    snapshot = snapshot_store(awkward_store)
    assert snapshot["offres"] == run_sql(awkward_dir, queries.REPLAYED_OFFERS_SQL)[1]
    assert (
        snapshot["entreprise"]
        == run_sql(awkward_dir, queries.MAINTAINED_COMPANIES_SQL)[1]
    )
    assert to_multiset(entries) == run_sql(awkward_dir, queries.NEW_LOG_ENTRIES_SQL)[1]
