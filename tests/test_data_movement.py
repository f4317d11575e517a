"""Check that jobs avoid shuffling wide rows, even when the other join side cannot be broadcast."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, lit

from jobweave.jobs import refresh, upkeep
from jobweave.operators.containment import MAX_BROADCAST_TERMS_SETTING, containment_join
from jobweave.operators.joins import (
    lookup,
    lookup_small_batch,
    lookup_sparse,
    lookup_wide,
    null_safe_anti_join,
)
from jobweave.operators.sieve import apply_bloom_filter
from jobweave.plans.changes import get_latest_changes
from jobweave.plans.events import offers_per_company
from jobweave.plans.seekers import recommend_offers
from jobweave.plans.views import hiring_by_company_event
from jobweave.queries.loading import MERGED_OFFERS_SQL, upsert_delivered_offers
from jobweave.store import CODEC_SETTING, Store
from tests.tables import (
    to_multiset,
    measure_shuffle_bytes,
    make_change,
    files,
    make_df,
    make_row_image,
    jobs_started,
    generate_incompressible_text,
    make_offer,
    run_sql,
    write_tables,
)

RUN_DATE = date(2025, 6, 1)
BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
N_OFFERS, TEXT_LENGTH = 500, 4000
TOTAL_TEXT_LENGTH = N_OFFERS * TEXT_LENGTH


@pytest.fixture(scope="module")
def wide_offers():
    return [
        make_offer(
            str(n),
            description=generate_incompressible_text(n, TEXT_LENGTH),
            entreprise_nom=f"firm {n % 100}",
        )
        for n in range(N_OFFERS)
    ]


@pytest.fixture
def sides(spark):
    """Return a skewed DataFrame and a lookup table with duplicate keys. Both have null and unmatched keys."""
    key_expr = "CASE WHEN id % 50 = 1 THEN NULL WHEN id % 3 = 0 THEN 0 ELSE id % 4000 END AS key"
    lookup_df = spark.range(5000).selectExpr(
        "int(nullif(id % 2500 * 2, 8)) AS key", "hash(id) AS fact"
    )
    return spark.range(9000).selectExpr("id", key_expr), lookup_df


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    lookup_df = spark.range(0, 100_000, 10)
    candidate_ids = {
        row.id
        for row in apply_bloom_filter(spark.range(100_000), lookup_df, ["id"]).collect()
    }
    assert candidate_ids >= set(range(0, 100_000, 10))
    assert len(candidate_ids) < 11_000


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_sparse_lookup_matches_plain_lookup(configure, sides, how):
    configure({BROADCAST_THRESHOLD_SETTING: "-1"})
    for nulls_match in (False, True):
        result_df = lookup_sparse(*sides, "key", how, nulls_match=nulls_match)
        assert to_multiset(result_df) == to_multiset(
            lookup(*sides, "key", how, nulls_match=nulls_match)
        )


@pytest.mark.parametrize("limit", ["-1", "8k"])
def test_wide_and_small_batch_lookups_match_plain_joins(configure, sides, limit):
    configure({BROADCAST_THRESHOLD_SETTING: limit})
    df, lookup_df = sides
    for how in ("left", "inner"):
        assert to_multiset(lookup_wide(df, lookup_df, "key", how)) == to_multiset(
            lookup(df, lookup_df, "key", how)
        )
    assert to_multiset(lookup_small_batch(df, lookup_df, "key")) == to_multiset(
        df.join(lookup_df, "key", "left")
    )


def test_view_refresh_after_merge_shuffles_few_descriptions(
    spark, configure, tmp_path, wide_offers
):
    companies = [
        {"nom": f"firm {n}", "url": "site" if n < 5 else None} for n in range(100)
    ]
    store = Store(
        spark, write_tables(tmp_path, offres=wide_offers, entreprise=companies)
    )
    configure({BROADCAST_THRESHOLD_SETTING: "-1"})
    with store.update() as update:
        updated_offers = [offer | {"intitule": "edited"} for offer in wide_offers[:75]]
        update.merge("offres", make_df(spark, "offres", updated_offers), ["id"])
    with jobs_started(spark) as job_ids:
        store.read("offres")

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: refresh.refresh_views(store, RUN_DATE, ["offres_view"])
    )

    assert 0 < shuffle_bytes < TOTAL_TEXT_LENGTH / 3
    assert job_ids == []
    assert to_multiset(
        store.read("offres_view").select("id", "intitule", "entreprise_url")
    ) == to_multiset(
        [
            (str(n), "edited" if n < 75 else None, companies[n % 100]["url"])
            for n in range(N_OFFERS)
        ]
    )


@pytest.mark.parametrize(
    ("settings", "codec"), [({}, "ZSTD"), ({CODEC_SETTING: "gzip"}, "GZIP")]
)
def test_compression_codec_defaults_to_zstd_and_is_configurable(
    spark, configure, tmp_path, settings, codec
):
    configure(settings)
    with Store(spark, tmp_path).update() as update:
        update.replace("numbers", spark.range(10, numPartitions=1))
    [parquet_file] = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == codec


@pytest.mark.parametrize("colliding", [False, True])
def test_containment_join_avoids_full_shuffle_of_ngrams_and_rows(
    spark, configure, monkeypatch, wide_offers, colliding
):
    configure({BROADCAST_THRESHOLD_SETTING: "-1", MAX_BROADCAST_TERMS_SETTING: "0"})
    if colliding:
        monkeypatch.setattr(
            "jobweave.operators.containment._gram_hash", lambda gram: lit(0)
        )
    offers = [
        offer | {"entreprise_nom": generate_incompressible_text(offer["id"], 100)}
        for offer in wide_offers
    ]
    events = [{"nom": offer["entreprise_nom"][30:50]} for offer in offers[:10]]
    offers_df = make_df(spark, "offres", offers)
    events_df = make_df(spark, "networking", events).select("nom")

    def run_join():
        pairs_df = containment_join(
            offers_df, col("entreprise_nom"), events_df, col("nom")
        )
        assert to_multiset(pairs_df.select("description", "nom")) == to_multiset(
            [
                (offer["description"], event["nom"])
                for offer, event in zip(offers, events)
            ]
        )

    assert 0 < measure_shuffle_bytes(spark, run_join) < TOTAL_TEXT_LENGTH / 10


def test_upsert_does_not_shuffle_unchanged_offers(
    spark, configure, tmp_path, wide_offers
):
    records = [
        {"id": offer_id, "title": "delivered"}
        for offer_id in ("1", "2", "2", "new", None)
    ]
    data_dir = write_tables(
        tmp_path, offres=wide_offers, board_files=files(json.dumps(records))
    )
    configure({BROADCAST_THRESHOLD_SETTING: "-1"})

    def run_upsert():
        merged_df = upsert_delivered_offers(spark, data_dir)
        assert to_multiset(merged_df) == run_sql(data_dir, MERGED_OFFERS_SQL)[1]

    assert 0 < measure_shuffle_bytes(spark, run_upsert) < TOTAL_TEXT_LENGTH / 10


def test_apply_changes_and_refresh_shuffles_few_descriptions(
    spark, configure, tmp_path, wide_offers
):
    companies = [{"nom": "firm 7", "url": "site"}]
    store = Store(
        spark, write_tables(tmp_path, offres=wide_offers, entreprise=companies)
    )
    changes = [make_change(n, str(n), "DELETE") for n in range(10)]
    new_row = make_row_image(entreprise_nom="firm 7")
    changes += [
        make_change(n, f"new {n}", "INSERT", new=new_row) for n in range(10, 40)
    ]
    configure({BROADCAST_THRESHOLD_SETTING: "-1"})

    def run_job():
        upkeep.apply_changes_and_refresh(
            make_df(spark, "offre_changes", changes), store, RUN_DATE
        )

    assert 0 < measure_shuffle_bytes(spark, run_job) < TOTAL_TEXT_LENGTH / 5
    view_df = store.read("offres_view")
    assert view_df.agg(count("*"), count("entreprise_url")).first() == (520, 34)


def test_apply_changes_does_not_shuffle_replaced_offers_or_new_row_images(
    spark, configure, tmp_path, wide_offers
):
    texts = [
        generate_incompressible_text(f"edit {n}", TEXT_LENGTH) for n in range(N_OFFERS)
    ]
    changes = [
        make_change(n, str(n % 400), "UPDATE", new=make_row_image(description=text))
        for n, text in enumerate(texts)
    ]
    store = Store(spark, write_tables(tmp_path, offres=wide_offers))
    configure({BROADCAST_THRESHOLD_SETTING: "-1"})

    def run_job():
        upkeep.apply_changes(
            make_df(spark, "offre_changes", changes + changes[-3:]), store
        )

    assert 0 < measure_shuffle_bytes(spark, run_job) < TOTAL_TEXT_LENGTH / 5
    expected = {offer["id"]: offer["description"] for offer in wide_offers}
    expected |= {str(n % 400): text for n, text in enumerate(texts)}
    assert to_multiset(store.read("offres").select("id", "description")) == to_multiset(
        list(expected.items())
    )


def test_compaction_does_not_shuffle_replaced_rows(
    spark, configure, tmp_path, wide_offers
):
    store = Store(spark, write_tables(tmp_path, offres=wide_offers))
    updated_offers = [offer | {"intitule": "edited"} for offer in wide_offers[:400]]
    configure({BROADCAST_THRESHOLD_SETTING: "-1"})
    with store.update() as update:
        update.merge("offres", make_df(spark, "offres", updated_offers), ["id"])
        assert (
            0
            < measure_shuffle_bytes(spark, lambda: update.compact("offres"))
            < TOTAL_TEXT_LENGTH / 10
        )
    assert to_multiset(store.read("offres")) == to_multiset(
        make_df(spark, "offres", updated_offers + wide_offers[400:])
    )


@pytest.mark.parametrize("limit", ["-1", "8k", "10m"])
def test_anti_join_keeps_bloom_filter_false_positives(spark, configure, limit):
    configure({BROADCAST_THRESHOLD_SETTING: limit})
    df = spark.range(40_000).selectExpr("id", "nullif(id % 30000, 1) AS key")
    lookup_df = spark.range(12_000).selectExpr("nullif(id % 10000 * 3, 9) AS key")
    expected_df = lookup(df, lookup_df, "key", "anti", nulls_match=True)
    assert not apply_bloom_filter(expected_df, lookup_df, ["key"]).isEmpty()
    assert to_multiset(null_safe_anti_join(df, lookup_df, ["key"])) == to_multiset(
        expected_df
    )


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_returns_one_latest_change_per_offer_with_duplicates_and_nulls(
    spark, configure, limit
):
    change_ids = {
        "a": [1],
        "b": [3, 2, 2],
        "c": [5, 4, 5],
        "d": [None, 6],
        "e": [None] * 2,
        None: [7, 1],
    }
    changes = [
        (n, offer_id, "UPDATE", f"image {n}")
        for offer_id in change_ids
        for n in change_ids[offer_id]
    ]
    changes += [(None, "b", "DELETE", None), (8, "a", "TRUNCATE", None)]
    schema = "change_id long, offre_id string, action string, new_row string"
    configure({BROADCAST_THRESHOLD_SETTING: limit})
    latest_change_ids = {"a": 1, "b": 3, "c": 5, "d": 6, "e": None, None: 7}
    assert to_multiset(
        get_latest_changes(spark.createDataFrame(changes, schema))
    ) == to_multiset(
        [
            (n, offer_id, "UPDATE", f"image {n}")
            for offer_id, n in latest_change_ids.items()
        ]
    )


def test_wide_lookup_counts_join_keys_without_shuffling_them(
    spark, configure, wide_offers
):
    offers_df = make_df(spark, "offres", wide_offers).select("id", "description")
    lookup_df = make_df(spark, "offres", wide_offers[:5]).selectExpr(
        "description", "id AS partner"
    )
    configure({BROADCAST_THRESHOLD_SETTING: "-1"})

    def run_join():
        result_df = lookup_wide(offers_df, lookup_df, "description", "inner").select(
            "id", "partner"
        )
        assert to_multiset(result_df) == to_multiset(
            [(str(n), str(n)) for n in range(5)]
        )

    assert 0 < measure_shuffle_bytes(spark, run_join) < TOTAL_TEXT_LENGTH / 10


def test_company_event_join_aggregates_offers_once_with_broadcast_disabled(
    spark, configure
):
    names = [generate_incompressible_text(n, 60) for n in range(5000)]
    offers = [
        make_offer(str(n), entreprise_nom=name)
        for n, name in enumerate(names + names[:1])
    ]
    offers_df = make_df(spark, "offres", offers)
    events = [{"nom": name[30:50].upper()} for name in names[:10]]
    configure({BROADCAST_THRESHOLD_SETTING: "-1", MAX_BROADCAST_TERMS_SETTING: "0"})

    def run_join():
        assert to_multiset(
            hiring_by_company_event(offers_df, make_df(spark, "networking", events))
        ) == to_multiset(
            [
                (names[n], 1 if n else 2, event["nom"], None)
                for n, event in enumerate(events)
            ]
        )

    aggregation_shuffle_bytes = measure_shuffle_bytes(
        spark, offers_per_company(offers_df).collect
    )
    assert 0 < measure_shuffle_bytes(spark, run_join) < 1.5 * aggregation_shuffle_bytes


def collect_recommendations(spark, seekers, offers):
    tables = {"seekers": seekers, "offres": offers, "transports": [], "networking": []}
    return to_multiset(
        recommend_offers(*(make_df(spark, name, tables[name]) for name in tables))
    )


def test_recommendations_do_not_shuffle_candidates_for_unused_criteria(
    spark, configure
):
    offer_ids = [generate_incompressible_text(n, TEXT_LENGTH) for n in range(N_OFFERS)]
    offers = [
        make_offer(offer_id, secteur="trade", type_contrat=str(n))
        for n, offer_id in enumerate(offer_ids)
    ]
    seekers = [{"seeker_id": 1, "secteur": "Trade", "type_contrat": "7"}]
    configure({BROADCAST_THRESHOLD_SETTING: "-1"})

    def run_recommendations():
        assert collect_recommendations(spark, seekers, offers) == to_multiset(
            [(1, 1, offer_ids[7], 0)]
        )

    assert (
        0 < measure_shuffle_bytes(spark, run_recommendations) < 1.5 * TOTAL_TEXT_LENGTH
    )


def test_recommendations_handle_null_criteria_empty_strings_and_duplicates(spark):
    paris_offer = make_offer(
        "b", secteur="trade", type_contrat="CDI", lieu_travail_libelle="75 - Paris"
    )
    offers = [
        make_offer("a", secteur="Trade"),
        paris_offer,
        paris_offer,
        make_offer("c", secteur=""),
        make_offer("d"),
    ]
    search_criteria = [
        {"secteur": "trade", "ville": "PARIS"},
        {"secteur": "trade", "type_contrat": "cdi", "ville": ""},
        {"secteur": "trade", "type_contrat": "paris"},
        {"secteur": ""},
        {"ville": "trade"},
    ]
    seekers = [
        criteria | {"seeker_id": n} for n, criteria in enumerate(search_criteria)
    ]
    assert collect_recommendations(spark, seekers * 2, offers) == to_multiset(
        [(0, 1, "b", 1), (0, 2, "a", 0), (1, 1, "b", 1), (3, 1, "c", 0)]
    )
    assert not collect_recommendations(
        spark, [], offers
    ) and not collect_recommendations(spark, seekers, [])
