import random

import pytest
from pyspark.sql.functions import col, size

from jobweave.operators.containment import (
    MAX_BROADCAST_TERMS_SETTING,
    containment_join,
    with_contained_terms,
)
from jobweave.queries import companies, offers, seekers, streams, views
from tests.query_sql import QUERY_SQL
from tests.tables import to_multiset, get_physical_plan, run_sql

NO_BROADCAST_SETTINGS = {
    MAX_BROADCAST_TERMS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(params=["automaton", "n-grams"])
def either_plan(request, configure):
    if request.param == "n-grams":
        configure(NO_BROADCAST_SETTINGS)


def generate_texts_and_terms():
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aab é%_\\\n\0🎯", k=rng.randrange(70))) for _ in range(150)
    ]
    terms = [
        text[rng.randrange(9) :][: rng.randrange(45)]
        for text in rng.choices(texts, k=90)
    ]
    near_misses = [term + "b" for term in terms]
    return [None, "", *texts, *texts[:9]], [None, "", *terms, *near_misses]


def test_containment_join_matches_brute_force(spark, either_plan):
    texts, terms = generate_texts_and_terms()
    texts_df = spark.createDataFrame(enumerate(texts), "i long, text string")
    terms_df = spark.createDataFrame(enumerate(terms), "j long, part string")

    pairs_df = containment_join(texts_df, col("text"), terms_df, col("part")).select(
        "i", "j"
    )

    assert to_multiset(pairs_df) == to_multiset(
        [
            (i, j)
            for i, text in enumerate(texts)
            for j, term in enumerate(terms)
            if text is not None and term is not None and term in text
        ]
    )
    assert "NestedLoop" not in get_physical_plan(pairs_df)


@pytest.mark.parametrize("row_id", [None, "i"])
def test_returns_distinct_matched_terms_with_their_attributes(
    spark, either_plan, row_id
):
    texts = ["ys ys ys", "pays d'olvane", None, "x" * 50_000 + "fin", "rien"]
    texts_df = spark.createDataFrame(enumerate(texts), "i long, text string")
    terms_df = spark.createDataFrame(
        [("ys", [1, 2]), ("pays", None), ("fin", []), (None, [3])],
        "term string, facts array<int>",
    )

    result_df = with_contained_terms(
        texts_df, col("text"), terms_df, "found", row_id=row_id
    )

    assert result_df.columns == ["i", "text", "found"]
    assert {row.i: sorted(map(tuple, row.found)) for row in result_df.collect()} == {
        0: [("ys", [1, 2])],
        1: [("pays", None), ("ys", [1, 2])],
        2: [],
        3: [("fin", [])],
        4: [],
    }


@pytest.mark.parametrize("terms, expected", [([], []), ([("",)], [""])])
def test_handles_no_terms_and_empty_string_term(spark, either_plan, terms, expected):
    texts_df = spark.createDataFrame([("abc",), ("",)], "text string")
    terms = spark.createDataFrame(terms, "term string")
    result_df = with_contained_terms(texts_df, col("text"), terms, "f")
    assert [row.term for row in result_df.select("f.term").collect()] == [
        expected,
        expected,
    ]


def test_term_too_long_to_broadcast_requires_full_match(spark):
    term = "".join(random.Random(1).choices("abc", k=5000))
    texts_df = spark.createDataFrame(
        [(1, f"<{term}>"), (2, term[:-1])], "i long, text string"
    )
    terms_df = spark.createDataFrame([(term,)], "term string")

    result_df = with_contained_terms(texts_df, col("text"), terms_df, "found").select(
        "i", size("found")
    )

    assert to_multiset(result_df) == to_multiset([(1, 1), (2, 0)])
    assert "ArrowEvalPython" not in get_physical_plan(result_df)


def test_short_terms_use_automaton_when_long_term_is_present(spark):
    texts_df = spark.createDataFrame(
        [(1, "ab" * 3000), (2, "cab"), (3, None)], "i long, text string"
    )
    terms_df = (
        spark.createDataFrame([("ab" * 2500,), ("ab",)], "term string")
        .groupBy("term")
        .count()
    )

    result_df = with_contained_terms(texts_df, col("text"), terms_df, "found").select(
        "i", size("found")
    )

    assert to_multiset(result_df) == to_multiset([(1, 2), (2, 1), (3, 0)])
    assert "ArrowEvalPython" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "query", [offers.offer_transport_access, offers.offer_living_cost]
)
def test_small_town_lookup_avoids_shuffle_and_prunes_columns(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert "Exchange" not in plan and "description" not in plan


@pytest.mark.parametrize(
    "query",
    [
        views.offres_transport_view,
        companies.company_profile,
        offers.offer_busiest_stations,
        seekers.recommend_offers,
        seekers.keyword_offer_search,
        streams.stream_formation_events,
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, configure, awkward_dir, query
):
    configure(NO_BROADCAST_SETTINGS)
    assert (
        to_multiset(query(spark, awkward_dir))
        == run_sql(awkward_dir, QUERY_SQL[query])[1]
    )
