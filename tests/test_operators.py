"""Test the generic operators against brute-force results, with skewed keys and extreme values."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, desc

from jobweave.operators.frames import row_counts, ensure_parallelism
from jobweave.operators.graphs import (
    connected_components,
    resolve_chains,
    shortest_path_lengths,
)
from jobweave.operators.joins import lookup
from jobweave.operators.overlap import find_top_overlaps
from jobweave.operators.ranking import top_per_group, with_rank
from jobweave.operators.running import (
    agg_following,
    agg_preceding,
    with_running_aggregates,
)
from tests.tables import to_multiset, get_physical_plan


@pytest.mark.parametrize("nulls_match, for_null", [(False, None), (True, "none")])
def test_lookup_matches_null_keys_only_when_enabled(spark, nulls_match, for_null):
    df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame(
        [("a", "A"), (None, "none")], "key string, value string"
    )
    result = lookup(df, lookup_df, "key", nulls_match=nulls_match)
    assert dict(result.collect()) == {"a": "A", "": None, None: for_null}


@pytest.mark.parametrize("partitions", ["40", "2500"])
def test_lookup_triggers_skew_join_where_plain_join_does_not(
    spark, configure, partitions
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": partitions,
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(90_000).groupBy(col("id").alias("key")).count()

    def run_and_get_plan(joined_df):
        totals = joined_df.groupBy("key").agg(
            F.sum(col("id") * col("count")).alias("total")
        )
        result = totals.agg(F.sum("total"))
        assert result.collect()[0][0] == sum(range(90_000))
        return get_physical_plan(result)

    assert "skew=true" in run_and_get_plan(lookup(df, lookup_df, "key"))
    assert "skew=true" not in run_and_get_plan(df.join(lookup_df, "key", "left"))


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id", "if(id < 990, 'hot', NULL) AS key")
    top_df = top_per_group(df, ["key"], [desc("id")], 2)
    assert to_multiset(top_df) == to_multiset(
        [(989, "hot", 1), (988, "hot", 2), (999, None, 1), (998, None, 2)]
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_top_per_group_distributes_groups_above_window_group_limit_threshold(spark):
    df = spark.range(50_000).selectExpr("id", "id > 0 AS key")
    top_df = top_per_group(df, ["key"], ["id"], 1500)
    assert to_multiset(top_df) == to_multiset(
        [(0, False, 1), *((n, True, n) for n in range(1, 1501))]
    )
    assert "row_number" not in get_physical_plan(top_df)


@pytest.mark.parametrize("order_bits", [20, 32, 64])
def test_running_aggregates_carry_across_blocks(spark, order_bits):
    rng = random.Random(order_bits)
    bound = 2 ** (order_bits - 1)
    expected = []
    for key, size in (("hot", 150), (None, 20), ("", 0)):
        spans = [min(bound, 2**bits) for bits in (4, 17, 19, 41, 43, 63)]
        sort_keys = {rng.randrange(-span, span) for span in spans * size} | {
            -bound,
            bound - 1,
        }
        sort_keys = [None, *sorted(sort_keys)]
        values = [rng.choice([None, None, rng.randrange(-50, 50)]) for _ in sort_keys]
        for index, sort_key in enumerate(sort_keys):
            preceding = [value for value in values[:index] if value is not None]
            following = [value for value in values[index + 1 :] if value is not None]
            sum_before = sum(preceding) if preceding else None
            previous = sort_keys[index - 1] if index else None
            min_after = min(following, default=None)
            expected.append(
                (key, sort_key, values[index], sum_before, min_after, previous)
            )
    rng.shuffle(expected)
    df = spark.createDataFrame(
        [row[:3] for row in expected], "key string, at long, value long"
    )
    aggregates = {
        "sum_before": agg_preceding(F.sum, col("value")),
        "min_after": agg_following(F.min, col("value")),
        "previous": agg_preceding(F.max, col("at")),
    }

    assert to_multiset(
        with_running_aggregates(df, ["key"], "at", aggregates, order_bits)
    ) == to_multiset(expected)


def test_resolves_chains_of_any_length(spark):
    long_chain = [(n, f"v{n}", n + 1) for n in range(700)] + [(700, "end", None)]
    branches = [(1000 + n, "side", 350) for n in range(300)]
    ending_in_null = [(2000, "named", 2001), (2001, None, None)]
    rows = [*long_chain, *branches, *ending_in_null, (3000, "alone", None)]

    resolved_df = resolve_chains(
        spark.createDataFrame(rows, "node long, value string, next long")
    )

    expected = {node: "end" for node, _, _ in long_chain + branches}
    assert dict(resolved_df.collect()) == expected | {
        2000: None,
        2001: None,
        3000: "alone",
    }


def test_connected_components_on_path_star_and_ring_graphs(spark):
    path = [(f"p{n}", f"p{n + 1}") for n in range(300)]
    star = [(f"s{n}", "s") for n in range(200)]
    ring = [(f"r{n}", f"r{(n + 1) % 5}") for n in range(5)] * 2
    ignored_edges = [("x", "x"), ("y", None)]
    edges_df = spark.createDataFrame(
        [*path, *star, *ring, *ignored_edges], "a string, b string"
    )

    members = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        members[component].add(node)

    expected = [
        {node for edge in subgraph for node in edge} for subgraph in (path, ring, star)
    ]
    assert [members[component] for component in sorted(members)] == expected
    assert all(component == min(nodes) for component, nodes in members.items())


def test_shortest_path_lengths_minimize_hops_and_omit_unreachable_nodes(spark):
    edges = [(n, n + 1) for n in range(14)] + [
        (2, 5),
        (14, 0),
        (3, 3),
        (20, 0),
        (20, 21),
    ]
    edges_df = spark.createDataFrame(edges, "node long, neighbour long")

    hops = shortest_path_lengths(
        edges_df, spark.createDataFrame([(0,), (99,)], "node long")
    )

    assert dict(hops.collect()) == {99: 0} | {
        n: n if n < 5 else n - 2 for n in range(15)
    }


def test_ranks_skewed_group_across_multiple_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(4000).selectExpr("id", "if(id < 3000, NULL, id % 2) AS key")

    ranked_df = with_rank(df, ["key"], [desc("id")])

    assert len(ranked_df.inputFiles()) == 8
    for row_id, key, rank in ranked_df.collect():
        assert rank == (3000 - row_id if key is None else (4001 - row_id) // 2)


def test_top_overlaps_are_exact_for_searches_with_many_common_terms(spark):
    rng = random.Random(12)
    terms = [f"t{n:02}" for n in range(18)]
    searches = {
        tuple(sorted(rng.sample(terms, rng.choice((12, 12, 16))))) for _ in range(25)
    }
    items = [(n, sorted(rng.sample(terms, rng.randint(1, 8)))) for n in range(600)]

    result = find_top_overlaps(
        spark.createDataFrame(
            [(list(search),) for search in searches], "search array<string>"
        ),
        spark.createDataFrame(items, "item long, terms array<string>"),
        count=5,
    )

    assert {
        (tuple(row.search), row.rank): (-row.hits, row.item) for row in result.collect()
    } == {
        (search, rank): scored_item
        for search in searches
        for ranked in [
            sorted((-len({*search} & {*item_terms}), n) for n, item_terms in items)
        ]
        for rank, scored_item in enumerate(ranked[:5], 1)
    }


@pytest.mark.parametrize("head_size", [1, 3, 8])
def test_top_overlaps_match_brute_force(spark, head_size):
    rng = random.Random(11)
    terms = [f"t{n}" for n in range(14)]

    def sample_terms(max_terms):
        return sorted(
            {"hot", *rng.sample(terms, rng.randrange(max_terms))}
            - {rng.choice(["hot", ""])}
        )

    searches = [sample_terms(8) for _ in range(80)] + [[], ["unknown"]]
    items = [(n, sample_terms(12)) for n in range(300)]
    expected = []
    for search in set(map(tuple, searches)):
        scored = sorted(
            (-len(set(search) & set(item_terms)), item) for item, item_terms in items
        )
        for rank, (negated_hits, item) in enumerate(scored[:4], 1):
            if negated_hits:
                expected.append((" ".join(search), item, -negated_hits, rank))

    result = find_top_overlaps(
        spark.createDataFrame(
            [(search,) for search in searches], "search array<string>"
        ),
        spark.createDataFrame(items, "item long, terms array<string>"),
        count=4,
        head_size=head_size,
    )

    assert to_multiset(
        result.select(array_join("search", " "), "item", "hits", "rank")
    ) == to_multiset(expected)


def test_row_counts_include_empty_dataframes(spark):
    counts = row_counts({"some": spark.range(3), "none": spark.range(0)})
    assert dict(counts.collect()) == {"some": 3, "none": 0}


def test_ensure_parallelism_repartitions_only_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores + 1)
    assert ensure_parallelism(partitioned_df, "id") is partitioned_df
    assert (
        ensure_parallelism(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == cores
    )
