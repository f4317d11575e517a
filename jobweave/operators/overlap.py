"""Exact top-k search by term overlap, without comparing all search-item pairs.

Joining searches to items on the term pairs every search for a frequent term with every item
that contains it. This module avoids that fan-out: a top-k item for a search is also among the
first k items containing the exact subset of terms that the two share. The top items are therefore
computed once per requested subset, and each search only looks up its own subsets.

Long searches have too many subsets, so only their most frequent terms (the *head*) are matched
this way, which gives a lower bound on the hits an item needs. Any other item that reaches the
bound must contain a combination of the search's rarest terms, so only those items are scored.
As the number of items grows, the bound rises and the combinations become more selective.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    col,
    collect_list,
    desc,
    explode,
    expr,
    reverse,
    size,
    sort_array,
    struct,
)

from jobweave.functions.text import fingerprint
from jobweave.operators.frames import ensure_parallelism
from jobweave.operators.joins import lookup
from jobweave.operators.ranking import top_per_group
from jobweave.scratch import materialize

# Maximum number of term combinations per search before falling back to single-term lookups.
_MAX_COMBINATIONS = 1024


def find_top_overlaps(
    searches: DataFrame, items: DataFrame, count: int, head_size: int = 8
) -> DataFrame:
    """Return (`search`, `item`, `hits`, `rank`) for the top `count` items of each search.

    `searches.search` and `items.terms` are sorted arrays of distinct terms; `items.item` is a
    unique value of any orderable type. Items rank by hits descending, then by `item`, and need
    at least one hit. `head_size` affects performance only, not the result.
    """
    searches = materialize(
        searches.select("search").filter(size("search") > 0).distinct()
    )
    max_terms = searches.agg(F.max(size("search"))).first()[0] or 1
    # Items with identical terms tie in every search, so only the first `count` can qualify.
    pruned_items = top_per_group(items, ["terms"], ["item"], count).select(
        "item", "terms"
    )
    items = ensure_parallelism(materialize(pruned_items), "terms")

    if max_terms <= head_size:
        matches = _match_by_head_subsets(
            searches.withColumn("head", col("search")), items, count, max_terms
        )
    else:
        with_head = materialize(_with_head(searches, items, head_size))
        head_matches = materialize(
            _top_items_by_hits(
                _match_by_head_subsets(with_head, items, count, head_size), count
            )
        )
        long_searches = with_head.filter(size("search") > head_size)
        matches = head_matches.drop("rank").union(
            _match_by_rare_terms(long_searches, head_matches, items, count)
        )
    return _top_items_by_hits(matches, count)


def find_top_items_per_subset(
    searches: DataFrame, items: DataFrame, count: int
) -> DataFrame:
    """Return (`search`, `item`) for the first `count` items containing each subset of a search.

    The result includes the top items for any score that increases with every shared term and
    otherwise follows `item` order. Inputs are the same as for `find_top_overlaps`. The cost
    doubles with each additional search term.
    """
    searches = materialize(
        searches.select("search").filter(size("search") > 0).distinct()
    )
    max_terms = searches.agg(F.max(size("search"))).first()[0] or 1
    matches = _match_by_head_subsets(
        searches.withColumn("head", col("search")), items, count, max_terms
    )
    return matches.select("search", "item").distinct()


def _top_items_by_hits(matches: DataFrame, count: int) -> DataFrame:
    hits = matches.groupBy("search", "item").agg(F.max("hits").alias("hits"))
    return top_per_group(hits, ["search"], [desc("hits"), "item"], count)


def _with_head(searches: DataFrame, items: DataFrame, head_size: int) -> DataFrame:
    """Add `rarest_first` (terms by ascending item frequency) and `head` (the most frequent)."""
    frequencies = items.select(explode("terms").alias("term")).groupBy("term").count()
    # Identify each search by its hash to avoid repeating the full array on exploded rows.
    hashed = searches.withColumn("digest", fingerprint("search"))
    terms = lookup(
        hashed.select("digest", explode("search").alias("term")), frequencies, "term"
    )
    sorted_terms = sort_array(collect_list(struct("count", "term")))["term"]
    ordered = hashed.join(
        terms.groupBy("digest").agg(sorted_terms.alias("rarest_first")), "digest"
    )
    most_frequent = F.slice(reverse("rarest_first"), 1, head_size)
    return ordered.withColumn("head", sort_array(most_frequent))


def _match_by_rare_terms(
    searches: DataFrame, head_matches: DataFrame, items: DataFrame, count: int
) -> DataFrame:
    """Return each search's top items among those matching a term outside its head."""
    thresholds = head_matches.filter(col("rank") == count).select(
        "search", col("hits").alias("bar")
    )
    with_threshold = searches.join(thresholds, "search", "left").fillna({"bar": 1})
    combinations = materialize(_generate_term_combinations(with_threshold))
    depth = combinations.agg(F.max(size("subset"))).first()[0]
    prefixes = combinations.selectExpr(
        "subset", "explode(sequence(1, size(subset))) AS length"
    )
    requested = prefixes.groupBy(
        F.slice("subset", 1, col("length")).alias("subset")
    ).agg(F.max(col("length") < size("subset")).alias("can_grow"))
    item_structs = items.withColumn("item", struct("item", "terms"))
    item_subsets = _expand_requested_subsets(
        item_structs, materialize(requested), depth
    )

    pairs = (
        lookup(item_subsets, combinations, "subset", "inner")
        .select("digest", "item")
        .distinct()
    )
    hits = lookup(pairs, searches.select("digest", "search"), "digest").select(
        "search",
        "item.item",
        size(array_intersect("search", "item.terms")).alias("hits"),
    )
    return top_per_group(hits, ["search"], [desc("hits"), "item"], count).drop("rank")


def _generate_term_combinations(searches: DataFrame) -> DataFrame:
    """Generate the rare-term subsets used to look up candidate items.

    An item with at least `bar` hits, not all in the head, contains one of these subsets: it
    misses at most `spare` terms, so it has k of the `spare` + k rarest for any k up to `bar`.
    Uses the largest k whose number of combinations is within `_MAX_COMBINATIONS`.
    """
    n_combinations_sql = (
        "aggregate(sequence(1, k), 1D, (ways, n) -> ways * (spare + n) / n)"
    )
    positions_sql = """aggregate(
        filter(sequence(1, k), n -> n > 1),
        transform(sequence(1, least(spare + 1, size(search) - size(head))), first -> array(first)),
        (begun, n) -> flatten(transform(begun, chosen -> transform(
            sequence(element_at(chosen, -1) + 1, spare + n), next -> chosen || array(next)))))"""
    max_k_sql = f"greatest(size(filter(sequence(1, bar), k -> {n_combinations_sql} <= {_MAX_COMBINATIONS})), 1)"
    return (
        searches.withColumn("spare", size("search") - col("bar"))
        .withColumn("k", expr(max_k_sql))
        .selectExpr("digest", "rarest_first", f"explode({positions_sql}) AS places")
        .selectExpr(
            "digest",
            "sort_array(transform(places, n -> rarest_first[n - 1])) AS subset",
        )
    )


def _match_by_head_subsets(
    searches: DataFrame, items: DataFrame, count: int, depth: int
) -> DataFrame:
    """Return the first `count` items per subset of each search's head, with its size as `hits`."""
    masks = searches.selectExpr(
        "*", "explode(sequence(1, (1 << size(head)) - 1)) AS mask"
    )
    subsets = masks.selectExpr(
        "*", "filter(head, (term, n) -> getbit(mask, n) = 1) AS subset"
    )
    can_grow = array_max("subset") < array_max("head")
    requested = materialize(
        subsets.groupBy("subset").agg(F.max(can_grow).alias("can_grow"))
    )

    top_items = top_per_group(
        _expand_requested_subsets(items, requested, depth), ["subset"], ["item"], count
    )
    candidates = lookup(subsets, top_items, "subset", "inner")
    return candidates.select("search", "item", size("subset").alias("hits"))


def _expand_requested_subsets(
    items: DataFrame, requested: DataFrame, depth: int
) -> DataFrame:
    """Return one row per item and requested subset of its terms.

    Subsets are extended one term at a time in sort order, and unrequested ones are pruned.
    `rest` holds the terms a row can still add; a null element keeps the subset unchanged.
    """
    expanded = items.selectExpr("item", "slice(terms, 1, 0) AS subset", "terms AS rest")
    next_subset = expr("if(term IS NULL, subset, concat(subset, array(term)))")
    remaining_sql = (
        "slice(rest, place + 2, if(can_grow AND term IS NOT NULL, size(rest), 0))"
    )
    for _ in range(depth):
        exploded = expanded.selectExpr("*", "posexplode(rest) AS (place, term)")
        matched = lookup(
            exploded.withColumn("subset", next_subset), requested, "subset", "inner"
        )
        expanded = matched.selectExpr(
            "item", "subset", f"concat(array(NULL), {remaining_sql}) AS rest"
        )
    return expanded.drop("rest")
