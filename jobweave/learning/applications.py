"""Recommend offers based on application history.

Most offers get at most one application, which is too sparse for matrix factorisation. The model
uses *segments* instead: seekers tend to reapply in the same trade and town, or to the same company.
Within a segment, an offer scores the seeker's interest in that segment times the offer's share of
its applications. Each segment kind is weighted by how well it predicts each application from the
others (leave-one-out).

An offer's final score is its maximum across segments. The ranking within a segment is the same for
all seekers, so the top offers per segment contain every seeker's exact top-k. A segment with enough
offers also gives a score threshold, used to prune candidates from the seeker's other segments.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    inline,
    length,
    lit,
    max_by,
    nullif,
    nvl2,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
)

from jobweave.functions.text import pad_with_spaces, normalize_ascii
from jobweave.learning.holdout import PredictionResult
from jobweave.operators.containment import with_contained_terms
from jobweave.operators.joins import lookup
from jobweave.operators.ranking import top_per_group, with_rank
from jobweave.scratch import materialize
from jobweave.session import run_concurrently

# The first kind is a single segment of all offers and represents global popularity.
_SEGMENT_KINDS = ((), ("trade",), ("town",), ("trade", "town"), ("company",))
# Weight of a saved search relative to one application.
_SEARCH_WEIGHT = 2
# Pseudocount added to each offer's applications so that cold-start offers can be recommended.
_PRIOR_APPLICATIONS = 0.5
# Up to this depth, a ranking is computed by merging each partition's top rows in a single task.
_SHALLOW_CHART = 128


def recommend_from_applications(
    seekers: DataFrame, offers: DataFrame, count: int = 10
) -> PredictionResult:
    """Recommend `count` new offers per seeker, as (`seeker_id`, `rank`, `offre_id`, `score`).

    The report holds out the last application of each seeker with at least three, and gives the
    hit rate of the model and of a popularity baseline.
    """
    spark = offers.sparkSession
    searches = seekers.select(
        "seeker_id", _hash_segments(_normalized_town(), lit(None)).alias("segments")
    )
    inputs = [searches, _extract_applications(seekers, offers)]
    searches, applications = run_concurrently(
        spark, (partial(materialize, df) for df in inputs)
    )

    histories = applications.groupBy("seeker_id").agg(
        max_by("id", "place").alias("id"), F.count("*").alias("length")
    )
    holdout = materialize(histories.filter("length >= 3"))
    flagged = applications.join(holdout, ["seeker_id", "id"], "left")
    flagged = materialize(
        flagged.selectExpr("seeker_id", "id", "length IS NULL AS is_earlier")
    )
    catalogue = materialize(_with_popularity(_offer_segments(offers, seekers), flagged))
    applied_offers = catalogue.filter(col("appeal") > _PRIOR_APPLICATIONS)
    enriched_applications = materialize(lookup(flagged, applied_offers, "id", "inner"))

    train_inputs = (
        df.withColumn("appeal", col("earlier_appeal"))
        for df in (catalogue, enriched_applications.filter("is_earlier"))
    )
    steps = [
        partial(
            _generate_candidates, searches, catalogue, enriched_applications, count
        ),
        partial(
            _generate_candidates,
            searches.join(holdout, "seeker_id", "semi"),
            *train_inputs,
            count,
        ),
    ]
    candidates, holdout_candidates = run_concurrently(spark, steps)
    recommendations = _select_top_candidates(candidates, count).selectExpr(
        "seeker_id", "rank", "id AS offre_id", "score"
    )
    return PredictionResult(
        recommendations, _compute_hit_rates(holdout_candidates, holdout, count)
    )


def _with_popularity(catalogue: DataFrame, applications: DataFrame) -> DataFrame:
    """Add smoothed application counts for the full and training sets, and `is_repeated`."""
    popularity = applications.groupBy("id").agg(
        (F.count("*") + _PRIOR_APPLICATIONS).alias("appeal"),
        (count_if("is_earlier") + _PRIOR_APPLICATIONS).alias("earlier_appeal"),
    )
    offers = catalogue.withColumn(
        "is_repeated", F.expr("count(*) OVER (PARTITION BY id) > 1")
    )
    return offers.join(popularity, "id", "left").fillna(
        _PRIOR_APPLICATIONS, popularity.columns[1:]
    )


def _generate_candidates(
    searches: DataFrame, catalogue: DataFrame, applications: DataFrame, count: int
) -> DataFrame:
    """Generate model and popularity candidates per seeker, excluding offers already applied to."""
    segment_offers = _explode_segments(catalogue)
    interests = materialize(
        _compute_segment_interests(searches, segment_offers, applications, count)
    )
    steps = [
        lambda: materialize(
            _rank_segment_offers(
                segment_offers.select("segment", "id", "appeal"), interests
            )
        ),
        lambda: materialize(
            _fit_segment_kind_weights(interests.select("*", inline("applied")))
        ),
    ]
    rankings, kind_weights = run_concurrently(searches.sparkSession, steps)
    # There is one weight per segment kind, so only five rows are broadcast.
    interests = interests.join(broadcast(kind_weights), "kind", "left")

    # The first kind is not pruned because the popularity baseline needs its candidates.
    with_thresholds = interests.join(
        _compute_score_thresholds(interests, rankings), "seeker_id", "left"
    )
    with_thresholds = with_thresholds.withColumn(
        "bar", F.expr("if(kind = 0, 0, coalesce(bar, 0))")
    )
    eligible_segments = with_thresholds.filter(_score("peak") >= col("bar"))
    segment_ranks = eligible_segments.withColumn(
        "rank", F.expr("explode(sequence(1, least(depth, size)))")
    )
    candidates = lookup(segment_ranks, rankings, ["segment", "rank"], "inner")
    scored = candidates.withColumn("score", _score("appeal")).filter("score >= bar")
    scored = scored.select("seeker_id", "id", "kind", "score")
    return scored.join(applications, ["seeker_id", "id"], "anti")


def _compute_segment_interests(
    searches: DataFrame, segment_offers: DataFrame, applications: DataFrame, count: int
) -> DataFrame:
    """Aggregate interest per seeker and non-empty segment, and join the segment statistics."""
    seeker_applications = applications.join(searches, "seeker_id", "semi")
    interactions = seeker_applications.unionByName(
        searches, allowMissingColumns=True
    ).repartition("seeker_id")
    by_segment = _explode_segments(interactions).groupBy("seeker_id", "segment", "kind")
    # `depth` is large enough to leave `count` offers after excluding those already applied to.
    interests = by_segment.agg(
        F.sum(nvl2("id", lit(1), lit(_SEARCH_WEIGHT))).alias("interest"),
        (F.count("id") + count).alias("depth"),
        collect_list(when(col("id").isNotNull(), struct("id", "appeal"))).alias(
            "applied"
        ),
    )
    segment_stats = segment_offers.groupBy("segment").agg(
        F.sum("appeal").alias("total"),
        F.max("appeal").alias("peak"),
        F.count("*").alias("size"),
        F.max("is_repeated").alias("has_repeats"),
    )
    return lookup(interests, segment_stats, "segment", "inner")


def _compute_score_thresholds(interests: DataFrame, rankings: DataFrame) -> DataFrame:
    """Compute a lower bound on each seeker's top-k scores: the highest score at rank `depth`."""
    cutoff_ranks = interests.filter(
        "depth <= size AND NOT has_repeats"
    ).withColumnRenamed("depth", "rank")
    cutoff_offers = lookup(cutoff_ranks, rankings, ["segment", "rank"], "inner")
    return cutoff_offers.groupBy("seeker_id").agg(F.max(_score("appeal")).alias("bar"))


def _score(popularity_col: str) -> Column:
    return F.expr(f"coalesce(weight, 1) * interest * {popularity_col} / total")


def _rank_segment_offers(segment_offers: DataFrame, interests: DataFrame) -> DataFrame:
    """Rank each segment's offers by popularity, up to the maximum depth any seeker needs.

    A very active seeker increases the depth of only their own segments, which are ranked across
    multiple tasks.
    """
    order = [desc("appeal"), "id"]
    depths = materialize(
        interests.groupBy("segment").agg(F.max("depth").alias("deepest"))
    )
    max_depth = depths.agg(F.max("deepest")).first()[0] or 1
    if max_depth <= _SHALLOW_CHART:
        rankings = top_per_group(segment_offers, ["segment"], order, max_depth).join(
            depths, "segment"
        )
    else:
        deep_segments = materialize(depths.filter(col("deepest") > _SHALLOW_CHART))
        shallow_offers = lookup(segment_offers, deep_segments, "segment", "anti")
        shallow_rankings = top_per_group(
            shallow_offers, ["segment"], order, _SHALLOW_CHART
        )
        deep_rankings = with_rank(
            lookup(segment_offers, deep_segments, "segment", "inner"),
            ["segment"],
            order,
        )
        rankings = shallow_rankings.join(depths, "segment").unionByName(deep_rankings)
    return rankings.filter("rank <= deepest").drop("deepest")


def _fit_segment_kind_weights(applications: DataFrame) -> DataFrame:
    """Weight each segment kind by its smoothed mean share of the leave-one-out likelihood."""
    likelihoods = applications.withColumn(
        "chance", F.expr("(interest - 1) * (appeal - 1) / (total - 1)")
    )
    # Each application has one row per kind, so the window partitions are tiny.
    share = F.expr("chance / sum(chance) OVER (PARTITION BY seeker_id, id)")
    weight = (F.sum("share") + 1) / (F.count("*") + 1)
    return (
        likelihoods.withColumn("share", share)
        .groupBy("kind")
        .agg(weight.alias("weight"))
    )


def _select_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    scored = candidates.groupBy("seeker_id", "id").agg(F.max("score").alias("score"))
    return top_per_group(scored, ["seeker_id"], [desc("score"), "id"], count)


def _compute_hit_rates(
    candidates: DataFrame, holdout: DataFrame, count: int
) -> DataFrame:
    candidates_by_metric = {
        "hit_rate": candidates,
        "popularity_hit_rate": candidates.filter("kind = 0"),
    }
    outcomes = holdout
    for metric, metric_candidates in candidates_by_metric.items():
        top_offers = _select_top_candidates(metric_candidates, count).select(
            "seeker_id", "id", lit(1).alias(metric)
        )
        outcomes = outcomes.join(top_offers, ["seeker_id", "id"], "left").fillna(
            0, metric
        )
    rates = (avg(metric).alias(metric) for metric in candidates_by_metric)
    return outcomes.agg(F.count("*").alias("n_held_out"), *rates)


def _extract_applications(seekers: DataFrame, offers: DataFrame) -> DataFrame:
    """Deduplicate seekers' applications to known offers, keeping the first position (`place`)."""
    exploded = seekers.select(
        "seeker_id", posexplode("candidatures").alias("place", "id")
    )
    matched = lookup(exploded, offers.select("id"), "id", "semi")
    return matched.groupBy("seeker_id", "id").agg(F.min("place").alias("place"))


def _offer_segments(offers: DataFrame, seekers: DataFrame) -> DataFrame:
    towns = seekers.select(_normalized_town().alias("town")).distinct()
    # Structs compare field by field, so array_max picks the longest town name.
    town_terms = towns.select(
        length("town").alias("length"), "town", pad_with_spaces("town").alias("term")
    )
    location = pad_with_spaces(normalize_ascii("lieu_travail_libelle"))
    with_towns = with_contained_terms(offers, location, town_terms, "towns")
    segments = _hash_segments(array_max("towns")["town"], col("entreprise_nom"))
    return with_towns.select("id", segments.alias("segments"))


def _normalized_town() -> Column:
    return nullif(normalize_ascii("ville"), lit(""))


def _hash_segments(town: Column, company: Column) -> Column:
    """Return one segment hash per kind, with null where any component is missing."""
    # Subsectors are formatted as "<trade> - <specialty>"; keep only the trade.
    trade = normalize_ascii(regexp_replace("secteur", r"(?s) \p{Pd} .*", ""))
    parts = {"trade": nullif(trade, lit("")), "town": town, "company": company}
    keys = (
        concat(*(expr for part in kind for expr in (lit(f"|{part}="), parts[part])))
        for kind in _SEGMENT_KINDS
    )
    return transform(array(*keys), lambda key: when(key.isNotNull(), xxhash64(key)))


def _explode_segments(df: DataFrame) -> DataFrame:
    exploded = df.select("*", posexplode("segments").alias("kind", "segment"))
    return exploded.filter("segment IS NOT NULL").drop("segments")
