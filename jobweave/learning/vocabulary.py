"""Match offer sectors to event categories by semantic similarity.

Both are reduced to sets of stems to normalize case, accents, plurals and word order. Categories are
then expanded using offer text: a category word that occurs mostly in one sector, such as
'plaidoirie' in 'Droit des affaires', also matches that sector's stems. Stems are weighted by
inverse document frequency (IDF) over the sector names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    lower,
    nullif,
    posexplode,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from jobweave.functions.text import normalize_ascii, tokenize
from jobweave.learning.holdout import PredictionResult, is_held_out
from jobweave.learning.sectors import fit_word_sectors
from jobweave.operators.frames import ensure_parallelism
from jobweave.operators.joins import lookup
from jobweave.operators.overlap import find_top_items_per_subset
from jobweave.operators.ranking import top_per_group
from jobweave.scratch import materialize

# French stop words, without accents.
_STOP_WORDS = (
    "a au aux avec d dans de des du en et l la le les ou par pour sans sur un une"
)
# French suffixes stripped during stemming, without accents.
_SUFFIXES = "e el elle ement eur euse ier iere ique"

# A word maps to a sector if more than this fraction of the offers using it are in that sector.
_MIN_PURITY = 0.6
# Number of lowest-weight stems per sector used in the subset search. Affects only performance.
_HEAD_SIZE = 8
# Prevents floating-point error from pruning a category that ties with the threshold.
_TOLERANCE = 1e-9


def align_sectors(
    offers: DataFrame, events: DataFrame, count: int = 3
) -> PredictionResult:
    """Return up to `count` of the most similar event categories for each lower-cased sector.

    `similarity` is the geometric mean of the fraction of the sector's weight found in the category
    and the fraction of the category's stems found in the sector. Ties go to the category with more
    events. The result is the same as scoring all pairs, with unrelated categories omitted.

    The report evaluates the words of held-out offers, excluding those in the offer's sector name.
    It gives the number that were mapped to a sector and the accuracy of that mapping.
    """
    sectors = materialize(
        _with_stem_weights(
            materialize(_count_and_stem_names(offers, "secteur", "n_offres"))
        )
    )
    categories = materialize(_count_and_stem_names(events, "categorie", "n_events"))
    stem_counts = materialize(_count_stems(offers))

    category_stems = categories.select(
        "categorie", "n_events", explode("stems").alias("word")
    )
    expansions = lookup(
        _map_stems_to_sectors(stem_counts, "in_all"), sectors, "secteur"
    ).select("word", "stems")
    expanded_stems = array_prepend(coalesce("stems.word", array()), col("word"))
    expanded = lookup(category_stems, expansions, "word").withColumn(
        "word", explode(expanded_stems)
    )
    terms = sort_array(collect_set("word")).alias("terms")
    items = expanded.groupBy("categorie", "n_events").agg(terms)
    item = expr(
        "struct(size(terms) AS n_stems, -n_events AS busiest_first, categorie, terms)"
    )

    ranked = _find_top_matches(
        sectors, items.select(item.alias("item"), "terms"), count
    )
    columns = ["secteur", "rank", "categorie", "similarity", "n_offres", "n_events"]
    return PredictionResult(ranked.select(columns), _evaluate_holdout(stem_counts))


def _find_top_matches(sectors: DataFrame, items: DataFrame, count: int) -> DataFrame:
    """Find the `count` most similar items for each sector without scoring all pairs.

    Among categories sharing the same stems with a sector, those with the fewest stems score best.
    The top items for each subset of the sector's head (its lowest-weight stems) therefore cover all
    head-only matches and give a similarity threshold. Other categories are joined on their
    highest-weight shared stem, provided the similarity upper bound reaches that threshold.
    """
    # Categories with identical stems always tie, so only the first `count` of them are needed.
    candidates = top_per_group(items, ["terms"], ["item"], count).drop("rank")
    items = ensure_parallelism(materialize(candidates), "terms")
    head = sort_array(F.slice(reverse("stems.word"), 1, _HEAD_SIZE))
    queries = sectors.withColumn("search", head)
    head_candidates = lookup(
        queries, find_top_items_per_subset(queries, items, count), "search", "inner"
    )
    head_matches = materialize(_rank_matches(_score_pairs(head_candidates), count))

    thresholds = head_matches.filter(col("rank") == count).selectExpr(
        "secteur", "similarity AS bar"
    )
    long_sectors = lookup(
        sectors.filter(size("stems") > _HEAD_SIZE), thresholds, "secteur"
    ).fillna({"bar": 0})
    tail = F.slice("stems.word", 1, greatest(size("stems") - _HEAD_SIZE, lit(0)))
    tail_stems = long_sectors.select("*", posexplode(tail).alias("place", "word"))
    remaining = F.slice("stems", col("place") + 1, size("stems"))
    upper_bound = sqrt(_total_weight(remaining) / _total_weight("stems"))
    eligible_stems = tail_stems.filter(upper_bound >= col("bar") - _TOLERANCE)
    inverted_index = items.select("item", explode("terms").alias("word"))
    tail_matches = _score_pairs(
        lookup(inverted_index, eligible_stems, "word", "inner"), "bar"
    )
    tail_matches = tail_matches.filter(col("similarity") >= col("bar")).drop("bar")
    return _rank_matches(
        head_matches.drop("rank").unionByName(tail_matches).distinct(), count
    )


def _score_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    shared_stems = F.filter(
        "stems", lambda stem: array_contains("item.terms", stem["word"])
    )
    overlap = (
        _total_weight(shared_stems)
        / _total_weight("stems")
        * size(shared_stems)
        / col("item.n_stems")
    )
    return pairs.select(
        "secteur",
        "item.categorie",
        sqrt(overlap).alias("similarity"),
        "n_offres",
        (-col("item.busiest_first")).alias("n_events"),
        *extra_cols,
    )


def _rank_matches(scored: DataFrame, count: int) -> DataFrame:
    order = [desc("similarity"), desc("n_events"), "categorie"]
    return top_per_group(scored, ["secteur"], order, count)


def _with_stem_weights(sectors: DataFrame) -> DataFrame:
    """Replace `stems` with (`weight`, `word`) structs, sorted by descending IDF weight."""
    stems = sectors.select("secteur", "n_offres", explode("stems").alias("word"))
    idf = log1p(sectors.count() / F.count("*")).alias("weight")
    weighted = lookup(stems, stems.groupBy("word").agg(idf), "word")
    sorted_stems = sort_array(collect_list(struct("weight", "word")), asc=False)
    return weighted.groupBy("secteur", "n_offres").agg(sorted_stems.alias("stems"))


def _total_weight(stems: Column | str) -> Column:
    return aggregate(stems, lit(0.0), lambda total, stem: total + stem["weight"])


def _count_stems(offers: DataFrame) -> DataFrame:
    """Count stem occurrences per sector (`label`), for all offers and for the training split."""
    tokens = array_distinct(tokenize(concat_ws(" ", "intitule", "description")))
    offer_tokens = offers.filter("secteur <> ''").select(
        "id", lower("secteur").alias("label"), explode(tokens).alias("spelling")
    )
    # Aggregate first so that far fewer tokens need stemming.
    token_counts = offer_tokens.groupBy("label", "spelling").agg(
        F.count("*").alias("in_all"), count_if(~is_held_out("id")).alias("in_trial")
    )
    stemmed = token_counts.withColumn("word", explode(_extract_stems(col("spelling"))))
    return stemmed.groupBy("word", "label").agg(
        F.sum("in_all").alias("in_all"), F.sum("in_trial").alias("in_trial")
    )


def _map_stems_to_sectors(stem_counts: DataFrame, count_col: str) -> DataFrame:
    """Map each stem (`word`) above the purity threshold to its most frequent `secteur`."""
    specific_stems = fit_word_sectors(stem_counts, count_col).filter(
        col("purity") > _MIN_PURITY
    )
    return specific_stems.select("word", col("sector").alias("secteur"))


def _evaluate_holdout(stem_counts: DataFrame) -> DataFrame:
    holdout = stem_counts.withColumn("n", col("in_all") - col("in_trial")).filter(
        col("n") > 0
    )
    non_label_stems = holdout.filter(
        ~array_contains(_extract_stems(col("label")), col("word"))
    )
    predictions = lookup(
        non_label_stems, _map_stems_to_sectors(stem_counts, "in_trial"), "word"
    )
    num_mapped = F.sum(when(col("secteur").isNotNull(), col("n")))
    num_correct = F.sum(when(col("secteur") == col("label"), col("n")).otherwise(0))
    return predictions.agg(
        F.sum("n").alias("n_held_out"),
        num_mapped.alias("n_understood"),
        (num_correct / num_mapped).alias("accuracy"),
    )


def _count_and_stem_names(df: DataFrame, name_col: str, count_col: str) -> DataFrame:
    """Count rows per name and add `stems`, falling back to the name itself if it has none."""
    by_name = df.filter(col(name_col) != "").groupBy(lower(name_col).alias(name_col))
    stems = coalesce(nullif(_extract_stems(col(name_col)), array()), array(name_col))
    return by_name.agg(F.count("*").alias(count_col)).withColumn("stems", stems)


def _extract_stems(text: Column) -> Column:
    stop_words = _STOP_WORDS.replace(" ", "|")
    suffixes = _SUFFIXES.replace(" ", "|")
    pattern = rf"\b(?!(?:{stop_words})\b)(\w{{3,}}?|\w+)(?:{suffixes})?[sx]?\b"
    return array_distinct(regexp_extract_all(normalize_ascii(text), lit(pattern), 1))
