"""Match job seekers with offers and events.

Seekers and offers both grow with the data and are skewed toward a few sectors and towns, so no
plan here joins a seeker to every offer in a sector. Instead, offers are pre-aggregated into a
count or a shortlist per combination of criteria, and seekers are joined to that result.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_union,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    flatten,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
)

from jobweave.functions.arrays import array_smallest
from jobweave.functions.pay import YEARLY_PAY_BITS, yearly_pay
from jobweave.operators.containment import with_contained_terms
from jobweave.operators.joins import lookup
from jobweave.operators.overlap import find_top_overlaps
from jobweave.operators.ranking import top_per_group
from jobweave.operators.running import agg_following, with_running_aggregates
from jobweave.operators.sieve import apply_bloom_filter
from jobweave.plans.events import (
    starts_on_or_after,
    parse_event_dates,
    with_company_event_flag,
)
from jobweave.plans.transport import get_town_names, with_towns
from jobweave.scratch import materialize

# A scope is one combination of lowercased string criteria. Null is a wildcard.
_SCOPE_COLUMNS = ["sector", "contract", "town"]


def recommend_offers(
    seekers: DataFrame,
    offers: DataFrame,
    stations: DataFrame,
    events: DataFrame,
    top_n: int = 5,
) -> DataFrame:
    """Return the `top_n` offers matching each seeker's sector and contract type.

    An offer scores one point each for being in the seeker's town, having a rail station, meeting
    the seeker's minimum pay, and having an event that matches its company name. Ties are broken
    by higher pay.

    Within a tier of equal station and event points, a higher-paid offer never ranks lower for a
    seeker, unless only the other offer is in their town. It is therefore enough to shortlist the
    highest-paid offers of each tier, both in the seeker's town and overall. A Bloom filter prunes
    scopes with no searches before their shortlists are sorted and shuffled.
    """
    enriched = with_company_event_flag(offers.filter("secteur IS NOT NULL"), events)
    enriched = with_towns(enriched, get_town_names(stations), "stations")
    tier = (size("stations") > 0).cast("int") + col("has_company_event").cast("int")
    enriched = _normalize_offer_criteria(
        enriched, seekers, "id", tier.alias("tier"), yearly_pay().alias("pay")
    )
    pay_order = [desc_nulls_last("pay"), "id"]

    def build_shortlists(df: DataFrame) -> DataFrame:
        return top_per_group(df, [*_SCOPE_COLUMNS, "tier"], pay_order, top_n).drop(
            "rank"
        )

    searches = _normalize_searches(seekers).withColumn(
        "town", _explode_with_wildcard(array("town"))
    )
    shortlists = build_shortlists(
        apply_bloom_filter(
            _explode_scopes(build_shortlists(enriched), "contract"),
            searches,
            _SCOPE_COLUMNS,
        )
    )
    candidates = lookup(searches, shortlists, _SCOPE_COLUMNS, "inner", nulls_match=True)
    score = expr(
        "tier + int(town IS NOT NULL) + if(pay >= coalesce(salaire_min, 0), 1, 0)"
    )
    scored = (
        candidates.repartition("seeker_id")
        .groupBy("seeker_id", "id", "pay")
        .agg(F.max(score).alias("score"))
    )
    top_offers = top_per_group(
        scored, ["seeker_id"], [desc("score"), *pay_order], top_n
    )
    return top_offers.selectExpr("seeker_id", "rank", "id AS offre_id", "score")


def count_saved_search_matches(seekers: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the count and highest pay of the offers matching each seeker's saved search.

    Within each scope, offers are counted per pay level and the counts are accumulated in
    descending order. Seekers' minimum salaries are added as zero-count levels. Null is the lowest
    level: unknown pay for an offer, no minimum for a seeker.
    """
    searches = _normalize_searches(seekers).withColumnRenamed("salaire_min", "rung")
    grouped = _normalize_offer_criteria(
        offers, seekers, yearly_pay().alias("pay")
    ).groupBy(*_SCOPE_COLUMNS, "pay")
    scope_counts = _explode_scopes(
        grouped.agg(count("*").alias("n")), "sector", "contract"
    )
    matched = lookup(
        scope_counts,
        searches.select(*_SCOPE_COLUMNS).distinct(),
        _SCOPE_COLUMNS,
        "semi",
        nulls_match=True,
    )
    entries = matched.selectExpr(
        *_SCOPE_COLUMNS, "pay AS rung", "pay", "n"
    ).unionByName(
        searches.selectExpr(*_SCOPE_COLUMNS, "rung", "0 AS n"), allowMissingColumns=True
    )
    pay_levels = entries.groupBy(*_SCOPE_COLUMNS, "rung").agg(
        F.sum("n").alias("n"),
        F.max("pay").alias("pay"),
        (F.min("n") == 0).alias("is_minimum"),
    )
    aggregates = {
        "n_above": agg_following(F.sum, col("n")),
        "pay_above": agg_following(F.max, col("pay")),
    }
    cumulative = with_running_aggregates(
        materialize(pay_levels),
        _SCOPE_COLUMNS,
        "rung",
        aggregates,
        order_bits=YEARLY_PAY_BITS,
    )
    results = lookup(
        searches,
        cumulative.filter("is_minimum"),
        [*_SCOPE_COLUMNS, "rung"],
        nulls_match=True,
    )
    return results.selectExpr(
        "seeker_id",
        "n + coalesce(n_above, 0) AS n_offres",
        "greatest(pay, pay_above) AS best_pay",
    )


def keyword_search(seekers: DataFrame, offers: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each seeker's `top_n` offers by number of keywords found in the title or description."""
    keywords = array_remove(array_compact(transform("mots_cles", lower)), "")
    searches = seekers.select(
        "seeker_id", sort_array(array_distinct(keywords)).alias("search")
    )
    vocabulary = searches.select(explode("search").alias("term")).distinct()

    # Keywords are lowercase, so an uppercase separator prevents matches that span both fields.
    text = concat_ws("X", lower("intitule"), lower("description"))
    matches = with_contained_terms(offers, text, vocabulary, "found", row_id="id")
    offer_terms = matches.select(
        col("id").alias("item"), sort_array("found.term").alias("terms")
    )

    top_offers = lookup(
        searches, find_top_overlaps(searches, offer_terms, top_n), "search", "inner"
    )
    return top_offers.selectExpr("seeker_id", "rank", "item AS offre_id", "hits")


def recommend_events(
    seekers: DataFrame,
    offers: DataFrame,
    events: DataFrame,
    run_date: date,
    top_n: int = 3,
) -> DataFrame:
    """Return each seeker's next `top_n` events for their sector or companies they applied to.

    An event can only be in a seeker's top N if it is in the top N of its category or company,
    so all other events are pruned before the join with seekers.
    """
    upcoming = parse_event_dates(events).filter(starts_on_or_after(run_date))
    upcoming = upcoming.select(
        lower("categorie").alias("sector"),
        lower("nom").alias("term"),
        struct("date_debut", "id").alias("event"),
    )
    next_per_sector = top_per_group(upcoming.drop("term"), ["sector"], ["event"], top_n)
    sector_matches = lookup(
        _normalize_searches(seekers), next_per_sector, "sector", "inner"
    )

    next_per_name = top_per_group(upcoming.drop("sector"), ["term"], ["event"], top_n)
    events_by_name = next_per_name.groupBy("term").agg(
        collect_list("event").alias("events")
    )
    applications = seekers.select("seeker_id", explode("candidatures").alias("id"))
    employers = applications.join(offers.select("id", "entreprise_nom"), "id")
    name_matches = with_contained_terms(
        employers, lower("entreprise_nom"), events_by_name, "names"
    )
    company_matches = name_matches.withColumn(
        "event", explode(array_smallest(flatten("names.events"), top_n))
    )

    candidates = sector_matches.selectExpr(
        "seeker_id", "event", "false AS by_company"
    ).union(company_matches.selectExpr("seeker_id", "event", "true"))
    deduplicated = candidates.groupBy("seeker_id", "event").agg(
        bool_or("by_company").alias("by_company")
    )
    return top_per_group(deduplicated, ["seeker_id"], ["event"], top_n).selectExpr(
        "seeker_id", "rank", "event.id AS event_id", "event.date_debut", "by_company"
    )


def seeker_alerts(seekers: DataFrame, inserts: DataFrame) -> DataFrame:
    """Count the new offers in each seeker's sector and town, and return the latest as `newest`.

    `inserts` has one row per insert, with `change_id`, `offre_id` and the offer's sector and
    workplace. Seekers with no alerts are omitted.
    """
    searches = _normalize_searches(seekers).dropna(subset=["sector", "town"])
    located_offers = with_towns(inserts, get_town_names(seekers)).withColumn(
        "town", explode("towns.term")
    )
    counts = located_offers.groupBy(lower("secteur").alias("sector"), "town").agg(
        count("*").alias("n_alerts"),
        F.max(struct("change_id", "offre_id")).alias("newest"),
    )
    alerts = lookup(searches, counts, ["sector", "town"], "inner")
    return alerts.select("seeker_id", "n_alerts", "newest")


def _normalize_searches(seekers: DataFrame) -> DataFrame:
    return seekers.selectExpr(
        "seeker_id",
        "lower(secteur) AS sector",
        "lower(type_contrat) AS contract",
        "lower(ville) AS town",
        "bigint(salaire_min) AS salaire_min",
    )


def _normalize_offer_criteria(
    offers: DataFrame, seekers: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Project offers to the scope columns. `town` is an array of searched towns in the workplace label."""
    return with_towns(offers, get_town_names(seekers)).select(
        lower("secteur").alias("sector"),
        lower("type_contrat").alias("contract"),
        sort_array("towns.term").alias("town"),
        *extra_columns,
    )


def _explode_scopes(df: DataFrame, *optional_criteria: str) -> DataFrame:
    """Emit each row once per matching scope, with wildcards for the town and `optional_criteria`."""
    exploded = df.withColumn("town", _explode_with_wildcard(col("town")))
    for criterion in optional_criteria:
        exploded = exploded.withColumn(
            criterion, _explode_with_wildcard(array(criterion))
        )
    return exploded


def _explode_with_wildcard(values: Column) -> Column:
    """Explode an array into one row per distinct non-null value, plus a null wildcard row."""
    return explode(array_union(values, array(lit(None))))
