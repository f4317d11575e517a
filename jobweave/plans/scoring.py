"""Score offers on combined geographic, economic and social criteria."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, lower, sort_array

from jobweave.functions.pay import yearly_pay
from jobweave.operators.joins import lookup
from jobweave.operators.ranking import top_per_group
from jobweave.operators.running import (
    agg_following,
    agg_preceding,
    with_running_aggregates,
)
from jobweave.plans.economy import with_living_cost
from jobweave.plans.events import (
    RECENT_DAYS,
    filter_recent_events,
    with_sector_event_count,
)
from jobweave.plans.transport import group_by_town, with_total_traffic, with_towns
from jobweave.scratch import materialize

CRITERIA = ("total_trafic", "real_pay", "n_events")


@dataclass(frozen=True)
class SearchThresholds:
    """Thresholds an offer must meet for station traffic, yearly pay and sector event recency."""

    min_traffic: int = 1_000_000
    min_yearly_pay: int = 30_000
    max_event_age_days: int = RECENT_DAYS


def filter_offers_by_thresholds(
    offers: DataFrame,
    stations: DataFrame,
    events: DataFrame,
    run_date: date,
    thresholds: SearchThresholds,
) -> DataFrame:
    """Return the offers that meet all three thresholds, with the corresponding metrics."""
    well_paid_offers = offers.withColumn("yearly_pay", yearly_pay()).filter(
        col("yearly_pay") >= thresholds.min_yearly_pay
    )
    busy_stations = stations.filter(col("trafic") >= thresholds.min_traffic)
    located_offers = with_towns(
        well_paid_offers,
        group_by_town(busy_stations).agg(F.max("trafic").alias("trafic")),
    )
    # Exploding drops offers with no busy station; a filter would evaluate the town match twice.
    top_traffic = F.slice(sort_array("towns.trafic", asc=False), 1, 1)
    served_offers = located_offers.withColumn("best_trafic", explode(top_traffic))
    enriched = with_sector_event_count(
        served_offers,
        filter_recent_events(events, run_date, thresholds.max_event_age_days),
    )
    return enriched.filter("n_events > 0").select(
        "id", "intitule", "entreprise_nom", "yearly_pay", "best_trafic", "n_events"
    )


def build_scorecard(
    offers: DataFrame,
    stations: DataFrame,
    living_costs: DataFrame,
    events: DataFrame,
    run_date: date,
    *extra_columns: str,
) -> DataFrame:
    """Compute the three criteria and a total `score` for each offer.

    On each criterion, an offer scores one point per offer with a lower value. Points come from a
    running sum of counts per value, which avoids sorting the offers themselves.
    """
    metrics = with_living_cost(with_total_traffic(offers, stations), living_costs)
    metrics = with_sector_event_count(metrics, filter_recent_events(events, run_date))
    metrics = materialize(metrics.select("id", *extra_columns, *CRITERIA))

    values = metrics.unpivot([], list(CRITERIA), "criterion", "value")
    counts = values.groupBy("criterion", "value").count()
    aggregates = {"points": agg_preceding(F.sum, col("count"))}
    points = materialize(
        with_running_aggregates(counts, ["criterion"], "value", aggregates).fillna(
            0, "points"
        )
    )

    scored = metrics.withColumn("score", lit(0))
    for criterion in CRITERIA:
        points_lookup = points.filter(col("criterion") == criterion)
        points_lookup = points_lookup.select(col("value").alias(criterion), "points")
        scored = lookup(scored, points_lookup, criterion, nulls_match=True)
        scored = scored.withColumn("score", col("score") + col("points")).drop("points")
    return scored


def get_top_offers_per_sector(scored_offers: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` offers per lowercased sector from a scorecard that includes titles."""
    sector_offers = scored_offers.filter("secteur IS NOT NULL").withColumn(
        "secteur", lower("secteur")
    )
    top_offers = top_per_group(sector_offers, ["secteur"], [desc("score"), "id"], top_n)
    return top_offers.select("secteur", "rank", "id", "intitule", "score")


def find_pareto_optimal_offers(
    offers: DataFrame, stations: DataFrame, living_costs: DataFrame
) -> DataFrame:
    """Return the offers on the Pareto frontier of real pay and traffic, per lowercased sector.

    Avoids pairwise comparisons: only the highest pay at each traffic level is a candidate, and
    it is on the frontier if it exceeds the highest pay at all higher levels.
    """
    eligible_offers = offers.filter(
        col("secteur").isNotNull() & yearly_pay().isNotNull()
    )
    metrics = with_living_cost(
        with_total_traffic(eligible_offers, stations), living_costs
    )
    metrics = materialize(
        metrics.select(
            "id", lower("secteur").alias("secteur"), "real_pay", "total_trafic"
        )
    ).filter("real_pay IS NOT NULL")

    max_pay_by_traffic = metrics.groupBy("secteur", "total_trafic").agg(
        F.max("real_pay").alias("real_pay")
    )
    aggregates = {"rival_pay": agg_following(F.max, col("real_pay"))}
    candidates = with_running_aggregates(
        max_pay_by_traffic, ["secteur"], "total_trafic", aggregates
    )
    frontier = candidates.filter("rival_pay IS NULL OR real_pay > rival_pay").drop(
        "rival_pay"
    )
    return lookup(metrics, frontier, frontier.columns, "semi")
