"""Economic criterion: offer pay and its adjustment for the local cost of living."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, lower, percentile_approx

from jobweave.functions.pay import pay_unit, purchasing_power, yearly_pay
from jobweave.plans.transport import group_by_town, with_towns

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUARTILE_ACCURACY = 1000


def parse_offer_pay(offers: DataFrame) -> DataFrame:
    """Parse each offer's pay label into a unit and yearly pay in euros; null for free text."""
    return offers.select(
        "id", pay_unit().alias("unit"), yearly_pay().alias("yearly_pay")
    )


def get_town_cost_indices(living_costs: DataFrame) -> DataFrame:
    """Return the highest positive cost-of-living index per lowercased town (`term`)."""
    return group_by_town(living_costs.filter("indice > 0")).agg(
        F.max("indice").alias("indice")
    )


def with_living_cost(offers: DataFrame, living_costs: DataFrame) -> DataFrame:
    """Add the workplace town (`ville`), its cost index (`indice`) and adjusted pay (`real_pay`).

    If a label matches several towns, the longest name is used as the most specific. Ties are
    broken by the highest cost index.
    """
    # Structs compare field by field, so the minimum struct is the preferred town.
    town_costs = get_town_cost_indices(living_costs).selectExpr(
        "-length(term) AS longest_first", "-indice AS dearest_first", "term", "indice"
    )
    offers_with_town = with_towns(offers, town_costs).withColumn(
        "town", array_min("towns")
    )
    cost_index = col("town.indice")
    cost_columns = {
        "ville": col("town.term"),
        "indice": cost_index,
        "real_pay": purchasing_power(yearly_pay(), cost_index),
    }
    return offers_with_town.withColumns(cost_columns).drop("towns", "town")


def compute_pay_quartiles(offers: DataFrame) -> DataFrame:
    """Compute approximate quartiles of advertised yearly pay per lowercased sector."""
    offer_pay = offers.select(
        lower("secteur").alias("secteur"), yearly_pay().alias("pay")
    )
    quartiles = percentile_approx("pay", [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)
    sector_stats = offer_pay.groupBy("secteur").agg(
        count("pay").alias("n_offres"), quartiles.alias("q")
    )
    return sector_stats.filter("n_offres > 0").selectExpr(
        "secteur", "n_offres", "q[0] AS pay_q1", "q[1] AS pay_median", "q[2] AS pay_q3"
    )
