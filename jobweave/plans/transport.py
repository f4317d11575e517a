"""The geographic criterion: the rail stations and lines that serve a workplace.

A station serves an offer if its town occurs in the offer's workplace label, ignoring case.
Stations are aggregated per town before the join with offers, so a town with fifty stations
costs no more to join than a town with one.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    bitwise_not,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    length,
    lit,
    lower,
    posexplode,
    size,
    struct,
)

from jobweave.functions.arrays import array_smallest, array_sum
from jobweave.functions.text import pad_with_spaces, normalize_ascii
from jobweave.operators.containment import with_contained_terms
from jobweave.operators.graphs import shortest_path_lengths
from jobweave.operators.joins import lookup
from jobweave.operators.ranking import top_per_group
from jobweave.schemas import LINE_COLUMNS


def group_by_town(df: DataFrame) -> GroupedData:
    """Group rows by lowercased `ville` to build a lookup table for `with_towns`."""
    return df.groupBy(lower("ville").alias("term"))


def get_town_names(df: DataFrame) -> DataFrame:
    """Return the distinct lowercased `ville` values as a lookup table for `with_towns`."""
    return df.select(lower("ville").alias("term")).distinct()


def with_towns(
    offers: DataFrame, town_lookup: DataFrame, output_column: str = "towns"
) -> DataFrame:
    """Add an array of the `town_lookup` rows whose town occurs in the workplace label."""
    return with_contained_terms(
        offers, lower("lieu_travail_libelle"), town_lookup, output_column
    )


def with_total_traffic(offers: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `total_trafic`, the yearly passenger entries of all stations that serve the offer."""
    located_offers = with_towns(
        offers, group_by_town(stations).agg(F.sum("trafic").alias("trafic"))
    )
    return located_offers.withColumn("total_trafic", array_sum("towns.trafic")).drop(
        "towns"
    )


def summarize_transport_access(offers: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the station count, total traffic and distinct line count for each offer."""
    town_lookup = group_by_town(stations).agg(
        count("*").alias("n_stations"),
        F.sum("trafic").alias("trafic"),
        array_distinct(concat(*map(collect_set, LINE_COLUMNS))).alias("lines"),
    )
    return with_towns(offers, town_lookup).select(
        "id",
        array_sum("towns.n_stations").alias("n_stations"),
        array_sum("towns.trafic").alias("total_trafic"),
        size(_town_lines()).cast("long").alias("n_lines"),
    )


def get_busiest_stations(
    offers: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each offer's `top_n` stations by traffic, with nulls last and ties broken by name."""
    top_per_town = top_per_group(
        stations.withColumn("term", lower("ville")),
        ["term"],
        [_traffic_sort_key()],
        top_n,
    )
    town_lookup = top_per_town.groupBy("term").agg(
        collect_list(_traffic_sort_key()).alias("stations")
    )
    busiest = array_smallest(flatten("towns.stations"), top_n)
    ranked = with_towns(offers, town_lookup).select(
        "id", posexplode(busiest).alias("place", "stop")
    )
    return ranked.selectExpr("id", "place + 1L AS rank", "stop.station", "stop.trafic")


def resolve_towns(offers: DataFrame, stations: DataFrame) -> DataFrame:
    """Resolve each offer to the longest station town name with a whole-word match in its label.

    Accents, hyphens and case are ignored on both sides.
    """
    towns = (
        stations.groupBy(normalize_ascii("ville").alias("town"))
        .count()
        .filter("town <> ''")
    )
    # Structs compare field by field, so negating the length makes the longest name the minimum.
    town_lookup = towns.select(
        -length("town"), "town", "count", pad_with_spaces("town")
    ).toDF("longest_first", "town", "n_stations", "term")
    label = pad_with_spaces(normalize_ascii("lieu_travail_libelle"))
    best_matches = with_contained_terms(offers, label, town_lookup, "towns").select(
        "id", array_min("towns").alias("best")
    )
    return best_matches.select("id", "best.town", "best.n_stations").fillna(
        0, "n_stations"
    )


def count_offers_per_line(offers: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the stations, offers and companies served by each line."""
    stops = _explode_station_lines(stations)
    town_lookup = group_by_town(stops).agg(collect_set("line").alias("lines"))
    offer_lines = with_towns(offers, town_lookup).withColumn(
        "line", explode(_town_lines())
    )
    station_counts = stops.groupBy("line").agg(count("*").alias("n_stations"))
    return station_counts.join(
        _count_offers_and_companies(offer_lines, "line"), "line", "left"
    ).fillna(0)


def summarize_town_job_market(
    offers: DataFrame, stations: DataFrame, town_costs: DataFrame
) -> DataFrame:
    """Summarize stations, traffic, offers, employers and cost index for each town with a station."""
    towns = group_by_town(stations.filter("ville IS NOT NULL")).agg(
        count("*").alias("n_stations"), F.sum("trafic").alias("total_trafic")
    )
    located_offers = with_towns(offers, get_town_names(stations)).withColumn(
        "term", explode("towns.term")
    )
    town_stats = towns.join(
        _count_offers_and_companies(located_offers, "term"), "term", "left"
    ).fillna(0)
    return town_stats.join(town_costs, "term", "left").withColumnRenamed(
        "term", "ville"
    )


def compute_min_transfers(
    offers: DataFrame, stations: DataFrame, start: str | None = None
) -> DataFrame:
    """Compute the minimum line transfers from station `start` to any station serving each offer.

    `start` defaults to the busiest station. `n_changes` is null if no route exists.
    """
    if start is None:
        origin = stations.orderBy(_traffic_sort_key()).limit(1)
    else:
        origin = stations.filter(col("station") == start)
    stops = _explode_station_lines(stations).withColumnRenamed("line", "node")
    # Lines are the graph nodes; each station adds edges between all of its lines (at most five).
    edges = stops.select("node", explode(_station_lines()).alias("neighbour"))
    line_distances = shortest_path_lengths(
        edges, origin.select(explode(_station_lines()).alias("node"))
    )

    reachable = lookup(stops, line_distances, "node", "inner").select("ville", "hops")
    reachable = reachable.union(origin.select("ville", lit(0)))
    town_lookup = group_by_town(reachable).agg(F.min("hops").alias("hops"))
    return with_towns(offers, town_lookup).select(
        "id", array_min("towns.hops").alias("n_changes")
    )


def _station_lines() -> Column:
    return array_distinct(array_compact(array(*LINE_COLUMNS)))


def _town_lines() -> Column:
    return array_distinct(flatten("towns.lines"))


def _explode_station_lines(stations: DataFrame) -> DataFrame:
    """Return one row per station and `line` that serves it."""
    return stations.withColumn("line", explode(_station_lines()))


def _traffic_sort_key() -> Column:
    """Build a station struct that sorts by traffic descending, nulls last, then by name."""
    is_unknown = col("trafic").isNull()
    inverted_traffic = bitwise_not("trafic")
    return struct(
        is_unknown.alias("unknown"),
        inverted_traffic.alias("descending"),
        "station",
        "trafic",
    )


def _count_offers_and_companies(offers: DataFrame, group_key: str) -> DataFrame:
    return offers.groupBy(group_key).agg(
        count("*").alias("n_offres"),
        count_distinct("entreprise_nom").alias("n_entreprises"),
    )
