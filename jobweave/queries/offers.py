"""Queries that evaluate offers by transport access, pay, cost of living and events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobweave.jobs import catalog as catalog_job
from jobweave.plans import catalog, economy, linkage, scoring, transport
from jobweave.plans.scoring import SearchThresholds
from jobweave.queries.common import PAID_OFFERS, RECENT_EVENTS, RUN_DATE, contains_sql
from jobweave.schemas import LINE_COLUMNS
from jobweave.sources.tables import read_table, read_tables
from jobweave.store import Store

_TOWN_IN_LABEL = contains_sql("lieu_travail_libelle", "ville")
_LINES = f"list_distinct([{', '.join(LINE_COLUMNS)}])"
_STOPS = f"(SELECT station, ville, unnest({_LINES}) AS line FROM transports)"
_NORMALIZE_TEXT_SQL = """trim(
    regexp_replace(replace(lower(strip_accents({})), 'œ', 'oe'), '[^a-z0-9]+', ' ', 'g'))"""

RESOLVED_TOWNS_SQL = f"""
SELECT id, town, coalesce(n_stations, 0) AS n_stations
FROM (SELECT id, {_NORMALIZE_TEXT_SQL.format("lieu_travail_libelle")} AS label FROM offres)
LEFT JOIN (SELECT {_NORMALIZE_TEXT_SQL.format("ville")} AS town, count(*) AS n_stations
           FROM transports GROUP BY 1 HAVING town <> '')
  ON contains(' ' || label || ' ', ' ' || town || ' ')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY length(town) DESC, town) = 1"""


def offer_town_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each offer to one town with a station, ignoring accents, hyphens and case."""
    return transport.resolve_towns(
        *read_tables(spark, data_dir, "offres", "transports")
    )


BUSIEST_STATIONS_SQL = f"""
SELECT id, row_number() OVER (PARTITION BY id ORDER BY trafic DESC NULLS LAST, station) AS rank,
       station, trafic
FROM offres JOIN transports ON {_TOWN_IN_LABEL} QUALIFY rank <= 3"""


def offer_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest stations serving each offer's workplace."""
    return transport.get_busiest_stations(
        *read_tables(spark, data_dir, "offres", "transports")
    )


TRANSPORT_ACCESS_SQL = f"""
SELECT id, count(station) AS n_stations, coalesce(sum(trafic), 0)::BIGINT AS total_trafic,
       list_unique(flatten(list({_LINES})))::BIGINT AS n_lines
FROM offres LEFT JOIN transports ON {_TOWN_IN_LABEL} GROUP BY id"""


def offer_transport_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station count, total traffic and line count for each offer's workplace."""
    return transport.summarize_transport_access(
        *read_tables(spark, data_dir, "offres", "transports")
    )


OFFERS_PER_LINE_SQL = f"""
SELECT line, count(DISTINCT station) AS n_stations, count(DISTINCT id) AS n_offres,
       count(DISTINCT entreprise_nom) AS n_entreprises
FROM {_STOPS} LEFT JOIN offres ON {_TOWN_IN_LABEL} GROUP BY line"""


def offers_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers and companies served by each rail line."""
    return transport.count_offers_per_line(
        *read_tables(spark, data_dir, "offres", "transports")
    )


MIN_TRANSFERS_SQL = f"""
WITH RECURSIVE
stops AS {_STOPS},
origin AS (FROM transports ORDER BY trafic DESC NULLS LAST, station LIMIT 1),
rides(line, n) AS (
    SELECT unnest({_LINES}), 0 FROM origin
    UNION
    SELECT onward.line, n + 1
    FROM rides JOIN stops USING (line) JOIN stops onward ON stops.station = onward.station
    WHERE n < (SELECT count(DISTINCT line) FROM stops))
SELECT id, min(n) AS n_changes
FROM offres LEFT JOIN (SELECT ville, min(n) AS n FROM rides JOIN stops USING (line) GROUP BY ville
                       UNION ALL SELECT ville, 0 FROM origin) ON {_TOWN_IN_LABEL}
GROUP BY id"""


def offer_line_changes(
    spark: SparkSession, data_dir: str, start: str | None = None
) -> DataFrame:
    """Compute the minimum transfers to each offer's town from `start` (default: busiest station)."""
    return transport.compute_min_transfers(
        *read_tables(spark, data_dir, "offres", "transports"), start
    )


TOWN_MARKET_SQL = f"""
SELECT towns.*, count(id) AS n_offres, count(DISTINCT entreprise_nom) AS n_entreprises,
       (SELECT max(indice) FROM living_costs costs
        WHERE lower(costs.ville) = towns.ville AND indice > 0) AS indice
FROM (SELECT lower(ville) AS ville, count(*) AS n_stations,
             coalesce(sum(trafic), 0)::BIGINT AS total_trafic
      FROM transports WHERE ville IS NOT NULL GROUP BY 1) towns
LEFT JOIN offres ON {_TOWN_IN_LABEL} GROUP BY towns.ville, n_stations, total_trafic"""


def town_job_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the towns of the rail network by jobs, employers, traffic and cost of living."""
    offers, stations, costs = read_tables(
        spark, data_dir, "offres", "transports", "living_costs"
    )
    return transport.summarize_town_job_market(
        offers, stations, economy.get_town_cost_indices(costs)
    )


YEARLY_PAY_SQL = f"SELECT id, unit, yearly_pay FROM {PAID_OFFERS}"


def offer_yearly_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pay labels from both sources and normalize them to euros per year."""
    return economy.parse_offer_pay(read_table(spark, data_dir, "offres"))


LIVING_COST_SQL = f"""
SELECT id, ville, indice, yearly_pay * 100 // indice AS real_pay
FROM {PAID_OFFERS}
LEFT JOIN (SELECT lower(ville) AS ville, indice FROM living_costs WHERE indice > 0) ON {_TOWN_IN_LABEL}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY length(ville) DESC, indice DESC, ville) = 1"""


def offer_living_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's cost-of-living index and its pay adjusted by that index."""
    offers_with_cost = economy.with_living_cost(
        *read_tables(spark, data_dir, "offres", "living_costs")
    )
    return offers_with_cost.select("id", "ville", "indice", "real_pay")


def sector_pay_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly pay quartiles per sector, to benchmark individual offers."""
    return economy.compute_pay_quartiles(read_table(spark, data_dir, "offres"))


_RECENT_EVENT_COUNT = f"""(
    SELECT count(*) FROM {RECENT_EVENTS} WHERE lower(categorie) = lower(secteur))"""

CROSS_SEARCH_SQL = f"""
SELECT * FROM (
    SELECT id, intitule, entreprise_nom, yearly_pay,
           (SELECT max(trafic) FROM transports WHERE {_TOWN_IN_LABEL}) AS best_trafic,
           {_RECENT_EVENT_COUNT} AS n_events
    FROM {PAID_OFFERS})
WHERE best_trafic >= 1000000 AND yearly_pay >= 30000 AND n_events > 0"""


def mediator_cross_search(
    spark: SparkSession,
    data_dir: str,
    limits: SearchThresholds = SearchThresholds(),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Filter offers by combined transport, pay and networking criteria."""
    tables = read_tables(spark, data_dir, "offres", "transports", "networking")
    return scoring.filter_offers_by_thresholds(*tables, run_date, limits)


SCORECARD_SQL = f"""
SELECT id, total_trafic, real_pay, n_events,
       rank() OVER (ORDER BY total_trafic) + rank() OVER (ORDER BY real_pay NULLS FIRST)
       + rank() OVER (ORDER BY n_events) - 3 AS score
FROM (SELECT id, {_RECENT_EVENT_COUNT} AS n_events FROM offres)
JOIN ({TRANSPORT_ACCESS_SQL}) USING (id) JOIN ({LIVING_COST_SQL}) USING (id)"""


def offer_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute a combined transport, purchasing power and networking score for each offer."""
    tables = read_tables(
        spark, data_dir, "offres", "transports", "living_costs", "networking"
    )
    return scoring.build_scorecard(*tables, run_date)


BEST_PER_SECTOR_SQL = f"""
SELECT lower(secteur) AS secteur,
       row_number() OVER (PARTITION BY lower(secteur) ORDER BY score DESC, id) AS rank,
       id, intitule, score
FROM offres JOIN ({SCORECARD_SQL}) USING (id) WHERE secteur IS NOT NULL QUALIFY rank <= 3"""


def best_offers_per_sector(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the three highest-scoring offers per sector, for visitors without a profile."""
    tables = read_tables(
        spark, data_dir, "offres", "transports", "living_costs", "networking"
    )
    return scoring.get_top_offers_per_sector(
        scoring.build_scorecard(*tables, run_date, "secteur", "intitule")
    )


PARETO_OPTIMAL_OFFERS_SQL = f"""
WITH measured AS (
    SELECT id, lower(secteur) AS secteur, real_pay, total_trafic
    FROM offres JOIN ({TRANSPORT_ACCESS_SQL}) USING (id) JOIN ({LIVING_COST_SQL}) USING (id)
    WHERE secteur IS NOT NULL AND real_pay IS NOT NULL)
SELECT * FROM measured own ANTI JOIN measured rival
  ON own.secteur = rival.secteur
 AND rival.real_pay >= own.real_pay AND rival.total_trafic >= own.total_trafic
 AND (rival.real_pay > own.real_pay OR rival.total_trafic > own.total_trafic)"""


def best_tradeoff_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's Pareto-optimal offers by purchasing power and transport access."""
    tables = read_tables(spark, data_dir, "offres", "transports", "living_costs")
    return scoring.find_pareto_optimal_offers(*tables)


MATCH_COVERAGE_SQL = f"""
SELECT lower(secteur) AS secteur, count(*) AS n_offres,
       count(*) FILTER (entreprise_nom IN (SELECT nom FROM entreprise)) AS with_company,
       count(*) FILTER (EXISTS (FROM transports WHERE {_TOWN_IN_LABEL})) AS with_station,
       count(*) FILTER (EXISTS (FROM living_costs WHERE indice > 0 AND {_TOWN_IN_LABEL})) AS with_cost,
       count(*) FILTER (lower(secteur) IN (SELECT lower(categorie) FROM networking))
           AS with_sector_event,
       count(*) FILTER (EXISTS (FROM networking WHERE {contains_sql("entreprise_nom", "nom")}))
           AS with_company_event
FROM offres GROUP BY 1"""


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers per sector that have a match in each of the other sources."""
    table_names = ("offres", "entreprise", "networking", "transports", "living_costs")
    return linkage.compute_match_coverage(*read_tables(spark, data_dir, *table_names))


DUPLICATE_OFFER_GROUPS_SQL = f"""
SELECT id, min(id) OVER job AS job_id, count(*) OVER job AS n_ids
FROM (SELECT id, lower(trim(intitule, ' ')) AS title, lower(trim(entreprise_nom, ' ')) AS company,
             ville
      FROM offres JOIN ({LIVING_COST_SQL}) USING (id))
WINDOW job AS (PARTITION BY title, company, ville,
                            if(title <> '' AND company <> '' AND ville <> '', NULL, id))"""


def same_job_across_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate offers that describe the same job under different ids."""
    return linkage.group_duplicate_offers(
        *read_tables(spark, data_dir, "offres", "living_costs")
    )


HARMONIZED_OFFERS_SQL = """
SELECT *, coalesce(contrat NOT IN ('cdi', 'cdd', 'stage', 'alternance', 'intérim', 'saisonnier')
                   OR experience NOT IN ('débutant', 'confirmé', 'senior'), false) AS has_unknown
FROM (SELECT * REPLACE (
          CASE contrat WHEN 'mis' THEN 'intérim' WHEN 'sai' THEN 'saisonnier' ELSE contrat END
          AS contrat,
          CASE experience WHEN 'd' THEN 'débutant' WHEN 's' THEN 'confirmé' WHEN 'e' THEN 'senior'
                          ELSE experience END AS experience)
      FROM (SELECT *, nullif(lower(trim(type_contrat, ' ')), '') AS contrat,
                   nullif(lower(trim(experience_exige, ' ')), '') AS experience FROM offres))"""


def harmonized_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize contract and experience codes so that one filter works for both sources."""
    return catalog.harmonize_codes(read_table(spark, data_dir, "offres"))


_COALESCED_COLUMNS = (
    "contrat",
    "experience",
    "secteur",
    "entreprise_url",
    "yearly_pay",
    "real_pay",
)

JOB_CATALOG_SQL = f"""
SELECT job_id, count(*) AS n_ids, first(intitule ORDER BY id) AS intitule,
       first(entreprise_nom ORDER BY id) AS entreprise_nom, first(ville ORDER BY id) AS ville,
       first(n_stations ORDER BY id) AS n_stations,
       {", ".join(f"arg_min(facts.{name}, id) AS {name}" for name in _COALESCED_COLUMNS)},
       {" OR ".join(f"count(DISTINCT facts.{name}) > 1" for name in _COALESCED_COLUMNS)} AS disputed
FROM (SELECT id, job_id, intitule, entreprise_nom, ville, n_stations, contrat, experience,
             nullif(lower(secteur), '') AS secteur, yearly_pay, real_pay,
             (SELECT nullif(max(url), '') FROM entreprise WHERE nom = entreprise_nom)
             AS entreprise_url
      FROM ({HARMONIZED_OFFERS_SQL})
      JOIN ({DUPLICATE_OFFER_GROUPS_SQL}) USING (id) JOIN ({LIVING_COST_SQL}) USING (id)
      JOIN ({TRANSPORT_ACCESS_SQL}) USING (id) JOIN ({YEARLY_PAY_SQL}) USING (id)) facts
GROUP BY job_id"""


def publish_job_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one record per job, merging duplicate offers and flagging conflicting values."""
    store = Store.temporary(spark, data_dir)
    return catalog_job.publish_job_catalog(
        store, read_table(spark, data_dir, "living_costs")
    )
