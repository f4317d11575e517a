"""Queries for the eight views over the stored tables, view refreshes and mediator requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobweave.jobs import refresh
from jobweave.operators.frames import row_counts
from jobweave.plans import views
from jobweave.plans.mediator import Filter, Order, Request, execute_request
from jobweave.queries.common import EVENTS, RECENT_EVENTS, RUN_DATE, contains_sql
from jobweave.sources.tables import read_tables, make_table_reader
from jobweave.store import Store

OFFERS_WITH_SITE_SQL = """
SELECT id, intitule, description, lieu_travail_libelle, entreprise_nom,
       (SELECT max(url) FROM entreprise WHERE nom = entreprise_nom) AS entreprise_url,
       type_contrat, experience_exige, salaire_libelle, secteur
FROM offres"""


def offres_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every offer with its company URL."""
    return _build_ordered_view(spark, data_dir, "offres_view")


SECTOR_EVENTS_SQL = f"""
SELECT offres.id, intitule, secteur, nom AS event_name, url AS event_url, date_debut
FROM offres JOIN {EVENTS} ON lower(secteur) = lower(categorie)"""


def offres_networking_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join offers to networking events by sector."""
    return _build_ordered_view(spark, data_dir, "offres_networking_view")


OFFER_STATIONS_SQL = f"""
SELECT id, intitule, lieu_travail_libelle, station, trafic
FROM offres JOIN transports ON {contains_sql("lieu_travail_libelle", "ville")}"""


def offres_transport_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join offers to stations whose town appears in the workplace label, busiest station first."""
    return _build_ordered_view(spark, data_dir, "offres_transport_view")


HIRING_BY_EVENT_SQL = f"""
SELECT entreprise_nom, count(*) AS nombres_offres, nom AS event_name, date_debut
FROM offres JOIN {EVENTS} ON {contains_sql("entreprise_nom", "nom")}
GROUP BY ALL"""


def recrutement_networking_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per company and event, where the company name contains the event name."""
    return _build_ordered_view(spark, data_dir, "recrutement_networking_view")


SECTOR_PAIR_COUNTS_SQL = """
SELECT secteur, count(*) AS nombre_offres, count(categorie) AS nombre_evenements
FROM offres LEFT JOIN networking ON lower(secteur) = lower(categorie)
GROUP BY ALL"""


def sector_networking_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers and events per sector over all joined pairs, in descending order."""
    return _build_ordered_view(spark, data_dir, "sector_networking_view")


RECENT_SECTOR_EVENTS_SQL = f"""
SELECT offres.id, intitule, secteur, nom AS event_name, date_debut
FROM offres JOIN {RECENT_EVENTS} ON lower(secteur) = lower(categorie)"""


def recent_networking_offres_view(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Join offers by sector to events that are upcoming or started in the last 30 days."""
    return _build_ordered_view(
        spark, data_dir, "recent_networking_offres_view", run_date
    )


COMPANY_REACH_SQL = """
SELECT entreprise_nom, count(DISTINCT lieu_travail_libelle) AS nombre_villes,
       count(DISTINCT secteur) AS nombre_secteurs
FROM offres GROUP BY ALL"""


def company_sector_city_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct workplaces and sectors per company, in descending order."""
    return _build_ordered_view(spark, data_dir, "company_sector_city_view")


TRAINING_EVENTS_SQL = f"""
SELECT offres.id, intitule, entreprise_nom, nom AS event_name, date_debut, url
FROM offres JOIN (SELECT * FROM {EVENTS} WHERE {contains_sql("categorie", "'formation'")})
  ON {contains_sql("entreprise_nom", "nom")}"""


def formation_events_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join offers to training events whose name appears in the company name."""
    return _build_ordered_view(spark, data_dir, "formation_events_view")


SECTOR_COUNTS_SQL = """
SELECT secteur, count(DISTINCT offres.id) AS nombre_offres,
       count(DISTINCT networking.id) AS nombre_evenements
FROM offres LEFT JOIN networking ON lower(secteur) = lower(categorie)
GROUP BY ALL"""


def sector_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct offers and events per sector, in descending order."""
    counts = views.compute_sector_counts(
        *read_tables(spark, data_dir, "offres", "networking")
    )
    return views.VIEWS["sector_networking_view"].ordered(counts)


VIEW_SIZES_SQL = f"""
SELECT 'offres_view' AS name, count(*) AS n_rows FROM ({OFFERS_WITH_SITE_SQL})
UNION ALL SELECT 'offres_networking_view', count(*) FROM ({SECTOR_EVENTS_SQL})
UNION ALL SELECT 'offres_transport_view', count(*) FROM ({OFFER_STATIONS_SQL})
UNION ALL SELECT 'recrutement_networking_view', count(*) FROM ({HIRING_BY_EVENT_SQL})
UNION ALL SELECT 'sector_networking_view', count(*) FROM ({SECTOR_PAIR_COUNTS_SQL})
UNION ALL SELECT 'recent_networking_offres_view', count(*) FROM ({RECENT_SECTOR_EVENTS_SQL})
UNION ALL SELECT 'company_sector_city_view', count(*) FROM ({COMPANY_REACH_SQL})
UNION ALL SELECT 'formation_events_view', count(*) FROM ({TRAINING_EVENTS_SQL})"""


def refresh_all_views(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild and publish the eight views, then return the row count of each published view."""
    return row_counts(refresh.refresh_views(Store.temporary(spark, data_dir), run_date))


TWO_CHECKS_SQL = """
SELECT check_no, count(id) FILTER (due) AS pending, max(id) FILTER (due) AS last_id,
       CASE WHEN pending > 0 THEN 8 ELSE 0 END AS views_rebuilt,
       count(id) FILTER (table_name <> 'offres') AS other_entries
FROM (SELECT *, check_no = 1 AND table_name = 'offres' AS due
      FROM (VALUES (1), (2)) checks(check_no) LEFT JOIN trigger_log ON true)
GROUP BY check_no"""


def check_and_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check the change log twice: the first check rebuilds the views, the second is a no-op."""
    store = Store.temporary(spark, data_dir)
    results = [
        (check_no, *refresh.check_and_refresh(store, run_date)) for check_no in (1, 2)
    ]
    schema = "check_no int, pending long, last_id long, views_rebuilt int, other_entries long"
    return spark.createDataFrame(results, schema)


PERMANENT_JOBS_REQUEST = Request(
    view="offres_view",
    filters=[
        Filter("type_contrat", "equals", "cdi"),
        Filter("lieu_travail_libelle", "contains", "valdorée"),
        Filter("entreprise_url", "is_not_null"),
    ],
    columns=["id", "intitule", "entreprise_nom", "entreprise_url"],
    order=[Order("entreprise_nom"), Order("id")],
    limit=50,
)

PERMANENT_JOBS_SQL = f"""
SELECT row_number() OVER (ORDER BY entreprise_nom, id) AS rank,
       id, intitule, entreprise_nom, entreprise_url
FROM ({OFFERS_WITH_SITE_SQL})
WHERE lower(type_contrat) = 'cdi' AND {contains_sql("lieu_travail_libelle", "'valdorée'")}
  AND entreprise_url IS NOT NULL
QUALIFY rank <= 50"""


def mediator_query(
    spark: SparkSession,
    data_dir: str,
    request: Request = PERMANENT_JOBS_REQUEST,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Execute a view request (default: up to 50 permanent jobs in one town with a company URL)."""
    return execute_request(request, make_table_reader(spark, data_dir), run_date)


def _build_ordered_view(
    spark: SparkSession, data_dir: str, name: str, run_date: date = RUN_DATE
) -> DataFrame:
    view = views.VIEWS[name]
    return view.ordered(view.build(make_table_reader(spark, data_dir), run_date))
