"""Company reports: data quality, entity resolution, event matching and hiring reach."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobweave.jobs.companies import add_reach_summaries
from jobweave.plans import companies, events
from jobweave.queries.common import EVENTS, RUN_DATE, contains_sql
from jobweave.sources.tables import read_table, read_tables
from jobweave.store import Store

_COMPANY_OFFER_COUNTS = """(
    SELECT entreprise_nom, count(*) AS n_offres
    FROM offres WHERE entreprise_nom IS NOT NULL GROUP BY ALL)"""

INTEGRITY_SQL = """
SELECT nom, count(*) FILTER (is_offer) AS n_offres, count(*) FILTER (NOT is_offer) AS n_rows,
       count(DISTINCT url) AS n_urls,
       CASE WHEN n_rows = 0 THEN 'missing' WHEN n_offres = 0 THEN 'unused'
            WHEN n_urls > 1 THEN 'conflict' WHEN n_rows > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM (SELECT nom, url, false AS is_offer FROM entreprise
      UNION ALL SELECT entreprise_nom, NULL, true FROM offres)
WHERE nom IS NOT NULL GROUP BY nom"""


def company_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check companies against offers for missing, unused, duplicate or conflicting rows."""
    return companies.check_company_integrity(
        *read_tables(spark, data_dir, "offres", "entreprise")
    )


COMPANY_LINKS_SQL = """
SELECT id, intitule, entreprise_nom, url AS entreprise_url, nom IS NOT NULL AS matched
FROM offres LEFT JOIN entreprise ON entreprise_nom = nom"""


def offer_company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join offers to companies by name, keeping all URLs and duplicate rows."""
    return companies.join_offers_to_companies(
        *read_tables(spark, data_dir, "offres", "entreprise")
    )


PATTERN_MATCHES_SQL = f"""
SELECT entreprise_nom, id AS event_id, nom AS event_name, n_offres,
       {contains_sql("entreprise_nom", "nom")} AS is_plain
FROM {_COMPANY_OFFER_COUNTS} JOIN networking ON lower(entreprise_nom) LIKE '%' || lower(nom) || '%'"""


def company_event_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match companies to events, treating % and _ in the event name as LIKE wildcards."""
    return events.match_events_by_pattern(
        *read_tables(spark, data_dir, "offres", "networking")
    )


_NORMALIZE_WORDS_SQL = r"' ' || array_to_string(regexp_extract_all(lower({}), '[\p{{L}}\p{{Nd}}]+'), ' ') || ' '"

WORD_MATCHES_SQL = f"""
SELECT entreprise_nom, id AS event_id, nom AS event_name, n_offres
FROM (SELECT *, {_NORMALIZE_WORDS_SQL.format("entreprise_nom")} AS words FROM {_COMPANY_OFFER_COUNTS}) company
JOIN (SELECT *, {_NORMALIZE_WORDS_SQL.format("nom")} AS words FROM networking) event
  ON contains(company.words, event.words) AND trim(event.words) <> ''"""


def company_event_word_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match companies to events whose name appears as whole words in the company name."""
    return events.match_events_by_words(
        *read_tables(spark, data_dir, "offres", "networking")
    )


PROFILES_SQL = f"""
SELECT entreprise_nom,
       (SELECT max(url) FROM entreprise WHERE nom = entreprise_nom) AS url,
       n_offres,
       (SELECT lower(secteur) FROM offres
        WHERE offres.entreprise_nom = hiring.entreprise_nom AND secteur IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS main_secteur,
       n_events, next_event_date
FROM (SELECT entreprise_nom, n_offres, count(nom) AS n_events,
             min(date_debut) FILTER (date_debut >= DATE '{RUN_DATE}') AS next_event_date
      FROM {_COMPANY_OFFER_COUNTS} LEFT JOIN {EVENTS} ON {contains_sql("entreprise_nom", "nom")}
      GROUP BY ALL) hiring"""


def company_profile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one row per hiring company with its URL, offer count, top sector and event summary."""
    tables = read_tables(spark, data_dir, "offres", "entreprise", "networking")
    return companies.build_company_profiles(*tables, run_date)


IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE
links AS (SELECT a.nom AS one, b.nom AS other FROM entreprise a JOIN entreprise b
          ON lower(trim(a.nom, ' ')) = lower(trim(b.nom, ' '))
          UNION SELECT a.nom, b.nom FROM entreprise a JOIN entreprise b ON a.url = b.url
          WHERE a.url <> '' AND a.nom IS NOT NULL AND b.nom IS NOT NULL),
reach(nom, member) AS (
    FROM links UNION SELECT nom, other FROM reach JOIN links ON member = one)
SELECT nom, min(member) AS group_nom, count(*) AS n_names,
       coalesce(sum(n_offres), 0)::BIGINT AS n_offres
FROM reach LEFT JOIN {_COMPANY_OFFER_COUNTS} ON member = entreprise_nom GROUP BY nom"""


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company names transitively linked by a shared URL or normalized name."""
    return companies.resolve_company_entities(
        *read_tables(spark, data_dir, "entreprise", "offres")
    )


def company_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct locations and sectors per company using sketches mergeable across loads."""
    offers = read_table(spark, data_dir, "offres")
    return add_reach_summaries(offers, Store.temporary(spark), load_id="stored offers")
