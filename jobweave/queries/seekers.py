"""Searches and recommendations for each job seeker."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobweave.operators.frames import ensure_parallelism
from jobweave.plans import seekers as plans
from jobweave.queries.common import EVENTS, PAID_OFFERS, RUN_DATE, contains_sql
from jobweave.sources.tables import read_tables

RECOMMENDED_OFFERS_SQL = f"""
WITH rated AS (
    SELECT *, EXISTS (FROM transports WHERE {contains_sql("lieu_travail_libelle", "ville")})::INTEGER
              + EXISTS (FROM networking WHERE {contains_sql("entreprise_nom", "nom")})::INTEGER AS points
    FROM {PAID_OFFERS}),
scored AS (
    SELECT seeker_id, id, yearly_pay,
           points + if({contains_sql("lieu_travail_libelle", "ville")}, 1, 0)
                  + if(yearly_pay >= coalesce(salaire_min, 0), 1, 0) AS score
    FROM seekers JOIN rated ON lower(seekers.secteur) = lower(rated.secteur)
    WHERE seekers.type_contrat IS NULL OR lower(seekers.type_contrat) = lower(rated.type_contrat))
SELECT seeker_id,
       row_number() OVER (PARTITION BY seeker_id
                          ORDER BY score DESC, yearly_pay DESC NULLS LAST, id) AS rank,
       id AS offre_id, score
FROM scored QUALIFY rank <= 5"""


def recommend_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five offers per seeker, scored on location, transport, pay and networking."""
    tables = read_tables(
        spark, data_dir, "seekers", "offres", "transports", "networking"
    )
    return plans.recommend_offers(*tables)


RECOMMENDED_EVENTS_SQL = f"""
WITH coming AS (FROM {EVENTS} WHERE date_debut >= DATE '{RUN_DATE}'),
suitable AS (
    SELECT seeker_id, id, date_debut, false AS by_company
    FROM seekers JOIN coming ON lower(secteur) = lower(categorie)
    UNION ALL
    SELECT seeker_id, coming.id, date_debut, true
    FROM (SELECT seeker_id, unnest(candidatures) AS id FROM seekers) JOIN offres USING (id)
    JOIN coming ON {contains_sql("entreprise_nom", "nom")})
SELECT seeker_id, row_number() OVER (PARTITION BY seeker_id ORDER BY date_debut, id) AS rank,
       id AS event_id, date_debut, bool_or(by_company) AS by_company
FROM suitable GROUP BY seeker_id, id, date_debut QUALIFY rank <= 3"""


def recommend_events(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each seeker's next three events matching their sector or a company they applied to."""
    tables = read_tables(spark, data_dir, "seekers", "offres", "networking")
    return plans.recommend_events(*tables, run_date)


SAVED_SEARCH_COUNTS_SQL = f"""
SELECT seeker_id, count(id) AS n_offres, max(yearly_pay) AS best_pay
FROM (SELECT seeker_id, lower(secteur) AS sector, lower(type_contrat) AS contract,
             lower(ville) AS town, salaire_min FROM seekers) wanted
LEFT JOIN (SELECT id, lower(secteur) AS sector, lower(type_contrat) AS contract,
                  lower(lieu_travail_libelle) AS label, yearly_pay FROM {PAID_OFFERS}) offer
  ON (wanted.sector IS NULL OR wanted.sector = offer.sector)
 AND (wanted.contract IS NULL OR wanted.contract = offer.contract)
 AND (town IS NULL OR contains(label, town))
 AND (salaire_min IS NULL OR yearly_pay >= salaire_min)
GROUP BY seeker_id"""


def saved_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers that match each seeker's saved search."""
    return plans.count_saved_search_matches(
        *read_tables(spark, data_dir, "seekers", "offres")
    )


KEYWORD_SEARCH_SQL = """
WITH wanted AS (
    SELECT DISTINCT seeker_id, lower(entry) AS keyword
    FROM (SELECT seeker_id, unnest(mots_cles) AS entry FROM seekers) WHERE entry <> ''),
texts AS MATERIALIZED (SELECT id, lower(intitule) AS title, lower(description) AS body FROM offres),
found AS (
    SELECT id, keyword FROM texts JOIN (SELECT DISTINCT keyword FROM wanted)
      ON contains(title, keyword) OR contains(body, keyword))
SELECT seeker_id, row_number() OVER (PARTITION BY seeker_id ORDER BY count(*) DESC, id) AS rank,
       id AS offre_id, count(*)::INTEGER AS hits
FROM wanted JOIN found USING (keyword) GROUP BY seeker_id, id QUALIFY rank <= 5"""


def keyword_offer_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five offers per seeker by keywords matched in the title or description."""
    seekers, offers = read_tables(spark, data_dir, "seekers", "offres")
    return plans.keyword_search(seekers, ensure_parallelism(offers, "id"))
