"""Record linkage across sources: match coverage, duplicate offers and code mappings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lower, size, when

from jobweave.functions.text import trimmed_lower
from jobweave.operators.joins import lookup
from jobweave.plans.economy import get_town_cost_indices, with_living_cost
from jobweave.plans.events import with_company_event_flag, with_sector_event_count
from jobweave.plans.transport import get_town_names, with_towns
from jobweave.scratch import materialize
from jobweave.sources.offer_files import AGENCY, BOARD, JsonSource

_JOB_KEY = ["title", "company", "ville"]
_HAS_JOB_KEY = " AND ".join(f"{column} <> ''" for column in _JOB_KEY)
_CODED_COLUMNS = ["type_contrat", "experience_exige"]


def compute_match_coverage(
    offers: DataFrame,
    companies: DataFrame,
    events: DataFrame,
    stations: DataFrame,
    living_costs: DataFrame,
) -> DataFrame:
    """Count the offers that have a match in each of the other sources, per lowercased sector."""
    located_offers = with_towns(offers, get_town_names(stations), "station_towns")
    located_offers = with_towns(
        located_offers, get_town_cost_indices(living_costs), "cost_towns"
    )
    company_counts = located_offers.groupBy(
        lower("secteur").alias("secteur"), "entreprise_nom"
    ).agg(
        count("*").alias("n"),
        count_if(size("station_towns") > 0).alias("with_station"),
        count_if(size("cost_towns") > 0).alias("with_cost"),
    )
    known_companies = companies.selectExpr(
        "nom AS entreprise_nom", "true AS is_listed"
    ).distinct()
    company_counts = with_company_event_flag(
        lookup(company_counts, known_companies, "entreprise_nom"), events
    )
    sector_counts = company_counts.groupBy("secteur").agg(
        F.sum("n").alias("n_offres"),
        expr("sum(if(is_listed, n, 0))").alias("with_company"),
        F.sum("with_station").alias("with_station"),
        F.sum("with_cost").alias("with_cost"),
        expr("sum(if(has_company_event, n, 0))").alias("with_company_event"),
    )
    return with_sector_event_count(sector_counts, events).selectExpr(
        "secteur",
        "n_offres",
        "with_company",
        "with_station",
        "with_cost",
        "if(n_events > 0, n_offres, 0) AS with_sector_event",
        "with_company_event",
    )


def group_duplicate_offers(offers: DataFrame, living_costs: DataFrame) -> DataFrame:
    """Return the minimum id and the size of each offer's duplicate group.

    Duplicates share a title, company and town, ignoring case and leading or trailing spaces.
    An offer missing any of the three forms its own group.
    """
    return with_job_id(with_job_key(offers, living_costs))


def with_job_key(offers: DataFrame, living_costs: DataFrame) -> DataFrame:
    """Add the normalized title, company and town that form the deduplication key."""
    key_columns = {
        "title": trimmed_lower("intitule"),
        "company": trimmed_lower("entreprise_nom"),
    }
    return with_living_cost(offers, living_costs).withColumns(key_columns)


def with_job_id(keyed_offers: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `id`, `job_id`, `n_ids` and `extra_columns` for the output of `with_job_key`."""
    keyed_offers = materialize(
        keyed_offers.select(*dict.fromkeys(("id", *_JOB_KEY, *extra_columns)))
    )
    jobs = keyed_offers.groupBy(*_JOB_KEY).agg(
        F.min("id").alias("job_id"), count("*").alias("n_ids")
    )
    return lookup(
        keyed_offers, jobs.filter(f"n_ids > 1 AND {_HAS_JOB_KEY}"), _JOB_KEY
    ).selectExpr(
        "id",
        "coalesce(job_id, id) AS job_id",
        "coalesce(n_ids, 1) AS n_ids",
        *extra_columns,
    )


def infer_code_mappings(offer_records: DataFrame, living_costs: DataFrame) -> DataFrame:
    """Map agency contract and experience codes to board values, using jobs found in both sources.

    `share` is the fraction of an agency code's jobs that have the board value; a share above 0.5
    suggests a mapping. Each job counts once, and only if its value is consistent within each source.
    """
    jobs = with_job_key(offer_records, living_costs).filter(_HAS_JOB_KEY)
    codes = jobs.unpivot([*_JOB_KEY, "source"], _CODED_COLUMNS, "column_name", "value")

    def get_unique_value(source: JsonSource) -> Column:
        value = when(
            (col("source") == source.name) & (col("value") != ""), col("value")
        )
        return when(F.min(value) == F.max(value), F.min(value)).alias(
            f"{source.name}_value"
        )

    source_values = codes.groupBy(*_JOB_KEY, "column_name").agg(
        get_unique_value(AGENCY), get_unique_value(BOARD)
    )
    code_key = ["column_name", "agency_value"]
    pair_counts = materialize(
        source_values.dropna().groupBy(*code_key, "board_value").count()
    )
    totals = pair_counts.groupBy(*code_key).agg(F.sum("count").alias("total"))
    return lookup(pair_counts, totals, code_key).selectExpr(
        *code_key, "board_value", "count AS n_jobs", "count / total AS share"
    )
