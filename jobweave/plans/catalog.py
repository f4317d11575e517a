"""Harmonize codes across both offer sources and deduplicate offers into one record per job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    create_map,
    lit,
    lower,
    nullif,
    struct,
    try_element_at,
    when,
)

from jobweave.functions.arrays import array_sum
from jobweave.functions.pay import yearly_pay
from jobweave.functions.text import trimmed_lower
from jobweave.plans.linkage import with_job_id, with_job_key
from jobweave.plans.transport import group_by_town, with_towns
from jobweave.plans.views import offers_with_site

# Maps each canonical value to its aliases.
Vocabulary = Mapping[str, Sequence[str]]

CONTRACTS: Vocabulary = {
    "cdi": (),
    "cdd": (),
    "stage": (),
    "alternance": (),
    "intérim": ("mis",),
    "saisonnier": ("sai",),
}
EXPERIENCE_LEVELS: Vocabulary = {
    "débutant": ("d",),
    "confirmé": ("s",),
    "senior": ("e",),
}

_FIRST_OFFER_COLUMNS = ("intitule", "entreprise_nom", "ville", "n_stations")
_COALESCED_COLUMNS = (
    "contrat",
    "experience",
    "secteur",
    "entreprise_url",
    "yearly_pay",
    "real_pay",
)


def harmonize_codes(
    offers: DataFrame,
    contracts: Vocabulary = CONTRACTS,
    experience_levels: Vocabulary = EXPERIENCE_LEVELS,
) -> DataFrame:
    """Add `contrat` and `experience` by mapping the offer's codes to canonical values.

    Case and surrounding spaces are ignored, and empty codes become null. Unknown codes pass
    through in lowercase and set `has_unknown`.
    """
    contract, is_unknown_contract = _translate_code("type_contrat", contracts)
    level, is_unknown_level = _translate_code("experience_exige", experience_levels)
    return offers.withColumns(
        {
            "contrat": contract,
            "experience": level,
            "has_unknown": is_unknown_contract | is_unknown_level,
        }
    )


def enrich_job_offers(
    offers: DataFrame,
    companies: DataFrame,
    stations: DataFrame,
    living_costs: DataFrame,
    contracts: Vocabulary = CONTRACTS,
    experience_levels: Vocabulary = EXPERIENCE_LEVELS,
) -> DataFrame:
    """Enrich each offer with its `job_id` and the attributes used in the job catalog."""
    harmonized = harmonize_codes(
        offers_with_site(offers, companies), contracts, experience_levels
    )
    enriched = with_towns(
        with_job_key(harmonized, living_costs), group_by_town(stations).count()
    )
    derived_columns = {
        "n_stations": array_sum("towns.count"),
        "secteur": lower("secteur"),
        "yearly_pay": yearly_pay(),
    }
    return with_job_id(
        enriched.withColumns(derived_columns),
        *_FIRST_OFFER_COLUMNS,
        *_COALESCED_COLUMNS,
    )


def job_catalog(offers: DataFrame) -> DataFrame:
    """Aggregate the output of `enrich_job_offers` into one row per job.

    Title, company and location come from the offer with the lowest id. Every other column takes
    its first non-empty value in id order, and `disputed` flags conflicting values in any of them.
    """

    def null_if_empty(name: str) -> Column:
        return when(col(name).cast("string") != "", col(name))

    def first_non_empty(name: str) -> Column:
        return F.min(when(null_if_empty(name).isNotNull(), struct("id", name)))[
            name
        ].alias(name)

    first_offer = F.min(struct("id", *_FIRST_OFFER_COLUMNS))
    conflict_flags = array(
        *(
            F.min(null_if_empty(name)) != F.max(null_if_empty(name))
            for name in _COALESCED_COLUMNS
        )
    )
    return offers.groupBy("job_id").agg(
        count("*").alias("n_ids"),
        *(first_offer[name].alias(name) for name in _FIRST_OFFER_COLUMNS),
        *map(first_non_empty, _COALESCED_COLUMNS),
        array_contains(array_compact(conflict_flags), True).alias("disputed"),
    )


def _translate_code(column: str, vocabulary: Vocabulary) -> tuple[Column, Column]:
    """Return the translated code and a flag for codes missing from the vocabulary."""
    canonical_by_code = {
        code: canonical
        for canonical, aliases in vocabulary.items()
        for code in (canonical, *aliases)
    }
    lookup_map = create_map(
        *(lit(text) for pair in canonical_by_code.items() for text in pair)
    )
    code = nullif(trimmed_lower(column), lit(""))
    canonical = try_element_at(lookup_map.cast("map<string, string>"), code)
    return coalesce(canonical, code), code.isNotNull() & canonical.isNull()
