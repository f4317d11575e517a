"""Publish the job catalog."""

from functools import partial

from pyspark.sql import DataFrame

from jobweave.plans.catalog import (
    CONTRACTS,
    EXPERIENCE_LEVELS,
    Vocabulary,
    job_catalog,
    enrich_job_offers,
)
from jobweave.scratch import materialize, scratch_scope
from jobweave.session import run_concurrently
from jobweave.store import Store

CATALOG = "job_catalog"
CATALOG_OFFERS = "job_catalog_offers"


def publish_job_catalog(
    store: Store,
    living_costs: DataFrame,
    contracts: Vocabulary = CONTRACTS,
    experience_levels: Vocabulary = EXPERIENCE_LEVELS,
) -> DataFrame:
    """Overwrite the catalog and job-to-offer mapping, and register the catalog as a temp view."""
    with scratch_scope(), store.update() as update:
        tables = map(update.read, ("offres", "entreprise", "transports"))
        offers = materialize(
            enrich_job_offers(*tables, living_costs, contracts, experience_levels)
        )
        outputs = {
            CATALOG: job_catalog(offers),
            CATALOG_OFFERS: offers.select("job_id", "id"),
        }
        run_concurrently(
            store.spark, (partial(update.replace, *item) for item in outputs.items())
        )
    catalog = update.read(CATALOG)
    catalog.createOrReplaceTempView(CATALOG)
    return catalog
