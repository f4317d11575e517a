"""Machine learning queries. These have no reference SQL; each reports metrics on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from jobweave.jobs.learn import publish_predictions
from jobweave.learning.applications import recommend_from_applications
from jobweave.learning.pay import estimate_pay
from jobweave.learning.sectors import predict_sectors
from jobweave.learning.vocabulary import align_sectors
from jobweave.operators.frames import ensure_parallelism
from jobweave.sources.tables import read_table
from jobweave.store import Store


def predict_missing_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on offers with a known sector and predict the missing sectors."""
    result = predict_sectors(_offers(spark, data_dir))
    return publish_predictions(Store.temporary(spark), "predicted_sectors", result)


def estimate_missing_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on offers with known pay and estimate it where it is missing."""
    result = estimate_pay(
        _offers(spark, data_dir), read_table(spark, data_dir, "living_costs")
    )
    return publish_predictions(Store.temporary(spark), "estimated_pay", result)


def learned_offer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past applications and recommend the top ten offers for each job seeker."""
    seekers = read_table(spark, data_dir, "seekers")
    result = recommend_from_applications(seekers, _offers(spark, data_dir))
    return publish_predictions(
        Store.temporary(spark), "learned_recommendations", result
    )


def align_sectors_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most semantically similar event categories for each sector."""
    result = align_sectors(
        _offers(spark, data_dir), read_table(spark, data_dir, "networking")
    )
    return publish_predictions(Store.temporary(spark), "sector_categories", result)


def _offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "offres"), "id")
