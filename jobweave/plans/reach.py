"""Approximate distinct counts of workplaces and sectors per company, using mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2^12 registers give a standard error of 1.6% in at most 4 kB; small sets take a few bytes.
_REGISTER_BITS = 12


def build_reach_summaries(offers: DataFrame) -> DataFrame:
    """Compute an offer count and two HyperLogLog sketches per company. Supports streaming input."""
    return offers.groupBy("entreprise_nom").agg(
        count("*").alias("n_offres"),
        _hll_sketch("lieu_travail_libelle").alias("workplaces"),
        _hll_sketch("secteur").alias("sectors"),
    )


def merge_reach_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the summaries of separate loads into one summary per company."""
    return summaries.groupBy("entreprise_nom").agg(
        F.sum("n_offres").alias("n_offres"),
        hll_union_agg("workplaces").alias("workplaces"),
        hll_union_agg("sectors").alias("sectors"),
    )


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Estimate each company's distinct workplace and sector counts from its sketches."""
    return summaries.select(
        "entreprise_nom",
        "n_offres",
        hll_sketch_estimate("workplaces").alias("nombre_villes"),
        hll_sketch_estimate("sectors").alias("nombre_secteurs"),
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _REGISTER_BITS)
