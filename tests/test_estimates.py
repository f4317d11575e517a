"""Compare approximate and exact results on groups large enough to exercise the sketches."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql.functions import format_string

from jobweave.jobs.companies import add_reach_summaries
from jobweave.plans.economy import compute_pay_quartiles
from jobweave.plans.views import company_reach
from jobweave.queries.common import PAID_OFFERS
from jobweave.queries.companies import company_reach_approx
from jobweave.queries.offers import sector_pay_quartiles_approx
from jobweave.queries.streams import stream_company_reach_approx
from jobweave.sources.tables import read_table
from tests.tables import to_multiset, run_sql


def assert_reach_is_close(estimates_df, offers_df):
    exact_counts = {
        name: counts for name, *counts in company_reach(offers_df).collect()
    }
    offer_counts_df = offers_df.groupBy("entreprise_nom").count()
    assert to_multiset(
        estimates_df.select("entreprise_nom", "n_offres")
    ) == to_multiset(offer_counts_df)
    for name, _, *estimated_counts in estimates_df.collect():
        for estimate, count in zip(estimated_counts, exact_counts[name]):
            assert abs(estimate - count) <= 0.06 * count


def assert_quartiles_are_close(quartiles_df, sector_pay_pairs):
    pay_by_sector = defaultdict(list)
    for sector, pay in sorted(sector_pay_pairs, key=lambda pair: pair[1]):
        pay_by_sector[sector].append(pay)
    rows = quartiles_df.collect()
    assert {row.secteur: row.n_offres for row in rows} == {
        s: len(p) for s, p in pay_by_sector.items()
    }
    for sector, n, *values in rows:
        assert values == sorted(values) and set(values) <= set(pay_by_sector[sector])
        for quantile, value in zip((0.25, 0.5, 0.75), values):
            assert bisect_left(pay_by_sector[sector], value) <= (quantile + 0.01) * n
            assert bisect_right(pay_by_sector[sector], value) >= (quantile - 0.01) * n


def test_batch_and_streaming_reach_estimates_are_within_tolerance(
    spark, medium_dir, awkward_dir
):
    for data_dir in (medium_dir, awkward_dir):
        for query in (company_reach_approx, stream_company_reach_approx):
            assert_reach_is_close(
                query(spark, data_dir), read_table(spark, data_dir, "offres")
            )


def test_reach_sketches_merge_idempotently_across_overlapping_loads(spark, empty_store):
    offers_df = spark.range(300_000).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, string(id % 50)) AS entreprise_nom",
        "string(id % 70001) AS lieu_travail_libelle",
        "CASE id % 50 WHEN 1 THEN NULL WHEN 2 THEN '' ELSE string(id % 977) END AS secteur",
    )
    loads = {
        "May": offers_df.filter("id < 200000"),
        "June": offers_df.filter("id >= 200000"),
    }
    for load_id in ("May", "June", "May"):
        estimates_df = add_reach_summaries(loads[load_id], empty_store, load_id)
    assert_reach_is_close(estimates_df, offers_df)


def test_pay_quartiles_are_within_tolerance_for_stored_offers(
    spark, medium_dir, awkward_dir
):
    sql = f"SELECT lower(secteur), yearly_pay FROM {PAID_OFFERS} WHERE yearly_pay IS NOT NULL"
    for data_dir in (medium_dir, awkward_dir):
        sector_pay_pairs = run_sql(data_dir, sql)[1].elements()
        assert_quartiles_are_close(
            sector_pay_quartiles_approx(spark, data_dir), sector_pay_pairs
        )


def test_pay_quartiles_are_within_tolerance_for_skewed_sectors(spark):
    pay_df = spark.range(120_000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 9)) AS secteur",
        "pmod(hash(id), 900000) AS pay",
    )
    offers_df = pay_df.withColumn(
        "salaire_libelle", format_string("%d € par an", "pay")
    )
    assert_quartiles_are_close(compute_pay_quartiles(offers_df), pay_df.collect())
