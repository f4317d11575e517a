"""Verify that results are independent of partitioning and task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from jobweave.llm import bpe, decontamination, language, quality, simhash, site_style
from tests.llm.corpus import collect_sorted

TEXTS = [None, "", "42 %", "a", "two words"]


def tokenized(docs):
    vocabulary = bpe.load_vocabulary(docs.sparkSession)
    return bpe.decode(bpe.encode(docs, vocabulary, packed=True), vocabulary)


def identified(docs):
    model = language.fit_language_model(docs.withColumn("lang", lit("one")))
    return language.identify_language(docs, model)


def scanned(docs):
    benchmark_df = docs.sparkSession.range(1).selectExpr(
        "id AS item_id", "'words' AS text"
    )
    features_df = simhash.with_fingerprints(quality.with_quality_features(docs))
    return decontamination.find_contamination(features_df, benchmark_df)


def extracted(docs):
    return site_style.extract_main_text(docs, url_column="doc_id", html_column="text")


@pytest.mark.parametrize("operator", [tokenized, identified, scanned, extracted])
def test_single_row_partitions_and_task_retry_do_not_change_results(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == TaskContext.get().partitionId() == 0:
            raise ConnectionError("simulated loss of an executor")

    def make_docs_df(num_partitions):
        ids_df = spark.range(len(TEXTS), numPartitions=num_partitions).toDF("doc_id")
        return ids_df.withColumn("text", lit(TEXTS)[col("doc_id")])

    partitioned_df = make_docs_df(len(TEXTS)).mapInArrow(
        fail_first_attempt, "doc_id long, text string"
    )
    assert collect_sorted(operator(partitioned_df)) == collect_sorted(
        operator(make_docs_df(1))
    )
