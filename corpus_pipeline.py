"""Five-stage training data pipeline that converts raw documents to token IDs.

Each stage consumes the previous stage's output. All but the last preserve the schema, so a stage
can be skipped or rerun from a stored table. Extra columns pass through regardless of name, texts
are never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from jobweave.llm import bpe, decontamination, language, secret_scan, simhash
from jobweave.llm.tables import read_corpus_table, read_with_full_parallelism
from jobweave.scratch import create_scratch_folder, scratch_scope
from jobweave.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language.

    Documents without a `lang` label are classified like any other, but if no document is labeled,
    all are dropped. Duplicate rows are either all kept or all dropped.
    """
    model = language.fit_language_model(docs)
    return _unwrap_documents(
        language.identify_language(_wrap_documents(docs), model).filter(
            ~col("rejected")
        )
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest ID in each group.

    Null and blank texts form one group. A row with a null ID is kept only if all IDs in its group
    are null.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, since they often contain the answer too.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    contamination_df = decontamination.find_contamination(
        _wrap_documents(docs), benchmark
    )
    return _unwrap_documents(contamination_df.filter(col("n_hit") == 0))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars`.

    No rows are dropped. Null text remains null and has a null `n_chars`.
    """
    redacted_df = secret_scan.redact_secrets(docs)
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids` and token count. Null or blank text yields no tokens."""
    return bpe.encode(docs, bpe.load_vocabulary(spark)).select(
        "doc_id", "n_tokens", "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result to shared scratch storage."""
    return _run_stages(STAGES, spark, sf_dir)


def main() -> None:
    """Run the pipeline over a data folder, and write the token ids to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    options = parser.parse_args()
    run(build_session(), options.input).write.parquet(options.output)


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last stage's output, deleting intermediate data once that output is written."""
    if not stages:
        return read_with_full_parallelism(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    output_dir = create_scratch_folder(spark)
    with scratch_scope():
        result = stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)
        result.write.mode("append").parquet(output_dir)
    return spark.read.schema(result.schema).parquet(output_dir)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the full row in a struct so operators cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("document"))


def _unwrap_documents(wrapped_df: DataFrame) -> DataFrame:
    return wrapped_df.select("document.*")


if __name__ == "__main__":
    main()
