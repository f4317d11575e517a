"""Field profiling for JSON sources, including fields that are not mapped to a column."""

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, lit

from jobweave.sources.offer_files import JsonSource, parse_json_records


def build_field_inventory(files: DataFrame, source: JsonSource) -> DataFrame:
    """Compute counts and first/last seen times per dotted `path` and `json_type` in readable files.

    Nested objects are traversed, but arrays are not. `mapped` indicates whether the path populates
    a column. Counts are pre-aggregated per file in the task that parses it.
    """
    readable_files = parse_json_records(files, source).filter(
        col("records").isNotNull()
    )
    field_counts = readable_files.select(
        "fetched_at", inline(_count_fields(col("body"), source.envelope))
    )
    return field_counts.groupBy(
        lit(source.name).alias("source"), "path", "json_type"
    ).agg(
        F.sum("n_records").alias("n_records"),
        F.count("*").alias("n_files"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        col("path").isin(*source.paths.values()).alias("mapped"),
    )


def _count_fields(body: Column, envelope: str | None) -> Column:
    """Count a file's records per field. Uses a UDF, as SQL cannot traverse arbitrary nesting."""
    # The closure captures only built-in types, so executors need not import this package.
    type_names = {
        str: "string",
        float: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }

    def extract_fields(record: dict) -> set[tuple[str, str]]:
        fields, stack = set(), [("", record)]
        while stack:
            prefix, members = stack.pop()
            for key, value in members.items():
                path = prefix + (
                    key if key.isascii() else key.encode(errors="replace").decode()
                )
                fields.add((path, type_names.get(type(value), "null")))
                if isinstance(value, dict):
                    stack.append((f"{path}.", value))
        return fields

    def count_document_fields(text: str) -> list[tuple[str, str, int]]:
        document = json.loads(text, parse_int=float)
        records = document[envelope] if envelope else document
        counts = Counter(
            field for record in records for field in extract_fields(record)
        )
        return [(*field, count) for field, count in counts.items()]

    @arrow_udf("array<struct<path: string, json_type: string, n_records: long>>")
    def count_fields(bodies: pa.Array) -> pa.Array:
        entry_type = pa.struct(
            {"path": pa.string(), "json_type": pa.string(), "n_records": pa.int64()}
        )
        return pa.array(
            [count_document_fields(text.as_py()) for text in bodies],
            pa.list_(entry_type),
        )

    return count_fields.asNondeterministic()(body)
