"""Parsers for the two delimited sources: event exports and station traffic figures.

Spark's CSV reader applies one schema to all files by position and does not number records. Column
order varies between these files, and record order determines which duplicate is kept. Each file
is therefore parsed against its own header by Python's CSV parser, in Arrow batches.
Exports with one record per line are instead parsed line by line with native Spark functions.
"""

import csv
import io
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    col,
    from_csv,
    get,
    length,
    lit,
    ltrim,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from jobweave.functions.dates import parse_iso_date
from jobweave.operators.joins import lookup
from jobweave.scratch import materialize
from jobweave.sources.records import explode_records

# Matches zero or more complete fields followed by a quoted field that is still open at line end.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^{separator}]*+{separator})*+"(?:[^"]++|"")*+\z'
)


@dataclass(frozen=True)
class DelimitedSource:
    """A delimited text source. `headers` maps each output column to its name in the file header."""

    name: str
    separator: str
    headers: Mapping[str, str]


EVENTS = DelimitedSource(
    "events",
    ",",
    {
        "id": "events.results.id",
        "nom": "events.results.name",
        "timezone": "events.results.timezone",
        "url": "events.results.tickets_url",
        "date_debut": "events.results.start_date",
        "categorie": "suggested_categories[0].name",
    },
)

STATIONS = DelimitedSource(
    "stations",
    ";",
    {
        "station": "Station",
        "trafic": "Trafic",
        "correspondance1": "Correspondance_1",
        "correspondance2": "Correspondance_2",
        "correspondance3": "Correspondance_3",
        "correspondance4": "Correspondance_4",
        "correspondance5": "Correspondance_5",
        "ville": "Ville",
    },
)


def event_records(files: DataFrame, by_line: bool = False) -> DataFrame:
    """Parse event exports. Start dates not in yyyy-MM-dd format become null."""
    records = delimited_records(files, EVENTS, by_line)
    return records.withColumn("date_debut", parse_iso_date(col("date_debut")))


def station_records(files: DataFrame, by_line: bool = False) -> DataFrame:
    """Parse station files. Traffic is cast to long (null if invalid); line names stay strings."""
    traffic = col("trafic")
    parsed_traffic = when(traffic.rlike(r"\A[0-9]{1,18}\z"), traffic.try_cast("long"))
    return delimited_records(files, STATIONS, by_line).withColumn(
        "trafic", parsed_traffic
    )


def delimited_records(
    files: DataFrame, source: DelimitedSource, by_line: bool = False
) -> DataFrame:
    """Parse delimited files into records with string columns. Also supports streaming input.

    Quoted fields may contain separators, line breaks and doubled quotes. Blank lines are skipped,
    and empty or missing fields become null. A file whose header lacks a column is unreadable.
    """
    if by_line:
        parsed = _parse_lines(files, source)
    else:
        parsed = files.withColumn("records", _make_parser(source)("body"))
    columns = {
        column: get("record", index) for index, column in enumerate(source.headers)
    }
    return explode_records(parsed, source.name).withColumns(columns).drop("record")


def _parse_lines(lines: DataFrame, source: DelimitedSource) -> DataFrame:
    """Parse each non-header line into `records`, which is null if a quote is left unclosed."""

    def parse_fields(text: Column, num_fields: int) -> Column:
        schema = StructType(
            [StructField(f"cell_{n}", StringType()) for n in range(num_fields)]
        )
        options = {"sep": source.separator, "escape": '"', "maxColumns": "1000000"}
        row = array(from_csv(text, schema.simpleString(), options))
        return transform(
            row, lambda parsed: array(*(parsed[name] for name in schema.names))
        )[0]

    first_lines = lines.groupBy("path").agg(
        F.min(struct("file_id", "body")).alias("first")
    )
    first_lines = materialize(first_lines.select("path", "first.*"))
    separator_count = length("body") - length(replace("body", lit(source.separator)))
    max_fields = (first_lines.agg(F.max(separator_count)).first()[0] or 0) + 1
    header_names = parse_fields(ltrim("body", lit("\N{BYTE ORDER MARK}")), max_fields)
    positions = array(
        *(array_position("titles", name) for name in source.headers.values())
    )
    headers = first_lines.withColumn("titles", header_names).select(
        "path",
        col("file_id").alias("header_line"),
        positions.cast("array<int>").alias("places"),
    )
    headers = materialize(headers.filter(array_min("places") > 0))

    data_lines = lookup(lines, headers, "path").filter("NOT file_id <=> header_line")
    record = transform(
        array(parse_fields(col("body"), max_fields)),
        lambda row: transform("places", lambda n: when(row[n - 1] != "", row[n - 1])),
    )
    quotes_closed = ~col("body").rlike(
        _UNCLOSED_QUOTE_PATTERN.format(separator=source.separator)
    )
    return data_lines.withColumn(
        "records", when(col("places").isNotNull() & quotes_closed, record)
    )


def _make_parser(source: DelimitedSource) -> Callable[[str], Column]:
    """Build a UDF that parses a file body and returns the mapped fields of each record."""
    # The closure captures only built-in types, so executors need not import this package.
    separator = source.separator
    required_headers = list(source.headers.values())

    def parse_body(body: str | None) -> list[list[str | None]] | None:
        buffer = io.StringIO(
            (body or "").removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        rows = filter(None, csv.reader(buffer, delimiter=separator))
        header = next(rows, [])
        if not set(required_headers).issubset(header):
            return None
        indices = [header.index(name) for name in required_headers]
        return [[(n < len(row) and row[n]) or None for n in indices] for row in rows]

    @arrow_udf(ArrayType(ArrayType(StringType())))
    def parse_delimited(bodies: pa.Array) -> pa.Array:
        csv.field_size_limit(2**31 - 1)
        records = [parse_body(body.as_py()) for body in bodies]
        return pa.array(records, pa.list_(pa.list_(pa.string())))

    return parse_delimited
