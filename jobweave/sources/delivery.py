"""Reader for a delivery, which consists of the input files of all four sources."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobweave.operators.frames import ensure_parallelism
from jobweave.sources.delimited_files import event_records, station_records
from jobweave.sources.offer_files import AGENCY, BOARD, json_records
from jobweave.sources.real_files import read_lines, read_loose_files
from jobweave.sources.tables import read_table

# Maps each source to its file table and parser.
_SOURCES = {
    "board": ("board_files", partial(json_records, source=BOARD)),
    "agency": ("agency_files", partial(json_records, source=AGENCY)),
    "events": ("event_files", event_records),
    "stations": ("station_files", station_records),
}


class Layout(StrEnum):
    """Storage layout of the source files."""

    # Four Parquet tables with one file per row.
    TABLES = "tables"
    # Four folders of JSON and CSV files, each of which is parsed as a whole.
    FILES = "files"
    # Four folders of exports of any size, with one record or result page per line. Each line is
    # treated as a separate file, with its line number as `file_id`, which isolates malformed lines.
    LINES = "lines"


@dataclass(frozen=True)
class SourceFileReader:
    """Reader for source files. Each source is opened only when requested.

    `location` contains `board_files`, `agency_files`, `event_files` and `station_files`. For raw
    files, `paths` can override a source's location with a file, folder or glob.
    """

    spark: SparkSession
    location: str
    layout: Layout = Layout.TABLES
    paths: Mapping[str, str] = field(default_factory=dict)

    def files(self, source: str) -> DataFrame:
        """Read a source as (`file_id`, `fetched_at`, `body`) rows, partitioned for parsing."""
        table, _ = _SOURCES[source]
        if self.layout == Layout.TABLES:
            return ensure_parallelism(
                read_table(self.spark, self.location, table), "file_id"
            )
        read = read_lines if self.layout == Layout.LINES else read_loose_files
        return read(self.spark, self.paths.get(source, f"{self.location}/{table}"))

    def records(self, source: str, files_df: DataFrame | None = None) -> DataFrame:
        """Parse records from all files of `source`, or only from `files_df` if provided."""
        _, parser = _SOURCES[source]
        files_df = self.files(source) if files_df is None else files_df
        return parser(files_df, by_line=self.layout == Layout.LINES)

    def offers(self) -> DataFrame:
        """Return the union of both offer sources. Only the job board provides company URLs."""
        return self.records("board").unionByName(
            self.records("agency"), allowMissingColumns=True
        )

    def events(self) -> DataFrame:
        return self.records("events")

    def stations(self) -> DataFrame:
        return self.records("stations")
