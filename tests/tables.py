"""Test helpers for building rows and Parquet tables and comparing results."""

import io
import random
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from jobweave.schemas import OFFER_FIELDS, TABLE_SCHEMAS

DEFAULT_CHANGED_AT = datetime(2025, 5, 1)


def make_offer(offer_id, **fields):
    return {"id": offer_id, **make_row_image(**fields)}


def make_row_image(**fields):
    """Build an offer row image, with unspecified fields set to null."""
    return dict.fromkeys(OFFER_FIELDS) | fields


def make_change(change_id, offer_id, action, old=None, new=None):
    return {
        "change_id": change_id,
        "offre_id": offer_id,
        "action": action,
        "changed_at": DEFAULT_CHANGED_AT,
        "old_row": old,
        "new_row": new,
    }


def rename(change_id, old_name, new_name, offer_id="renamed"):
    old = make_row_image(entreprise_nom=old_name)
    new = make_row_image(entreprise_nom=new_name)
    return make_change(change_id, offer_id, "UPDATE", old, new)


def files(*bodies):
    return [
        {"file_id": n, "fetched_at": DEFAULT_CHANGED_AT, "body": body}
        for n, body in enumerate(bodies, 1)
    ]


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def append_part_file(data_dir, table_name, rows):
    """Append one Parquet part file to a table to simulate a new delivery."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{part_number:04d}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write every table to `data_dir`. Unspecified tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_part_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run `sql` in DuckDB against `data_dir` and return the column names and a multiset of rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{source}')"
            )
        result = connection.sql(sql)
        return list(result.columns), Counter(result.fetchall())


def to_multiset(rows):
    """Convert a DataFrame or a list of tuples to a multiset."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))


def get_physical_plan(df):
    """Return the `explain` output. After an action, it shows the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def jobs_started(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def measure_shuffle_bytes(spark, action):
    """Run `action` and return the total shuffle bytes written by its Spark jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def measure_rows_read(spark, action):
    """Run `action` and count the rows its Spark jobs read from files, including scratch tables."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark, action):
    """Run `action` and return the metrics for each stage of its Spark jobs."""
    with jobs_started(spark) as job_ids:
        action()
    sc = spark.sparkContext
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    status_store = sc._jsc.sc().statusStore()
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return [status_store.lastStageAttempt(stage_id) for stage_id in tracked_stage_ids]


def generate_incompressible_text(seed, length):
    """Generate random hex text that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(length // 2).hex()


def snapshot_store(store):
    """Return a multiset of rows for every table in the store, keyed by table name."""
    snapshot = store.snapshot()
    return {name: to_multiset(snapshot.read(name)) for name in snapshot.names()}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash_once(
    monkeypatch, target, method_name, when=lambda *args: True, afterwards=False
):
    """Make the first matching method call fail before it runs, or just after if `afterwards` is set."""
    original = getattr(target, method_name)
    pending_crashes = [SimulatedCrash("simulated stop")]

    def wrapper(*args, **kwargs):
        if pending_crashes and when(*args):
            crash = pending_crashes.pop()
            if afterwards:
                original(*args, **kwargs)
            raise crash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)
