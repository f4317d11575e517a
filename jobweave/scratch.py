"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from jobweave.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    If none is configured, local sessions fall back to a temporary folder and others raise an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="jobweave-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, *, outlive_scope: bool = False) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope` or Spark exits.

    Set `outlive_scope` for files that executors fetch at startup, to keep them until Spark exits.
    """
    parent = Folder(spark, get_shared_folder(spark))
    name = f"jobweave-{uuid.uuid4().hex}"
    scratch_path = parent.hadoop_path(name)
    parent.file_system.mkdirs(scratch_path)
    scope = _cleanup.get()
    if scope is None or outlive_scope:
        parent.file_system.deleteOnExit(scratch_path)
    else:
        scope.callback(parent.file_system.delete, scratch_path, True)
    return parent.path(name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that long-running streams do not leak them."""
    with ExitStack() as scope:
        scope.callback(_cleanup.reset, _cleanup.set(scope))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using the `spark` session if given.

    This truncates the lineage. Unlike caching, it also allows downstream column pruning and gives
    the planner accurate size statistics, which determine whether the table is broadcast.
    """
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
