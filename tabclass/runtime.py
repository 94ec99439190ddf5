"""Spark session utilities: shared scratch space, lineage truncation and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")

_MIN_SPLIT_BYTES = 4 * 1024**2
_MIN_CPU_BOUND_TASK_BYTES = 256 * 1024
_LOW_DISK_USAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a local session may fall back to a temporary folder of this machine.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="tabclass-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/tabclass/{prefix}-{uuid.uuid4().hex}"


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Clone the session and apply config overrides without affecting the original."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in conf_overrides.items():
        session.conf.set(key, value)
    return session


def with_low_disk_usage(rows: DataFrame) -> DataFrame:
    """Rebind the DataFrame to a cloned session tuned for long chains of `stored` steps.

    Spark deletes each step's shuffle files when it finishes instead of waiting for garbage
    collection, and writes Parquet with stronger compression.
    """
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        return clone_session(spark, _LOW_DISK_USAGE_SETTINGS).table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a stored table."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table that is too small to give every core a file split.

    Spark sizes splits for scanning, but scoring and compression cost far more per byte.
    Large tables are returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_bytes = size_in_bytes(rows)
    n_partitions = min(n_cores, n_bytes // _MIN_CPU_BOUND_TASK_BYTES)
    return (
        rows.repartition(n_partitions)
        if n_partitions > 2 * max(1, n_bytes // _MIN_SPLIT_BYTES)
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block and unpersist it on exit."""
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rows.unpersist()


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, overwriting any existing data, and read it back.

    Defaults to a new path in the shared folder. Unlike a cache, the result survives executor
    loss and gives the optimizer an accurate size.
    """
    spark = rows.sparkSession
    path = path or new_work_folder(spark, "table")
    rows.write.parquet(path, mode="overwrite")
    return spark.read.schema(rows.schema).parquet(path)


def create_report_table(
    spark: SparkSession, records: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local records, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    columns = {
        name: [record[i] for record in records] for i, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = 8,
) -> list[Result]:
    """Run a Spark action per item, up to `limit` at once, and return the results in order.

    The threads inherit the caller's job group and tags. A failure cancels pending items.
    """
    pool = ThreadPoolExecutor(max_workers=limit)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
