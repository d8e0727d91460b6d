"""What every job needs from the running application: settings, shared scratch space and concurrency."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.java_gateway import JavaClass
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from blotter.session import apply_job_settings

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
# What Spark assumes for a frame of unknown size. A higher estimate says no more than that.
UNKNOWN_BYTES = 2**63 - 1

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark an entry point ``(spark, location, ...)``: it gets the job settings and a command-line name."""

    @functools.wraps(function)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        apply_job_settings(spark)
        return function(spark, *args, **kwargs)

    JOBS[function.__name__] = run
    return run


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """A class of the session's JVM. Reaching it package by package would cost a failed search at every dot."""
    return JavaClass(name, spark.sparkContext._gateway._gateway_client)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach. Only a local session may do without the setting."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """A location in the shared folder that nothing has used before."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/blotter-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder, so that a lost executor cannot change or lose its rows.

    Spark sizes a join as the product of its sides, and a checkpoint inherits that estimate. In a loop its digits
    would multiply with every pass until the number filled the memory, so one above ``UNKNOWN_BYTES`` is dropped.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    stored = df.checkpoint()
    if estimate_size_in_bytes(stored) <= UNKNOWN_BYTES:
        return stored
    rows = stored._jdf.queryExecution().toRdd()
    schema = stored._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rows, schema, False), spark
    )


def estimate_size_in_bytes(df: DataFrame) -> int:
    """The size that Spark plans with, before it has seen any row of ``df``."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions side by side, so that small tables do not queue behind large ones.

    Results come back in the order given. If an action fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
