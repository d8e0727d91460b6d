"""Helpers for running vectorised Python in Spark tasks on size-limited Arrow batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.session import apply_job_settings

# One output batch in columnar form: a list, numpy array or Arrow array per column.
Columns = Sequence[Sequence]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Default environment for Python workers. Values set under spark.executorEnv take precedence.
WORKER_ENVIRONMENT = {
    # Local workers import the package from this path; cluster workers get it through --py-files.
    "PYTHONPATH": str(Path(__file__).resolve().parents[2]),
    # Spark already runs one task per core.
    "TOKENIZERS_PARALLELISM": "false",
    # Workers are reused across tasks, so Arrow and numpy share one allocator that releases large arrays to the OS.
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(4 * 2**20),
    "MALLOC_TRIM_THRESHOLD_": str(16 * 2**20),
}


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    In a chain of checkpointed steps, only one step's shuffle files are then on disk at a time.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def with_computed_columns(
    df: DataFrame, input_col: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to ``input_col``.

    Only ``input_col`` is sent to Python, so the other columns may have any type and are pruned as usual.
    """
    spark_schema, arrow_schema = _prepare_session_and_schema(df.sparkSession, schema)

    @F.arrow_udf(spark_schema)
    def compute_udf(values: pa.Array) -> pa.Array:
        return _to_record_batch(func(values), arrow_schema).to_struct_array()

    # Wrap the UDF in a generator (explode) so Spark does not re-evaluate it for a filter on its result.
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, F.explode(F.array(compute_udf(input_col))))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def filter_by(
    df: DataFrame, input_col: Column, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows with a vectorised ``predicate`` on ``input_col``, preserving all columns."""
    mask_col = temp_column_name()
    flagged_df = with_computed_columns(
        df, input_col, lambda values: [predicate(values)], f"{mask_col} boolean"
    )
    return flagged_df.where(F.col(mask_col)).drop(mask_col)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and return the resulting rows."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of non-empty batches and return the resulting rows."""
    spark_schema, arrow_schema = _prepare_session_and_schema(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each sorted group. Keys must be integers, and the caller must limit group sizes.

    Unlike ``applyInArrow``, this sorts the rows within each group and sends many small groups in one batch.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        group_batches, current_key = [], None
        for key, batch in split_batches_by_key(batches, keys):
            if group_batches and key != current_key:
                yield from func(pa.Table.from_batches(group_batches))
                group_batches = []
            group_batches.append(batch)
            current_key = key
        if group_batches:
            yield from func(pa.Table.from_batches(group_batches))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches wherever one of the integer ``keys`` changes, yielding ``(key, slice)`` pairs."""
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        starts = [
            0,
            *(np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1),
        ]
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield tuple(key_values[start].tolist()), batch.slice(start, end - start)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(*column) for column in zip(columns, schema.types, strict=True)],
        schema=schema,
    )


def _prepare_session_and_schema(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    """Configure the session for Python tasks and parse the DDL ``schema`` into Spark and Arrow schemas."""
    apply_job_settings(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    for name, value in WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return spark_schema, to_arrow_schema(
        spark_schema, prefers_large_types=use_large_types
    )
