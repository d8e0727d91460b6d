"""Read incoming files as a stream and write each micro-batch with exactly-once semantics."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.inputs import (
    get_catalog_table_name,
    get_extract_path,
    require_extract_columns,
)
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse

# Called with a micro-batch and the idempotency tag to use for all writes derived from it.
BatchWriter = Callable[[DataFrame, str], None]

# About 1 TB at typical file sizes. Each micro-batch reads the Parquet footers of the tables it is compared against.
FILES_PER_BATCH = 10_000


def read_table_stream(
    spark: SparkSession,
    location: str,
    spec: TableSpec,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the table at ``location`` as a stream. New extract files must land in the ``<name>.parquet`` directory."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if table_name := get_catalog_table_name(location, spec):
        spec.require_columns(spark.table(table_name).columns)
        return spec.conform(reader.table(table_name))
    require_extract_columns(spark, location, spec)
    # Spark requires a literal streaming path to be a directory. An exact-match glob also accepts a single file.
    parent_dir, _, basename = re.sub(
        r"([\\*?\[\]{}])", r"\\\1", get_extract_path(location, spec)
    ).rpartition("/")
    return reader.schema(spec.schema).parquet(f"{parent_dir}/{{{basename}}}")


def process_available_batches(
    stream: DataFrame, warehouse: Warehouse, name: str, write_batch: BatchWriter
) -> None:
    """Pass all data that has arrived since the last call to ``write_batch`` in micro-batches, then stop.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch id. Its tag is therefore
    unchanged, so the warehouse skips writes that were already committed. The checkpoint is stored in the
    warehouse because it is only valid together with the tables there.
    """
    query = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: write_batch(
                df, f"{get_stream_tag_prefix(name)}{batch_id}"
            )
        )
        .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_stream_tag_prefix(name: str) -> str:
    """Return the tag prefix shared by all loads written by the named stream."""
    return f"stream.{name}.batch."
