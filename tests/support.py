"""Helpers for building small DataFrames, comparing results and injecting job failures."""

import contextlib
import hashlib
import itertools
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.runtime import run_concurrently
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse
from tests.records import Rows, write_extracts

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def make_df(spark: SparkSession, schema: TableSpec | str, rows: Rows = ()) -> DataFrame:
    """Build a DataFrame with the given schema, padding short rows with nulls."""
    struct = StructType.fromDDL(
        schema.schema if isinstance(schema, TableSpec) else schema
    )
    records = [dict(zip(struct.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def bag(rows: DataFrame | Rows) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def result_of(
    spark: SparkSession, folder: Path, job: Callable, tables: Mapping[TableSpec, Rows]
) -> Counter:
    """Write ``tables`` to ``folder``, run the job and return its rows as a multiset. Omitted tables are empty."""
    return bag(job(spark, write_extracts(folder, tables)))


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with each extract in ``data_dir`` registered as a view."""
    # Import locally: streaming callback threads keep this module alive past shutdown, so DuckDB would report a leak.
    import duckdb

    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def get_expected_rows(data_dir: str, sql: str) -> Counter:
    """Run ``sql`` in DuckDB and return the rows as a multiset."""
    with connect_duckdb(data_dir) as connection:
        return bag(connection.sql(sql).fetchall())


def assert_matches_sql(
    spark: SparkSession, query: Callable, sql: str, data_dirs: Sequence[str]
) -> None:
    """Run the query on all datasets concurrently and assert that its columns, types and rows match DuckDB's."""

    def check_dataset(data_dir: str) -> None:
        result_df = query(spark, data_dir)
        assert_scalable(result_df)
        with connect_duckdb(data_dir) as connection:
            expected = connection.sql(sql)
            assert result_df.dtypes == [
                (name, _SPARK_TYPES[str(dtype)])
                for name, dtype, *_ in expected.description
            ]
            assert bag(result_df) == bag(expected.fetchall()), data_dir

    run_concurrently(
        spark, [partial(check_dataset, data_dir) for data_dir in data_dirs]
    )


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested-loop join, row-at-a-time Python UDF or unpartitioned window."""
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    ), plan


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of rows written by its shuffles."""
    return _sum_stage_metric(spark, action, lambda stage: stage.shuffleWriteRecords())


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of rows read by its table scans."""
    return _sum_stage_metric(spark, action, lambda stage: stage.inputRecords())


def _sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], get_metric: Callable
) -> int:
    context = spark.sparkContext._jsc.sc()

    def iter_stage_metrics() -> Iterator[tuple[int, int]]:
        """Yield ``(stage_id, metric_value)`` pairs, most recent stage first."""
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            stage = stages.next()
            yield stage.stageId(), get_metric(stage)

    last_stage_id, _ = next(iter_stage_metrics(), (-1, 0))
    action()
    return sum(
        value
        for _, value in itertools.takewhile(
            lambda stage: stage[0] > last_stage_id, iter_stage_metrics()
        )
    )


def hash_parquet_files(folder: str) -> dict[str, str]:
    """Return the SHA-256 digest of every Parquet file under ``folder``, keyed by path."""
    files = filter(Path.is_file, Path(folder).rglob("*.parquet"))
    return {str(path): hashlib.sha256(path.read_bytes()).hexdigest() for path in files}


@contextlib.contextmanager
def stopping_at(table: str, write_number: int = 1) -> Iterator[None]:
    """Fail the given write to ``table`` after its data files are written but before they are committed."""
    original_save = Warehouse._save
    write_counts = Counter()

    def save_or_fail(
        warehouse: Warehouse, spec: TableSpec, rows: DataFrame, path: str
    ) -> None:
        write_counts[spec.name] += 1
        if spec.name == table and write_counts[table] == write_number:
            rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            ).parquet(path)
            raise SimulatedJobFailure(f"stopped while writing {table}")
        original_save(warehouse, spec, rows, path)

    with mock.patch.object(Warehouse, "_save", save_or_fail):
        yield
