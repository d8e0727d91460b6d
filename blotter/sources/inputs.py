"""Read input tables from Parquet extracts, a warehouse or the Spark catalog.

A location is either a directory or ``catalog:`` followed by a table name prefix, such as ``catalog:police.``
for the tables in a database. A missing declared column raises an error instead of being filled with nulls.
"""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.runtime import run_concurrently, get_java_class
from blotter.session import apply_job_settings
from blotter.sources.police import CODE_LISTS, LISTED_TABLES
from blotter.sources.spec import MissingColumnsError, TableSpec
from blotter.sources.warehouse import Load, Warehouse

CATALOG = "catalog:"

_FOOTER_THREADS = 64


def read_table(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema, ignoring column name case, column order and extra columns.

    In a directory, a ``Warehouse`` table takes precedence, so every job can also run on a merged master.
    Otherwise the table is read from ``<location>/<name>.parquet``, which may be a file or a directory.
    """
    apply_job_settings(spark)
    if loads := list_stored_loads(spark, location, spec):
        return Warehouse(spark, location).read_loads(spec, loads)
    table_name = get_catalog_table_name(location, spec)
    if spec in LISTED_TABLES and not (
        table_name and spark.catalog.tableExists(table_name)
    ):
        codes = read_table(spark, location, CODE_LISTS).filter(
            F.col("list_name") == spec.name
        )
        return codes.select("code_id", "code_text").toDF(*spec.columns)
    if table_name:
        return spec.conform(spark.table(table_name))
    require_extract_columns(spark, location, spec)
    extract = spark.read.schema(spec.schema).parquet(get_extract_path(location, spec))
    # Spark places partition columns last, so the declared column order may need restoring.
    return extract if extract.columns == list(spec.columns) else spec.conform(extract)


def read_tables(
    spark: SparkSession, location: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read multiple tables from one location, reporting all missing columns in a single error."""
    tables, missing_columns = [], []
    for spec in specs:
        try:
            tables.append(read_table(spark, location, spec))
        except MissingColumnsError as error:
            missing_columns += error.columns
    if missing_columns:
        raise MissingColumnsError(missing_columns)
    return tables


def get_catalog_table_name(location: str, spec: TableSpec) -> str | None:
    """Return the table's name in the Spark catalog, or ``None`` for a non-catalog location."""
    return (
        location.removeprefix(CATALOG) + spec.name
        if location.startswith(CATALOG)
        else None
    )


def list_stored_loads(
    spark: SparkSession, location: str, spec: TableSpec
) -> list[Load]:
    """Return the table's ``Warehouse`` loads at ``location``, or an empty list if there are none."""
    return (
        [] if location.startswith(CATALOG) else Warehouse(spark, location).loads(spec)
    )


def get_extract_path(location: str, spec: TableSpec) -> str:
    """Return the path of the table's Parquet extract."""
    return f"{location.rstrip('/')}/{spec.name}.parquet"


def require_extract_columns(
    spark: SparkSession, location: str, spec: TableSpec
) -> None:
    """Raise if any file in the extract is missing a declared column. Only Parquet footers are read.

    Spark uses one file's schema or the merged schema, and silently returns nulls for columns missing from a file.
    """
    read_footers = get_java_class(
        spark, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readAllFootersInParallel
    hadoop_conf = get_java_class(spark, "org.apache.hadoop.conf.Configuration")(
        spark._jsc.hadoopConfiguration()
    )
    hadoop_conf.setInt("parquet.metadata.read.parallelism", _FOOTER_THREADS)
    path = get_java_class(spark, "org.apache.hadoop.fs.Path")(
        get_extract_path(location, spec)
    )
    for file_status in path.getFileSystem(hadoop_conf).globStatus(path) or []:
        for footer in read_footers(hadoop_conf, file_status, True).toArray():
            schema = (
                footer.getParquetMetadata().getFileMetaData().getSchema().toString()
            )
            file_columns = re.findall(
                r"^  (?:optional|required|repeated) \S+ (\w+)", schema, re.MULTILINE
            )
            spec.require_columns(
                [*file_columns, *re.findall(r"/(\w+)=", footer.getFile().toString())]
            )


def ensure_warehouse_copy(
    spark: SparkSession, data_dir: str, out_dir: str | None, *specs: TableSpec
) -> Warehouse:
    """Copy any missing tables into the warehouse at ``out_dir`` and return the warehouse.

    Jobs modify this copy, never their input. Existing tables retain the data added by earlier runs.
    """
    warehouse = Warehouse(spark, out_dir)

    def copy_if_missing(spec: TableSpec) -> None:
        if not warehouse.exists(spec):
            warehouse.replace(spec, read_table(spark, data_dir, spec))

    run_concurrently(spark, [partial(copy_if_missing, spec) for spec in specs])
    return warehouse
