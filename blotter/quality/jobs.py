"""Entry points for the data quality checks. ``data_dir`` contains the tables to check."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.mart import tables as mart
from blotter.mart.staging import CRIMETYPE_FEED, STATION_FEED, STATUS_FEED
from blotter.operators.aggregates import union_by_name
from blotter.quality import checks
from blotter.quality.enforcement import enforce_keys
from blotter.quality.profile import profile_columns
from blotter.runtime import run_concurrently, job
from blotter.sources.inputs import read_table, read_tables
from blotter.sources.loading import ConstraintError, load_checked
from blotter.sources.police import (
    AREA,
    CRIME,
    CRIME_TYPE,
    INT,
    LISTED_TABLES,
    MASTER_TABLES,
    SOURCE_TABLES,
    STATION,
    TEXT,
)
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse
from blotter.star.tables import TEXT_WIDTH


@job
def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in all eight master tables."""
    return checks.find_primary_key_violations(
        {spec: read_table(spark, data_dir, spec) for spec in MASTER_TABLES}
    )


@job
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values in the master tables, with a row count for each."""
    return checks.find_foreign_key_violations(
        {spec: read_table(spark, data_dir, spec) for spec in MASTER_TABLES}
    )


@job
def enforce_master_keys(
    spark: SparkSession, master_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the master with primary and foreign keys enforced, quarantine invalid rows, and count them by reason."""
    master = {spec: read_table(spark, master_dir, spec) for spec in MASTER_TABLES}
    return enforce_keys(master, Warehouse(spark, out_dir))


@job
def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master crimes missing a value required by the star schema's fact table."""
    return checks.find_incomplete_crimes(read_table(spark, data_dir, CRIME))


@job
def check_text_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master strings that exceed the column length limits of the mart or star schema."""
    return checks.find_length_violations(
        *read_tables(spark, data_dir, STATION, AREA, CRIME_TYPE, CRIME)
    )


@job
def check_case_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cases whose status and dates contradict each other."""
    return checks.find_inconsistent_dates(read_table(spark, data_dir, CRIME))


@job
def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five large source tables to assess the data before a merge."""
    return union_by_name(
        profile_columns(read_table(spark, data_dir, spec)).select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec in SOURCE_TABLES
        if spec not in LISTED_TABLES
    )


@job
def checked_table_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Try loading valid master rows into tables with mart and star schema constraints, and report rejected loads."""
    warehouse = Warehouse(spark, out_dir)
    stations, crime_types, crimes = read_tables(
        spark, data_dir, STATION, CRIME_TYPE, CRIME
    )
    valid_stations = STATION_FEED.split(stations).good.select(
        "station_id", "station_name"
    )
    cleaned_types = CRIMETYPE_FEED.cleaned(crime_types)
    trial_loads = [
        ("mart_station", valid_stations, mart.DIM_STATION.widths["station_name"]),
        ("star_station", valid_stations, TEXT_WIDTH),
        ("mart_crimetype", cleaned_types, mart.DIM_CRIMETYPE.widths["crime_type_desc"]),
        ("star_crimetype", cleaned_types, TEXT_WIDTH),
        ("star_crime", STATUS_FEED.split(crimes).good, TEXT_WIDTH),
    ]
    return union_by_name(
        run_concurrently(
            spark,
            [partial(_try_load, warehouse, *load_args) for load_args in trial_loads],
        )
    )


def _try_load(
    warehouse: Warehouse, target: str, rows: DataFrame, width: int
) -> DataFrame:
    """Try loading (id, text) rows into a new, empty table, and return a one-row summary of the result."""
    spec = TableSpec(
        target, {"id": INT, "text": TEXT}, primary_key=("id",), widths={"text": width}
    )
    warehouse.create(spec)
    try:
        findings = load_checked(warehouse, spec, rows.toDF(*spec.columns))
    except ConstraintError as exc:
        findings = exc.findings
    return warehouse.read(spec).agg(
        F.lit(target).alias("target"),
        F.lit(findings.offered_rows).cast("long").alias("offered_rows"),
        F.lit(findings.key_violations).cast("long").alias("key_violations"),
        F.lit(findings.fit_violations).cast("long").alias("width_violations"),
        F.lit(findings.refused).alias("refused"),
        F.count("*").alias("stored_rows"),
    )
