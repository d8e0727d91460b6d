"""Examples of reading and writing tables with ``blotter.sources``. Writes go to a new scratch location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cases import is_closed_case, filter_valid_cases
from blotter.integration.steps import (
    WITNESS_MATCH_COLUMNS,
    as_witnesses,
    select_reporter_links,
)
from blotter.mart.dimensions import dim_time, get_report_times, generate_sample_facts
from blotter.mart.tables import DIM_TIME
from blotter.operators.aggregates import row_counts
from blotter.sources import police
from blotter.sources.inputs import read_table, read_tables, ensure_warehouse_copy
from blotter.sources.loading import insert_missing
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse


def full_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """``read_table``: read the register with its declared schema."""
    return read_table(spark, data_dir, police.REGISTER)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_counts``: count the rows in each of the fourteen source and master tables."""
    tables = (*police.SOURCE_TABLES, *police.MASTER_TABLES)
    return row_counts(
        row_count={spec.name: read_table(spark, data_dir, spec) for spec in tables}
    )


def stored_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """``TableSpec.like``: create a table from a query result."""
    open_cases = filter_valid_cases(read_table(spark, data_dir, police.CRIME)).filter(
        ~is_closed_case()
    )
    return Warehouse(spark).replace(
        TableSpec.like("open_cases", open_cases), open_cases
    )


def declared_report_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Warehouse.create``: create an empty table, then append rows, conforming them to its declared schema."""
    warehouse = Warehouse(spark)
    log_spec = TableSpec(
        "report_log", {"crime_id": police.INT, "reported_date": "date"}
    )
    warehouse.create(log_spec)
    warehouse.append(log_spec, read_table(spark, data_dir, police.REGISTER))
    return warehouse.read(log_spec)


def statements_with_bare_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Warehouse.insert``: insert values by position into two named columns, leaving the others null."""
    master = ensure_warehouse_copy(spark, data_dir, None, police.STATEMENT)
    links = select_reporter_links(read_table(spark, data_dir, police.REGISTER))
    master.insert(police.STATEMENT, ["s_reported_crime_id", "d_witness_id"], links)
    return master.read(police.STATEMENT)


def inserted_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``insert_missing``: return the reporters inserted as witnesses by a null-safe merge on name and address."""
    master = ensure_warehouse_copy(spark, data_dir, None, police.WITNESS)
    candidates = as_witnesses(read_table(spark, data_dir, police.REPORTER))
    return insert_missing(
        master, police.WITNESS, candidates, WITNESS_MATCH_COLUMNS, null_safe=True
    )


def rebuilt_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Warehouse.replace``: overwrite the time dimension using only valid cases, restarting its keys at 1."""
    mart = Warehouse(spark)
    crimes = read_table(spark, data_dir, police.CRIME)
    mart.replace(DIM_TIME, dim_time(crimes))
    mart.replace(DIM_TIME, dim_time(filter_valid_cases(crimes)))
    return mart.read(DIM_TIME)


def sizes_after_dropping_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Warehouse.drop``: return row counts after dropping both link tables, only one of which exists."""
    master = ensure_warehouse_copy(
        spark, data_dir, None, police.WITNESS, police.STATEMENT
    )
    master.drop(police.STATEMENT, police.ALLOCATION)
    tables = (police.WITNESS, police.STATEMENT, police.ALLOCATION)
    table_counts = row_counts(
        row_count={spec.name: master.read_or_empty(spec) for spec in tables}
    )
    return table_counts.withColumn(
        "is_stored", F.col("table_name").isin(master.table_names())
    )


def full_size_sample_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """``generate_sample_facts``: generate as many fact rows as there are master crimes, to load test the mart."""
    crimes, stations, crime_types = read_tables(
        spark, data_dir, police.CRIME, police.STATION, police.CRIME_TYPE
    )
    return generate_sample_facts(
        spark,
        get_report_times(crimes).count(),
        stations.count(),
        crime_types.count(),
        crimes.count(),
    )
