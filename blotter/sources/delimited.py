"""Write CSV extracts and ingest them against a declared schema, quarantining invalid records."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.conditions import concat_matching_names, all_not_null
from blotter.functions.text import empty_to_null
from blotter.operators.constraints import type_violation_conditions
from blotter.runtime import checkpoint_dataframe, job
from blotter.sources.loading import replace_tables
from blotter.sources.police import MASTER_TABLES, REGISTER, SOURCE_TABLES, TEXT
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse

# RFC 4180 quoting with a header row. Leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Corrupt record column: holds the raw text of a record with too few or too many fields.
MALFORMED = "malformed_record"


class IngestResult(NamedTuple):
    """Persisted ingestion output: valid records cast to the schema and invalid records as raw strings."""

    accepted: DataFrame
    quarantined: DataFrame


def write_extract(df: DataFrame, extract_dir: str) -> None:
    """Write CSV files to a new directory, with nulls as empty fields."""
    df.write.options(**CSV_DIALECT).csv(extract_dir)


def read_extract(spark: SparkSession, extract_dir: str, spec: TableSpec) -> DataFrame:
    """Read CSV fields as strings, listing the columns that violate the schema in ``bad_columns``.

    A header that differs from the declared columns is an error. Quoted values may contain line breaks, so files
    are not splittable: deliver large tables as multiple files.
    """
    string_spec = TableSpec(spec.name, dict.fromkeys([*spec.columns, MALFORMED], TEXT))
    reader = spark.read.schema(string_spec.schema).options(**CSV_DIALECT)
    raw_df = reader.csv(
        extract_dir,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=MALFORMED,
    )
    records = raw_df.select(
        *(empty_to_null(name).alias(name) for name in string_spec.columns)
    )
    return records.withColumn(
        "bad_columns",
        concat_matching_names(
            {**type_violation_conditions(spec), MALFORMED: all_not_null(MALFORMED)}
        ),
    )


def ingest_extract(
    warehouse: Warehouse, extract_dir: str, spec: TableSpec
) -> IngestResult:
    """Write valid records to the table and invalid ones to ``<table>_quarantine``, parsing the files only once."""
    records = checkpoint_dataframe(read_extract(warehouse.spark, extract_dir, spec))
    quarantine_spec = TableSpec.like(f"{spec.name}_quarantine", records)
    is_invalid = all_not_null("bad_columns")
    replace_tables(
        warehouse,
        {
            spec: records.filter(~is_invalid),
            quarantine_spec: records.filter(is_invalid),
        },
    )
    return IngestResult(warehouse.read(spec), warehouse.read(quarantine_spec))


def try_cast_columns(spec: TableSpec) -> list[Column]:
    """Return expressions that cast quarantined columns to their declared types, yielding null on failure."""
    return [
        F.col(name).try_cast(data_type).alias(name)
        for name, data_type in spec.columns.items()
    ]


@job
def ingest_csv(
    spark: SparkSession,
    extract_dir: str,
    out_dir: str | None = None,
    table: str = REGISTER.name,
) -> DataFrame:
    """Load a source or master table from a CSV directory and return every record with its ``bad_columns``.

    Load tables into the same ``out_dir`` to use it as an input location for the batch jobs.
    """
    specs = {spec.name: spec for spec in (*SOURCE_TABLES, *MASTER_TABLES)}
    if table not in specs:
        raise ValueError(f"unknown table {table!r}; choose one of {', '.join(specs)}")
    accepted, quarantined = ingest_extract(
        Warehouse(spark, out_dir), extract_dir, specs[table]
    )
    typed_quarantined = quarantined.select(
        *try_cast_columns(specs[table]), "bad_columns"
    )
    return accepted.unionByName(typed_quarantined, allowMissingColumns=True)
