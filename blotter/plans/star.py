"""Full rebuild of the star schema from the master."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.conditions import recode
from blotter.operators.aggregates import row_counts
from blotter.runtime import run_concurrently, job
from blotter.sources.loading import replace_tables
from blotter.sources.warehouse import Warehouse
from blotter.star import tables
from blotter.star.admission import validate_crime_types, validate_stations
from blotter.star.load import StarInputs, load_star

_REJECT_TABLES = {
    tables.FACT_CRIME: tables.REJECTED_CRIME,
    tables.DIM_STATION: tables.REJECTED_STATION,
    tables.DIM_CRIMETYPE: tables.REJECTED_CRIMETYPE,
}


@job
def build_star(
    spark: SparkSession, master_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Drop, recreate and load the star schema in ``<warehouse_dir>/star``; report row, reject and violation counts.

    Master rows that would violate a constraint go to reject tables with the reason. Every table is still validated
    before it is written, and a failed check aborts the build, leaving that table empty.
    """
    star = Warehouse(spark, warehouse_dir).star
    inputs = StarInputs.read(spark, master_dir)
    star.drop(
        tables.CRIME_TYPE_BRIDGE,
        tables.FACT_CRIME,
        *tables.DIMENSIONS,
        *_REJECT_TABLES.values()
    )
    run_concurrently(spark, [partial(star.create, spec) for spec in tables.STAR_TABLES])

    rejects = {
        tables.REJECTED_STATION: validate_stations(inputs.stations).rejected,
        tables.REJECTED_CRIMETYPE: validate_crime_types(inputs.crime_types).rejected,
    }
    load_task = partial(load_star, star, inputs, keep_rejects=True)
    load_result, _ = run_concurrently(
        spark, [load_task, partial(replace_tables, star, rejects)]
    )

    counts = row_counts(
        row_count={spec.name: star.read(spec) for spec in tables.STAR_TABLES},
        rejected_rows={
            spec.name: star.read(reject_spec)
            for spec, reject_spec in _REJECT_TABLES.items()
        },
    )
    violations = {
        spec.name: findings.violations
        for spec, findings in load_result.findings.items()
    }
    return counts.withColumn(
        "violations", recode("table_name", violations).cast("long")
    )
