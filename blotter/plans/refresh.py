"""Full and incremental warehouse loads."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.integration.rules import load_rules
from blotter.operators.aggregates import union_by_name, row_counts
from blotter.plans.integration import merge_source
from blotter.plans.mart import build_mart
from blotter.plans.star import build_star
from blotter.runtime import job
from blotter.sources.inputs import ensure_warehouse_copy
from blotter.sources.police import CRIME, MASTER_TABLES
from blotter.sources.warehouse import Warehouse
from blotter.star.increment import load_star_incrementally
from blotter.star.load import StarInputs, get_load_watermark
from blotter.star.tables import REJECTED_CRIME, STAR_TABLES


@job
def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Merge the source into the master, rebuild the mart and star schema, and report each table's row count.

    The layers are stored in ``master``, ``mart`` and ``star`` under ``warehouse_dir``. If the merge fails, the
    existing mart and star schema are unchanged; call again with the same ``run_id`` to resume.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    master = merge_source(
        spark, source_dir, warehouse.master.location, run_id, load_rules(rules_file)
    ).master
    counts_by_layer = {
        "master": row_counts(
            row_count={spec.name: master.read(spec) for spec in MASTER_TABLES}
        ),
        "mart": build_mart(spark, master.location, warehouse.location),
        "star": build_star(spark, master.location, warehouse.location),
    }
    return union_by_name(
        counts.select(F.lit(layer).alias("layer"), "table_name", "row_count")
        for layer, counts in counts_by_layer.items()
    )


@job
def update_star(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Merge the source, incrementally load the new crimes into the star schema, and report rows added per table.

    This is a low-cost load to run between full refreshes. It also picks up crimes appended by earlier merges or
    streams. The star schema is built first if it is missing or predates a rewrite of the master crime table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    rules = load_rules(rules_file)
    master = ensure_warehouse_copy(
        spark, source_dir, warehouse.master.location, *MASTER_TABLES
    )
    star = warehouse.star
    if (get_load_watermark(star) or 0) < master.loads(CRIME)[0].number:
        build_star(spark, master.location, warehouse.location)
    merge_source(spark, source_dir, master.location, run_id, rules)

    inputs = StarInputs.read(spark, master.location)
    watermark = get_load_watermark(star)
    added_rows = {
        spec: star.read_loads(spec, []) for spec in (*STAR_TABLES, REJECTED_CRIME)
    }
    for load in master.loads(CRIME):
        if load.number > watermark:
            increment = replace(
                inputs, crimes=master.read_loads(CRIME, [load]), last_load=load.number
            )
            added_rows = {
                spec: added_rows[spec].union(df)
                for spec, df in load_star_incrementally(star, increment).items()
            }
    return row_counts(
        rows_added={spec.name: df for spec, df in added_rows.items()},
        rows_after={spec.name: star.read(spec) for spec in added_rows},
    )
