"""Entry points for the matching and clustering jobs. ``data_dir`` holds the input tables."""

from pyspark.sql import DataFrame, SparkSession

from blotter.matching import groups, witnesses
from blotter.runtime import checkpoint_dataframe, job
from blotter.sources.inputs import read_table, read_tables
from blotter.sources.police import OFFENCE, REPORTER, STATEMENT, WITNESS
from blotter.sources.warehouse import Warehouse


@job
def merge_duplicate_witnesses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each person's witness ids into the lowest, rewrite witnesses and statements, and return the id mapping.

    Existing tables in ``out_dir`` take precedence over the inputs, so previously merged data is preserved.
    """
    warehouse = Warehouse(spark, out_dir)
    witness_df, statement_df = (
        (
            warehouse.read(spec)
            if warehouse.exists(spec)
            else read_table(spark, data_dir, spec)
        )
        for spec in (WITNESS, STATEMENT)
    )
    id_mapping = checkpoint_dataframe(
        witnesses.find_duplicate_witnesses(witness_df, statement_df)
    )
    # Write statements first: a failure between the writes then leaves no orphans, and a rerun finishes the job.
    warehouse.replace(
        STATEMENT, witnesses.remap_statement_witnesses(statement_df, id_mapping)
    )
    warehouse.replace(WITNESS, witnesses.deduplicate_witnesses(witness_df, id_mapping))
    return id_mapping


@job
def fuzzy_witness_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporters whose name is one or two edits away from that of a witness at the same address."""
    return witnesses.find_nearest_witnesses(
        *read_tables(spark, data_dir, REPORTER, WITNESS)
    )


@job
def reporter_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reporter ids that belong to the same person across address changes and re-registrations."""
    return groups.cluster_reporters(read_table(spark, data_dir, REPORTER))


@job
def offence_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical spelling for each cluster of offence types that differ by typos."""
    return groups.cluster_spellings(read_table(spark, data_dir, OFFENCE))


@job
def linked_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster crimes that are directly or transitively linked by shared witnesses."""
    return groups.cluster_cases(read_table(spark, data_dir, STATEMENT))
