"""Entry points for the model jobs. Each trains on the tables in ``data_dir`` and returns its predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null
from blotter.models.closure import build_closure_examples, fit_closure_model
from blotter.models.crime_type import fit_crime_type_model
from blotter.models.forecast import backtest_last_year
from blotter.models.holdout import is_held_out
from blotter.models.linkage import WITNESS_GROUPS, link_people
from blotter.models.peer_groups import cluster_stations
from blotter.runtime import job
from blotter.sources.inputs import read_table, read_tables
from blotter.sources.police import CRIME, REPORTER, WITNESS
from blotter.sources.warehouse import Warehouse


@job
def predict_quick_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out case's predicted probability of closing within 30 days, alongside the actual outcome."""
    examples = build_closure_examples(read_table(spark, data_dir, CRIME))
    scored = fit_closure_model(examples.filter(~is_held_out())).score(
        examples.filter(is_held_out())
    )
    return scored.select(
        "reported_crime_id", F.col("quick").alias("closed_in_30_days"), "probability"
    )


@job
def impute_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing crime types, and predict types for held-out crimes so that accuracy can be measured."""
    crimes = read_table(spark, data_dir, CRIME).filter(
        all_not_null("reported_crime_id")
    )
    is_training_row = all_not_null("fk1_crime_type_id") & ~is_held_out()
    predictions = fit_crime_type_model(crimes.filter(is_training_row)).predict(
        crimes.filter(~is_training_row)
    )
    return predictions.select(
        "reported_crime_id",
        F.col("fk1_crime_type_id").alias("known_type_id"),
        "predicted_type_id",
    )


@job
def forecast_station_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each station's case forecast against the actual counts for the last twelve months."""
    return backtest_last_year(read_table(spark, data_dir, CRIME))


@job
def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four peer groups with similar crime type distributions."""
    return cluster_stations(read_table(spark, data_dir, CRIME))


@job
def learned_witness_linkage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank reporter-witness pairs by the estimated probability that they are the same person.

    Witnesses that match a reporter equally well share a row. The ``witness_groups`` output table lists them all.
    """
    pairs, groups = link_people(*read_tables(spark, data_dir, REPORTER, WITNESS))
    Warehouse(spark, out_dir).replace(WITNESS_GROUPS, groups)
    return pairs
