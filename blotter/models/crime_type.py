"""Naive Bayes classifier that predicts a crime's type from its station, report hour and outcome."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import case_when
from blotter.functions.dates import days_between
from blotter.functions.text import match_key
from blotter.operators.aggregates import count_by, first_per_key
from blotter.operators.joins import broadcast_if_small, inner_join, lookup
from blotter.runtime import checkpoint_dataframe
from blotter.sources.police import OPEN

# Number of categories in each encoded feature. The last category of each means "unknown".
FEATURE_CARDINALITIES = {"hour": 25, "ending": 12}
# Pseudo-count that smooths the estimates for small stations and rare types towards the overall distribution.
PRIOR_CRIMES = 20.0

_PREDICTION_ORDER = ["cost", "predicted_type_id"]


@dataclass(frozen=True)
class CrimeTypeModel:
    """The best type and its cost for each hour and ending, per station (``at_station``) and overall (``anywhere``)."""

    at_station: DataFrame
    anywhere: DataFrame

    def predict(self, crimes: DataFrame) -> DataFrame:
        """Add ``predicted_type_id`` to master crime rows; it is null only if the training set was empty."""
        joined = lookup(
            _with_features(crimes),
            self.at_station,
            ["station_id", *FEATURE_CARDINALITIES],
            null_safe=True,
        )
        joined = lookup(joined, self.anywhere, list(FEATURE_CARDINALITIES))
        return joined.select(
            *crimes.columns,
            F.least("local", "general")["predicted_type_id"].alias("predicted_type_id"),
        )


def fit_crime_type_model(crimes: DataFrame) -> CrimeTypeModel:
    """Fit the model on master crime rows that have a type, scanning them once.

    A type never observed at a station has only its smoothed prior there, which is the same for all stations.
    Scoring each station's observed types plus the best global fallback is therefore enough to find the best type.
    """
    examples = _with_features(crimes).withColumnRenamed(
        "fk1_crime_type_id", "predicted_type_id"
    )
    counts = checkpoint_dataframe(
        count_by(
            examples, ["predicted_type_id", "station_id", *FEATURE_CARDINALITIES], "n"
        )
    )
    likelihoods = checkpoint_dataframe(_estimate_likelihoods(counts))
    station_type_counts = counts.groupBy("station_id", "predicted_type_id").agg(
        F.sum("n").alias("n")
    )

    def select_best_types(
        candidates: DataFrame, keys: list[str], output_column: str
    ) -> DataFrame:
        for feature in FEATURE_CARDINALITIES:
            candidates = candidates.select(
                "*", F.posexplode(f"by_{feature}").alias(feature, f"p_{feature}")
            )
        score = (
            (F.col("n") + PRIOR_CRIMES * F.col("share"))
            * F.col("p_hour")
            * F.col("p_ending")
        )
        scored = candidates.select(
            *keys, *FEATURE_CARDINALITIES, "predicted_type_id", (-score).alias("cost")
        )
        best_types = first_per_key(
            scored, [*keys, *FEATURE_CARDINALITIES], _PREDICTION_ORDER
        )
        return broadcast_if_small(
            best_types.select(
                *keys,
                *FEATURE_CARDINALITIES,
                F.struct(*_PREDICTION_ORDER).alias(output_column),
            )
        )

    return CrimeTypeModel(
        at_station=select_best_types(
            inner_join(station_type_counts, likelihoods, "predicted_type_id"),
            ["station_id"],
            "local",
        ),
        anywhere=select_best_types(
            likelihoods.withColumn("n", F.lit(0)), [], "general"
        ),
    )


def _with_features(crimes: DataFrame) -> DataFrame:
    """Add the feature columns. ``ending`` is a log2 bucket of days to close, or a code for open or unknown."""
    open_code = FEATURE_CARDINALITIES["ending"] - 2
    unknown_code = FEATURE_CARDINALITIES["ending"] - 1
    days = days_between("date_reported", "date_closed")
    duration_bucket = F.least(F.floor(F.log2(days + 1)), F.lit(open_code - 1))
    ending = case_when(
        [(days >= 0, duration_bucket), (match_key("crime_status") == OPEN, open_code)],
        unknown_code,
    )
    return crimes.withColumns(
        {
            "station_id": F.col("fk2_station_id"),
            "hour": F.coalesce(
                F.hour("date_reported"), F.lit(FEATURE_CARDINALITIES["hour"] - 1)
            ),
            "ending": ending.cast("int"),
        }
    )


def _estimate_likelihoods(counts: DataFrame) -> DataFrame:
    """Return each type's class prior (``share``) and an array of smoothed likelihoods for each feature."""

    def build_histogram(feature: str) -> Column:
        bin_counts = (
            F.sum(F.when(F.col(feature) == code, F.col("n")).otherwise(0))
            for code in range(FEATURE_CARDINALITIES[feature])
        )
        return F.array(*bin_counts).alias(feature)

    aggregations = [F.sum("n").alias("n"), *map(build_histogram, FEATURE_CARDINALITIES)]
    overall = counts.agg(F.struct(*aggregations)).scalar()
    per_type = (
        counts.groupBy("predicted_type_id")
        .agg(*aggregations)
        .withColumn("overall", overall)
    )

    def compute_likelihoods(feature: str) -> Column:
        def smooth(type_count: Column, overall_count: Column) -> Column:
            overall_rate = (overall_count + 1) / (
                F.col("overall.n") + FEATURE_CARDINALITIES[feature]
            )
            return (type_count + PRIOR_CRIMES * overall_rate) / (
                F.col("n") + PRIOR_CRIMES
            )

        return F.zip_with(feature, f"overall.{feature}", smooth).alias(f"by_{feature}")

    class_prior = (F.col("n") / F.col("overall.n")).alias("share")
    return per_type.select(
        "predicted_type_id",
        class_prior,
        *map(compute_likelihoods, FEATURE_CARDINALITIES),
    )
