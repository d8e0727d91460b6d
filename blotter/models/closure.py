"""Predict the probability that a newly reported case is closed quickly.

The model is additive in log-odds: an intercept plus an effect for each feature. Effects are fitted sequentially,
by comparing a value's observed quick closures with those expected from the preceding features. They are stored as
DataFrames rather than vectors, so the number of stations and crime types is unbounded.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cases import has_duration, filter_valid_cases
from blotter.functions.dates import add_days
from blotter.operators.joins import broadcast_if_small, lookup
from blotter.runtime import checkpoint_dataframe

QUICK_CLOSURE_DAYS = 30
FEATURES = ("crime_type_id", "station_id", "shift")
# Pseudo-count added to the observed and expected quick and slow cases. Shrinks rare values' effects towards zero.
PRIOR_CASES = 10.0


@dataclass(frozen=True)
class ClosureModel:
    """Baseline log-odds and, for each feature, a lookup table of each value's additive ``effect``."""

    log_odds: float
    effects: Mapping[str, DataFrame]

    def score(self, cases: DataFrame) -> DataFrame:
        """Add ``probability``. Null is treated as its own category; values unseen in training have no effect."""
        scored = cases.withColumn("log_odds", F.lit(self.log_odds))
        for feature, effects in self.effects.items():
            scored = lookup(scored, effects, feature, null_safe=True)
            scored = scored.withColumn(
                "log_odds", F.col("log_odds") + F.coalesce("effect", F.lit(0.0))
            ).drop("effect")
        return scored.withColumn(
            "probability", 1 / (1 + F.exp(-F.col("log_odds")))
        ).drop("log_odds")


def build_closure_examples(
    crimes: DataFrame, days: int = QUICK_CLOSURE_DAYS
) -> DataFrame:
    """Return the features and ``quick`` label of each case old enough for its outcome to be known."""
    latest_report_date = crimes.agg(F.max("date_reported")).scalar()
    deadline = add_days("date_reported", days)
    return (
        with_features(filter_valid_cases(crimes))
        .filter(deadline <= latest_report_date)
        .select(
            "reported_crime_id",
            *FEATURES,
            (has_duration() & (F.col("date_closed") <= deadline)).alias("quick")
        )
    )


def with_features(cases: DataFrame) -> DataFrame:
    """Add ``shift``: the eight-hour bucket of the report time, 0-2 on weekdays and 3-5 on weekends."""
    is_weekend = F.weekday("date_reported") >= 5
    return cases.withColumn(
        "shift", F.floor(F.hour("date_reported") / 8) + 3 * is_weekend.cast("int")
    )


def fit_closure_model(examples: DataFrame) -> ClosureModel:
    """Fit the model on the output of ``build_closure_examples``, scanning it once."""
    counts = checkpoint_dataframe(
        examples.groupBy(*FEATURES).agg(
            F.count("*").alias("n"), F.count_if("quick").alias("quick")
        )
    )
    num_cases, num_quick = (
        total or 0 for total in counts.agg(F.sum("n"), F.sum("quick")).first()
    )
    model = ClosureModel(math.log((num_quick + 1) / (num_cases - num_quick + 1)), {})

    def smoothed_odds(quick_cases):
        return (quick_cases + PRIOR_CASES) / (F.sum("n") - quick_cases + PRIOR_CASES)

    effect = F.log(
        smoothed_odds(F.sum("quick"))
        / smoothed_odds(F.sum(F.col("n") * F.col("probability")))
    )
    for feature in FEATURES:
        effects = model.score(counts).groupBy(feature).agg(effect.alias("effect"))
        model = ClosureModel(
            model.log_odds, {**model.effects, feature: broadcast_if_small(effects)}
        )
    return model
