"""Forecast each station's monthly case counts a year ahead.

Most stations have too few cases to estimate seasonality or trend. The forecast is therefore top-down: both are
fitted on the total across stations, and the forecast total is allocated by each station's recent share.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cases import filter_valid_cases
from blotter.functions.dates import month_from_number, month_number
from blotter.operators.aggregates import count_by
from blotter.operators.joins import lookup
from blotter.runtime import checkpoint_dataframe

MONTHS_PER_YEAR = 12
# Half-lives of the recency weights: in years for seasonality and growth, in months for station shares.
PATTERN_HALF_LIFE = 4
SHARE_HALF_LIFE = 18
# Log-scale deviation from the median at which a value's weight is halved. Extreme outliers get almost no weight.
TYPICAL_DEVIATION = 0.1


def count_monthly_cases(crimes: DataFrame) -> DataFrame:
    """Count ``cases`` by ``station_id`` and ``month`` (a month number)."""
    cases = filter_valid_cases(crimes, "station_id", "date_reported")
    return count_by(
        cases, ["station_id", month_number("date_reported").alias("month")], "cases"
    )


def forecast_year(counts: DataFrame, first_month: int) -> DataFrame:
    """Return ``forecast_cases`` per station for twelve months from ``first_month``, using only earlier counts."""
    history = counts.filter(F.col("month") < first_month)
    totals = history.groupBy("month").agg(F.sum("cases").alias("total"))
    # Safe to collect: one row per calendar month, regardless of the number of cases and stations.
    totals_by_month = dict(totals.collect())
    latest_month = max(totals_by_month, default=first_month)

    def recency_weight(month):
        return 0.5 ** ((latest_month - month) / SHARE_HALF_LIFE)

    share = F.sum(
        recency_weight(F.col("month")) * F.col("cases") / F.col("total")
    ) / F.lit(sum(map(recency_weight, totals_by_month)))
    shares = (
        lookup(history, F.broadcast(totals), "month")
        .groupBy("station_id")
        .agg(share.alias("share"))
    )
    monthly_forecast = F.posexplode(
        F.lit(forecast_totals(totals_by_month, first_month))
    ).alias("step", "total")
    return shares.select("*", monthly_forecast).select(
        "station_id",
        (F.col("step") + first_month).alias("month"),
        (F.col("share") * F.col("total")).alias("forecast_cases"),
    )


def forecast_totals(totals: Mapping[int, int], first_month: int) -> list[float]:
    """Forecast the next twelve monthly totals from the recency-weighted seasonality and growth of all past years."""
    history_start = min(totals, default=first_month)
    if first_month - history_start < MONTHS_PER_YEAR:
        return [
            sum(totals.values()) / max(first_month - history_start, 1)
        ] * MONTHS_PER_YEAR
    # Log totals, one row per year. log1p keeps zero-count months comparable; a partial first year is NaN-padded.
    log_totals = np.log1p(
        [totals.get(month, 0) for month in range(history_start, first_month)]
    )
    logs_by_year = np.append(
        np.full(-len(log_totals) % MONTHS_PER_YEAR, np.nan), log_totals
    ).reshape(-1, MONTHS_PER_YEAR)
    recency_weights = 0.5 ** (np.arange(len(logs_by_year))[::-1] / PATTERN_HALF_LIFE)
    levels = _robust_mean((logs_by_year - logs_by_year[-1]).T, 1.0)
    growth = (
        _robust_mean(np.diff(levels), recency_weights[1:])
        if len(logs_by_year) > 1
        else 0.0
    )
    seasonality = _robust_mean(logs_by_year - levels[:, None], recency_weights[:, None])
    return np.expm1(seasonality + growth).clip(0).tolist()


def _robust_mean(values: np.ndarray, weights: np.ndarray | float) -> np.ndarray:
    """Return weighted column means, down-weighting outliers so spikes and bulk imports don't skew the forecast."""
    weights = weights / (
        1 + ((values - np.nanmedian(values, axis=0)) / TYPICAL_DEVIATION) ** 2
    )
    return np.nansum(weights * values, axis=0) / np.nansum(weights, axis=0)


def backtest_last_year(crimes: DataFrame) -> DataFrame:
    """Forecast the last twelve months of data from earlier months, alongside the actual and prior-year counts."""
    counts = checkpoint_dataframe(count_monthly_cases(crimes))
    last_month = counts.agg(F.max("month")).first()[0] or 0
    prior_year_counts = counts.withColumn("month", F.col("month") + MONTHS_PER_YEAR)
    join_keys = ["station_id", "month"]
    return (
        forecast_year(counts, last_month - MONTHS_PER_YEAR + 1)
        .join(counts.withColumnRenamed("cases", "actual_cases"), join_keys, "left")
        .join(
            prior_year_counts.withColumnRenamed("cases", "year_before_cases"),
            join_keys,
            "left",
        )
        .fillna(0, ["actual_cases", "year_before_cases"])
        .withColumn("month_start", month_from_number("month"))
        .select(
            "station_id",
            "month_start",
            "actual_cases",
            "year_before_cases",
            "forecast_cases",
        )
    )
