"""Exact quantiles for groups of any size. Spark's ``percentile`` holds a whole group in one task's memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.conditions import any_of, null_unless, all_not_null
from blotter.operators.aggregates import count_by
from blotter.operators.joins import broadcast_if_small, inner_join
from blotter.operators.ordering import add_running_total

# Buckets are about 3% wide, so fewer than 3,000 cover the 64-bit integer range.
_BUCKETS_PER_LOG_UNIT = 32


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute a column per named quantile p for each key, interpolating linearly at position p * (n - 1).

    The first pass builds a log-scale histogram to find the buckets that contain the target positions.
    Only the values in those buckets are then shuffled and ranked. Null values are ignored.
    """
    bucket = F.floor(
        F.signum(value_col)
        * F.log1p(F.abs(F.col(value_col).cast("double")))
        * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = df.filter(all_not_null(value_col)).select(
        *keys, value_col, bucket.alias("_band")
    )
    bucket_keys = [*keys, "_band"]
    positions = {name: (F.col("_n") - 1) * p for name, p in quantiles.items()}

    window = Window.partitionBy(*keys)
    histogram = count_by(bucketed, bucket_keys, "_rows").withColumns(
        {
            "_n": F.sum("_rows").over(window),
            "_before": F.sum("_rows").over(window.orderBy("_band")) - F.col("_rows"),
        }
    )
    contains_quantile = any_of(
        (F.ceil(position) >= F.col("_before"))
        & (F.floor(position) < F.col("_before") + F.col("_rows"))
        for position in positions.values()
    )
    target_buckets = broadcast_if_small(
        histogram.filter(contains_quantile).drop("_rows")
    )

    candidates = inner_join(bucketed, target_buckets, bucket_keys, null_safe=True)
    value_counts = count_by(
        candidates, [*bucket_keys, "_n", "_before", value_col], "_copies"
    )
    ranked = add_running_total(
        value_counts, bucket_keys, value_col, "_copies", "_within_band"
    )

    def value_at(index: Column) -> Column:
        return F.min(
            null_unless(value_col, F.col("_before") + F.col("_within_band") > index)
        )

    def interpolate(position: Column) -> Column:
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (high - low) * (position - F.floor(position))

    quantile_exprs = (
        interpolate(position).alias(name) for name, position in positions.items()
    )
    return ranked.groupBy(*keys, "_n").agg(*quantile_exprs).drop("_n")
