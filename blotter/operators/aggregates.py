"""Aggregation helpers. All use map-side partial aggregation, so a hot key shuffles only a few rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.conditions import ColumnOrName, all_not_null


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(column).filter(all_not_null(column)).distinct()


def count_by(df: DataFrame, keys: Sequence[ColumnOrName], output_col: str) -> DataFrame:
    """Return the row count per key in ``output_col``."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def row_counts(**tables_by_metric: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``table_name``, with a row count column for each keyword argument.

    Each argument maps table names to DataFrames. These are counted separately, which avoids decoding any columns
    of a stored table. An empty or missing DataFrame counts as 0.
    """
    counts = (
        df.agg(F.lit(table), F.lit(metric), F.count("*"))
        for metric, tables in tables_by_metric.items()
        for table, df in tables.items()
    )
    per_table = (
        reduce(DataFrame.union, counts)
        .toDF("table_name", "count", "rows")
        .groupBy("table_name")
    )
    totals = (
        F.sum(F.when(F.col("count") == metric, F.col("rows")).otherwise(0)).alias(
            metric
        )
        for metric in tables_by_metric
    )
    return per_table.agg(*totals)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in ``order_by`` order. Nulls sort first unless wrapped in ``nulls_last``.

    Spark also applies the limit before the shuffle, so the window receives one row per map task for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def most_frequent(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent non-null value of ``column`` per key, breaking ties by the lowest value."""
    counts = count_by(df.filter(all_not_null(column)), [*keys, column], "_rows")
    return first_per_key(counts, keys, [-F.col("_rows"), column]).drop("_rows")


def subtotals(counts: DataFrame, keys: Sequence[str], cube: bool = False) -> DataFrame:
    """Sum the non-key columns of ``counts`` over a rollup of ``keys``, or over a cube if ``cube`` is set.

    ``summed_over`` is the grouping id: one bit is set per aggregated key, with the first key as the highest bit.
    Unlike Spark's built-in ``rollup`` and ``cube``, this returns the grand total even for empty input.
    """
    measures = [name for name in counts.columns if name not in keys]
    zero_row = counts.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(0).alias(name) for name in measures)
    )
    padded = union_by_name([counts.withColumn("_real", F.lit(True)), zero_row])
    totals = (padded.cube(*keys) if cube else padded.rollup(*keys)).agg(
        F.grouping_id().alias("summed_over"),
        F.bool_or("_real").alias("_real"),
        *(F.sum(name).alias(name) for name in measures),
    )
    is_grand_total = F.col("summed_over") == 2 ** len(keys) - 1
    return totals.filter(F.col("_real") | is_grand_total).select(
        "summed_over", *keys, *measures
    )
