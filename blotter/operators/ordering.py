"""Row numbers, running totals and ranks that avoid processing a whole table or hot key in a single task."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.conditions import ColumnOrName, null_unless
from blotter.operators.aggregates import count_by
from blotter.operators.joins import broadcast_if_small, inner_join, lookup, semi_join
from blotter.runtime import checkpoint_dataframe

# monotonically_increasing_id() holds the position within the partition in its lowest 33 bits.
_POSITION_MASK = 2**33 - 1
# Keys with more rows than this are treated as skewed and salted before ranking.
MAX_ROWS_PER_KEY = 1_000


def add_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[ColumnOrName] = (), base: int = 0
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers ``base + 1``, ``base + 2``, ...

    Each partition numbers its own rows, offset by the row count of the preceding partitions. The rows are
    checkpointed first, so the assigned numbers stay stable even if an executor is lost.
    Without ``order_by``, rows are numbered in their existing order, which avoids a shuffle.
    """
    partitioned = (
        _range_partition(df, order_by).sortWithinPartitions(*order_by)
        if order_by
        else df
    )
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned = checkpoint_dataframe(
        partitioned.withColumns(
            {"_slice": F.spark_partition_id(), "_position": position}
        )
    )

    # One row per partition regardless of data volume, so this is small enough to collect and broadcast.
    sizes = partitioned.groupBy("_slice").count().toArrow().sort_by("_slice")
    preceding_counts = pc.subtract(pc.cumulative_sum(sizes["count"]), sizes["count"])
    offsets = df.sparkSession.createDataFrame(
        pa.table({"_slice": sizes["_slice"], "_before": preceding_counts})
    )
    row_number = F.col("_before") + F.col("_position") + base + 1
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        row_number.alias(output_col), *df.columns
    )


def add_sequence_keys(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName] = (),
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Like ``add_row_numbers``, with the values of a database sequence: ``start``, ``start + step``, ..."""
    return add_row_numbers(df, output_col, order_by).withColumn(
        output_col, (F.col(output_col) - 1) * step + start
    )


def add_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the cumulative sum of ``value_col`` per key, including the current row.

    ``df`` must have one row per key and ``order_by`` value. A hot key is split across range partitions; each
    partition sums its own rows and adds the key's total from the preceding partitions as an offset.
    """
    partitioned = checkpoint_dataframe(
        df.repartitionByRange(*keys, order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum(value_col).alias("_sum"))
        .select(*keys, "_slice", F.sum("_sum").over(preceding_window).alias("_carry"))
        .filter(F.col("_carry").isNotNull())
    )
    local_window = Window.partitionBy(*keys, "_slice").orderBy(order_by)
    local_totals = partitioned.withColumn(
        output_col, F.sum(value_col).over(local_window)
    )
    # Only a partition's first key can continue from an earlier one, so there is at most one offset per partition.
    joined = lookup(
        local_totals, F.broadcast(offsets), [*keys, "_slice"], null_safe=True
    )
    return joined.select(
        *df.columns,
        (F.col(output_col) + F.coalesce("_carry", F.lit(0))).alias(output_col),
    )


def rank_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with each row's rank within its key by descending ``count_col``, like SQL's ``RANK``.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) + 1 distinct values.
    """
    df = checkpoint_dataframe(df)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.coalesce(F.sum("_ties").over(preceding_window), F.lit(0)) + 1
    ranks = count_by(df, [*keys, count_col], "_ties").select(
        *keys, count_col, rank.alias(output_col)
    )
    return lookup(df, ranks, [*keys, count_col], null_safe=True)


def get_duplicate_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the rows that ``first_per_key`` drops, including exact duplicates of the retained row.

    Rows with a duplicate key are ranked within salt buckets first; only each bucket's first row is ranked per key.
    ``order_by`` must break all ties between non-identical rows with the same key.
    """
    duplicate_keys = count_by(df, keys, "_rows").filter(F.col("_rows") > 1)
    salted = semi_join(_add_salt(df, order_by), duplicate_keys, keys, null_safe=True)
    return (
        _flag_salted_duplicates(salted, keys, order_by, "_beaten")
        .filter("_beaten")
        .select(*df.columns)
    )


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    flag_col: str,
    skew_threshold: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Add a boolean ``flag_col``: false for the first row per key, true for the rows ``get_duplicate_rows`` returns.

    A single shuffle of the rows identifies both. Only keys with more than ``skew_threshold`` rows are salted.
    The key columns must have fixed-width types.
    """
    hot_keys = broadcast_if_small(
        count_by(df, keys, "_crowd").filter(F.col("_crowd") > skew_threshold)
    )
    non_skewed = (
        lookup(df, hot_keys, keys, null_safe=True)
        .filter(F.col("_crowd").isNull())
        .drop("_crowd")
    )
    flagged = non_skewed.withColumn(flag_col, _is_duplicate(keys, order_by))
    if hot_keys.isEmpty():
        return flagged
    salted = inner_join(
        _add_salt(df, order_by), hot_keys.drop("_crowd"), keys, null_safe=True
    )
    return flagged.unionByName(
        _flag_salted_duplicates(salted, keys, order_by, flag_col)
    )


def _add_salt(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The input partition id spreads identical rows and, unlike a random salt, is stable across task retries.
    return df.withColumn(
        "_heat",
        F.pmod(F.xxhash64(F.spark_partition_id(), *order_by), F.lit(num_buckets)),
    )


def _flag_salted_duplicates(
    salted: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    flag_col: str,
) -> DataFrame:
    """Flag duplicates within each salt bucket, then among the buckets' first rows, and drop the ``_heat`` salt."""
    return (
        salted.withColumn(
            "_lost_heat",
            null_unless("_heat", _is_duplicate([*keys, "_heat"], order_by)),
        )
        .withColumn(
            flag_col,
            F.col("_lost_heat").isNotNull()
            | _is_duplicate([*keys, "_lost_heat"], order_by),
        )
        .drop("_heat", "_lost_heat")
    )


def _is_duplicate(keys: Sequence[str], order_by: Sequence[ColumnOrName]) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) > 1


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition ``df``, breaking ties by input partition id so that a hot key spans many partitions."""
    tagged = df.withColumn("_origin", F.spark_partition_id())
    return tagged.repartitionByRange(*order_by, "_origin").drop("_origin")
