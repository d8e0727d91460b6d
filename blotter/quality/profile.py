"""Column profiling for any table with a flat schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import null_unless, all_not_null
from blotter.operators import id_sets
from blotter.operators.aggregates import union_by_name, count_by


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus blank count and maximum length for strings.

    Each column is scanned and grouped by value separately. With columnar files no data is read twice, and the
    shuffled rows are narrower than in a single aggregation with a distinct count per column.
    """
    return union_by_name(
        _profile_column(df, col_name, is_text=dtype == "string")
        for col_name, dtype in df.dtypes
    )


def _profile_column(df: DataFrame, col_name: str, is_text: bool) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(null_unless("copies", condition)), F.lit(0))

    blank_count = count_rows_where(F.trim("value") == "") if is_text else F.lit(None)
    max_length = F.max(F.length("value")) if is_text else F.lit(None)
    return _count_values(df, col_name).agg(
        F.lit(col_name).alias("column_name"),
        count_rows_where(F.lit(True)).alias("row_count"),
        count_rows_where(F.col("value").isNull()).alias("null_count"),
        F.coalesce(F.sum("values"), F.lit(0)).alias("distinct_count"),
        blank_count.cast("long").alias("blank_count"),
        max_length.cast("long").alias("max_length"),
    )


def _count_values(df: DataFrame, col_name: str) -> DataFrame:
    """Count rows (``copies``) and distinct non-null values (``values``) per ``value``. IDs are grouped by block."""
    if id_sets.is_bigint_key(df, [col_name]):
        block_counts = df.groupBy(id_sets.block_index(col_name)).agg(
            F.count("*"), id_sets.count_ids_in_block(col_name)
        )
        return block_counts.toDF("value", "copies", "values")
    return count_by(df, [F.col(col_name).alias("value")], "copies").withColumn(
        "values", all_not_null("value").cast("int")
    )
