"""Single-pass estimators. Tasks shuffle sketches of bounded size, so data skew adds no cost."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cases import has_duration, filter_valid_cases
from blotter.functions.conditions import all_not_null, recode
from blotter.functions.dates import days_between, extract_year
from blotter.operators.aggregates import union_by_name

# Sketch sizes: a standard error of 0.8% for distinct counts and 0.4% for overlaps, and a rank error within 0.05%.
HLL_LOG_BUCKETS = 14
THETA_LOG_ENTRIES = 16
QUANTILE_ACCURACY = 2000
# A frequent-items sketch of this size has a count error below 0.05% of the total row count.
MAX_TRACKED_ITEMS = 6000

# Aggregation level for each grouping id of a rollup over (location, year).
REPORTER_LEVELS = {0b00: "year", 0b01: "location", 0b11: "total"}
CLOSING_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def estimate_distinct_reporters(register: DataFrame) -> DataFrame:
    """Estimate distinct reporters, with exact row counts, per location and year, per location, and overall."""
    yearly_sketches = (
        register.filter(all_not_null("location_id", "reported_date", "reporter_id"))
        .groupBy("location_id", extract_year("reported_date").alias("year"))
        .agg(
            F.hll_sketch_agg("reporter_id", HLL_LOG_BUCKETS).alias("sketch"),
            F.count("*").alias("report_rows"),
        )
    )
    # A rollup over empty input produces no grand total, so add a placeholder row with a zero count.
    placeholder = register.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("report_rows")
    )
    rolled_up = (
        union_by_name([yearly_sketches, placeholder])
        .rollup("location_id", "year")
        .agg(
            recode(F.grouping_id(), REPORTER_LEVELS).alias("level"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch", allowDifferentLgConfigK=True)
            ).alias("reporters"),
            F.sum("report_rows").alias("report_rows"),
        )
    )
    filtered = rolled_up.filter(
        (F.col("report_rows") > 0) | (F.col("level") == "total")
    )
    return filtered.select("level", "location_id", "year", "reporters", "report_rows")


def estimate_closing_time_quantiles(crimes: DataFrame) -> DataFrame:
    """Estimate quantiles of days to close for each crime type."""
    days_to_close = days_between("date_reported", "date_closed")
    quantiles = F.percentile_approx(
        days_to_close, list(CLOSING_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_valid_cases(crimes)
        .filter(has_duration())
        .groupBy("crime_type_id")
        .agg(
            F.count("*").alias("closed_cases"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(CLOSING_QUANTILES)
            ),
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's non-null values with a relative frequency of about ``min_support`` or more.

    The threshold is 75% of ``min_support``. This margin is well above the sketch's error, so no value at
    ``min_support`` is missed and none below half of it is reported.
    """
    threshold = 0.75 * min_support
    # Reserve an extra slot because the sketch also counts null as an item.
    top_k = math.ceil(1 / threshold) + 1
    top_items = df.agg(
        F.count("*").alias("total_rows"),
        *(
            F.call_function(
                "approx_top_k", F.col(name), F.lit(top_k), F.lit(MAX_TRACKED_ITEMS)
            ).alias(name)
            for name in columns
        ),
    )
    return (
        top_items.unpivot("total_rows", list(columns), "column_name", "top")
        .select(
            "column_name",
            F.inline("top").alias("id_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            all_not_null("id_value")
            & (F.col("estimated_rows") >= threshold * F.col("total_rows"))
        )
    )


def estimate_key_overlap(source: DataFrame, master: DataFrame) -> DataFrame:
    """Return one row of estimated distinct key counts for the source, the master and their intersection.

    All columns form the key. Rows containing a null are ignored.
    """

    def hash_keys(keys: DataFrame, side: str) -> DataFrame:
        return keys.filter(all_not_null(*keys.columns)).select(
            F.xxhash64(*keys.columns).alias(side)
        )

    sketches = union_by_name(
        [hash_keys(source, "source"), hash_keys(master, "master")]
    ).agg(
        *(
            F.theta_sketch_agg(side, THETA_LOG_ENTRIES).alias(side)
            for side in ("source", "master")
        )
    )
    source_count = F.theta_sketch_estimate("source")
    master_count = F.theta_sketch_estimate("master")
    shared_count = F.theta_sketch_estimate(F.theta_intersection("source", "master"))
    return sketches.select(
        source_count.alias("source_keys"),
        master_count.alias("master_keys"),
        F.least(shared_count, source_count, master_count).alias("shared_keys"),
    )
