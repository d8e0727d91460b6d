"""Patterns in the regional source: offence co-occurrence and series of crimes at the same location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null
from blotter.functions.dates import MICROS_PER_DAY, epoch_micros, micros_between
from blotter.functions.text import match_key
from blotter.operators.aggregates import count_by
from blotter.operators.cooccurrence import find_frequent_pairs
from blotter.operators.joins import lookup
from blotter.runtime import checkpoint_dataframe


def offence_associations(offences: DataFrame) -> DataFrame:
    """Find offence pairs that co-occur in two or more crimes, with their ``lift`` (observed / expected count)."""
    normalised = offences.select("crime_id", match_key("offence_type").alias("offence"))
    crime_offences = checkpoint_dataframe(
        normalised.filter(all_not_null("crime_id", "offence")).distinct()
    )
    pairs = find_frequent_pairs(crime_offences, "crime_id", "offence").toDF(
        "offence_a", "offence_b", "crimes_both"
    )
    offence_counts = count_by(crime_offences, ["offence"], "crimes")
    pairs = lookup(pairs, offence_counts.toDF("offence_a", "crimes_a"), "offence_a")
    pairs = lookup(pairs, offence_counts.toDF("offence_b", "crimes_b"), "offence_b")
    total_crimes = crime_offences.agg(
        F.count_distinct("crime_id").cast("double")
    ).scalar()
    count_product = F.col("crimes_a").cast("double") * F.col("crimes_b")
    return pairs.withColumn("lift", F.col("crimes_both") * total_crimes / count_product)


def location_series(
    register: DataFrame, max_gap_days: int = 7, min_reports: int = 3
) -> DataFrame:
    """Sessionise each location's reports into series with at most ``max_gap_days`` between consecutive reports.

    Reports are pre-aggregated into time buckets as wide as the maximum gap. A series cannot break within a bucket,
    so only the buckets are sorted: a few dozen a year, even for a skewed location with a third of the register.
    """
    max_gap_micros = max_gap_days * MICROS_PER_DAY
    reports = register.select("location_id", "crime_id", "reported_date")
    reported_micros = epoch_micros("reported_date")
    buckets = (
        reports.filter(all_not_null(*reports.columns))
        .distinct()
        .groupBy(
            "location_id",
            (reported_micros - F.pmod(reported_micros, F.lit(max_gap_micros))).alias(
                "cell"
            ),
        )
        .agg(
            F.min("reported_date").alias("first"),
            F.max("reported_date").alias("last"),
            F.count("*").alias("n"),
        )
    )
    location_window = Window.partitionBy("location_id").orderBy("cell")
    is_new_series = (
        micros_between(F.lag("last").over(location_window), "first") > max_gap_micros
    )
    return (
        buckets.withColumn("series", F.count_if(is_new_series).over(location_window))
        .groupBy("location_id", "series")
        .agg(
            F.min("first").alias("first_reported"),
            F.max("last").alias("last_reported"),
            F.sum("n").alias("reports"),
        )
        .filter(F.col("reports") >= min_reports)
        .drop("series")
    )
