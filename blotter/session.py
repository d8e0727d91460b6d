"""SparkSession setup and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that can be changed on a running session.
JOB_SETTINGS = {
    # Split skewed join partitions at lower thresholds, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Settings that Spark reads only at application startup.
STARTUP_SETTINGS = {
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full load compiles several hundred classes; the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def apply_job_settings(spark: SparkSession) -> None:
    """Apply ``JOB_SETTINGS`` to the session without overriding explicitly configured values."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(
    app_name: str = "blotter",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession for the jobs. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark
