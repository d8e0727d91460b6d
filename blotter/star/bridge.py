"""Bridge table linking each crime to all of its crime types. The fact table stores only the lowest type key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.aggregates import count_by
from blotter.operators.joins import inner_join
from blotter.runtime import checkpoint_dataframe


def build_crime_type_bridge(valid_crimes: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row per fact and crime type in ``valid_crimes``, with weights that sum to 1 per crime.

    Rows that share a fact's id but have a different report time are separate crimes and are excluded.
    """
    crime_types = valid_crimes.select(
        "reported_crime_id", "date_reported", "fk1_crime_type_id"
    )
    crime_types = crime_types.toDF("crime_id", "full_date", "crime_type_key").distinct()
    primary_types = facts.select(
        "crime_id", "full_date", F.col("crime_type_key").alias("primary_key")
    )
    bridge_df = checkpoint_dataframe(
        inner_join(crime_types, primary_types, ["crime_id", "full_date"]).drop(
            "full_date"
        )
    )
    return inner_join(
        bridge_df, count_by(bridge_df, ["crime_id"], "types"), "crime_id"
    ).select(
        "crime_id",
        "crime_type_key",
        (F.col("crime_type_key") == F.col("primary_key")).alias("is_primary"),
        (1 / F.col("types")).alias("weight"),
    )
