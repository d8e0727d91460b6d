"""Deterministic train/holdout split of crimes for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether a crime is in the holdout set. Splitting by id keeps a crime's duplicates in the same set."""
    return F.col("reported_crime_id") % HOLDOUT_MODULUS == 0
