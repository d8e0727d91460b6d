"""Incrementally load newly merged crimes into an existing star schema.

Fact table reads are pruned to the id ranges of the new crimes, and time dimension reads to their years and months.
The small dimensions are compared in full.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import date_parts
from blotter.operators.aggregates import union_by_name, distinct_values
from blotter.operators.joins import anti_join, flag_matches
from blotter.operators.narrowing import narrow_to
from blotter.operators.ordering import add_row_numbers
from blotter.runtime import checkpoint_dataframe, run_concurrently
from blotter.sources.loading import append_checked
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse
from blotter.star import load
from blotter.star.tables import (
    DIM_CRIMETYPE,
    DIM_STATION,
    DIM_STATUS,
    DIM_TIME,
    FACT_CRIME,
    REJECTED_CRIME,
)


def load_star_incrementally(
    star: Warehouse, master: load.StarInputs
) -> dict[TableSpec, DataFrame]:
    """Append ``master.crimes`` and any new dimension members, and return the rows added to each table.

    Existing rows and keys never change: ids already in the fact table are rejected as duplicates, and earlier
    rejects are reprocessed only by a full build. A retry with the same inputs runs only the uncommitted writes.
    """
    return _append_new_dimension_members(star, master) | _append_new_facts(star, master)


def build_new_time_rows(
    star: Warehouse, batch: DataFrame, time_column: str
) -> DataFrame:
    """Build time dimension rows for the batch's new timestamps, with keys continuing from the current maximum."""
    existing_times = _read_pruned_time_dimension(star, batch, time_column)
    new_times = (
        distinct_values(batch, time_column)
        .toDF("full_date")
        .join(existing_times, "full_date", "left_anti")
    )
    return _assign_surrogate_keys(star, DIM_TIME, new_times, "full_date").select(
        "*", *date_parts("full_date")
    )


def _append_new_dimension_members(
    star: Warehouse, master: load.StarInputs
) -> dict[TableSpec, DataFrame]:
    stations = anti_join(
        load.build_station_members(master.stations, master.areas),
        star.read(DIM_STATION),
        "station_id",
    )
    statuses = anti_join(
        load.build_status_members(master.crimes), star.read(DIM_STATUS), "status_name"
    )
    crime_types = anti_join(
        load.dim_crimetype(master.crime_types),
        star.read(DIM_CRIMETYPE),
        "crime_type_key",
    )
    builders = {
        DIM_TIME: lambda: build_new_time_rows(star, master.crimes, "date_reported"),
        DIM_STATION: lambda: _assign_surrogate_keys(
            star, DIM_STATION, stations, "station_id"
        ),
        DIM_STATUS: lambda: _assign_surrogate_keys(
            star, DIM_STATUS, statuses, "status_name"
        ),
        DIM_CRIMETYPE: lambda: crime_types,
    }

    def append_members(spec: TableSpec) -> tuple[TableSpec, DataFrame]:
        return spec, append_checked(star, spec, builders[spec](), master.tag)

    return dict(
        run_concurrently(
            star.spark, [partial(append_members, spec) for spec in builders]
        )
    )


def _append_new_facts(
    star: Warehouse, master: load.StarInputs
) -> dict[TableSpec, DataFrame]:
    join_keys = {"reported_crime_id": "crime_id"}
    existing_facts = narrow_to(star.read(FACT_CRIME), master.crimes, join_keys)
    validation = master.crime_admission()
    valid_crimes = checkpoint_dataframe(
        flag_matches(validation.admitted, existing_facts, join_keys, "is_stored")
    )
    duplicates = valid_crimes.filter("is_stored").withColumn(
        "reason", F.lit("repeated_id")
    )
    # Write rejects before facts. Otherwise a retry would reject the first attempt's facts as duplicates.
    rejected = star.append(
        REJECTED_CRIME, union_by_name([validation.rejected, duplicates]), master.tag
    )

    times = _read_pruned_time_dimension(star, master.crimes, "date_reported")
    facts = load.fact_crime(
        valid_crimes.filter(~F.col("is_stored")),
        times,
        star.read(DIM_STATION),
        star.read(DIM_STATUS),
    )
    return {
        REJECTED_CRIME: rejected,
        FACT_CRIME: append_checked(
            star, FACT_CRIME, checkpoint_dataframe(facts), master.tag
        ),
    }


def _read_pruned_time_dimension(
    star: Warehouse, batch: DataFrame, time_column: str
) -> DataFrame:
    batch_times = batch.select(
        F.col(time_column).alias("full_date"), *date_parts(time_column)
    )
    return narrow_to(star.read(DIM_TIME), batch_times, ["year", "month", "full_date"])


def _assign_surrogate_keys(
    star: Warehouse, spec: TableSpec, members: DataFrame, order_by: str
) -> DataFrame:
    """Assign surrogate keys continuing from the dimension's maximum key, read from its latest non-empty load."""
    (key,) = spec.primary_key
    max_keys = (
        star.read_loads(spec, [dim_load]).agg(F.max(key)).first()[0]
        for dim_load in reversed(star.loads(spec))
    )
    return add_row_numbers(
        members, key, [order_by], base=next(filter(None, max_keys), 0)
    )
