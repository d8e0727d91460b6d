"""Schemas for the mart's 17 tables and the two output tables of the status repair job."""

from collections.abc import Mapping
from typing import NamedTuple

from blotter.sources.police import CRIME_TYPE, INT, STATION, TEXT, TIME
from blotter.sources.spec import TableSpec


class WorkingTables(NamedTuple):
    """Intermediate tables for auditing a master table's rows at each step before the dimension load."""

    staged: TableSpec
    good: TableSpec
    bad: TableSpec
    transformed: TableSpec


def _build_working_tables(
    name: str, columns: Mapping[str, str], cleaned: Mapping[str, str] | None = None
) -> WorkingTables:
    validation_specs = (
        TableSpec(f"{layer}_{name}", columns) for layer in ("stg", "gd", "bd")
    )
    return WorkingTables(*validation_specs, TableSpec(f"tr_{name}", cleaned or columns))


STATION_TABLES = _build_working_tables("station", STATION.columns)
STATUS_TABLES = _build_working_tables(
    "status",
    {"crime_id": INT, "crime_status": TEXT},
    cleaned={"crime_id": INT, "status_desc": TEXT},
)
CRIMETYPE_TABLES = _build_working_tables("crimetype", CRIME_TYPE.columns)

DIM_STATION = TableSpec(
    "dim_station",
    {"station_id": INT, "station_name": TEXT, "fk_area_id": INT},
    primary_key=("station_id",),
    widths={"station_name": 100},
)
DIM_STATUS = TableSpec(
    "dim_status",
    {"status_id": INT, "status_desc": TEXT},
    primary_key=("status_id",),
    widths={"status_desc": 20},
)
DIM_CRIMETYPE = TableSpec(
    "dim_crimetype",
    {"crime_type_id": INT, "crime_type_desc": TEXT},
    primary_key=("crime_type_id",),
    widths={"crime_type_desc": 50},
)
DIM_TIME = TableSpec(
    "dim_time",
    {
        "time_key": INT,
        "date_value": TIME,
        "year_val": INT,
        "month_val": INT,
        "day_val": INT,
        "quarter_val": INT,
    },
    primary_key=("time_key",),
)
FACT_CRIME = TableSpec(
    "fact_crime",
    {
        "reported_crime_id": INT,
        "time_key": INT,
        "fk_station_id": INT,
        "fk_crime_type_id": INT,
        "fk_status": TEXT,
        "number_of_cases": INT,
    },
    primary_key=("reported_crime_id",),
    widths={"fk_status": 20},
)
DIMENSIONS = (DIM_STATION, DIM_STATUS, DIM_CRIMETYPE, DIM_TIME)
MART_TABLES = (
    *STATION_TABLES,
    *STATUS_TABLES,
    *CRIMETYPE_TABLES,
    *DIMENSIONS,
    FACT_CRIME,
)

_REPAIRED_COLUMNS = {
    "crime_id": INT,
    "raw_status": TEXT,
    "status_desc": TEXT,
    "verdict": TEXT,
}
ACCEPTED_STATUS = TableSpec("accepted_status", _REPAIRED_COLUMNS)
QUARANTINED_STATUS = TableSpec("quarantined_status", _REPAIRED_COLUMNS)
