"""Table specs for the star schema: four dimensions, the fact table, the bridge table and three reject tables."""

from blotter.sources.police import CRIME_TYPE, INT, STATION, TEXT, TIME
from blotter.sources.spec import ForeignKey, TableSpec

# Maximum length of every text column in the star schema.
TEXT_WIDTH = 20

DIM_TIME = TableSpec(
    "dim_time",
    {
        "time_key": INT,
        "full_date": TIME,
        "year": INT,
        "month": INT,
        "day": INT,
        "quarter": INT,
    },
    primary_key=("time_key",),
    required=("time_key",),
)
DIM_STATION = TableSpec(
    "dim_station",
    {"station_key": INT, "station_id": INT, "station_name": TEXT, "region": TEXT},
    primary_key=("station_key",),
    required=("station_key",),
    widths={"station_name": TEXT_WIDTH, "region": TEXT_WIDTH},
)
DIM_STATUS = TableSpec(
    "dim_status",
    {"status_key": INT, "status_name": TEXT},
    primary_key=("status_key",),
    required=("status_key",),
    widths={"status_name": TEXT_WIDTH},
)
DIM_CRIMETYPE = TableSpec(
    "dim_crimetype",
    {"crime_type_key": INT, "crime_type_name": TEXT},
    primary_key=("crime_type_key",),
    required=("crime_type_key",),
    widths={"crime_type_name": TEXT_WIDTH},
)
FACT_CRIME = TableSpec(
    "fact_crime",
    {
        "crime_id": INT,
        "station_key": INT,
        "time_key": INT,
        "status_key": INT,
        "crime_type_key": INT,
        "number_of_cases": INT,
    },
    primary_key=("crime_id",),
    required=("crime_id", "station_key", "time_key", "status_key", "crime_type_key"),
    foreign_keys=(
        ForeignKey("station_key", DIM_STATION),
        ForeignKey("time_key", DIM_TIME),
        ForeignKey("status_key", DIM_STATUS),
        ForeignKey("crime_type_key", DIM_CRIMETYPE),
    ),
    sort_by="crime_id",
)
DIMENSIONS = (DIM_TIME, DIM_STATION, DIM_STATUS, DIM_CRIMETYPE)
STAR_TABLES = (*DIMENSIONS, FACT_CRIME)

CRIME_TYPE_BRIDGE = TableSpec(
    "bridge_crime_type",
    {
        "crime_id": INT,
        "crime_type_key": INT,
        "is_primary": "boolean",
        "weight": "double",
    },
    primary_key=("crime_id", "crime_type_key"),
    foreign_keys=(
        ForeignKey("crime_id", FACT_CRIME),
        ForeignKey("crime_type_key", DIM_CRIMETYPE),
    ),
)

REJECTED_STATION = TableSpec("rejected_station", {**STATION.columns, "reason": TEXT})
REJECTED_CRIMETYPE = TableSpec(
    "rejected_crimetype", {**CRIME_TYPE.columns, "reason": TEXT}
)
REJECTED_CRIME = TableSpec(
    "rejected_crime",
    {
        "reported_crime_id": INT,
        "date_reported": TIME,
        "crime_status": TEXT,
        "fk1_crime_type_id": INT,
        "fk2_station_id": INT,
        "reason": TEXT,
    },
)
