"""Table specifications for the regional source (``src_*``) and master (``pl_*``) databases.

Neither database enforces constraints. The master's keys are declared so that the data quality checks can report
on them; any value may be null, any key may be duplicated and any foreign key may be orphaned.
"""

from blotter.sources.spec import ForeignKey, TableSpec

INT = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"

# The only statuses that the master accepts as valid.
OPEN, CLOSED = "OPEN", "CLOSED"
STATUSES = (OPEN, CLOSED)

REGION = TableSpec("src_region", {"region_id": INT, "region_name": TEXT})
LOCATION = TableSpec(
    "src_location", {"location_id": INT, "city_name": TEXT, "region_id": INT}
)
OFFENCE = TableSpec("src_offence", {"crime_id": INT, "offence_type": TEXT})
OFFICER = TableSpec(
    "src_officer",
    {
        "officer_id": INT,
        "first_name": TEXT,
        "middle_name": TEXT,
        "last_name": TEXT,
        "officer_rank": INT,
    },
)
REPORTER = TableSpec(
    "src_crime_reporter", {"reporter_id": INT, "reporter_name": TEXT, "address": TEXT}
)
REGISTER = TableSpec(
    "src_crime_register",
    {
        "crime_id": INT,
        "reported_date": TIME,
        "crime_status": TEXT,
        "closed_date": TIME,
        "location_id": INT,
        "reporter_id": INT,
        "police_id": INT,
    },
)

AREA = TableSpec(
    "pl_area", {"area_id": INT, "area_name": TEXT}, primary_key=("area_id",)
)
CRIME_TYPE = TableSpec(
    "pl_crime_type",
    {"crime_type_id": INT, "crime_type_desc": TEXT},
    primary_key=("crime_type_id",),
)
STATION = TableSpec(
    "pl_station",
    {"station_id": INT, "station_name": TEXT, "fk1_area_id": INT},
    primary_key=("station_id",),
    foreign_keys=(ForeignKey("fk1_area_id", AREA),),
)
EMPLOYEE = TableSpec(
    "pl_police_employee",
    {"emp_id": INT, "emp_name": TEXT, "emp_grade": INT},
    primary_key=("emp_id",),
)
WITNESS = TableSpec(
    "pl_witness",
    {
        "witness_id": INT,
        "witness_name": TEXT,
        "witness_address": TEXT,
        "witness_type_id": INT,
    },
    primary_key=("witness_id",),
)
CRIME = TableSpec(
    "pl_reported_crime",
    {
        "reported_crime_id": INT,
        "date_reported": TIME,
        "crime_status": TEXT,
        "date_closed": TIME,
        "fk1_crime_type_id": INT,
        "fk2_station_id": INT,
    },
    primary_key=("reported_crime_id",),
    foreign_keys=(
        ForeignKey("fk1_crime_type_id", CRIME_TYPE),
        ForeignKey("fk2_station_id", STATION),
    ),
)
STATEMENT = TableSpec(
    "pl_statement",
    {
        "s_reported_crime_id": INT,
        "d_witness_id": INT,
        "statement_type": TEXT,
        "statement_location": TEXT,
    },
    primary_key=("s_reported_crime_id", "d_witness_id"),
    foreign_keys=(
        ForeignKey("s_reported_crime_id", CRIME),
        ForeignKey("d_witness_id", WITNESS),
    ),
)
ALLOCATION = TableSpec(
    "pl_work_allocation",
    {
        "s_reported_crime_id": INT,
        "d_emp_id": INT,
        "work_desc": TEXT,
        "lead_police_officer": INT,
        "work_start_date": TIME,
        "work_end_date": TIME,
    },
    primary_key=("s_reported_crime_id", "d_emp_id"),
    foreign_keys=(
        ForeignKey("s_reported_crime_id", CRIME),
        ForeignKey("d_emp_id", EMPLOYEE),
        ForeignKey("lead_police_officer", EMPLOYEE),
    ),
)

SOURCE_TABLES = (REGION, LOCATION, OFFENCE, OFFICER, REPORTER, REGISTER)
# Listed in merge order.
MASTER_TABLES = (
    AREA,
    CRIME_TYPE,
    STATION,
    EMPLOYEE,
    WITNESS,
    CRIME,
    STATEMENT,
    ALLOCATION,
)

# Extracts combine the three (id, text) lookup tables, with ``list_name`` as the discriminator column.
CODE_LISTS = TableSpec(
    "code_lists", {"code_id": INT, "code_text": TEXT, "list_name": TEXT}
)
LISTED_TABLES = (REGION, AREA, CRIME_TYPE)
