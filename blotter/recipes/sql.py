"""DuckDB SQL reference queries for the usage examples. Each constant is named after its example."""

from blotter.functions.sql import (
    VALID_CASES,
    code_list,
    key,
    union_all,
    title,
    trim_to_null,
)
from blotter.integration.sql import (
    MERGED_CRIME_TYPES,
    MERGED_STATIONS,
    REPORTERS_AS_WITNESSES,
)
from blotter.mart.sql import (
    VALIDATED_CRIME_TYPES,
    VALIDATED_STATIONS,
    VALIDATED_STATUSES,
    TIME_DIMENSION,
    sample_facts_sql,
)
from blotter.sources.police import LISTED_TABLES, MASTER_TABLES, SOURCE_TABLES

_REGISTER = "FROM src_crime_register"
_KEYED_OFFENCES = (
    f"(SELECT crime_id, {key('offence_type')} AS match_key FROM src_offence)"
)
_MATCHING_TYPES = (
    f"FROM {code_list('pl_crime_type')} WHERE {key('code_text')} = match_key"
)
_NAME_PARTS = "concat(first_name, ' ', middle_name, ' ', last_name)"

# Column functions

TITLE_CASED_CITIES = f"SELECT *, {title('city_name')} AS titled FROM src_location"
UPPER_CASED_STATUSES = """
SELECT nullif(upper(crime_status), '') AS status, count(*) AS crimes FROM pl_reported_crime GROUP BY 1
"""
TRIMMED_ADDRESSES = (
    f"SELECT * REPLACE ({trim_to_null('address')} AS address) FROM src_crime_reporter"
)
OFFICER_INDEX_ENTRIES = (
    "SELECT officer_id, concat(last_name, ', ', first_name) AS entry FROM src_officer"
)
CLEANED_REPORTER_NAMES = f"""
SELECT reporter_id, reporter_name, {title(trim_to_null('reporter_name'))} AS cleaned FROM src_crime_reporter
"""
OFFENCE_MATCH_KEYS = f"SELECT *, {key('offence_type')} AS match_key FROM src_offence"
OFFICER_FULL_NAMES = f"SELECT officer_id, {title(trim_to_null(_NAME_PARTS))} AS full_name FROM src_officer"
OFFICER_GRADES = """
SELECT officer_id, officer_rank, if(officer_rank < 3, 1, if(officer_rank < 5, 3, 5))::BIGINT AS grade
FROM src_officer
"""
RECODED_STATUSES = f"""
SELECT crime_status, if(status IN ('OPEN', 'CLOSED'), status, 'OTHER') AS recoded, count(*) AS reports
FROM (SELECT *, {key('crime_status')} AS status {_REGISTER}) GROUP BY 1, 2
"""
PLAUSIBLE_CLOSING_DATES = f"""
SELECT crime_id, if(closed_date >= reported_date, closed_date, NULL) AS closed_date {_REGISTER}
"""
LAST_KNOWN_DATES = (
    f"SELECT crime_id, ifnull(closed_date, reported_date) AS last_known {_REGISTER}"
)
REPORT_CALENDAR_FIELDS = f"""
SELECT crime_id, unnest(date_part(['year', 'month', 'day', 'quarter'], reported_date)) {_REGISTER}
"""
REPORTS_PER_QUARTER = f"""
SELECT ceil(month(reported_date) / 3)::BIGINT AS quarter, count(*) AS reports {_REGISTER} GROUP BY 1
"""
WORK_DEADLINES = (
    f"SELECT crime_id, reported_date + INTERVAL 720 HOUR AS deadline {_REGISTER}"
)
OFFSET_CRIME_IDS = f"SELECT crime_id, crime_id + 1000 AS master_id {_REGISTER}"
CRIME_CHECK_DIGITS = f"SELECT crime_id, crime_id % 97 AS check_digits {_REGISTER}"
ROUND_ROBIN_DESK_ASSIGNMENTS = f"""
SELECT crime_id,
       coalesce((crime_id - 1) % (SELECT nullif(count(*), 0) FROM pl_police_employee) + 1, crime_id) AS desk
{_REGISTER}
"""

# Row operators

REPORTS_AS_MASTER_IDS = f"""
SELECT crime_id + 1000 AS s_reported_crime_id, reporter_id + 500 AS d_witness_id {_REGISTER}
"""
LABELLED_LINKS = f"""
SELECT *, 'Initial Report' AS statement_type, 'Wales' AS statement_location FROM ({REPORTS_AS_MASTER_IDS})
"""
UNATTRIBUTED_REPORTS = f"{_REGISTER} WHERE reporter_id IS NULL OR police_id IS NULL"
CRIMES_WITH_OTHER_STATUSES = (
    "FROM pl_reported_crime WHERE crime_status <> 'OPEN' AND crime_status <> 'CLOSED'"
)
REPORTS_CLOSED_IMMEDIATELY = f"{_REGISTER} WHERE closed_date <= reported_date"
REPORTS_SPLIT_BY_DATES = f"""
SELECT *, CASE WHEN crime_id IS NULL OR closed_date < reported_date THEN 'bad'
               WHEN closed_date IS NULL OR reported_date IS NULL THEN 'undecided' ELSE 'good' END AS part
{_REGISTER}
"""
REPORTS_WITH_LOCATIONS = f"{_REGISTER} JOIN src_location USING (location_id)"
REPORTS_WITH_OFFENCES = f"{_REGISTER} LEFT JOIN src_offence USING (crime_id)"
REPORTS_WITH_KNOWN_PEOPLE = f"""
{_REGISTER} SEMI JOIN src_crime_reporter USING (reporter_id) SEMI JOIN src_officer ON police_id = officer_id
"""
REPORTS_AT_NEW_TIMES = (
    f"{_REGISTER} ANTI JOIN pl_reported_crime ON reported_date = date_reported"
)
LINKS_WITHOUT_STATEMENT = f"""
FROM ({REPORTS_AS_MASTER_IDS}) ANTI JOIN pl_statement USING (s_reported_crime_id, d_witness_id)
"""
OFFENCES_OF_UNKNOWN_TYPE = (
    f"FROM {_KEYED_OFFENCES} WHERE NOT EXISTS ({_MATCHING_TYPES})"
)
LOCATIONS_WITH_UNUSED_IDS = """
FROM (SELECT *, location_id + 1000 AS station_id FROM src_location)
WHERE station_id <> ALL (SELECT station_id FROM pl_station)
"""
OFFENCES_WITH_TYPES = f"""
SELECT *, (SELECT coalesce(min(code_id), 110) {_MATCHING_TYPES}) AS crime_type_id FROM {_KEYED_OFFENCES}
"""
OFFENCE_SPELLINGS = (
    "SELECT offence_type FROM src_offence GROUP BY 1 HAVING count(offence_type) > 0"
)
DISTINCT_OFFICER_LOCATIONS = f"SELECT police_id, location_id {_REGISTER} GROUP BY ALL"
FIRST_REPORT_PER_LOCATION = f"""
SELECT DISTINCT ON (location_id) location_id, reported_date, crime_id {_REGISTER}
ORDER BY reported_date NULLS LAST, crime_id NULLS LAST
"""
WITNESSES_AND_REPORTERS = union_all("FROM pl_witness", REPORTERS_AS_WITNESSES)
NUMBERED_OFFENCES = """
SELECT row_number() OVER (ORDER BY crime_id NULLS FIRST, offence_type NULLS FIRST) AS offence_no, *
FROM src_offence
"""
REPORTER_SEQUENCE_KEYS = """
SELECT DISTINCT 10 * dense_rank() OVER (ORDER BY reporter_id) AS reporter_key, reporter_id
FROM src_crime_reporter WHERE reporter_id IS NOT NULL
"""
REGISTER_KEY_VIOLATIONS = f"""
SELECT crime_id, if(crime_id IS NULL, 'null_key', 'repeated_key') AS problem, count(*) AS row_count
{_REGISTER} GROUP BY 1 HAVING count(crime_id) <> 1
"""
INCOMPLETE_REPORTERS = """
SELECT *, concat_ws(',', if(reporter_id IS NULL, 'reporter_id', NULL),
                    if(reporter_name IS NULL, 'reporter_name', NULL),
                    if(address IS NULL, 'address', NULL)) AS missing_columns
FROM src_crime_reporter WHERE missing_columns <> ''
"""
OFFENCES_WITHOUT_REPORT = """
SELECT crime_id AS missing_id, count(*) AS row_count
FROM src_offence ANTI JOIN src_crime_register USING (crime_id) WHERE crime_id IS NOT NULL GROUP BY 1
"""
REPORTER_LENGTH_VIOLATIONS = """
SELECT *, concat_ws(',', if(length(reporter_name) > 20, 'reporter_name', NULL),
                    if(length(address) > 100, 'address', NULL)) AS bad_columns
FROM src_crime_reporter WHERE bad_columns <> ''
"""

# Stored tables

FULL_REGISTER = _REGISTER
TABLE_SIZES = union_all(
    *(
        f"SELECT '{spec.name}' AS table_name, count(*) AS row_count "
        f"FROM {code_list(spec.name) if spec in LISTED_TABLES else spec.name}"
        for spec in (*SOURCE_TABLES, *MASTER_TABLES)
    )
)
STORED_OPEN_CASES = f"""
SELECT * RENAME (fk1_crime_type_id AS crime_type_id, fk2_station_id AS station_id)
FROM {VALID_CASES} WHERE crime_status = 'OPEN'
"""
DECLARED_REPORT_LOG = (
    f"SELECT crime_id, reported_date::DATE AS reported_date {_REGISTER}"
)
STATEMENTS_WITH_BARE_LINKS = (
    f"FROM pl_statement UNION ALL BY NAME {REPORTS_AS_MASTER_IDS}"
)
INSERTED_WITNESSES = f"""
FROM ({REPORTERS_AS_WITNESSES}) new ANTI JOIN pl_witness known
ON new.witness_name IS NOT DISTINCT FROM known.witness_name
AND new.witness_address IS NOT DISTINCT FROM known.witness_address
"""
REBUILT_TIME_DIMENSION = TIME_DIMENSION.replace("pl_reported_crime", VALID_CASES)
SIZES_AFTER_DROPPING_LINKS = union_all(
    "SELECT 'pl_witness' AS table_name, count(*) AS row_count, true AS is_stored FROM pl_witness",
    "SELECT unnest(['pl_statement', 'pl_work_allocation']), 0, false",
)
FULL_SIZE_SAMPLE_FACT = sample_facts_sql(
    "FROM pl_reported_crime",
    TIME_DIMENSION,
    "FROM pl_station",
    f"FROM {code_list('pl_crime_type')}",
)

# Intermediate mart tables


def _validation_split_queries(validation_query: str) -> list[str]:
    base_query = f"SELECT * EXCLUDE (verdict) FROM ({validation_query})"
    return [
        base_query,
        f"{base_query} WHERE verdict = 'good'",
        f"{base_query} WHERE verdict = 'bad'",
    ]


STAGED_STATUSES, GOOD_STATUSES, BAD_STATUSES = _validation_split_queries(
    VALIDATED_STATUSES
)
STAGED_STATIONS, GOOD_STATIONS, BAD_STATIONS = _validation_split_queries(
    VALIDATED_STATIONS.replace("pl_station", f"({MERGED_STATIONS})")
)
STAGED_CRIME_TYPES, GOOD_CRIME_TYPES, BAD_CRIME_TYPES = _validation_split_queries(
    VALIDATED_CRIME_TYPES.replace(code_list("pl_crime_type"), f"({MERGED_CRIME_TYPES})")
)
CLEANED_STATUSES = (
    f"SELECT * RENAME (crime_status AS status_desc) FROM ({GOOD_STATUSES})"
)
CLEANED_STATIONS = (
    f"SELECT * REPLACE ({title('station_name')} AS station_name) FROM ({GOOD_STATIONS})"
)
CLEANED_CRIME_TYPES = f"SELECT * REPLACE ({trim_to_null('crime_type_desc')} AS crime_type_desc) FROM ({GOOD_CRIME_TYPES})"
