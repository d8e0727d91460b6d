"""DuckDB SQL reference queries for the data quality checks."""

from blotter.functions.sql import VALID_CASES, code_list, union_all, with_ctes
from blotter.sources.police import LOCATION, OFFENCE, OFFICER, REGISTER, REPORTER, TEXT

_AREAS = code_list("pl_area")
_TYPES = code_list("pl_crime_type")


def _primary_key_violations_sql(
    table_name: str, table: str, first_key: str, second_key: str = ""
) -> str:
    has_null = f"{first_key} IS NULL OR {second_key or first_key} IS NULL"
    return f"""
    SELECT '{table_name}' AS table_name, {first_key} AS key_1, {second_key or 'NULL::BIGINT'} AS key_2,
           CASE WHEN {has_null} THEN 'null_key' ELSE 'repeated_key' END AS problem, count(*) AS row_count
    FROM {table} GROUP BY {first_key}, {second_key or first_key} HAVING count(*) > 1 OR {has_null}
    """


PRIMARY_KEY_VIOLATIONS = union_all(
    _primary_key_violations_sql("pl_area", _AREAS, "code_id"),
    _primary_key_violations_sql("pl_crime_type", _TYPES, "code_id"),
    _primary_key_violations_sql("pl_station", "pl_station", "station_id"),
    _primary_key_violations_sql("pl_police_employee", "pl_police_employee", "emp_id"),
    _primary_key_violations_sql("pl_witness", "pl_witness", "witness_id"),
    _primary_key_violations_sql(
        "pl_reported_crime", "pl_reported_crime", "reported_crime_id"
    ),
    _primary_key_violations_sql(
        "pl_statement", "pl_statement", "s_reported_crime_id", "d_witness_id"
    ),
    _primary_key_violations_sql(
        "pl_work_allocation", "pl_work_allocation", "s_reported_crime_id", "d_emp_id"
    ),
)

FOREIGN_KEY_VIOLATIONS = union_all(
    *(
        f"""
        SELECT '{child}.{column}' AS child_column, {column} AS missing_id, count(*) AS row_count
        FROM {child} ANTI JOIN (SELECT #1 AS id FROM {parent}) ON {column} = id
        WHERE {column} IS NOT NULL GROUP BY {column}
        """
        for child, column, parent in [
            ("pl_station", "fk1_area_id", _AREAS),
            ("pl_reported_crime", "fk1_crime_type_id", _TYPES),
            ("pl_reported_crime", "fk2_station_id", "pl_station"),
            ("pl_statement", "s_reported_crime_id", "pl_reported_crime"),
            ("pl_statement", "d_witness_id", "pl_witness"),
            ("pl_work_allocation", "s_reported_crime_id", "pl_reported_crime"),
            ("pl_work_allocation", "d_emp_id", "pl_police_employee"),
            ("pl_work_allocation", "lead_police_officer", "pl_police_employee"),
        ]
    )
)

INCOMPLETE_CRIMES = """
SELECT *, concat_ws(',',
    CASE WHEN reported_crime_id IS NULL THEN 'reported_crime_id' END,
    CASE WHEN date_reported IS NULL THEN 'date_reported' END,
    CASE WHEN crime_status IS NULL THEN 'crime_status' END,
    CASE WHEN fk1_crime_type_id IS NULL THEN 'fk1_crime_type_id' END,
    CASE WHEN fk2_station_id IS NULL THEN 'fk2_station_id' END) AS missing_columns
FROM (SELECT * EXCLUDE (date_closed) REPLACE (nullif(crime_status, '') AS crime_status) FROM pl_reported_crime)
WHERE missing_columns <> ''
"""

LENGTH_VIOLATIONS = union_all(
    *(
        f"""
        SELECT '{layer}' AS layer, '{field}' AS field, #1 AS row_id, {text_expr} AS text_value,
               length({text_expr}) AS text_length, {max_length}::BIGINT AS max_length
        FROM {table} WHERE length({text_expr}) > {max_length}
        """
        for field, table, text_expr, max_lengths in [
            ("station_name", "pl_station", "station_name", {"mart": 100, "star": 20}),
            ("area_name", _AREAS, "code_text", {"star": 20}),
            (
                "crime_type_desc",
                _TYPES,
                "trim(code_text, ' ')",
                {"mart": 50, "star": 20},
            ),
            (
                "crime_status",
                "pl_reported_crime",
                "crime_status",
                {"mart": 20, "star": 20},
            ),
        ]
        for layer, max_length in max_lengths.items()
    )
)

INCONSISTENT_DATES = f"""
SELECT reported_crime_id, crime_status, date_reported, date_closed, CASE
    WHEN crime_status = 'OPEN' AND date_closed IS NOT NULL THEN 'open_with_closing_date'
    WHEN crime_status = 'CLOSED' AND date_closed IS NULL THEN 'closed_without_date'
    WHEN crime_status = 'CLOSED' AND date_closed < date_reported THEN 'closed_before_reported' END AS problem
FROM {VALID_CASES} WHERE problem IS NOT NULL
"""

_NAMED_STATIONS = (
    "SELECT station_id, station_name FROM pl_station WHERE station_name <> ''"
)
_DESCRIBED_TYPES = (
    f"SELECT code_id, trim(code_text, ' ') FROM {_TYPES} WHERE code_text <> ''"
)

LOAD_REJECTIONS = union_all(
    *(
        f"""
        SELECT '{target}' AS target, count(*) AS offered_rows, count(*) FILTER (copies > 1) AS key_violations,
               count(*) FILTER (length(text) > {max_length}) AS width_violations,
               key_violations + width_violations > 0 AS refused,
               CASE WHEN refused THEN 0 ELSE offered_rows END AS stored_rows
        FROM (SELECT text, count(*) OVER (PARTITION BY id) AS copies FROM ({source_query}) offered(id, text)
              WHERE id IS NOT NULL)
        """
        for target, source_query, max_length in [
            ("mart_station", _NAMED_STATIONS, 100),
            ("star_station", _NAMED_STATIONS, 20),
            ("mart_crimetype", _DESCRIBED_TYPES, 50),
            ("star_crimetype", _DESCRIBED_TYPES, 20),
            (
                "star_crime",
                f"SELECT reported_crime_id, crime_status FROM {VALID_CASES}",
                20,
            ),
        ]
    )
)


def _profile_column_sql(table: str, column: str, is_text: bool) -> str:
    blank_count_expr = (
        f"count(*) FILTER (trim({column}, ' ') = '')" if is_text else "NULL::BIGINT"
    )
    max_length_expr = f"max(length({column}))" if is_text else "NULL::BIGINT"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count, count(DISTINCT {column}) AS distinct_count,
           {blank_count_expr} AS blank_count, {max_length_expr} AS max_length
    FROM {table}
    """


COLUMN_PROFILES = union_all(
    *(
        _profile_column_sql(spec.name, column, data_type == TEXT)
        for spec in (REGISTER, OFFENCE, LOCATION, OFFICER, REPORTER)
        for column, data_type in spec.columns.items()
    )
)


def _validate_keys_sql(table: str, key: str, **foreign_keys: str) -> str:
    """Build a query for each row's ``id`` (first key column), full ``key`` and ``fault`` (violation type).

    ``foreign_keys`` maps each foreign key column to its already validated parent table.
    """

    def build_orphan_predicate(parent_filter: str) -> str:
        predicates = (
            f"({column} IS NOT NULL AND NOT EXISTS (FROM {parent} p WHERE p.id = {column} AND {parent_filter}))"
            for column, parent in foreign_keys.items()
        )
        return " OR ".join(["false", *predicates])

    return f"""
    SELECT [{key}][1] AS id, [{key}] AS key, CASE WHEN list_count([{key}]) < len([{key}]) THEN 'missing'
           WHEN {build_orphan_predicate('true')} THEN 'unknown' WHEN {build_orphan_predicate('p.fault IS NULL')} THEN 'lost' END AS fault
    FROM {table}
    """


_VALIDATED_MASTER = {
    "area": _validate_keys_sql(_AREAS, "code_id"),
    "crime_type": _validate_keys_sql(_TYPES, "code_id"),
    "station": _validate_keys_sql("pl_station", "station_id", fk1_area_id="area"),
    "police_employee": _validate_keys_sql("pl_police_employee", "emp_id"),
    "witness": _validate_keys_sql("pl_witness", "witness_id"),
    "reported_crime": _validate_keys_sql(
        "pl_reported_crime",
        "reported_crime_id",
        fk1_crime_type_id="crime_type",
        fk2_station_id="station",
    ),
    "statement": _validate_keys_sql(
        "pl_statement",
        "s_reported_crime_id, d_witness_id",
        s_reported_crime_id="reported_crime",
        d_witness_id="witness",
    ),
    "work_allocation": _validate_keys_sql(
        "pl_work_allocation",
        "s_reported_crime_id, d_emp_id",
        s_reported_crime_id="reported_crime",
        d_emp_id="police_employee",
        lead_police_officer="police_employee",
    ),
}

QUARANTINE_COUNTS = with_ctes(
    union_all(*(f"""
            SELECT 'pl_{name}' AS table_name, count(*) AS rows_given,
                   count(*) FILTER (fault = 'missing') AS missing_key,
                   count(*) FILTER (fault = 'unknown') AS unknown_parent,
                   count(*) FILTER (fault = 'lost') AS lost_parent,
                   count(*) FILTER (fault IS NULL) - count(DISTINCT key) FILTER (fault IS NULL) AS repeated_key,
                   count(DISTINCT key) FILTER (fault IS NULL) AS rows_kept
            FROM {name}
            """ for name in _VALIDATED_MASTER)),
    **_VALIDATED_MASTER,
)
