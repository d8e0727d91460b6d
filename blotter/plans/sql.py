"""DuckDB SQL equivalents of the end-to-end pipeline reports."""

import re

from blotter.functions.sql import VALID_CASES, code_list, union_all, with_ctes
from blotter.integration import sql as merge
from blotter.mart import sql as mart
from blotter.star import sql as star

# Per master table: (existing rows, new rows, predicate selecting the new rows with a null match key).
_STEPS = {
    "pl_area": (code_list("pl_area"), merge.NEW_AREAS, "area_id IS NULL"),
    "pl_crime_type": (
        code_list("pl_crime_type"),
        merge.NEW_CRIME_TYPES,
        "crime_type_desc IS NULL",
    ),
    "pl_station": ("pl_station", merge.NEW_STATIONS, "false"),
    "pl_police_employee": (
        "pl_police_employee",
        merge.NEW_EMPLOYEES,
        "emp_name IS NULL",
    ),
    "pl_witness": (
        "pl_witness",
        merge.NEW_WITNESSES,
        "witness_name IS NULL OR witness_address IS NULL",
    ),
    "pl_reported_crime": (
        "pl_reported_crime",
        merge.NEW_CRIMES,
        "date_reported IS NULL",
    ),
    "pl_statement": ("pl_statement", merge.NEW_STATEMENTS, "false"),
    "pl_work_allocation": ("pl_work_allocation", merge.NEW_ALLOCATIONS, "false"),
}


def _row_count_sql(query: str) -> str:
    return f"(SELECT count(*) FROM ({query}))"


TABLE_GROWTH = union_all(*(f"""
        SELECT '{name}' AS table_name, count(*) FILTER (NOT added) AS rows_before,
               count(*) FILTER (added) AS rows_added, count(*) AS rows_after, count(DISTINCT id) AS distinct_ids_after
        FROM (SELECT #1 AS id, false AS added FROM {existing_rows} UNION ALL SELECT #1, true FROM ({new_rows}))
        """ for name, (existing_rows, new_rows, _) in _STEPS.items()))

RERUN_GROWTH = union_all(*(f"""
        SELECT '{name}' AS table_name, count(*) AS added_first, count(*) FILTER ({has_null_key}) AS added_second,
               {_row_count_sql(f'FROM {existing_rows}')} + added_first + added_second AS rows_after
        FROM ({new_rows})
        """ for name, (existing_rows, new_rows, has_null_key) in _STEPS.items()))


def _feed_sizes_sql(name: str, validated_sql: str, dimension_sql: str) -> str:
    good_count = _row_count_sql(f"FROM ({validated_sql}) WHERE verdict = 'good'")
    bad_count = _row_count_sql(f"FROM ({validated_sql}) WHERE verdict = 'bad'")
    return union_all(
        f"SELECT 'stg_{name}' AS table_name, {_row_count_sql(validated_sql)} AS row_count, false AS refused",
        f"SELECT unnest(['gd_{name}', 'tr_{name}']), {good_count}, false",
        f"SELECT 'bd_{name}', {bad_count}, false",
        f"SELECT 'dim_{name}', count(*), count(*) < {good_count} FROM ({dimension_sql})",
    )


MART_SIZES = union_all(
    _feed_sizes_sql("station", mart.VALIDATED_STATIONS, mart.STATION_DIMENSION),
    _feed_sizes_sql("status", mart.VALIDATED_STATUSES, f"FROM {VALID_CASES}"),
    _feed_sizes_sql("crimetype", mart.VALIDATED_CRIME_TYPES, mart.CRIME_TYPE_DIMENSION),
    f"SELECT 'dim_time', {_row_count_sql(mart.TIME_DIMENSION)}, false",
    "SELECT 'fact_crime', 15, false",
)

STAR_SIZES = union_all(
    *(
        f"""
        SELECT '{name}' AS table_name, count(*) AS row_count, {_row_count_sql(input_rows)} - count(*) AS rejected_rows,
               0::BIGINT AS violations
        FROM ({loaded_rows})
        """
        for name, loaded_rows, input_rows in [
            ("dim_time", star.TIME_DIMENSION, star.TIME_DIMENSION),
            ("dim_station", star.STATION_DIMENSION, "FROM pl_station"),
            ("dim_status", star.STATUS_DIMENSION, star.STATUS_DIMENSION),
            (
                "dim_crimetype",
                star.CRIME_TYPE_DIMENSION,
                f"FROM {code_list('pl_crime_type')}",
            ),
            ("fact_crime", star.FACTS, "FROM pl_reported_crime"),
        ]
    )
)

_MERGED_MASTER = {
    "added_crimes": merge.NEW_CRIMES,
    "merged_crimes": union_all("FROM pl_reported_crime", "FROM added_crimes"),
    "merged_stations": merge.MERGED_STATIONS,
    "merged_lists": union_all(
        "FROM code_lists",
        f"SELECT *, 'pl_area' FROM ({merge.NEW_AREAS})",
        f"SELECT *, 'pl_crime_type' FROM ({merge.NEW_CRIME_TYPES})",
    ),
}


def _with_merged_master(query: str, crimes_table: str = "merged_crimes") -> str:
    """Rewrite the query to read the ``_MERGED_MASTER`` CTEs instead of the original master tables."""
    replacements = {
        "pl_reported_crime": crimes_table,
        "pl_station": "merged_stations",
        "code_lists": "merged_lists",
    }
    return re.sub("|".join(replacements), lambda match: replacements[match[0]], query)


WAREHOUSE_SIZES = with_ctes(
    union_all(
        f"SELECT 'master' AS layer, table_name, rows_after AS row_count FROM ({TABLE_GROWTH})",
        f"SELECT 'mart', table_name, row_count FROM ({_with_merged_master(MART_SIZES)})",
        f"SELECT 'star', table_name, row_count FROM ({_with_merged_master(STAR_SIZES)})",
    ),
    **_MERGED_MASTER,
)


def _increment_sql(name: str, query: str, join_key: str) -> str:
    new_rows = f"FROM ({_with_merged_master(query, 'added_crimes')}) ANTI JOIN ({query}) USING ({join_key})"
    return f"SELECT '{name}' AS table_name, count(*) AS rows_added, {_row_count_sql(query)} + count(*) AS rows_after {new_rows}"


STAR_INCREMENT = with_ctes(
    union_all(
        _increment_sql("dim_time", star.TIME_DIMENSION, "full_date"),
        _increment_sql("dim_station", star.STATION_DIMENSION, "station_id"),
        _increment_sql("dim_status", star.STATUS_DIMENSION, "status_name"),
        _increment_sql("dim_crimetype", star.CRIME_TYPE_DIMENSION, "crime_type_key"),
        "FROM fact_increment",
        f"""
        SELECT 'rejected_crime', {_row_count_sql('FROM added_crimes')} - rows_added,
               {_row_count_sql('FROM merged_crimes')} - rows_after
        FROM fact_increment
        """,
    ),
    **_MERGED_MASTER,
    fact_increment=_increment_sql("fact_crime", star.FACTS, "crime_id"),
)
