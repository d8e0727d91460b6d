"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

Each package keeps its reference queries in its ``sql`` module. They are written for clarity, not speed, and share
no logic with the Spark code, so the tests can validate each job against them.
"""

VALID_CASES = "(FROM pl_reported_crime WHERE reported_crime_id IS NOT NULL AND crime_status IN ('OPEN', 'CLOSED'))"


def code_list(name: str) -> str:
    """Build a subquery that selects ``code_id`` and ``code_text`` for the named list in ``code_lists``."""
    return f"(SELECT code_id, code_text FROM code_lists WHERE list_name = '{name}')"


def trim_to_null(text: str) -> str:
    """Build SQL that trims leading and trailing spaces and converts an empty result to null."""
    return f"nullif(trim({text}, ' '), '')"


def key(text: str) -> str:
    """Build SQL for a trimmed, uppercase match key."""
    return f"upper({trim_to_null(text)})"


def title(text: str) -> str:
    """Build SQL that capitalises every run of letters and digits and converts an empty result to null."""
    tokens = rf"regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+')"
    return f"nullif(array_to_string([upper(piece[1]) || lower(piece[2:]) FOR piece IN {tokens}], ''), '')"


def days(start: str, end: str) -> str:
    """Build SQL for the fractional days from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start})) / 86400000000.0::DOUBLE"


def edits(left: str, right: str) -> str:
    """Build SQL for the Levenshtein distance in characters.

    DuckDB counts bytes, so each character is first encoded as a single byte.
    """
    alphabet = f"list_sort(list_distinct(string_split({left} || {right}, '')))"
    encoded = (
        f"array_to_string([chr(list_position({alphabet}, letter)) FOR letter IN string_split({text}, '')], '')"
        for text in (left, right)
    )
    return f"levenshtein({', '.join(encoded)})"


def with_ctes(statement: str, /, **ctes: str) -> str:
    """Prepend named CTEs to the statement. Each CTE may reference earlier ones."""
    return (
        "WITH "
        + ",\n".join(f"{name} AS ({query})" for name, query in ctes.items())
        + f"\nFROM ({statement})"
    )


def union_all(*statements: str) -> str:
    """Combine the statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"FROM ({statement})" for statement in statements)
