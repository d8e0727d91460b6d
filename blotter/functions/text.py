"""Text cleaning and normalisation.

The police databases do not distinguish empty strings from nulls, so these functions return null where the
result would be empty. Trimming strips the space character only: tabs and non-breaking spaces are preserved.
"""

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.conditions import ColumnOrName, as_column, null_unless

# Tokenises text into words (runs of Unicode letters and digits) and the separators between them.
WORD_OR_SEPARATOR_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
TITLE_CASE_ASCII_PATTERN = r"\A(?:[A-Z0-9][a-z0-9]*+(?:[ '.,-]++|\z))*+\z"

# Maps accented uppercase letters in Unicode's Latin blocks to their ASCII base letters.
_UNACCENTED = {
    letter: plain
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.isupper() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Strings containing only spaces are left unchanged."""
    return null_unless(text, as_column(text) != "")


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def upper_case(text: ColumnOrName) -> Column:
    """Convert text to uppercase."""
    return F.upper(empty_to_null(text))


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every run of letters and digits: ``o'NEIL-on-sea`` becomes ``O'Neil-On-Sea``.

    Spark's ``initcap`` starts a word only after a space, and would miss the names stored in the master.
    """
    return _capitalise_words(empty_to_null(text))


def title_case_within(text: ColumnOrName, max_length: int) -> Column:
    """Apply ``title_case``, leaving characters that expand unchanged if the result would exceed ``max_length``.

    For example, a leading ``ß`` becomes ``SS``, and ``İ`` is the only letter that expands in lowercase.
    """

    def capitalise(token: Column) -> Column:
        first = F.substring(token, 1, 1)
        rest = F.substr(token, F.lit(2))
        char_arrays = (
            F.split(variant, "")
            for variant in (rest, F.lower(F.translate(rest, "İ", "I")))
        )
        lower_rest = F.zip_with(
            *char_arrays, lambda char, lower: F.when(char == "İ", char).otherwise(lower)
        )
        upper_first = F.when(F.length(F.upper(first)) == 1, F.upper(first)).otherwise(
            first
        )
        return F.concat(upper_first, F.array_join(lower_rest, ""))

    titled = title_case(text)
    return F.when(
        F.length(titled) > max_length, _transform_words(as_column(text), capitalise)
    ).otherwise(titled)


def concat_text(*columns: ColumnOrName) -> Column:
    """Concatenate string columns, treating nulls as empty strings."""
    return empty_to_null(F.concat_ws("", *columns))


def clean_name(text: ColumnOrName) -> Column:
    """Trim and title-case a name for storage and display."""
    return _capitalise_words(trim_to_null(text))


def match_key(text: ColumnOrName) -> Column:
    """Trim and uppercase text for use as a match key."""
    return F.upper(trim_to_null(text))


def full_name(first: ColumnOrName, middle: ColumnOrName, last: ColumnOrName) -> Column:
    """Build a full name in the master's format, where a missing middle name leaves two consecutive spaces."""
    return clean_name(F.concat_ws("", first, F.lit(" "), middle, F.lit(" "), last))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Replace consecutive spaces with a single space."""
    return F.regexp_replace(text, " {2,}", " ")


def spaceless_key(text: ColumnOrName) -> Column:
    """Build a looser ``match_key`` that also ignores internal spaces."""
    return upper_case(F.replace(text, F.lit(" ")))


def folded_key(text: ColumnOrName) -> Column:
    """Build the loosest match key: uppercase words with accents stripped, separated by single spaces."""
    upper = F.upper(text)
    unaccented = F.regexp_replace(
        F.translate(upper, "".join(_UNACCENTED), "".join(_UNACCENTED.values())),
        r"\p{M}",
        "",
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return trim_to_null(
        F.regexp_replace(
            F.when(is_ascii, upper).otherwise(unaccented), r"[^\p{L}\p{N}]+", " "
        )
    )


def _capitalise_words(text: Column) -> Column:
    def capitalise(token: Column) -> Column:
        return F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )

    # Fast path: most names are already in title case, and a regex check is much cheaper than tokenising.
    return F.when(text.rlike(TITLE_CASE_ASCII_PATTERN), text).otherwise(
        _transform_words(text, capitalise)
    )


def _transform_words(text: Column, func: Callable[[Column], Column]) -> Column:
    return F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(WORD_OR_SEPARATOR_PATTERN), 0), func
        ),
        "",
    )
