"""String search and normalization expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    instr,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substr,
    trim,
)


def contains_after_start(text: Column, substring: Column | str) -> Column:
    """Check whether `text` contains `substring` but does not start with it."""
    return instr(text, substring) > 1


def substring_from_marker(text: Column, marker: str) -> Column:
    """Return `text` from the first `marker` onward, or null if the marker is missing."""
    return substr(text, nullif(instr(text, marker), lit(0)))


def between(text: Column, start_marker: str, end_char: str) -> Column:
    """Extract the text between the first `start_marker` and the next `end_char`, or null."""
    pattern = rf"\Q{start_marker}\E([^{end_char}]*+){end_char}"
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def fold(text: Column) -> Column:
    """Lowercase `text`, collapse spaces, tabs and line breaks to single spaces, and trim it."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))


def fill_null(value: Column, default: str | float) -> Column:
    """Replace nulls in `value` with a literal default."""
    return coalesce(value, lit(default))
