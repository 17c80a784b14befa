"""Naming conventions that map input and output files to person ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-sensitive suffixes and names that identify input and output files.
HISTORY_SUFFIX = ".json"
OUTPUT_SUFFIX = "_hydrated.tsv"
COMBINED_OUTPUT = "hydrated.tsv"

# An export's base name has two underscores, so a third indicates a person id prefix (group 1).
PERSON_PATTERN = "^([^_]*)_[^_]*_[^_]*_"

# Patterns that are unsafe in file names, with their percent-encodings: a percent sign that looks
# like an escape sequence, path separators, NUL, and leading characters that hide a file from Spark.
_ESCAPES = [
    ("%(?=25|2F|3A|00|5F|2E)", "25"),
    ("/", "2F"),
    (":", "3A"),
    (r"\x00", "00"),
    ("^_", "5F"),
    (r"^\.", "2E"),
]

# Matches all per-person outputs. An empty person id leaves a leading underscore, which is escaped.
OUTPUT_GLOB = "{*_,%5F}hydrated.tsv"


def source_file_name() -> Column:
    """Return a row's decoded source file name. Spark URL-encodes it, except for ``+``."""
    return F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")


def is_history_file(column: str = "file_name") -> Column:
    """Check whether a file name has the listening history suffix."""
    return F.col(column).endswith(HISTORY_SUFFIX)


def extract_input_person_id(
    column: str = "file_name", pattern: str = PERSON_PATTERN
) -> Column:
    """Extract the person id (`pattern` group 1) from a history file name, or null if no match."""
    has_person = is_history_file(column) & F.col(column).rlike(pattern)
    return F.when(has_person, F.regexp_extract(column, pattern, 1))


def person_file_prefix(person_id: str, pattern: str = PERSON_PATTERN) -> str:
    """Return a person's file name prefix. It is unknown, and so empty, for a custom `pattern`."""
    return f"{person_id}_" if pattern == PERSON_PATTERN else ""


def extract_output_person_id(column: str = "file_name") -> Column:
    """Extract the person id from a per-person output file name, or null for any other file."""
    return F.expr(
        f"IF(endswith({column}, '{OUTPUT_SUFFIX}'),"
        f" left({column}, length({column}) - {len(OUTPUT_SUFFIX)}), NULL)"
    )


def output_file_name(column: str = "personID") -> Column:
    """Return a person's output file name, or the combined output file name for a null id."""
    return F.expr(f"coalesce(concat({column}, '{OUTPUT_SUFFIX}'), '{COMBINED_OUTPUT}')")


def escape_name(column: str) -> Column:
    """Percent-encode unsafe characters in a data-derived file name. Safe names are unchanged."""
    escaped = column
    for pattern, hex_code in _ESCAPES:
        escaped = f"regexp_replace({escaped}, r'{pattern}', '%{hex_code}')"
    unsafe_pattern = "|".join(pattern for pattern, _ in _ESCAPES)
    return F.expr(f"IF({column} RLIKE r'{unsafe_pattern}', {escaped}, {column})")


def unescape_name(column: str) -> Column:
    """Decode a file name encoded by `escape_name`."""
    for _, hex_code in reversed(_ESCAPES):
        column = f"replace({column}, '%{hex_code}', char({int(hex_code, 16)}))"
    return F.expr(column)
