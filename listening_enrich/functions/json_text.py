"""Strict parsing of whole JSON documents."""

from __future__ import annotations

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Sentinel keys before and after the input in the JSON envelope. Random, so input cannot forge them.
_OPENING = secrets.token_hex(8)
_CLOSING = secrets.token_hex(8)

# Extracts the value from the `parse_document` columns. Null unless the entire input parsed
# against the schema.
PARSED_DOCUMENT_SQL = (
    f"IF(misfit IS NULL AND map_keys(documents) = array('{_OPENING}', '{_CLOSING}'),"
    f" documents['{_OPENING}'], NULL)"
)

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?"
_LOSSY_NUMBER_PATTERN = r":\s*+(?:-0|-?\d++[.eE])"


def parse_document(column: Column | str, data_type: str) -> Column:
    """Parse a string that should contain exactly one JSON value of `data_type`.

    On its own, `from_json` ignores trailing content, accepts a single object as an array and
    returns partial results for truncated input. Wrapping the input in an envelope makes each of
    these detectable.

    Returns the two columns that `PARSED_DOCUMENT_SQL` reads. They come from a generator, which
    prevents the optimizer from re-parsing the string for every reference to them.
    """
    return F.inline(F.array(_parse_with_envelope(column, data_type)))


def is_single_json_value(column: Column | str) -> Column:
    """Check whether a string contains exactly one JSON value of any type."""
    keys = F.map_keys(_parse_with_envelope(column, "string")["documents"])
    return keys.eqNullSafe(F.lit([_OPENING, _CLOSING]))


def quote_numeric_fields(column: str, fields: Sequence[str]) -> Column:
    """Quote numeric values of `fields` in a JSON string, so ``1.50`` is not read as ``1.5``."""
    key_pattern = rf'("(?:{"|".join(map(re.escape, fields))})"\s*:\s*)'
    quoted = F.regexp_replace(column, f"{key_pattern}({_NUMBER_PATTERN})", '$1"$2"')
    return F.when(F.col(column).rlike(_LOSSY_NUMBER_PATTERN), quoted).otherwise(
        F.col(column)
    )


def _parse_with_envelope(column: Column | str, data_type: str) -> Column:
    prefix = '{"documents":{"' + _OPENING + '":'
    suffix = ',"' + _CLOSING + '":null}}'
    schema = f"documents map<string, {data_type}>, misfit string"
    return F.from_json(
        F.concat(F.lit(prefix), column, F.lit(suffix)), schema, _STRICT_JSON_OPTIONS
    )
