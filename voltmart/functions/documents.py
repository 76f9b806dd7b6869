"""Strict parsing of export documents: JSON strings whose top-level ``data`` array holds the records.

The functions take the name of a string column. Their expressions are large, so they are cached.
"""

from collections.abc import Callable
from functools import cache
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Randomly generated per application to avoid collisions with document content.
_VALUES_KEY, _END_KEY, _NUMBER_MARK = (
    f"{name}_{uuid4().hex}" for name in ("values", "end", "number")
)
_END_SENTINEL = f'{{"{_END_KEY}":true}}'

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_VALUE_END = r"(?=\s*+[,\]}])"
# Spark parses -0 and numbers with a fraction or exponent as doubles, which reformats them. This pattern is
# a cheap pre-check for such numbers: it may give false positives, but no false negatives.
_REFORMATTED_NUMBER_HINT = rf"[.eE-](?:(?<=-)0|(?<!-)[+-]?[0-9]++){_VALUE_END}"
# Captures everything up to the next such number outside a string (group 1) and the number (group 2).
_UP_TO_REFORMATTED_NUMBER = (
    rf'\G((?:"{_STRING_BODY}"|[^"0-9-]++|(?:-?[1-9][0-9]*+|0){_VALUE_END})*+)'
    rf"(-?(?:[1-9][0-9]*+|0)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?){_VALUE_END}"
)
_KEY_OR_STRING = rf'("{_STRING_BODY}"(?=\s*+:))|("){_STRING_BODY}(")'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def _parse_with_sentinel(document: Column | str, value_type: str) -> Column:
    """Parse the document and an end sentinel as a two-element array; return null on any parse error.

    ``from_json`` ignores content after the first value and returns partial results for malformed JSON.
    The sentinel is the second element only if the document is exactly one JSON value.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_VALUES_KEY}":['), document, F.lit(f",{_END_SENTINEL}]}}")
    )
    parsed = F.from_json(
        wrapped,
        f"{_VALUES_KEY} array<{value_type}>, fault string",
        _STRICT_JSON_OPTIONS,
    )
    return _evaluate_once(
        parsed,
        lambda p: F.when(
            p["fault"].isNull() & (F.size(p[_VALUES_KEY]) == 2), p[_VALUES_KEY]
        ),
    )


def _parse_data_array(document: Column | str, element_type: str) -> Column:
    values = _parse_with_sentinel(
        document, f"struct<data:array<{element_type}>,{_END_KEY}:boolean>"
    )
    return _evaluate_once(
        values, lambda pair: F.when(F.get(pair, 1)[_END_KEY], F.get(pair, 0)["data"])
    )


def _parse_tagged_elements(document: str) -> Column:
    """Parse the ``data`` elements as strings, quoting and tagging numbers that Spark would reformat.

    Only well-formed numbers are quoted, so tagging does not change whether the document is valid.
    """
    return _parse_data_array(
        F.regexp_replace(document, _UP_TO_REFORMATTED_NUMBER, f'$1"{_NUMBER_MARK}$2"'),
        "string",
    )


def _untag_numbers(text: Column) -> Column:
    """Restore tagged numbers to their original form, whether standalone or nested in JSON."""
    return F.regexp_replace(text, f'^{_NUMBER_MARK}|"{_NUMBER_MARK}([^"]++)"', "$1")


def _parse_element_fields(text: Column, shape: Column) -> Column:
    """Parse one element into its fields, or return null if it is not an array.

    ``shape`` is the element with its string values emptied, so a string is never mistaken for an array.
    """
    return F.when(
        shape.startswith("["),
        F.transform(F.from_json(text, "array<string>"), _untag_numbers),
    )


@cache
def is_valid_json(document: str) -> Column:
    """Return whether the document is exactly one JSON value; false for null and empty strings."""
    return F.get(_parse_with_sentinel(document, "string"), 1).eqNullSafe(_END_SENTINEL)


@cache
def document_records(document: str) -> Column:
    """Parse the document's records as arrays of strings; return null if there is no valid ``data`` array.

    Non-array elements become null records, and numbers keep their original formatting. Most documents
    are parsed in a single pass. Only those with a non-array element, or an unquoted number that is
    not a plain integer, fall back to slower per-element parsing.
    """
    fast_path = F.when(
        ~F.col(document).rlike(_REFORMATTED_NUMBER_HINT),
        _parse_data_array(document, "array<string>"),
    )
    shapes = _parse_data_array(
        F.regexp_replace(document, _KEY_OR_STRING, "$1$2$3"), "string"
    )
    return F.coalesce(
        fast_path,
        F.zip_with(_parse_tagged_elements(document), shapes, _parse_element_fields),
    )


@cache
def element_texts(document: str) -> Column:
    """Return the ``data`` elements as strings regardless of type, or null if there is no valid array."""
    return F.transform(_parse_tagged_elements(document), _untag_numbers)


@cache
def record_count(document: str) -> Column:
    """Return the number of records, or 0 if there is no valid ``data`` array."""
    return size_or_zero(_parse_data_array(document, "string"))


def size_or_zero(values: Column | str) -> Column:
    """Return the array length, or 0 if the array is null."""
    return F.coalesce(F.array_size(values), F.lit(0)).cast("long")
