"""Hash-based surrogate keys for the star schema."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

SEPARATOR = "|"


def _cast_to_strings(columns: tuple[str, ...]) -> list[Column]:
    return [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]


@cache
def hash_key(columns: tuple[str, ...]) -> Column:
    """Return the MD5 hex digest of the pipe-delimited values, treating nulls as empty strings."""
    return F.md5(F.concat_ws(SEPARATOR, *_cast_to_strings(columns)))


@cache
def key_split(columns: tuple[str, ...]) -> Column:
    """Return the value lengths, which disambiguate hash key collisions caused by a pipe in a value.

    ``('a|b', 'c')`` and ``('a', 'b|c')`` have the same hash but lengths ``3,1`` and ``1,3``. If no value
    contains a pipe, the result is an empty string, so the storage overhead is negligible.
    """
    values = _cast_to_strings(columns)
    lengths = F.concat_ws(",", *(F.length(value) for value in values))
    return F.when(F.concat(*values).contains(SEPARATOR), lengths).otherwise("")


def blank_as_null(column: StructField) -> Column:
    """Convert empty strings to null. Hash keys treat the two as equal, so dimensions must as well."""
    value = F.col(column.name)
    return (
        F.when(value != "", value) if isinstance(column.dataType, StringType) else value
    )
