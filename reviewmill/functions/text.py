"""Clean text from upstream producers: invalid UTF-8, blanks, padded ids and quoted numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, ltrim, make_valid_utf8, when
from pyspark.sql.types import BooleanType, DataType, DecimalType, IntegralType

UNKNOWN = "unknown"
REPLACEMENT_CHARACTER = "\ufffd"

_ASCII_WHITESPACE = " \t\n\x0b\f\r"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def decode_lossy(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated character with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))


def contains_only(text: Column, characters: str) -> Column:
    """Check whether ``text`` contains only the given characters. True for an empty string."""
    return ltrim(text, lit(characters)) == ""


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only ASCII whitespace."""
    return contains_only(text, _ASCII_WHITESPACE)


def null_blanks(text: Column) -> Column:
    """Replace blank strings with null, leaving other strings untrimmed."""
    return when(~is_blank(text), text)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def coalesce_unknown(text: Column | str) -> Column:
    """Default a missing name to ``unknown``."""
    return coalesce(text, lit(UNKNOWN))


def format_nullable(value: Column) -> Column:
    """Format a value for a human-readable message, rendering null as ``None``."""
    return coalesce(value.cast("string"), lit("None"))


def parse_scalar(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a numeric or boolean ``data_type``, returning null if invalid.

    Spark's built-in casts are too lenient: they accept ``yes``, ``NaN``, ``5d`` and ``" 5"``.
    """
    if isinstance(data_type, BooleanType):
        return when(text.isin("true", "1"), True).when(text.isin("false", "0"), False)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    magnitude = F.abs(text.try_cast("double"))
    value = text.try_cast(data_type)
    if isinstance(data_type, DecimalType):
        # Rounding a number like 1e-999999999 as a decimal would materialize all of its digits.
        value = when(magnitude == 0, lit(0).cast(data_type)).otherwise(value)
    return when(text.rlike(_DECIMAL_PATTERN) & (magnitude < float("inf")), value)
