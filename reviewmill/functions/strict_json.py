"""Strict JSON parsing on top of Spark's lenient parsers.

By default, ``from_json`` accepts single quotes and ``NaN``, ignores content after the first value
and coerces the number 7 to the string "7", while ``parse_json`` rejects duplicate keys. This module
requires exactly one standard JSON value and resolves duplicate keys to their last value.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    json_array_length,
    lit,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    substring_index,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.types import DataType, VariantType

from reviewmill.functions.text import contains_only
from reviewmill.schemas import STRING, struct_of

VARIANT = VariantType()

_CORRUPT_RECORD_COLUMN = "_corrupt"
_JSON_WHITESPACE = " \t\n\r"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'

# Values that Spark would alter when converting them to strings: numbers that do not round-trip
# through a double, objects, and arrays containing anything other than emoji-free strings.
_LOSSY_NUMBER = r"-0(?!\.)|-?(?:[\d.]++[eE]|\d{8,}+\.|\d++\.(?:\d{4}|\d+0(?!\d)))"
_PLAIN_STRING = r'"(?:[^"\\\x{10000}-\x{10FFFF}]++|\\(?!u[dD][89abAB]).)*+"'
_LOSSY_VALUE = (
    rf'"\s*+:\s*+(?:{_LOSSY_NUMBER}|\{{|\[(?!(?:[\s,]++|{_PLAIN_STRING})*+\]))'
)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Catalyst inlines a projected expression into every predicate that it pushes down, but it does
    not push predicates through the generator that produces their input.
    """
    return df.withColumn(name, explode(array(value)))


def _parse_strict(text: Column, fields: Mapping[str, DataType]) -> Column:
    return from_json(
        text,
        struct_of(**fields, **{_CORRUPT_RECORD_COLUMN: STRING}),
        _STRICT_JSON_OPTIONS,
    )


def _ends_at_first_bracket(text: Column, bracket: str) -> Column:
    """Fast-path check that a non-nested value has no trailing content."""
    end = octet_length(substring_index(text, bracket, 1)) + 1
    return contains_only(
        substr(text.cast("binary"), end + 1).cast("string"), _JSON_WHITESPACE
    )


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value.

    This parses the input three times, so use it only on a small fraction of rows.
    """

    def wrap(prefix: str, suffix: str) -> Column:
        return concat(lit(prefix), text, lit(suffix))

    # Input that closes the array early yields the same array length with both wrappers.
    is_single_value = (json_array_length(wrap("[", "]")) == 1) & (
        json_array_length(wrap("[", ",0]")) == 2
    )
    is_standard = _parse_strict(wrap('{"value":', "}"), {"unused": STRING})[
        _CORRUPT_RECORD_COLUMN
    ].isNull()
    return coalesce(is_single_value & is_standard, lit(False))


def with_json_object(
    df: DataFrame, text: str, fields: Mapping[str, DataType], output_col: str
) -> DataFrame:
    """Parse column ``text`` once into the struct ``output_col``, or null if not a JSON object.

    String fields accept any JSON value as compact text, preserving its digits and keys.
    Variant fields preserve the JSON type, for :func:`json_string` and related accessors. The
    fields must be either all strings or all variants.
    """
    source, parsed = col(text), col(output_col)
    if VARIANT in fields.values():
        sanitized = _clear_duplicate_key_objects(source, outer_objects=1)
    else:
        sanitized = _quote_lossy_values(source)
    starts_with_brace = ltrim(source, lit(_JSON_WHITESPACE)).startswith("{")
    is_single_value = _ends_at_first_bracket(source, "}") | is_json(source)
    validated = when(
        starts_with_brace & parsed[_CORRUPT_RECORD_COLUMN].isNull() & is_single_value,
        parsed,
    )
    return with_column_evaluated_once(
        df.withColumn(output_col, _parse_strict(sanitized, fields)),
        output_col,
        validated,
    )


def _clear_duplicate_key_objects(text: Column, outer_objects: int) -> Column:
    """Replace nested objects with ``{}`` in the rare JSON input that has duplicate keys.

    A variant cannot hold an object with duplicate keys. The parser would fail partway through the
    object and then treat its remaining keys as top-level keys.
    """

    def drop_nested_token(token: Column, depth: Column) -> Column:
        is_outermost_brace = (depth == outer_objects + 1) & token.isin("{", "}")
        return when((depth <= outer_objects) | is_outermost_brace, token).otherwise("")

    has_nesting = substring_index(text, "{", outer_objects + 1) != text
    needs_rewrite = has_nesting & try_parse_json(text).isNull() & is_json(text)
    rewritten = _rewrite(
        text, rf'{_STRING_TOKEN}|[{{}}]|[^"{{}}]++', "{}", drop_nested_token
    )
    return when(needs_rewrite, rewritten).otherwise(text)


def _quote_lossy_values(text: Column) -> Column:
    """Quote numbers, arrays and objects as strings in the rare object that Spark would alter."""

    def quote_token(token: Column, depth: Column) -> Column:
        quote = lit('"')
        escaped_string = regexp_replace(
            to_json(try_parse_json(token)), r'["\\]', r"\\$0"
        )
        return (
            when((depth == 1) & token.rlike(r"\A[-\d]"), concat(quote, token, quote))
            .when((depth == 2) & token.isin("[", "{"), concat(quote, token))
            .when((depth == 2) & token.isin("]", "}"), concat(token, quote))
            .when((depth >= 2) & token.startswith(quote), escaped_string)
            .otherwise(token)
        )

    quoted = _rewrite(text, rf"{_STRING_TOKEN}|[\w.+-]++|\S", "{}[]", quote_token)
    return when(text.rlike(_LOSSY_VALUE) & is_json(text), quoted).otherwise(text)


def _rewrite(
    text: Column,
    token_pattern: str,
    brackets: str,
    transform: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``transform(token, depth)`` to each token of valid JSON.

    ``depth`` counts the enclosing pairs of ``brackets``, including a bracket token's own pair.
    """

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + token.isin(*brackets[::2]).cast("int")
        return struct(
            (depth - token.isin(*brackets[1::2]).cast("int")).alias("depth"),
            concat(acc["text"], transform(token, depth)).alias("text"),
        )

    initial = struct(lit(0).alias("depth"), lit("").alias("text"))
    return aggregate(
        regexp_extract_all(text, lit(token_pattern), 0), initial, append_token
    )["text"]


def variant_fields(names: Iterable[str]) -> dict[str, DataType]:
    """Declare fields as variants to preserve their JSON types."""
    return dict.fromkeys(names, VARIANT)


def json_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_int(value: Column) -> Column:
    """Return the variant's value if it is a 32-bit JSON integer, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def json_number(value: Column) -> Column:
    """Return the variant's value as a double if it is a JSON number, otherwise null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def json_array_strings(text: Column) -> Column:
    """Return the string elements of a JSON array, or null if ``text`` is not a JSON array."""
    is_single_value = _ends_at_first_bracket(text, "]") | is_json(text)
    sanitized = _clear_duplicate_key_objects(text, outer_objects=0)
    elements = when(
        is_single_value, try_parse_json(sanitized).try_cast("array<variant>")
    )
    return array_compact(F.transform(elements, json_string))


def to_json_object(*fields: Column | str) -> Column:
    """Serialize fields as a JSON object, keeping nulls and leaving non-ASCII text unescaped."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
