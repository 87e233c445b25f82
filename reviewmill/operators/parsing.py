"""Parse landing lines into typed review rows in a single projection, without a shuffle.

Parsing is permissive as long as a review is still usable: invalid bytes are replaced, and blank
values and unparseable dates become null. A line is *malformed* only if it is not a JSON object or
has an invalid value in a numeric or boolean field.

The per-column expressions are cached: building them takes thousands of calls into the JVM, which a
streaming load would otherwise repeat for every micro-batch.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, struct, when

from reviewmill import schemas
from reviewmill.functions.strict_json import (
    with_column_evaluated_once,
    with_json_object,
)
from reviewmill.functions.text import decode_lossy, is_blank, null_blanks, parse_scalar
from reviewmill.functions.times import REVIEW_FORMATS, parse_date, parse_instant
from reviewmill.operators.listing import files_per_day
from reviewmill.schemas import REVIEW_COLUMNS

GOOD = "good"
MALFORMED = "malformed"
BLANK = "blank"

# A day is rejected once this many of its lines are malformed.
MALFORMED_LINE_THRESHOLD = 1_000

DATE_PARSERS = {"review_date": parse_date, "crawled_at": parse_instant}

_SCALAR_COLUMNS = {
    name: dtype
    for name, dtype in REVIEW_COLUMNS.items()
    if dtype != schemas.STRING and name not in DATE_PARSERS
}
_LINE_FIELDS = dict.fromkeys(REVIEW_COLUMNS, schemas.STRING)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add each line's decoded ``line_text``, with invalid bytes replaced."""
    return lines.withColumn("line_text", decode_lossy(col("raw_line")))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``verdict`` and, if it is malformed, ``reason`` and ``bad_column``.

    Use :func:`written_value` and :func:`typed_value` to access field values in the result.
    """
    parsed = with_json_object(decode_lines(lines), "line_text", _LINE_FIELDS, "_fields")
    is_not_object = col("_fields").isNull()
    reason = when(is_not_object & ~is_blank(col("line_text")), "not_object").when(
        col("bad_column").isNotNull(), "bad_value"
    )
    verdict = (
        when(reason.isNotNull(), MALFORMED).when(is_not_object, BLANK).otherwise(GOOD)
    )
    typed = parsed.withColumn("_scalars", _scalars())
    validated = with_column_evaluated_once(typed, "bad_column", _first_invalid_column())
    return validated.withColumns({"reason": reason, "verdict": verdict})


@cache
def written_value(name: str) -> Column:
    """Return a review column of a validated line as the raw string that the producer wrote."""
    return col(f"_fields.{name}")


@cache
def typed_value(name: str) -> Column:
    """Return a review column of a validated line, parsed to its table type and aliased ``name``."""
    if name in _SCALAR_COLUMNS:
        return col(f"_scalars.{name}")
    if name in DATE_PARSERS:
        return DATE_PARSERS[name](written_value(name), REVIEW_FORMATS).alias(name)
    return null_blanks(written_value(name)).alias(name)


@cache
def _scalars() -> Column:
    columns = _SCALAR_COLUMNS.items()
    return struct(
        [
            parse_scalar(written_value(name), dtype).alias(name)
            for name, dtype in columns
        ]
    )


@cache
def _first_invalid_column() -> Column:
    invalid_names = [
        when(typed_value(name).isNull() & ~is_blank(written_value(name)), name)
        for name in _SCALAR_COLUMNS
    ]
    return coalesce(*invalid_names)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Validate and parse every line, keeping the raw bytes only for malformed lines."""
    return validate_lines(lines).select(
        "object_key",
        "line_no",
        "load_day",
        "verdict",
        "reason",
        "bad_column",
        when(col("verdict") == MALFORMED, col("raw_line")).alias("raw_line"),
        *map(typed_value, REVIEW_COLUMNS),
    )


def is_valid_line() -> Column:
    """Return whether a validated line is well-formed."""
    return col("verdict") == GOOD


def project_reviews(parsed: DataFrame) -> DataFrame:
    """Return the well-formed lines in the review table's schema."""
    return parsed.filter(is_valid_line()).select(schemas.REVIEWS.names)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines in the quarantine table's schema."""
    malformed = parsed.filter(col("verdict") == MALFORMED)
    return decode_lines(malformed).select(schemas.REJECTED_LINES.names)


def check_error_threshold(
    manifest: DataFrame, parsed: DataFrame, threshold: int = MALFORMED_LINE_THRESHOLD
) -> DataFrame:
    """Count lines by verdict for each day in the manifest and flag the days ``within_budget``."""
    verdict = col("verdict")
    line_counts = parsed.groupBy("load_day").agg(
        *[
            count_if(verdict == name).alias(f"{name}_lines")
            for name in (GOOD, MALFORMED, BLANK)
        ]
    )
    return (
        files_per_day(manifest)
        .drop("total_bytes")
        .join(line_counts, "load_day", "left")
        .fillna(0)
        .withColumn("within_budget", col("malformed_lines") < threshold)
    )
