"""Test column functions against Python's decoders. All malformed input is synthetic."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import array, col

from reviewmill import schemas
from reviewmill.functions import strict_json, text, times
from tests.builders import at, make_df


def evaluate(spark, data_type, values, column_fn):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def make_mutated_json(count):
    """Yield JSON strings with up to two random edits; some stay valid and the rest are malformed."""
    rng = Random(3)
    seeds = [
        '{"a":"x","b":[1,{"a":2}]}',
        '{"a":1,"a":"}"}',
        '{ "a":"\\u0041" }',
        '["a",1]',
        "12",
    ]
    tokens = [*"{}[],:\"' \t\\-.e0", "", "NaN", "null", ",0]", '"a":', "{}", "\x0b"]
    for _ in range(count):
        mutated = rng.choice(seeds)
        for _ in range(rng.randrange(3)):
            pos = rng.choice([rng.randrange(len(mutated) + 1), len(mutated)])
            mutated = (
                mutated[:pos] + rng.choice(tokens) + mutated[pos + rng.randrange(2) :]
            )
        yield mutated


def test_lossy_decoding_matches_python(spark):
    rng = Random(1)
    alphabet = b"a\x00\x80\xa0\xbf\xc0\xc2\xe0\xec\xed\xf0\xf4\x90\xff"
    raw_values = [
        bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3_000)
    ]
    expected = [raw.decode(errors="replace") for raw in raw_values]
    assert evaluate(spark, "binary", raw_values, text.decode_lossy) == expected


def test_strict_json_matches_python(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_with_python(source):
        try:
            value = json.loads(source, parse_constant=reject_constant)
        except ValueError:
            return source, False, False, None
        field = value.get("a") if isinstance(value, dict) else None
        return (
            source,
            True,
            isinstance(value, dict),
            field if isinstance(field, str) else None,
        )

    texts = sorted(
        {"", '{"a":{"k":1,"k":2}}', '{"_corrupt":"x"}', *make_mutated_json(6_000)}
    )
    df = make_df(spark, "text string", [(source,) for source in texts])
    fields = strict_json.variant_fields(["a"])
    result_df = strict_json.with_json_object(df, "text", fields, "parsed").select(
        "text",
        strict_json.is_json(col("text")),
        col("parsed").isNotNull(),
        strict_json.json_string(col("parsed.a")),
    )
    assert {tuple(row) for row in result_df.collect()} == {
        parse_with_python(source) for source in texts
    }


def make_nested_objects(count):
    """Yield JSON objects with duplicate keys at any depth, plus each key's last value as compact JSON."""
    rng = Random(4)
    scalars = [
        "7",
        "-0",
        "4.5",
        "4.50",
        "1e2",
        "0.00001",
        "12345678901234567890.5",
        "true",
        "null",
    ]
    strings = ["x", "}", '{"a":', "😀", "\\ud83d", '\\"\n']

    def make_entries(depth):
        return [
            (rng.choice("abc"), *make_value(depth)) for _ in range(rng.randrange(5))
        ]

    def serialize_object(entries):
        spaced = " , ".join(
            f'"{key}" : {spaced_value}' for key, spaced_value, _ in entries
        )
        compact = ",".join(
            f'"{key}":{compact_value}' for key, _, compact_value in entries
        )
        return f"{{{spaced}}}", f"{{{compact}}}"

    def make_value(depth):
        kind = rng.randrange(4 if depth else 2)
        if kind == 0:
            return (rng.choice(scalars),) * 2
        if kind == 1:
            value = rng.choice(strings)
            return [
                json.dumps(value, ensure_ascii=escape)
                for escape in (rng.random() < 0.5, False)
            ]
        entries = make_entries(depth - 1)
        if kind == 2:
            return serialize_object(entries)
        return (
            f"[ {', '.join(e[1] for e in entries)}]",
            f"[{','.join(e[2] for e in entries)}]",
        )

    for _ in range(count):
        entries = make_entries(3)
        yield serialize_object(entries)[0], {
            key: compact_value for key, _, compact_value in entries
        }


@pytest.mark.parametrize("typed", [True, False])
def test_extracts_only_top_level_keys_and_preserves_value_text(spark, typed):
    def expected_value(compact):
        if compact.startswith('"'):
            return json.loads(compact)
        return None if typed or compact == "null" else compact

    objects = dict(make_nested_objects(1_500))
    df = make_df(spark, "text string", [(source,) for source in objects])
    fields = (
        strict_json.variant_fields("abc")
        if typed
        else dict.fromkeys("abc", schemas.STRING)
    )
    value_cols = [col(f"parsed.{key}") for key in fields]
    parsed_df = strict_json.with_json_object(df, "text", fields, "parsed").filter(
        "parsed IS NOT NULL"
    )
    string_cols = map(strict_json.json_string, value_cols) if typed else value_cols
    result_df = parsed_df.select("text", array(*string_cols))
    assert dict(result_df.collect()) == {
        source: [expected_value(last_values.get(key, "null")) for key in fields]
        for source, last_values in objects.items()
    }


def test_json_array_strings_tolerates_objects_with_duplicate_keys(spark):
    arrays = ['["a",{"k":1,"k":2},"}"]', '["a",{"k":1,"k":2}', '{"k":1,"k":2}']
    strings = evaluate(spark, "string", arrays, strict_json.json_array_strings)
    assert strings == [["a", "}"], None, None]


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        (
            schemas.INT,
            {"7": 7, "-2147483648": -(2**31)},
            ["7.0", "2147483648", " 7", "1e2", "７"],
        ),
        (
            schemas.DOUBLE,
            {"4.5": 4.5, "1.0E2": 100.0},
            ["NaN", "Infinity", "5d", "1e999", "0x1p3"],
        ),
        (
            schemas.PRICE,
            {"0.125": Decimal("0.13"), "-1e1": Decimal(-10)},
            ["1,000", "1e16"],
        ),
        (schemas.DOUBLE, {"1e0001": 10.0, "1e-99999": 0.0}, ["1e99999999999"]),
        (
            schemas.PRICE,
            {"1e0001": Decimal(10), "1e-999999999": Decimal(0)},
            ["1e999999999"],
        ),
        (schemas.BOOLEAN, {"true": True, "0": False}, ["TRUE", "yes", "2", "1.0"]),
    ],
)
def test_scalars_are_parsed_strictly(spark, kind, valid, invalid):
    parsed = evaluate(
        spark, "string", [*valid, *invalid], lambda c: text.parse_scalar(c, kind)
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_only_ascii_whitespace_is_blank(spark):
    blank = ["", " \t\r\n\x0b\f"]
    non_blank = [" a ", "　"]
    assert evaluate(spark, "string", blank + non_blank, text.null_blanks) == [
        None,
        None,
        *non_blank,
    ]


def test_timestamps_without_time_zone_default_to_utc(spark):
    texts = ["2025-03-09 02:30:00", "20250309T023000", "2025-03-09T11:30:00.000+09:00"]
    expected = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    assert evaluate(spark, "string", texts, times.parse_instant) == [expected] * 3


def test_malformed_or_out_of_range_timestamps_parse_to_null(spark):
    texts = [
        "2025",
        "12:30:00",
        "2025-3-9",
        "20250230",
        "0000-01-01",
        "2025.03.09",
        "now",
        None,
    ]
    assert set(evaluate(spark, "string", texts, times.parse_instant)) == {None}


def test_parse_date_ignores_utc_offset(spark):
    equivalent_timestamps = ["2024-01-15T01:30:00+09:00", "2024-01-14T16:30:00Z"]
    expected = [date(2024, 1, 15), date(2024, 1, 14)]
    assert (
        evaluate(spark, "string", equivalent_timestamps, times.parse_date) == expected
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Seoul", "America/St_Johns"])
def test_format_iso_zoned_matches_python(spark, zone):
    instants = [
        at(hours * 3600 + fraction)
        for hours in range(-20, 20)
        for fraction in (0, 0.12, 1e-6)
    ]
    expected = [instant.astimezone(ZoneInfo(zone)).isoformat() for instant in instants]
    assert (
        evaluate(
            spark, "timestamp", instants, lambda c: times.format_iso_zoned(c, zone)
        )
        == expected
    )
