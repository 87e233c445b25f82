"""Tests for control topic decoding and custom match rules. Malformed records are synthetic."""

import pandas as pd
from pyspark.sql.functions import pandas_udf

from reviewmill import schemas
from reviewmill.operators import control
from tests.builders import make_df, record, collect_sorted_rows


def test_decoder_tolerates_malformed_records(spark):
    cases = [
        (None, "skipped", None, None),
        (b"\xff", "skipped", None, None),
        (b'{"job_id":"a"}}', "skipped", None, None),
        (b'{"job_id":' + b"[" * 5_000, "skipped", None, None),
        (b"null", "rejected", None, None),
        (b'{"job_id":7,"status":"running","status":"DONE"}', "event", None, "done"),
        (b'{"job_id":" a\xff","status":null}', "event", " a�", None),
    ]
    records_df = make_df(
        spark, schemas.TOPIC_RECORDS, [record(case[0]) for case in cases]
    )
    decoded_df = control.decode_control(records_df).orderBy("msg_offset")
    assert (
        decoded_df.select("msg_value", "verdict", "job_id", "status").collect() == cases
    )


def test_previews_count_code_points(spark):
    records_df = make_df(
        spark, schemas.TOPIC_RECORDS, map(record, ["😀" * 5, "가나다라", "", None])
    )
    previews_df = control.preview_messages(records_df, characters=4)
    assert collect_sorted_rows(previews_df, "preview", "char_count", "truncated") == [
        ("", 0, False),
        ("None", 4, False),
        ("가나다라", 4, False),
        ("😀" * 4, 5, True),
    ]


def test_first_match_supports_custom_keys_ordering_and_pandas_udf(spark):
    @pandas_udf("string")
    def classify_level(level: pd.Series) -> pd.Series:
        return level.map({1: "skip", 5: "match", 9: "fail"})

    levels = {"a": [1, 0, 1, 1, 5, 9, 1], "b": [9, 5], None: [1, 1, 1, 1]}
    rows = [
        (sensor, n, level)
        for sensor in levels
        for n, level in enumerate(levels[sensor])
    ]
    messages_df = make_df(spark, "sensor string, n int, level int", rows)
    result_df = control.first_match(
        messages_df, ["sensor"], ["n"], classify_level("level")
    )
    assert collect_sorted_rows(result_df) == [
        (None, "none", None, 4),
        ("a", "match", 4, 4),
        ("b", "fail", 0, 0),
    ]
