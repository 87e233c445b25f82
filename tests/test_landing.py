"""Tests for reading and parsing gzip landing files. Corrupt input is synthetic."""

import gzip
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from reviewmill import schemas
from reviewmill.operators import listing, parsing
from reviewmill.sources.landing import LandingArchive, LandingFolder
from tests.builders import (
    at,
    make_df,
    write_landing_file,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "landing area"


def parse(spark, root, *lines):
    write_landing_file(root, "20250309/a.json.gz", *lines)
    return parsing.parse_lines(LandingFolder(spark, str(root)).lines())


def test_reads_only_gzip_json_in_valid_day_folders(spark, root):
    data_files = [
        "20250309/a.json.gz",
        "20250309/x=1/b +%.json.gz",
        "20250310/a.json.gz",
    ]
    ignored_files = [
        "20250309/a.json",
        "20250309/c.JSON.GZ",
        "20250230/a.json.gz",
        "2025-03-09/a.json.gz",
    ]
    for key in data_files + ignored_files:
        write_landing_file(root, key, {})
    landing = LandingFolder(spark, str(root))

    assert collect_sorted_rows(landing.objects(), "object_key") == [
        (k,) for k in sorted(data_files + ignored_files)
    ]
    for df in (landing.manifest(), landing.lines()):
        assert collect_sorted_rows(df, "object_key", "load_day") == [
            (k, k[:8]) for k in data_files
        ]
    assert landing.lines(["20250310", "20250311"]).count() == 1
    assert landing.manifest(["20250311"]).isEmpty()
    assert landing.lines(["20250311"]).isEmpty()


def test_reads_files_with_underscore_or_dot_prefix(spark, root):
    keys = [f"20250309/{name}.json.gz" for name in (".a", "_a", "_retry/b", "c", "x_a")]
    for key in keys:
        write_landing_file(root, key, {})
    landing = LandingFolder(spark, str(root))
    for df in (landing.manifest(), landing.lines(), landing.first_lines()):
        assert collect_sorted_rows(df, "object_key") == [(key,) for key in keys]


def test_landing_folder_and_archive_return_same_lines(spark, root):
    key = "20250309/a.json.gz"
    lines = [b"\xef\xbb\xbf{}", b"", b"a\rb\r", b"x" * 3_000_000, b"{}"]
    write_landing_file(root, key, *lines)
    (root / "20250309/no bytes.json.gz").touch()
    archive = LandingArchive(
        make_df(spark, schemas.LANDING_OBJECTS, [(key, 1, at(0))]),
        make_df(
            spark, schemas.LANDING_LINES, [(key, *line) for line in enumerate(lines, 1)]
        ),
    )
    assert collect_sorted_rows(
        LandingFolder(spark, str(root)).lines()
    ) == collect_sorted_rows(archive.lines())


def test_reads_first_line_without_decompressing_whole_file(spark, root):
    write_landing_file(root, "20250309/a.json.gz")
    truncated_gzip = gzip.compress(b"first\n" + Random(1).randbytes(2_000_000))[:-1_000]
    (root / "20250309/a.json.gz").write_bytes(truncated_gzip)
    assert collect_sorted_rows(
        LandingFolder(spark, str(root)).first_lines(), "raw_line"
    ) == [(b"first",)]


def test_nested_values_preserve_structure_and_text(spark, root):
    nested = '{"d":{"k":1,"k":2},"job_id":"b"}'
    lines = [
        f'{{"job_id":"a","keywords":{nested},"rating":4}}',
        '{"product_id":12345678901234567890.5,"title":["😀"],"rating":"1e0001"}',
        '{"final_price":{"k":1,"k":2}}',
    ]
    columns = (
        "line_no",
        "job_id",
        "keywords",
        "rating",
        "product_id",
        "title",
        "reason",
    )
    assert collect_sorted_rows(parse(spark, root, *lines), *columns) == [
        (1, "a", nested, 4.0, None, None, None),
        (2, None, None, 10.0, "12345678901234567890.5", '["😀"]', None),
        (3, None, None, None, None, None, "bad_value"),
    ]


def test_missing_root_raises_file_not_found(spark, root):
    with pytest.raises(FileNotFoundError):
        LandingFolder(spark, str(root)).lines()


def test_large_file_is_distributed_across_partitions(spark, root):
    write_landing_file(
        root, "20250309/large.json.gz", *[{"review_id": n} for n in range(5_000)]
    )
    write_landing_file(root, "20250309/small.json.gz", {"review_id": "small"})
    lines_df = LandingFolder(spark, str(root), large_file_bytes=1_000).lines()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = collect_sorted_rows(
            lines_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(size for (size,) in partition_sizes) == 5_001
    assert max(partition_sizes) < (2_000,)


def test_cleans_dirty_values_without_dropping_row(spark, root):
    line = (
        b'{"review_id":12,"rating":"4.5","title":" ","summary":" a\xff ","extra":1,"Year":1,'
        b'"keywords":[ "\\uac00", "\\ud83d\\ude00" ],"has_content":1,"review_date":"2024.02.29",'
        b'"crawled_at":"2024-13-45","final_price":9999999999999999.994}\r'
    )
    (review,) = parsing.project_reviews(parse(spark, root, line)).collect()
    assert {
        name: value for name, value in review.asDict().items() if value is not None
    } == {
        "review_id": "12",
        "rating": 4.5,
        "summary": " a� ",
        "keywords": '["가","😀"]',
        "has_content": True,
        "review_date": date(2024, 2, 29),
        "final_price": Decimal("9999999999999999.99"),
        "load_day": "20250309",
    }


def test_utc_offset_applies_to_crawled_at_but_not_review_date(spark, root):
    timestamp_text = "2025-01-01T01:00:00+09:00"
    parsed_df = parse(
        spark, root, {"crawled_at": timestamp_text, "review_date": timestamp_text}
    )
    assert collect_sorted_rows(parsed_df, "crawled_at", "review_date") == [
        (datetime(2024, 12, 31, 16, tzinfo=UTC), date(2025, 1, 1))
    ]


def test_rejected_lines_include_raw_bytes_and_first_bad_column(spark, root):
    truncated_line = b'{"title":"\xec\xa5'
    bad_value_line = b'{"month":"May","rating":"five"}'
    rejected_df = parsing.get_rejected_lines(
        parse(spark, root, b" ", truncated_line, b"{}", bad_value_line, b"")
    )
    assert collect_sorted_rows(rejected_df, "reason", "bad_column", "raw_line") == [
        ("bad_value", "rating", bad_value_line),
        ("not_object", None, truncated_line),
    ]


def test_corrupt_file_has_unknown_job_id_and_fails_load(spark, root):
    write_landing_file(
        root, "20250309/a.json.gz", {"job_id": " first"}, *[{"job_id": "later"}] * 50
    )
    write_landing_file(root, "20250309/b.json.gz", b'{"job_id":"x","title":"\xff"}')
    write_landing_file(root, "20250309/c.json.gz")
    (root / "20250309/d.json.gz").write_bytes(b"not gzip at all")
    landing = LandingFolder(spark, str(root))

    files_df = listing.file_job_ids(landing.manifest(), landing.first_lines())
    job_ids = [
        job_id for _, job_id in collect_sorted_rows(files_df, "object_key", "job_id")
    ]
    assert job_ids == [" first", "unknown", "unknown", "unknown"]
    with pytest.raises(PythonException, match="d.json.gz"):
        landing.lines().collect()
