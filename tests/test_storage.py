"""Versioned tables, the document store, outboxes and topics."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from reviewmill import schemas
from reviewmill.sources import topics
from reviewmill.sources.outbox import append_new, filter_new_rows
from reviewmill.sources.stores import DocumentStore, UpsertCounts, review_table
from reviewmill.sources.tables import read_stream
from reviewmill.sources.versioned import ConcurrentWriteError, VersionedTable
from tests.builders import (
    at,
    make_document,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

SCHEMA = schemas.struct_of(day=schemas.STRING, n=schemas.INT)
INITIAL_ROWS = [("007", 1), ("a/b=c%", 2), ("kept", 3)]


@pytest.fixture
def table(spark, output):
    table = VersionedTable(spark, output, SCHEMA, "day")
    assert table.read().isEmpty()
    table.latest().append(make_df(spark, SCHEMA, INITIAL_ROWS), {"first": 1})
    return table


def test_replace_overwrites_and_clears_partitions_in_one_commit(spark, table):
    table.latest().replace(
        make_df(spark, SCHEMA, [("007", 9)]), ["007", "a/b=c%"], {"second": 2}
    )

    assert collect_sorted_rows(table.read()) == [("007", 9), ("kept", 3)]
    assert table.latest().progress == {"first": 1, "second": 2}
    assert collect_sorted_rows(table.at(1).read()) == INITIAL_ROWS
    assert collect_sorted_rows(table.latest().changed_since(1), "n") == [
        (1,),
        (2,),
        (9,),
    ]
    assert len(table.unused_folders()) == 2


def test_appends_increment_version_and_compaction_preserves_rows(spark, table):
    for version in range(2, 7):
        table.latest().append(make_df(spark, SCHEMA, [("kept", version)]))
        assert table.latest().version == version
    rows_before = collect_sorted_rows(table.read())
    compacted = table.latest().compact()
    assert (len(compacted.folders), collect_sorted_rows(compacted.read())) == (
        3,
        rows_before,
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    fail_on_last_row = when(col("id") < 7, 1).otherwise(raise_error("lost"))
    failing_df = spark.range(8).select(
        lit("007").alias("day"), fail_on_last_row.alias("n")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.latest().replace(failing_df, ["007"])
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_read_stream_rejects_versioned_table(spark, table):
    with pytest.raises(ValueError, match="versioned table"):
        read_stream(spark, table.root, SCHEMA)


def test_write_from_stale_snapshot_is_rejected(spark, table):
    stale_snapshot = table.latest()
    table.latest().append(make_df(spark, SCHEMA, [("new", 4)]))
    with pytest.raises(ConcurrentWriteError):
        stale_snapshot.overwrite(make_df(spark, SCHEMA, []))
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, ("new", 4)]


def test_upsert_replaces_whole_documents_and_preserves_other_buckets(spark, output):
    initial_docs = [
        make_document(f"job{i}", [("01", 1)], [("0101", 1)]) for i in range(40)
    ]
    DocumentStore(spark, output, buckets=6).upsert(
        make_df(spark, schemas.DOCUMENTS, initial_docs)
    )
    store = DocumentStore(spark, output, buckets=99)
    folders_before = set(store.table.latest().folders)
    updates = [make_document("job7", [("02", 5)]), make_document("extra", [("03", 6)])]
    store.upsert(make_df(spark, schemas.DOCUMENTS, updates))

    assert store.read().count() == 41
    assert len(folders_before - set(store.table.latest().folders)) <= 2
    matched_df = store.lookup(
        make_df(spark, "job_id string", [("job7",), ("job8",), ("nobody",)])
    )
    assert collect_sorted_rows(
        matched_df, "job_id", "monthly_stats.yyyymm", "daily_stats.yyyymmdd"
    ) == [
        ("job7", ["02"], []),
        ("job8", ["01"], ["0101"]),
    ]


def test_small_upsert_avoids_rewrite_and_returns_counts(spark, output):
    def upsert_documents(job_numbers, review_count, remove_when=None):
        rows = [make_document(f"job{n}", [("01", review_count)]) for n in job_numbers]
        return store.upsert(make_df(spark, schemas.DOCUMENTS, rows), remove_when)

    store = DocumentStore(spark, output)
    assert upsert_documents(range(1_600), 1) == UpsertCounts(0, 0, 1_600, 0, 1_600)
    assert upsert_documents(range(1_580, 1_610), 2) == UpsertCounts(
        20, 20, 10, 0, 1_610
    )
    assert store.table.latest().changed_since(1).count() == 30
    delete_condition = col("job_id").isin("job0", "job9999")
    assert upsert_documents([0, 1_609, 9_999], 2, delete_condition) == UpsertCounts(
        1, 0, 0, 1, 1_609
    )

    totals = sorted((f"job{n}", [1 + (n >= 1_580)]) for n in range(1, 1_610))
    assert (
        collect_sorted_rows(store.read(), "job_id", "monthly_stats.total_reviews")
        == totals
    )
    DocumentStore(spark, output, buckets=3).compact()
    assert (len(store.table.latest().folders), store.table.read().count()) == (3, 1_609)
    assert (
        collect_sorted_rows(store.read(), "job_id", "monthly_stats.total_reviews")
        == totals
    )
    assert (
        store.lookup(make_df(spark, "job_id string", [("job0",), ("job5",)])).count()
        == 1
    )


def test_store_auto_compacts_when_most_rows_are_stale(spark, output):
    store = DocumentStore(spark, output)
    for review_count in range(3):
        store.upsert(
            make_df(
                spark, schemas.DOCUMENTS, [make_document("a", [("01", review_count)])]
            )
        )
    assert collect_sorted_rows(store.table.read(), "monthly_stats.total_reviews") == [
        ([2],)
    ]


def test_small_job_filter_is_pushed_down_to_parquet_scan(spark, output, capsys):
    rows = [
        {"job_id": job_id, "load_day": "1"} for job_id in ("a", " a ", "a\t", "b", None)
    ]
    snapshot = (
        review_table(spark, output)
        .latest()
        .append(make_df(spark, schemas.REVIEWS, rows))
    )
    filtered_df = snapshot.read_at_least(make_df(spark, "job_id string", [("a",)]))
    filtered_df.explain("formatted")
    assert "EqualTo(sort_key,a)" in capsys.readouterr().out
    assert collect_sorted_rows(filtered_df, "job_id") == [(" a ",), ("a",)]
    assert (
        snapshot.read_at_least(
            spark.range(999).select(col("id").cast("string"))
        ).count()
        == 5
    )


def test_dated_outbox_prunes_partitions_to_months_of_new_rows(spark, output):
    def make_dated_df(*days):
        return make_df(
            spark, "n int, at timestamp", [(day, at(day * 86_400)) for day in days]
        )

    append_new(make_dated_df(0, 100), output, ["n"], dated_by="at")
    new_df = filter_new_rows(make_dated_df(100, 101), output, ["n"], "at")
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 2025-06-01", get_executed_plan(new_df)
    )
    stored_df = append_new(make_dated_df(100, 101), output, ["n"], dated_by="at")
    assert collect_sorted_rows(stored_df, "n") == [(0,), (100,), (101,)]


def test_outbox_append_skips_existing_keys(spark, output):
    append_new(make_df(spark, SCHEMA, [("a", 1)]), output, ["n"], ["day"])
    stored_df = append_new(
        make_df(spark, SCHEMA, [("changed", 1), ("b", 2)]), output, ["n"], ["day"]
    )
    assert collect_sorted_rows(stored_df) == [("a", 1), ("b", 2)]


def test_kafka_round_trip_preserves_message_id(spark):
    schema = "message_id string, msg_key string, msg_value string"
    kafka_df = topics.to_kafka(make_df(spark, schema, [("1", "k", "값")])).withColumns(
        {
            "key": col("key").cast("binary"),
            "value": col("value").cast("binary"),
            "partition": lit(2),
            "offset": lit(30),
            "timestamp": lit(at(0)),
        }
    )
    assert collect_sorted_rows(topics.from_kafka(kafka_df)) == [
        (2, 30, at(0), b"k", "값".encode(), "1")
    ]


def test_open_topic_resolves_kafka_and_folder_addresses(spark):
    # The broker names are placeholders; no connection is made.
    kafka = topics.open_topic(spark, "kafka://a.invalid:9092,b.invalid:9092/control")
    assert kafka == topics.KafkaTopic(spark, "a.invalid:9092,b.invalid:9092", "control")
    assert topics.open_topic(spark, "/control") == topics.FolderTopic(spark, "/control")
