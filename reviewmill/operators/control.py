"""Transformations for the control topic, where all services publish job progress.

A record whose value is a JSON object is an *event*. Decoding and the status predicates are
stateless projections, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    struct,
    substring,
    trim,
    when,
)

from reviewmill.functions.strict_json import (
    is_json,
    json_number,
    json_string,
    variant_fields,
    with_json_object,
)
from reviewmill.functions.text import decode_lossy, empty_to_null, format_nullable
from reviewmill.functions.times import parse_instant
from reviewmill.operators.skew import filter_by_keys, flag_first_per_key, salted_join
from reviewmill.session import checkpoint_to_table

# Terminal step statuses, in lowercase.
DONE_STATUS = "done"
FAILURE_STATUSES = ("fail", "failed", "error")

EVENT = "event"
REJECTED = "rejected"
SKIPPED = "skipped"
MATCH, SKIP, FAIL = "match", "skip", "fail"
PREVIEW_CHARACTERS = 1_000

TOPIC_ORDER = ("arrival_ts", "partition_no", "msg_offset")
RECORD_COLUMNS = ("partition_no", "msg_offset", "arrival_ts")
EVENT_FIELDS = ("job_id", "step", "status", "event_ts", "error_message")

_PAYLOAD_KEYS = ("job_id", "step", "status", "timestamp", "error_message")


def decode_control(records: DataFrame, numbers: Sequence[str] = ()) -> DataFrame:
    """Add each record's decoded ``payload``, its ``verdict`` and, for events, the parsed fields.

    The verdict is ``event`` for JSON objects, ``rejected`` for other JSON, and ``skipped`` for
    anything else. Fields must be JSON strings, so the number 7 never matches job id "7".
    ``numbers`` lists additional keys to extract, whose values must be JSON numbers.
    """
    decoded = records.withColumn("payload", decode_lossy(col("msg_value")))
    fields = col("_fields")
    verdict = (
        when(fields.isNotNull(), EVENT)
        .when(is_json(col("payload")), REJECTED)
        .otherwise(SKIPPED)
    )
    parsed = with_json_object(
        decoded, "payload", variant_fields([*_PAYLOAD_KEYS, *numbers]), "_fields"
    )
    return parsed.select(
        *decoded.columns,
        verdict.alias("verdict"),
        json_string(fields["job_id"]).alias("job_id"),
        json_string(fields["step"]).alias("step"),
        lower(json_string(fields["status"])).alias("status"),
        json_string(fields["timestamp"]).alias("event_ts"),
        json_string(fields["error_message"]).alias("error_message"),
        *[json_number(fields[name]).alias(name) for name in numbers],
    ).withColumn("event_ts", parse_instant(col("event_ts")))


def decode_control_events(records: DataFrame, numbers: Sequence[str] = ()) -> DataFrame:
    """Decode control records and filter to events."""
    return decode_control(records, numbers).where(is_event())


def drop_event_bytes(decoded: DataFrame) -> DataFrame:
    """Null out the raw key and value of events; only non-event records still need them."""
    raw_cols = ("msg_key", "msg_value")
    return decoded.withColumns(
        {name: when(~is_event(), col(name)) for name in raw_cols}
    )


def is_event() -> Column:
    """Return whether a decoded record is a JSON object."""
    return col("verdict") == EVENT


def is_done() -> Column:
    """Return whether an event has the done status."""
    return col("status") == DONE_STATUS


def is_failure() -> Column:
    """Return whether an event has a failure status."""
    return col("status").isin(*FAILURE_STATUSES)


def is_terminal() -> Column:
    """Return whether an event has a terminal status (done or failed)."""
    return col("status").isin(DONE_STATUS, *FAILURE_STATUSES)


def prefilter_terminal_records(records: DataFrame, steps: Iterable[str]) -> DataFrame:
    """Filter raw records to candidate terminal events for ``steps``, without parsing the JSON.

    A matching status or step must appear as a quoted literal or contain an escape sequence. Rows
    are dropped with ``explode``, which is not pushed down, so streaming watermarks still advance
    on all records.
    """

    def may_contain(column: str, values: Iterable[str], escape: str) -> Column:
        return reduce(
            or_,
            map(col(column).contains, [*(f'"{value}"' for value in values), escape]),
        )

    has_status = may_contain("_lower", (DONE_STATUS, *FAILURE_STATUSES), "\\u")
    has_step = may_contain("_text", steps, "\\")
    return (
        records.withColumn("_text", decode_lossy(col("msg_value")))
        .withColumn("_lower", lower("_text"))
        .withColumn(
            "msg_value", explode(when(has_status & has_step, array("msg_value")))
        )
        .drop("_text", "_lower")
    )


def failure_reason() -> Column:
    """Return a failure's ``error_message``, falling back to the full payload if null or empty."""
    return when(is_failure(), coalesce(empty_to_null(col("error_message")), "payload"))


def preview_messages(
    records: DataFrame, characters: int = PREVIEW_CHARACTERS
) -> DataFrame:
    """Return a truncated preview and the character count of every record, valid or not."""
    text = format_nullable(decode_lossy(col("msg_value")))
    return records.select(
        *RECORD_COLUMNS,
        substring(text, 1, characters).alias("preview"),
        length(text).alias("char_count"),
        (length(text) > characters).alias("truncated"),
    )


def job_done_events(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return done events from any step for the jobs in ``runs``, flagging the first per job."""
    # Skew handling takes two passes, so checkpoint to avoid parsing the topic twice.
    done_events = checkpoint_to_table(
        events.where(is_done()).select(
            "partition_no", "msg_offset", "job_id", "step", "arrival_ts"
        )
    )
    matched = filter_by_keys(
        done_events, runs.select("job_id").distinct(), spread_by=TOPIC_ORDER
    )
    return flag_first_per_key(matched, ["job_id"], TOPIC_ORDER, "is_first")


def find_orphan_jobs(events: DataFrame, known_jobs: DataFrame) -> DataFrame:
    """Summarise the events of each job id that is missing from ``known_jobs``."""
    known_ids = known_jobs.select(col("job_id").alias("known_id")).dropna().distinct()
    job_stats = (
        events.groupBy("job_id")
        .agg(
            count("*").alias("event_count"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(col("job_id").isNotNull())
    )
    return (
        job_stats.join(known_ids, col("job_id") == col("known_id"), "left_anti")
        .join(known_ids, trim("job_id") == col("known_id"), "left")
        .select(
            *job_stats.columns, col("known_id").isNotNull().alias("known_if_trimmed")
        )
    )


def first_match(
    messages: DataFrame, keys: Sequence[str], order_by: Sequence[str], rule: Column
) -> DataFrame:
    """Return the first message per key that ``rule`` does not skip.

    ``rule`` classifies each message as ``match``, ``skip`` or ``fail``; null means ``skip``. It is
    evaluated once per message and may be a pandas UDF. The result contains the keys, the
    ``verdict`` (``none`` if all were skipped), that message's ``order_by`` columns and the number
    of messages ``skipped`` before it.
    """
    classified = checkpoint_to_table(
        messages.select(
            struct(*keys).alias("key"),
            struct(*order_by).alias("position"),
            rule.alias("verdict"),
        )
    )
    first_hits = (
        classified.where(col("verdict") != SKIP)
        .groupBy("key")
        .agg(F.min(struct("position", "verdict")).alias("hit"))
    )
    is_before_hit = col("hit").isNull() | (col("position") < col("hit.position"))
    verdict = coalesce("hit.verdict", lit("none"))
    return (
        salted_join(classified, first_hits, "key", spread_by=["position"], how="left")
        .groupBy("key", "hit")
        .agg(count_if(is_before_hit).alias("skipped"))
        .select("key.*", verdict.alias("verdict"), "hit.position.*", "skipped")
    )
