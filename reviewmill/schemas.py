"""Explicit schemas for all inputs. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
PRICE = DecimalType(18, 2)
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema, *struct_of(**fields)])


# Columns populated from a landing line, in load order.
REVIEW_COLUMNS: dict[str, DataType] = {
    "review_id": STRING,
    "sentiment": STRING,
    "keywords": STRING,
    "year": INT,
    "rating": DOUBLE,
    "weekday": STRING,
    "review_count": INT,
    "title": STRING,
    "crawled_at": TIMESTAMP,
    "final_price": PRICE,
    "has_content": BOOLEAN,
    "product_id": STRING,
    "review_help_count": INT,
    "clean_text": STRING,
    "day": INT,
    "summary": STRING,
    "is_coupang_trial": BOOLEAN,
    "review_date": DATE,
    "month": INT,
    "job_id": STRING,
    "yyyymmdd": STRING,
    "sales_price": PRICE,
    "is_empty_review": BOOLEAN,
    "review_text": STRING,
    "yyyymm": STRING,
    "quarter": INT,
    "category": STRING,
}

REVIEWS = struct_of(**REVIEW_COLUMNS, load_day=STRING)

LANDING_OBJECTS = struct_of(
    object_key=STRING, size_bytes=BIGINT, last_modified=TIMESTAMP
)

LANDING_LINES = struct_of(object_key=STRING, line_no=BIGINT, raw_line=BINARY)

REJECTED_LINES = struct_of(
    object_key=STRING,
    line_no=BIGINT,
    reason=STRING,
    bad_column=STRING,
    line_text=STRING,
    raw_line=BINARY,
    load_day=STRING,
)

MEASURES: dict[str, DataType] = {
    "total_reviews": BIGINT,
    "avg_rating": DOUBLE,
    "positive_reviews": BIGINT,
    "negative_reviews": BIGINT,
    "neutral_reviews": BIGINT,
}

DOCUMENTS = struct_of(
    job_id=STRING,
    query_timestamp=STRING,
    monthly_stats=ArrayType(struct_of(yyyymm=STRING, **MEASURES)),
    daily_stats=ArrayType(struct_of(yyyymmdd=STRING, **MEASURES)),
)

CRAWL_REQUESTS = struct_of(run_id=STRING, logical_ts=TIMESTAMP, conf=STRING)

CRAWL_RESPONSES = struct_of(
    run_id=STRING, try_number=INT, response_code=INT, body=STRING, received_at=TIMESTAMP
)

JOB_RUNS = struct_of(
    run_id=STRING, job_id=STRING, logical_ts=TIMESTAMP, started_at=TIMESTAMP
)

TOPIC_RECORDS = struct_of(
    partition_no=INT,
    msg_offset=BIGINT,
    arrival_ts=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)

STAGE_LIMITS = struct_of(
    step=STRING, stage_no=INT, timeout_s=INT, documented_timeout_s=INT
)

LOAD_TRIGGERS = struct_of(
    trigger_id=BIGINT,
    logical_ts=TIMESTAMP,
    job_id=STRING,
    execution_time=STRING,
    dag_run_id=STRING,
    source_dag=STRING,
    trigger_point=STRING,
)

SUMMARY_TRIGGERS = struct_of(
    trigger_id=BIGINT,
    logical_ts=TIMESTAMP,
    job_id=STRING,
    execution_time=STRING,
    copy_completion_time=STRING,
    source_dag=STRING,
    trigger_point=STRING,
    redshift_copy_completed=BOOLEAN,
)

TASK_FAILURES = struct_of(
    failure_id=BIGINT,
    failed_at=TIMESTAMP,
    dag_id=STRING,
    task_id=STRING,
    run_id=STRING,
    job_id=STRING,
    try_number=INT,
    execution_ts=TIMESTAMP,
    log_url=STRING,
)

TABLES: dict[str, StructType] = {
    "reviews": REVIEWS,
    "landing_objects": LANDING_OBJECTS,
    "landing_lines": LANDING_LINES,
    "stored_documents": DOCUMENTS,
    "crawl_requests": CRAWL_REQUESTS,
    "crawl_responses": CRAWL_RESPONSES,
    "job_runs": JOB_RUNS,
    "control_messages": TOPIC_RECORDS,
    "stage_limits": STAGE_LIMITS,
    "load_triggers": LOAD_TRIGGERS,
    "summary_triggers": SUMMARY_TRIGGERS,
    "task_failures": TASK_FAILURES,
}
