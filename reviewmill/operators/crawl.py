"""Build crawler API calls from crawl requests, and derive runs from the crawler's responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    schema_of_variant,
    when,
)

from reviewmill.functions.strict_json import (
    is_json,
    json_int,
    json_string,
    to_json_object,
    variant_fields,
    with_json_object,
)
from reviewmill.functions.text import empty_to_null
from reviewmill.functions.times import SERVICE_ZONE, format_iso_zoned, to_local_date
from reviewmill.operators.skew import flag_first_per_key

# Crawler endpoints, and the status it returns when it is too busy to accept a request.
MULTI_ENDPOINT = "/crawl/product_multi"
SINGLE_ENDPOINT = "/crawl/product_one"
BUSY_STATUS = "processing"

RESPONSE_CATEGORIES = ("accepted", "busy", "http_error", "no_answer", "not_object")
ACCEPTED, BUSY, HTTP_ERROR, NO_ANSWER, NOT_OBJECT = RESPONSE_CATEGORIES

_CONF_FIELDS = variant_fields(["job_id", "url", "product_id", "review_cnt", "url_list"])
_MIN_HTTP_ERROR_STATUS = 400


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's ``conf`` into columns. Fields with the wrong JSON type become null."""
    conf = col("_conf")
    is_array = schema_of_variant(conf["url_list"]).startswith("ARRAY")
    return with_json_object(requests, "conf", _CONF_FIELDS, "_conf").select(
        *requests.columns,
        json_string(conf["job_id"]).alias("job_id"),
        json_string(conf["url"]).alias("url"),
        json_string(conf["product_id"]).alias("product_id"),
        json_int(conf["review_cnt"]).alias("review_cnt"),
        when(is_array, conf["url_list"].try_cast("array<string>")).alias("url_list"),
    )


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add ``crawler_type``: ``multi`` if ``url_list`` is set (even if empty), else ``single``."""
    has_url_list = col("url_list").isNotNull()
    return requests.withColumn(
        "crawler_type", when(has_url_list, "multi").otherwise("single")
    )


def validate_requests(classified_requests: DataFrame) -> DataFrame:
    """Add ``reject_reason`` for requests with no URL to crawl; null for valid requests."""
    is_multi = col("crawler_type") == "multi"
    reason = when(is_multi & (array_size("url_list") == 0), "empty_url_list").when(
        ~is_multi & empty_to_null(col("url")).isNull(), "missing_url"
    )
    return classified_requests.withColumn("reject_reason", reason)


def build_crawl_payloads(validated_requests: DataFrame) -> DataFrame:
    """Add each valid request's ``endpoint`` and JSON ``body``, and null out unused fields."""
    is_valid = col("reject_reason").isNull()
    is_multi = is_valid & (col("crawler_type") == "multi")
    is_single = is_valid & (col("crawler_type") == "single")
    calls = validated_requests.withColumns(
        {
            "endpoint": when(is_multi, MULTI_ENDPOINT).when(is_single, SINGLE_ENDPOINT),
            "url_list": when(is_multi, col("url_list")),
            "url": when(is_single, col("url")),
            "review_cnt": when(is_single, coalesce("review_cnt", lit(0))),
            "product_id": when(is_single, empty_to_null(col("product_id"))),
        }
    )
    single_fields = ("url", "job_id", "review_cnt")
    body = (
        when(is_multi, to_json_object("url_list", "job_id"))
        .when(
            col("product_id").isNotNull(), to_json_object(*single_fields, "product_id")
        )
        .when(is_single, to_json_object(*single_fields))
    )
    return calls.withColumn("body", body)


def plan_crawl_calls(requests: DataFrame) -> DataFrame:
    """Parse, classify and validate raw requests, then build their crawler payloads."""
    return build_crawl_payloads(
        validate_requests(classify_requests(parse_requests(requests)))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate crawler responses and add a ``verdict`` to each."""
    return with_response_verdict(responses.distinct())


def with_response_verdict(responses: DataFrame) -> DataFrame:
    """Add a ``verdict`` column to a batch or streaming DataFrame of responses.

    The crawler is not required to return JSON, so a missing, plain-text or truncated body counts
    as accepted.
    """
    status_code = col("response_code")
    body = col("_body")
    verdict = (
        when(status_code.isNull(), NO_ANSWER)
        .when(status_code >= _MIN_HTTP_ERROR_STATUS, HTTP_ERROR)
        .when(body.isNull() & is_json(col("body")), NOT_OBJECT)
        .when(json_string(body["status"]) == BUSY_STATUS, BUSY)
        .otherwise(ACCEPTED)
    )
    parsed = with_json_object(responses, "body", variant_fields(["status"]), "_body")
    return parsed.select(*responses.columns, verdict.alias("verdict"))


def mark_run_starts(responses: DataFrame, timezone: str = SERVICE_ZONE) -> DataFrame:
    """Flag each run's first accepted response as ``starts_run`` and add its ``execution_time``."""
    order_by = ["received_at", "try_number"]
    is_start = col("starts_run") & (col("verdict") == ACCEPTED)
    return flag_first_per_key(
        responses, ["run_id", "verdict"], order_by, "starts_run"
    ).withColumns(
        {
            "starts_run": is_start,
            "execution_time": when(
                is_start, format_iso_zoned(col("received_at"), timezone)
            ),
        }
    )


def crawler_availability(
    responses: DataFrame, timezone: str = SERVICE_ZONE
) -> DataFrame:
    """Count classified responses by verdict per local date, and compute the acceptance rate."""
    local_date = to_local_date(col("received_at"), timezone)
    verdict = col("verdict")
    return responses.groupBy(local_date.alias("answer_date")).agg(
        count("*").alias("answers"),
        *[
            count_if(verdict == category).alias(category)
            for category in RESPONSE_CATEGORIES
        ],
        (count_if(verdict == ACCEPTED) / count("*")).alias("accepted_share"),
    )


def start_runs(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Build runs from accepted calls, taking ``started_at`` from the earliest accepted response."""
    start_times = (
        responses.filter(col("verdict") == ACCEPTED)
        .groupBy("run_id")
        .agg(F.min("received_at").alias("started_at"))
    )
    return calls.join(start_times, "run_id").select(
        "run_id", "job_id", "logical_ts", "started_at"
    )
