"""Job documents: one nested row per job, with its measures by month and by day.

An *entry* is one element of a document's arrays as a flat row: ``job_id``, ``grain``, ``period``
and the five measures. A job has at most one entry per period, so document size is bounded by the
number of periods regardless of the job's review count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from reviewmill.operators.statistics import (
    filter_reviews_with_job,
    derive_measures,
    base_aggregates,
)
from reviewmill.schemas import MEASURES

# Each array in a document is named after its grain and grouped by one review column.
GRAINS = {"monthly": "yyyymm", "daily": "yyyymmdd"}
ENTRY_KEY = ["job_id", "grain", "period"]

_LISTS = [f"{grain}_stats" for grain in GRAINS]


def explode_by_grain(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``grain``, with its ``period`` at that grain."""
    periods = [
        struct(lit(grain).alias("grain"), col(column).alias("period"))
        for grain, column in GRAINS.items()
    ]
    return df.select("*", inline(array(*periods)))


def nest_entries(entries: DataFrame, query_timestamp: str) -> DataFrame:
    """Aggregate entries into documents, sorting each array by period with nulls last."""

    def collect_sorted_stats(grain: str, column: str) -> Column:
        period = col("period")
        entry = struct(period.alias(column), *MEASURES)
        sortable = struct(period.isNull().alias("undated"), entry.alias("entry"))
        collected = collect_list(when(col("grain") == grain, sortable))
        return sort_array(collected)["entry"].alias(f"{grain}_stats")

    stats = entries.groupBy("job_id").agg(
        *[collect_sorted_stats(*grain) for grain in GRAINS.items()]
    )
    return stats.select(
        "job_id", lit(query_timestamp).alias("query_timestamp"), *_LISTS
    )


def flatten_documents(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten documents into their entries, numbered from 1 in stored order as ``entry_no``."""

    def build_entries(grain: str, column: str) -> Column:
        def build_entry(entry: Column, index: Column) -> Column:
            return struct(
                lit(grain).alias("grain"),
                (index + 1).alias("entry_no"),
                entry[column].alias("period"),
                *[entry[name].alias(name) for name in MEASURES],
            )

        return transform(_stats_or_empty(grain), build_entry)

    entries = concat(*[build_entries(*grain) for grain in GRAINS.items()])
    return documents.select("job_id", inline(entries), *extra_cols)


def job_documents(
    reviews: DataFrame, jobs: DataFrame, query_timestamp: str
) -> DataFrame:
    """Build a document for each of ``jobs`` in one pass. Jobs without reviews get empty arrays."""
    # Spark pushes the semi join below the aggregation whenever it can broadcast the jobs.
    # Otherwise the join runs afterwards, when even the largest job has only one row per day.
    aggregated = (
        filter_reviews_with_job(reviews)
        .groupBy("job_id", *GRAINS.values())
        .agg(*base_aggregates())
        .join(jobs, "job_id", "left_semi")
        .repartition("job_id")
    )
    entries = (
        explode_by_grain(aggregated).groupBy(*ENTRY_KEY).agg(*derive_measures(F.sum))
    )
    return jobs.join(nest_entries(entries, query_timestamp), "job_id", "left").select(
        "job_id",
        lit(query_timestamp).alias("query_timestamp"),
        *[_stats_or_empty(grain).alias(f"{grain}_stats") for grain in GRAINS],
    )


def entry_count(grain: str) -> Column:
    """Return the size of a document's array for ``grain``, or 0 if it is null."""
    return array_size(_stats_or_empty(grain))


def sum_total_reviews(grain: str) -> Column:
    """Sum ``total_reviews`` over a document's array; return null if it has no non-null counts."""
    counts = array_compact(col(f"{grain}_stats.total_reviews"))
    total = aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)
    return when(array_size(counts) > 0, total)


def has_statistics() -> Column:
    """Return whether a document has at least one non-empty array, as required to store it."""
    return sum(entry_count(grain) for grain in GRAINS) > 0


def validate_documents(documents: DataFrame) -> DataFrame:
    """Check each document for statistics, matching monthly and daily totals, and sort order."""
    monthly = zeroifnull(sum_total_reviews("monthly"))
    daily = zeroifnull(sum_total_reviews("daily"))
    return documents.select(
        "job_id",
        has_statistics().alias("accepted"),
        monthly.alias("monthly_total"),
        daily.alias("daily_total"),
        (monthly == daily).alias("totals_agree"),
        (_is_strictly_ascending("monthly") & _is_strictly_ascending("daily")).alias(
            "in_order"
        ),
    )


def lookup_documents(documents: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the documents for ``jobs``, unchanged."""
    return documents.join(jobs, "job_id", "left_semi")


def describe_documents(documents: DataFrame, jobs: DataFrame) -> DataFrame:
    """Report whether each of ``jobs`` has a document and, if so, its entry and review counts."""
    summaries = documents.select(
        "job_id",
        lit(True).alias("found"),
        "query_timestamp",
        *[entry_count(grain).alias(f"{grain}_entries") for grain in GRAINS],
        zeroifnull(sum_total_reviews("monthly")).alias("total_reviews"),
    )
    return jobs.join(summaries, "job_id", "left").fillna({"found": False})


def upsert_audit(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute upsert metrics, given one row per job with ``accepted`` for its new document.

    A new document always has a new timestamp, so every matched document is also modified.
    """
    joined = changes.join(
        stored.select("job_id", lit(True).alias("stored")), "job_id", "full"
    )
    is_stored = col("stored").isNotNull()
    is_written = col("accepted").eqNullSafe(True)
    return joined.agg(
        count_if(is_written & is_stored).alias("matched_count"),
        count_if(is_written & is_stored).alias("modified_count"),
        count_if(is_written & ~is_stored).alias("inserted_count"),
        count_if(~col("accepted")).alias("refused_count"),
        count_if(is_stored & ~is_written).alias("untouched_count"),
        count_if(is_stored).alias("documents_before"),
        count_if(is_stored | is_written).alias("documents_after"),
    )


def document_drift(documents: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find the months in which a document's review count differs from the review table's."""
    stored = documents.select("job_id", explode("monthly_stats").alias("entry")).select(
        "job_id", "entry.yyyymm", col("entry.total_reviews").alias("stored_total")
    )
    actual = filter_reviews_with_job(reviews).select(
        "job_id", "yyyymm", lit(1).alias("actual_total")
    )
    stored_total = col("stored_total")
    actual_total = col("actual_total")
    drift = when(stored_total == 0, "missing").when(actual_total == 0, "obsolete")
    return (
        stored.unionByName(actual, allowMissingColumns=True)
        .groupBy("job_id", "yyyymm")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("stored_total", "actual_total")
            ]
        )
        .filter(stored_total != actual_total)
        .join(documents.select("job_id"), "job_id", "left_semi")
        .withColumn("drift", drift.otherwise("changed"))
    )


def _stats_or_empty(grain: str) -> Column:
    return coalesce(f"{grain}_stats", array())


def _is_strictly_ascending(grain: str) -> Column:
    def sort_key(entry: Column) -> Column:
        period = entry[GRAINS[grain]]
        return struct(period.isNull(), period)

    entries = _stats_or_empty(grain)
    out_of_order = F.filter(
        entries,
        lambda entry, index: (index > 0)
        & (sort_key(get(entries, index - 1)) >= sort_key(entry)),
    )
    return array_size(out_of_order) == 0
