"""Skew-tolerant running aggregates and as-of lookups over time.

A plain window sends all rows of a key to one task, and a range join compares every pair of them.
Here, a skewed key's timeline is split into short segments that are processed in parallel. The
aggregate of all preceding segments is computed from one row per segment and carried into the next.
This costs two extra shuffles, so non-skewed keys are not split.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    floor,
    unix_micros,
    when,
)

from reviewmill.functions.times import to_micros
from reviewmill.operators.skew import flag_skewed_keys

SEGMENT_DURATION = timedelta(minutes=10)

# Skew threshold, in rows plus values. A key of this size adds a few megabytes to a task's sort.
UNCUT_SIZE = 10_000


def compute_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    value_columns: Sequence[str],
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Replace each of ``value_columns`` with its running aggregate per key, in ``position`` order.

    ``position`` is a non-null number of microseconds, and tied rows share the same window frame.
    ``agg_fn`` must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.

    A key is skewed if its row count plus its non-null value count exceeds ``UNCUT_SIZE``. ``rows``
    is scanned twice, or three times if there are skewed keys.
    """
    # Counting the values makes all passes read the same columns, so they can reuse one shuffle.
    key_size = sum(map(count, value_columns), count("*"))
    flagged = flag_skewed_keys(rows, keys, key_size, UNCUT_SIZE, "_large")
    segment = when(col("_large"), floor(position / to_micros(SEGMENT_DURATION)))
    segmented = flagged.withColumns({"_position": position, "_segment": segment})
    preceding_segments_window = (
        Window.partitionBy(*keys)
        .orderBy("_segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        segmented.filter("_large")
        .groupBy(*keys, "_segment")
        .agg(*[agg_fn(name).alias(name) for name in value_columns])
        .withColumns(
            {
                name: agg_fn(name).over(preceding_segments_window)
                for name in value_columns
            }
        )
        .dropna(how="all", subset=list(value_columns))
    )
    # A prefix aggregate row has a null position, so it sorts first in its segment.
    running_window = Window.partitionBy(*keys, "_segment").orderBy(
        asc_nulls_first("_position")
    )
    return (
        segmented.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(
            {name: agg_fn(name).over(running_window) for name in value_columns}
        )
        .filter(col("_position").isNotNull())
        .drop("_large", "_position", "_segment")
    )


def lookup_min_valid_values(
    probes: DataFrame,
    as_of_column: str,
    candidates: DataFrame,
    valid_until_column: str,
    keys: Sequence[str],
    thinned: bool = False,
) -> DataFrame:
    """For each probe row, look up the minimum values among the valid candidates for its key.

    A candidate is valid if its ``valid_until_column`` is at or after the probe's ``as_of_column``.
    The minimum of every other non-key column of ``candidates`` is added to the probe row, or null
    if no candidate is valid. Candidate keys must be non-null.

    Set ``thinned`` if the candidates are already reduced to a few rows per key and
    ``valid_until_column``. This skips the pre-aggregation and its shuffle.
    """
    value_columns = [
        name for name in candidates.columns if name not in (*keys, valid_until_column)
    ]
    candidates = candidates.withColumnRenamed(valid_until_column, "_until")
    if not thinned:
        candidates = candidates.groupBy(*keys, "_until").agg(
            *[F.min(name).alias(name) for name in value_columns]
        )
    timeline = probes.unionByName(candidates, allowMissingColumns=True)
    reverse_position = -unix_micros(coalesce(as_of_column, "_until"))
    running_min = compute_running_aggregates(
        timeline, keys, reverse_position, value_columns, F.min
    )
    return running_min.filter(col(as_of_column).isNotNull()).drop("_until")
