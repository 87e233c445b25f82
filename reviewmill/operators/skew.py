"""Skew-resistant joins and first-row flags for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reviewmill.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT_BUCKET = 200_000

# Any key outside the top 1,000 holds less than 0.1% of the rows.
_MOST_HOT_KEYS = 1_000
_MAX_SALT_BUCKETS = 10_000
_ROWS_PER_GRID_SIDE = 1_000
_HASH_ENTRY_BYTES = 32


class _SaltBuckets:
    """The number of salt buckets for each hot key in ``rows``; every other key has one bucket.

    Only the largest keys are tracked, which bounds the broadcast size. The choice of hot keys
    affects how evenly a join is distributed, never which rows it returns.
    """

    def __init__(self, rows: DataFrame, key: str, rows_per_part: int, column: str):
        num_buckets = least(ceil(count("*") / rows_per_part), lit(_MAX_SALT_BUCKETS))
        self._hot_keys = broadcast(
            rows.groupBy(col(key).alias("_hot_key"))
            .agg(num_buckets.alias("_parts"))
            .filter(col("_parts") > 1)
            .orderBy(desc("_parts"), "_hot_key")
            .limit(_MOST_HOT_KEYS)
        )
        self._count = coalesce("_parts", lit(1))
        self._key, self._column = key, column

    def deal(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each row a salt bucket by hash, which unlike a random salt is stable on retry."""
        return self._with_part(rows, pmod(xxhash64(*spread_by), self._count))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return self._with_part(rows, explode(sequence(lit(0), self._count - 1)))

    def _with_part(self, rows: DataFrame, part: Column) -> DataFrame:
        joined = rows.join(
            self._hot_keys, col(self._key).eqNullSafe(col("_hot_key")), "left"
        )
        return joined.select(*rows.columns, part.alias(self._column))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: Sequence[str],
    rows_per_part: int = ROWS_PER_SALT_BUCKET,
    how: str = "inner",
) -> DataFrame:
    """Join on ``key``, salting the hot keys of ``left`` with a hash of ``spread_by``.

    Rows of ``right`` are replicated once per salt bucket of their key, so only hot keys add
    overhead. The result matches a plain inner, left, semi or anti join. ``left`` is read twice.
    """
    buckets = _SaltBuckets(left, key, rows_per_part, "_part")
    return (
        buckets.deal(left, spread_by)
        .join(buckets.copy(right), [key, "_part"], how)
        .drop("_part")
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    rows_per_part: int = _ROWS_PER_GRID_SIDE,
) -> DataFrame:
    """Inner-join on a key that may be skewed on either or both sides.

    A hot key's row pairs are partitioned into a grid of cells that are joined in parallel. Each
    row is salted along one axis and replicated along the other. Both sides are read twice.
    """
    left_buckets = _SaltBuckets(left, key, rows_per_part, "_row")
    right_buckets = _SaltBuckets(right, key, rows_per_part, "_column")
    # An explicit partition count stops adaptive execution from coalescing the cells. It would size
    # partitions by their small input rather than by the join output.
    join_keys = [key, "_row", "_column"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted_left = right_buckets.copy(left_buckets.deal(left, left.columns)).repartition(
        num_partitions, *join_keys
    )
    salted_right = left_buckets.copy(
        right_buckets.deal(right, right.columns)
    ).repartition(num_partitions, *join_keys)
    return salted_left.join(salted_right, join_keys).drop("_row", "_column")


def broadcast_if_small(table: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is within the limit."""
    size = table.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(table) if size <= BROADCAST_LIMIT_BYTES else table


def filter_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    spread_by: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    rows_per_part: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return the rows whose key is in ``keys``, a table with a single string column.

    The size of ``keys`` is estimated first. If it is within the limit, the keys are broadcast and
    ``rows`` is not shuffled; otherwise this falls back to :func:`salted_join`.
    """
    (key,) = keys.columns
    size = keys.agg(F.sum(octet_length(key) + _HASH_ENTRY_BYTES)).first()[0] or 0
    if size <= broadcast_limit:
        matched = rows.join(broadcast(keys), key, "left_semi")
    else:
        matched = salted_join(rows, keys, key, spread_by, rows_per_part, "left_semi")
    return matched.select(rows.columns)


def flag_skewed_keys(
    rows: DataFrame, keys: Sequence[str], size: Column, threshold: int, output_col: str
) -> DataFrame:
    """Add a column that is true where the aggregate ``size`` of a row's key exceeds ``threshold``.

    Only the largest keys are flagged, so at most 1,000 hashes are broadcast. All rows of a key get
    the same flag, even for null keys or hash collisions. ``rows`` is read twice.
    """
    key_hash = xxhash64(*keys)
    hot_keys = (
        rows.groupBy(key_hash.alias("_hot_key"))
        .agg(size.alias("_size"))
        .filter(col("_size") > threshold)
        .orderBy(desc("_size"), "_hot_key")
        .limit(_MOST_HOT_KEYS)
    )
    joined = rows.join(broadcast(hot_keys), key_hash == col("_hot_key"), "left")
    return joined.select(*rows.columns, col("_hot_key").isNotNull().alias(output_col))


def flag_first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    keep: int | None = None,
) -> DataFrame:
    """Add a column that is true for each key's first row by ``order_by``, which must have no ties.

    Rows are first ranked within salt buckets, so only the first row of each bucket is shuffled to
    a single task for the key's final ranking.

    If ``keep`` is set (it should be small), only the first ``keep`` rows per key are returned.
    Spark drops the rest before the shuffle, so salting and its extra shuffle are not needed.
    """

    def row_number(*extra_keys: str) -> Column:
        return F.row_number().over(
            Window.partitionBy(*keys, *extra_keys).orderBy(*order_by)
        )

    if keep is not None:
        top_rows = rows.withColumn("_place", row_number()).filter(col("_place") <= keep)
        return top_rows.withColumn(output_col, col("_place") == 1).drop("_place")

    is_candidate = col(output_col)
    is_first = row_number("_heat") == 1
    return (
        rows.withColumn("_heat", pmod(xxhash64(*order_by), lit(_MAX_SALT_BUCKETS)))
        .withColumn(output_col, is_first)
        .withColumn("_heat", when(~is_candidate, col("_heat")))
        .withColumn(output_col, is_candidate & is_first)
        .drop("_heat")
    )
