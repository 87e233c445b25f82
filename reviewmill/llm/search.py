"""Exact batch top-k maximum inner product search over integer-quantized vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from reviewmill.llm import frames
from reviewmill.llm.branch_and_bound import top_k
from reviewmill.llm.vectors import to_dense_matrix, finite_vector
from reviewmill.session import get_shuffle_partitions

_MATCHES_SCHEMA = "query_id long, query_key long, vec_id long, score long"
_MAX_TASKS = 100_000


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 64.0,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Each component x is quantized to
    ``floor(scale * x)``, and the score is the inner product. Ties are broken by the smaller
    ``vec_id``, and candidates with the same id as the query are excluded.

    Both sides are hash-partitioned into blocks of about ``block_values`` components, and each
    pair of query and candidate blocks is scored in a task of bounded size. Nothing is broadcast,
    and each task emits at most ``k`` rows per query.

    Rows with a null ``vec_id``, a null vector, or a null or non-finite component are dropped.
    Shorter vectors are zero-padded. Duplicate candidates are ranked separately; duplicate queries
    are deduplicated. Scores are clamped to the 64-bit range. If either input is empty, no rows are
    returned. Other columns are ignored.
    """
    spark = queries.sparkSession
    queries, candidates = (
        df.select(col("vec_id").cast("long"), finite_vector(df)).dropna()
        for df in (queries, candidates)
    )
    queries = queries.distinct().withColumn("query_key", xxhash64("vector"))
    all_vectors = queries.unionByName(candidates, allowMissingColumns=True)
    n_vectors, n_queries, n_dims = all_vectors.agg(
        count("*"), count("query_key"), greatest(F.max(size("vector")), lit(1))
    ).first()
    # Large candidate blocks prune best, so split the queries instead to use all cores.
    n_candidate_blocks = max(
        math.ceil((n_vectors - n_queries) * n_dims / block_values), 1
    )
    cores_per_block = math.ceil(
        spark.sparkContext.defaultParallelism / n_candidate_blocks
    )
    n_query_blocks = max(
        math.ceil(n_queries * n_dims / block_values),
        min(2 * cores_per_block, n_queries // 256),
        1,
    )

    def assign_tiles(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        return df.select(
            "*",
            pmod(xxhash64("vec_id", "vector"), lit(n_blocks)).alias(block_col),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
        )

    def search_tile(tile: pa.Table) -> list:
        is_query = tile["query_key"].is_valid().to_numpy()
        if is_query.all() or not is_query.any():
            return [[], [], [], []]
        ids = tile["vec_id"].to_numpy()
        vectors = np.floor(scale * to_dense_matrix(tile["vector"], n_dims))
        query_indices, match_ids, scores = top_k(
            ids[is_query], vectors[is_query], ids[~is_query], vectors[~is_query], k
        )
        query_keys = tile["query_key"].drop_null().to_numpy()
        return [
            ids[is_query][query_indices],
            query_keys[query_indices],
            match_ids,
            scores,
        ]

    tiles = assign_tiles(
        queries, "row", n_query_blocks, "column", n_candidate_blocks
    ).unionByName(
        assign_tiles(candidates, "column", n_candidate_blocks, "row", n_query_blocks),
        allowMissingColumns=True,
    )
    n_tasks = min(
        max(n_query_blocks * n_candidate_blocks, get_shuffle_partitions(spark)),
        4 * n_query_blocks * n_candidate_blocks,
        _MAX_TASKS,
    )
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        desc("score"), "vec_id"
    )
    return (
        frames.map_groups(
            tiles, ["row", "column"], search_tile, _MATCHES_SCHEMA, n_tasks
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
