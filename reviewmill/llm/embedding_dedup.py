"""Cluster near-duplicate embeddings per label by cosine similarity, using a product quantiser.

Identical vectors are collapsed into one weighted *node*. Each node is stored in its cell's inverted
list and probes the cells that could contain a match. Distance table lookups select candidates,
which are verified by exact cosine similarity. A long list and its queries are partitioned into a
grid of tiles. Each tile emits only link counts and a spanning forest, so a large cluster of
duplicates is never materialised as pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reviewmill.llm import frames
from reviewmill.llm.arrays import binary_rows, binary_to_matrix, lengths_to_offsets
from reviewmill.llm.components import label_components, find_component_roots
from reviewmill.llm.quantizer import ProductQuantizer, rows_per_pass
from reviewmill.llm.vectors import (
    to_dense_matrix,
    finite_vector,
    rescale_rows,
    l2_normalize,
)
from reviewmill.operators.skew import broadcast_if_small
from reviewmill.session import (
    Scratch,
    checkpoint_to_table,
    ship_package,
    get_shuffle_partitions,
)

_CODES_SCHEMA = "home long, code binary, error float, probes array<long>"
_TILE_RESULTS_SCHEMA = "node long, n_links long, root long"
_INVERTED_LIST_KEYS = ["cell", "lane"]
_QUERIES_PER_PASS = 256
# At 8 bytes per value, this caps the collected sample's memory regardless of vector dimension.
_MAX_SAMPLE_VALUES = 32_000_000


@dataclass(frozen=True)
class IndexOptions:
    """Options for building and searching the index.

    The quantiser is fitted on at most ``sample_rows`` distinct vectors, sampled by hash; all
    vectors are indexed. There is one cell per ``cell_rows`` vectors, capped at one cell per 16
    sample rows.

    A neighbour at the similarity threshold lies at a known distance in an unknown direction. Each
    vector probes every cell whose boundary is within ``probe_deviations`` standard deviations of
    that offset along one axis; ``math.inf`` guarantees full recall. The distance lookups cause no
    false negatives, because they account for each code's quantisation error.
    """

    sample_rows: int = 262_144
    cell_rows: int = 256
    subspaces: int = 8
    probe_deviations: float = 3.0
    tile_rows: int = 4_096


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors are linked if they share a ``label`` and their double-precision cosine similarity
    is at least ``min_cosine``. ``n_links`` counts the other rows linked directly. ``component_id``
    is the smallest ``vec_id`` in the connected component, and that vector is kept.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has a
    null label or ``vec_id``. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other, and rows that share a ``vec_id`` share a component. Empty input produces
    no rows. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    vector = col("vector")
    is_valid = (
        exists(vector, lambda x: x != 0) & isnotnull("label") & isnotnull("vec_id")
    )
    group_key = xxhash64("label", size(vector))
    content_hash = struct(
        xxhash64(group_key, vector).alias("a"), xxhash64(vector, group_key).alias("b")
    )
    input_df = embeddings.select(
        col("vec_id").cast("long"), "label", finite_vector(embeddings)
    )
    hashed_df = input_df.select(
        "vec_id",
        group_key.alias("kind"),
        vector,
        when(is_valid, content_hash).alias("content"),
    )
    with frames.workspace(spark) as scratch:
        nodes = scratch.table(
            hashed_df.dropna()
            .groupBy("content", "kind")
            .agg(
                F.min("vec_id").alias("first_id"),
                count("*").alias("weight"),
                first("vector").alias("vector"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        tile_results = scratch.table(_search(scratch, nodes, min_cosine, options))
        link_counts = tile_results.groupBy("node").agg(
            F.sum("n_links").alias("n_links")
        )
        node_stats = nodes.drop("vector", "kind").join(link_counts, "node", "left")
        members = scratch.table(
            hashed_df.select("vec_id", "content").join(node_stats, "content", "left")
        )

        id_lookup = broadcast_if_small(nodes.select("node", "first_id"))
        forest = tile_results.join(id_lookup, "node").join(
            id_lookup.toDF("root", "vec_id"), "root"
        )
        edges = forest.select("first_id", "vec_id").union(
            members.select("first_id", "vec_id")
        )
        edges = scratch.table(edges.filter(col("first_id") != col("vec_id")).distinct())
        components = scratch.table(label_components(edges)).toDF("vec_id", "component")
        component_id = coalesce("component", "vec_id")
        return checkpoint_to_table(
            members.join(broadcast_if_small(components), "vec_id", "left").select(
                "vec_id",
                (zeroifnull("n_links") + zeroifnull(col("weight") - 1)).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _search(
    scratch: Scratch, nodes: DataFrame, min_cosine: float, options: IndexOptions
) -> DataFrame:
    """Return each linked node's weighted link count and spanning tree root, per tile."""
    spark = nodes.sparkSession
    vector_size = size("vector")
    aggregates = count("*"), F.min(vector_size), F.max(vector_size)
    n_nodes, min_dim, max_dim = nodes.agg(*aggregates).first()
    if not n_nodes:
        return spark.createDataFrame([], _TILE_RESULTS_SCHEMA)
    quantizer = spark.sparkContext.broadcast(
        _fit_quantizer(nodes, n_nodes, max_dim, options)
    )
    radius = math.sqrt(max(2 - 2 * min_cosine, 0))
    probe_radius = radius * min(options.probe_deviations / math.sqrt(min_dim), 1)
    index = scratch.table(_build_index(nodes, quantizer, probe_radius))

    def search(tile: pa.Table) -> list:
        return _search_tile(tile, quantizer.value, min_cosine, radius)

    # When the sample caps the cell count, lists exceed their target size and are sharded by label.
    n_shards = max(n_nodes // (len(quantizer.value.centroids) * options.cell_rows), 1)
    tiles = _build_tiles(
        scratch, index.withColumn("lane", pmod("kind", n_shards)), options.tile_rows
    )
    n_partitions = max(
        get_shuffle_partitions(spark), n_nodes // (4 * options.tile_rows)
    )
    return frames.map_groups(
        tiles,
        [*_INVERTED_LIST_KEYS, "row", "column"],
        search,
        _TILE_RESULTS_SCHEMA,
        n_partitions,
    )


def _fit_quantizer(
    nodes: DataFrame, n_nodes: int, max_dim: int, options: IndexOptions
) -> ProductQuantizer:
    dim = math.ceil(max_dim / options.subspaces) * options.subspaces
    n_cells = math.ceil(n_nodes / options.cell_rows)
    sample_size = min(
        max(32 * n_cells, 8_192), options.sample_rows, _MAX_SAMPLE_VALUES // dim
    )
    bucket = pmod(col("content.a"), lit(n_nodes))
    sample = (
        nodes.filter(bucket < 2 * sample_size + 64)
        .orderBy(bucket, "content")
        .limit(sample_size)
    )
    vectors = l2_normalize(
        to_dense_matrix(sample.select("vector").toArrow()["vector"], dim)
    )
    return ProductQuantizer.fit(
        vectors, min(n_cells, math.ceil(len(vectors) / 16)), options.subspaces
    )


def _build_index(
    nodes: DataFrame, quantizer: Broadcast, probe_radius: float
) -> DataFrame:
    """Encode each node and list its probes. A pair is compared only in its higher-numbered cell."""
    nodes = nodes.select("node", "weight", "kind", "vector")
    index_ddl = f"{nodes.schema.toDDL()}, {_CODES_SCHEMA}"
    schema = frames.arrow_schema(index_ddl)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = quantizer.value
        (n_cells, dim), step = model.centroids.shape, rows_per_pass(model.centroids)
        for batch in batches:
            for chunk in (
                batch.slice(start, step) for start in range(0, len(batch), step)
            ):
                vectors = l2_normalize(to_dense_matrix(chunk["vector"], dim))
                cell_ids, codes, errors = model.encode(vectors)
                probe_mask = model.probes(vectors, cell_ids, probe_radius) & (
                    np.arange(n_cells) >= cell_ids[:, None]
                )
                offsets = lengths_to_offsets(probe_mask.sum(axis=1)).astype(np.int32)
                probes = pa.ListArray.from_arrays(offsets, np.nonzero(probe_mask)[1])
                columns = [*chunk.columns, cell_ids, binary_rows(codes), errors, probes]
                yield pa.record_batch(columns, schema=schema)

    return nodes.mapInArrow(encode, index_ddl)


def _build_tiles(scratch: Scratch, index: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each inverted list into grid rows and its queries into grid columns.

    Each node is replicated across its row or column. A node also queries its own list; where its
    row and column intersect, a single record serves as both the indexed vector and the query.
    """
    probes = index.select("*", explode("probes").alias("cell")).drop("probes")
    is_own_cell = col("cell") == col("home")
    grid_sizes = probes.groupBy(_INVERTED_LIST_KEYS).agg(
        ceil(count_if(is_own_cell) / tile_rows).alias("rows"),
        ceil(count("*") / tile_rows).alias("columns"),
    )
    probes = probes.join(
        broadcast_if_small(scratch.table(grid_sizes.filter("rows > 0"))),
        _INVERTED_LIST_KEYS,
    )

    def assign_bucket(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    is_indexed = is_own_cell & (col("row") == assign_bucket("rows"))
    is_query = col("column") == assign_bucket("columns")
    cell_members = probes.filter(is_own_cell)
    indexed = cell_members.withColumns(
        {"row": assign_bucket("rows"), "column": explode_buckets("columns")}
    )
    queries = probes.withColumns(
        {"row": explode_buckets("rows"), "column": assign_bucket("columns")}
    )
    return (
        queries.unionByName(indexed.filter(~is_query))
        .withColumns({name: when(is_indexed, col(name)) for name in ("code", "error")})
        .withColumn("is_visitor", is_query)
        .drop("rows", "columns")
    )


def _search_tile(
    tile: pa.Table, model: ProductQuantizer, min_cosine: float, radius: float
) -> list:
    cell = tile["cell"][0].as_py()
    nodes, weights, group_keys, cell_ids = (
        tile[n].to_numpy() for n in ("node", "weight", "kind", "home")
    )
    vectors = rescale_rows(to_dense_matrix(tile["vector"], model.centroids.shape[1]))
    norms = np.linalg.norm(vectors, axis=1)
    indexed_rows = np.flatnonzero(tile["code"].is_valid().to_numpy())
    query_rows = np.flatnonzero(tile["is_visitor"].to_numpy())
    if not len(indexed_rows):
        return [[], [], []]
    codes = binary_to_matrix(tile["code"].drop_null(), "u1")
    max_sq_distances = (radius + tile["error"].drop_null().to_numpy() + 1e-3) ** 2

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start in range(0, len(query_rows), _QUERIES_PER_PASS):
        batch_rows = query_rows[start : start + _QUERIES_PER_PASS]
        queries = (vectors[batch_rows] / norms[batch_rows, None]).astype(np.float32)
        is_candidate = (
            model.distances(queries, cell, codes) <= max_sq_distances[:, None]
        )
        is_candidate &= group_keys[indexed_rows, None] == group_keys[batch_rows]
        is_candidate &= (cell_ids[batch_rows] != cell) | (
            nodes[indexed_rows, None] > nodes[batch_rows]
        )

        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left = indexed_rows[row_mask]
        right = batch_rows[column_mask]
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        rows, columns = np.nonzero(
            is_candidate[np.ix_(row_mask, column_mask)] & (cosines >= min_cosine)
        )
        if len(rows):
            left, right = left[rows], right[columns]
            np.add.at(n_links, left, weights[right])
            np.add.at(n_links, right, weights[left])
            old_roots, new_roots = find_component_roots(roots[left], roots[right])
            roots[old_roots] = new_roots
            roots = roots[roots]
    linked_rows = np.flatnonzero(n_links)
    return [nodes[linked_rows], n_links[linked_rows], nodes[roots[linked_rows]]]
