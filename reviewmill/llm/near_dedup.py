"""Find near-duplicate documents using LSH banding over SetSketch registers of word shingles.

Documents with identical shingle sets collapse into one *node*. Nodes that match in a band of
registers share a bucket. Candidate pairs are prefiltered by the likelihood of their registers and
then verified on the full sets. Buckets are never expanded into all pairs or truncated:

1. Each member is compared with two pivots from its bucket. This connects a duplicate cluster of any
   size in linear time. A bucket whose members end up in one component is resolved.
2. In a small unresolved bucket, members of different components are compared.
3. An oversized bucket is almost always caused by a passage shared by unrelated documents. Prefix
   filtering rebuckets its members by their rarest shingles, of which any two matching sets must
   share at least one. They are compared only if their overlap can still meet the threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from reviewmill.llm import frames, setsketch
from reviewmill.llm.arrays import (
    binary_rows,
    to_bytes_and_offsets,
    binary_to_matrix,
    splitmix64,
)
from reviewmill.llm.components import label_components
from reviewmill.llm.words import shingle_sets
from reviewmill.operators.skew import broadcast_if_small, grid_join
from reviewmill.session import Scratch, checkpoint_to_table

_SKETCHES_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, registers binary"
_SLICE_BYTES = 512 * 1024
_MEMBERS_PER_CELL = 128


@dataclass(frozen=True)
class SimilarityOptions:
    """Similarity threshold and candidate generation settings.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. The default bands have a false negative rate of 1 in 190,000 at exactly
    75% similarity and 1 in 20 million at 80%. Buckets with more than ``crowd`` members are
    rebucketed with no loss of recall.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 4
    crowd: int = 16


def find_near_duplicates(
    documents: DataFrame, options: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component; that document is kept.
    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    size produces one shingle. Shingles are compared by their 64-bit hashes.

    Texts that are null or have no words never match. Rows with the same ``doc_id`` are treated as
    one document, which can match on any of their texts. Rows with a null ``doc_id`` have no
    component and are kept. Empty input returns no rows. Other columns are ignored.
    """
    texts = documents.select(frames.doc_id(), frames.text_bytes())
    with frames.workspace(documents.sparkSession) as scratch:
        sketches = scratch.table(_sketches(texts, options))
        nodes = scratch.table(
            sketches.dropna()
            .groupBy("fingerprint")
            .agg(
                F.min("doc_id").alias("node"),
                F.min("n_shingles").alias("size"),
                first("registers").alias("registers"),
                (F.min("doc_id") < F.max("doc_id")).alias("copied"),
            )
        )
        duplicated_nodes = broadcast_if_small(
            nodes.filter("copied").select("fingerprint", "node")
        )
        exact_duplicates = sketches.join(duplicated_nodes, "fingerprint").filter(
            col("node") < col("doc_id")
        )
        search = _SimilaritySearch(scratch, texts, nodes, options)
        labels = search.components(exact_duplicates.select("node", "doc_id"))
        component = coalesce("component", "doc_id")
        return checkpoint_to_table(
            sketches.join(labels, col("doc_id") == col("node"), "left").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicates`, preserving all columns."""
    row_counts = groups.dropna().groupBy("doc_id", "kept").count()
    affected_ids = checkpoint_to_table(
        row_counts.filter(~col("kept") | (col("count") > 1))
    )
    join_keys = {"doc_id": frames.doc_id()}
    unaffected_rows = frames.join_as_struct(
        documents, broadcast_if_small(affected_ids), join_keys, "left_anti"
    )[0]
    if (duplicate_ids := affected_ids.filter("kept")).isEmpty():
        return unaffected_rows
    canonical_row = min_by(
        struct(*frames.columns_with_replacements(documents)), frames.text_key()
    ).alias("row")
    duplicate_rows = frames.join_as_struct(
        documents, broadcast_if_small(duplicate_ids), join_keys, "left_semi"
    )[0]
    return unaffected_rows.union(
        duplicate_rows.groupBy("doc_id").agg(canonical_row).select("row.*")
    )


def _sketches(texts: DataFrame, options: SimilarityOptions) -> DataFrame:
    """Compute each text's sketch and a 128-bit fingerprint of its shingle set (null if empty)."""

    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingles, offsets = shingle_sets(
            *to_bytes_and_offsets(batch["text"]), options.shingle_words
        )
        n_registers = options.bands * options.band_registers
        registers = setsketch.build_sketches(shingles, offsets, n_registers)
        prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
        np.cumsum(
            np.column_stack([splitmix64(shingles), splitmix64(~shingles)]),
            axis=0,
            out=prefix_sums[1:],
        )
        fingerprints = np.diff(prefix_sums[offsets], axis=0)
        return [
            batch["doc_id"],
            np.diff(offsets),
            *map(binary_rows, (fingerprints, registers)),
        ]

    sketches = frames.map_texts(texts, sketch_batch, _SKETCHES_SCHEMA, _SLICE_BYTES)
    return sketches.withColumn(
        "fingerprint", when(col("n_shingles") > 0, col("fingerprint"))
    )


class _SimilaritySearch:
    """Verifies enough edges to connect all similar ``nodes`` that share an LSH bucket."""

    def __init__(
        self,
        scratch: Scratch,
        texts: DataFrame,
        nodes: DataFrame,
        options: SimilarityOptions,
    ):
        self._table = scratch.table
        self._similarity = options
        self._members = self._table(self._shared_buckets(nodes))
        candidate_nodes = broadcast_if_small(
            self._members.filter("is_first").select("node")
        )
        self._sketches = nodes.select("node", "size", "registers").join(
            candidate_nodes, "node", "semi"
        )
        candidate_texts = texts.toDF("node", "text").join(
            candidate_nodes, "node", "semi"
        )
        self._sets = self._table(self._shingles(candidate_texts.distinct()))

    def components(self, known_edges: DataFrame) -> DataFrame:
        """Label the connected components formed by verified pairs and ``known_edges``."""
        edges = self._table(self._confirm(self._pivot_pairs()).union(known_edges))
        labels = self._lookup(label_components(edges))
        members = self._members.filter(col("members") > 2).join(labels, "node", "left")
        members = members.withColumn("component", coalesce("component", "node"))
        unresolved = self._table(
            self._unfinished(members.withColumn("reach", col("size")))
        )
        if unresolved.isEmpty():
            return labels
        is_oversized = col("members") > self._similarity.crowd
        buckets = unresolved.filter(~is_oversized).drop(
            "members", "centrality", "is_first"
        )
        if not (oversized := unresolved.filter(is_oversized)).isEmpty():
            rebucketed = self._unfinished(
                self._table(self._by_rare_shingles(oversized))
            )
            buckets = buckets.unionByName(self._table(rebucketed))
        new_edges = self._table(self._confirm(self._open_pairs(buckets)))
        if new_edges.isEmpty():
            return labels
        return self._lookup(label_components(edges.union(new_edges)))

    def _lookup(self, df: DataFrame) -> DataFrame:
        """Materialize one side of a join and broadcast it if small.

        Spark cannot split a skewed join key when an aggregate feeds the join directly.
        """
        return broadcast_if_small(self._table(df))

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return the members of LSH buckets that contain more than one node."""
        band_bytes = 2 * self._similarity.band_registers
        bands = explode(sequence(lit(0), lit(self._similarity.bands - 1))).alias("band")
        band_values = substring("registers", col("band") * band_bytes + 1, band_bytes)
        entries = nodes.select("*", bands).select(
            xxhash64("band", band_values).alias("bucket"), "node", "size"
        )
        shared_buckets = (
            entries.groupBy("bucket")
            .agg(count("*").alias("members"))
            .filter("members > 1")
        )
        node_window = Window.partitionBy("node")
        return (
            entries.join(self._lookup(shared_buckets), "bucket")
            .withColumn("centrality", F.sum("members").over(node_window))
            .withColumn("is_first", col("bucket") == F.min("bucket").over(node_window))
        )

    def _shingles(self, texts: DataFrame) -> DataFrame:
        shingle_size = self._similarity.shingle_words

        def shingle_batch(batch: pa.RecordBatch) -> list:
            shingles, offsets = shingle_sets(
                *to_bytes_and_offsets(batch["text"]), shingle_size
            )
            shingle_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), shingles.view(np.int64)
            )
            return [batch["node"], shingle_lists]

        return frames.map_texts(texts, shingle_batch, "node long, shingles array<long>")

    def _pivot_pairs(self) -> DataFrame:
        """Pair members with their bucket's likely originals: the most central and the shortest."""
        most_central = min_by("node", struct(-col("centrality"), "node"))
        shortest = min_by("node", struct("size", "node"))
        pivots = self._members.groupBy("bucket").agg(
            array(most_central, shortest).alias("pivots")
        )
        with_pivots = self._members.join(self._lookup(pivots), "bucket")
        return with_pivots.select(
            "node", explode(array_distinct("pivots")).alias("other")
        )

    def _unfinished(self, members: DataFrame) -> DataFrame:
        """Keep members that may still match across components.

        Members outside their bucket's largest component are flagged as ``minority``.
        """
        component_stats = members.groupBy("bucket", "component").agg(
            count("*").alias("count"), F.min("size").alias("size")
        )
        unresolved_buckets = (
            component_stats.groupBy("bucket")
            .agg(
                max_by("component", struct("count", "component")).alias("majority"),
                F.min("size").alias("smallest"),
                count("*").alias("components"),
            )
            .filter(col("components") > 1)
        )
        return (
            members.join(self._lookup(unresolved_buckets), "bucket")
            .filter(self._suffices(col("reach"), col("size") + col("smallest")))
            .withColumn("minority", col("component") != col("majority"))
            .drop("majority", "smallest", "components")
        )

    def _by_rare_shingles(self, oversized: DataFrame) -> DataFrame:
        """Apply prefix filtering: bucket nodes by each shingle that could be a match's rarest.

        ``reach`` counts the node's shingles that are at least as frequent, which is an upper bound
        on the overlap.
        """
        nodes = self._lookup(oversized.select("node", "component").distinct())
        node_sets = self._sets.join(nodes, "node").withColumns(
            {"set": xxhash64("shingles"), "size": size("shingles").cast("long")}
        )
        entries = node_sets.withColumn("bucket", explode("shingles")).drop("shingles")
        shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
        frequency_window = Window.partitionBy("node", "set").orderBy(
            desc("count"), "bucket"
        )
        return (
            entries.join(self._lookup(shared_buckets), "bucket")
            .withColumn("reach", row_number().over(frequency_window).cast("long"))
            .filter(100 * col("reach") >= self._similarity.percent * col("size"))
            .drop("set", "count")
        )

    def _open_pairs(self, buckets: DataFrame) -> DataFrame:
        """Pair each bucket's ``minority`` members with possible matches in other components."""
        columns = ["node", "component", "size", "reach"]
        other_members = buckets.select(
            "bucket", *(col(name).alias(f"other_{name}") for name in columns)
        )
        max_overlap = least("reach", "other_reach")
        size_sum = col("size") + col("other_size")
        return (
            grid_join(
                buckets.filter("minority"), other_members, "bucket", _MEMBERS_PER_CELL
            )
            .filter(col("component") != col("other_component"))
            .filter(self._suffices(max_overlap, size_sum))
            .select("node", col("other_node").alias("other"))
        )

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        """Prefilter candidate pairs by sketch, then verify their exact Jaccard similarity."""
        threshold = self._similarity.percent / 100

        @arrow_udf("boolean")
        def may_meet_threshold(
            low_registers: pa.Array,
            high_registers: pa.Array,
            low_size: pa.Array,
            high_size: pa.Array,
        ) -> pa.Array:
            estimate = setsketch.JointEstimate(
                binary_to_matrix(low_registers, "<u2"),
                binary_to_matrix(high_registers, "<u2"),
                low_size.to_numpy(),
                high_size.to_numpy(),
            )
            return pa.array(estimate.may_reach(threshold))

        def join_endpoints(edges: DataFrame, node_attrs: DataFrame) -> DataFrame:
            for endpoint in ("low", "high"):
                edges = edges.join(
                    node_attrs.toDF(
                        endpoint,
                        *(f"{endpoint}_{name}" for name in node_attrs.columns[1:]),
                    ),
                    endpoint,
                )
            return edges

        endpoints = least("node", "other").alias("low"), greatest(
            "node", "other"
        ).alias("high")
        pairs = pairs.filter(col("node") != col("other")).select(*endpoints).distinct()
        prefiltered = join_endpoints(pairs, self._sketches).filter(
            may_meet_threshold(
                "low_registers", "high_registers", "low_size", "high_size"
            )
        )
        overlap = size(array_intersect("low_shingles", "high_shingles")).cast("long")
        size_sum = size("low_shingles").cast("long") + size("high_shingles")
        with_shingles = join_endpoints(prefiltered.select("low", "high"), self._sets)
        return with_shingles.filter(self._suffices(overlap, size_sum)).select(
            "low", "high"
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        return 100 * overlap >= self._similarity.percent * (size_sum - overlap)
