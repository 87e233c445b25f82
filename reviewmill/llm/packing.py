"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Pieces are hash-partitioned, and each partition is packed with best-fit decreasing. A lower bound
then either proves the partition optimal or reveals an optimality gap. Partitions with a gap pool
the pieces of their least-filled sequences and repack them; the new packing is accepted only if it
uses fewer sequences. This repeats until no gap remains or all remaining pieces are in one pool.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reviewmill.llm import frames
from reviewmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    reduce_over_runs,
    concat_ranges,
    find_run_starts,
)
from reviewmill.llm.bins import best_fit_decreasing, lower_bound
from reviewmill.llm.tokenizing import load_encoder
from reviewmill.operators.skew import broadcast_if_small
from reviewmill.session import Scratch, checkpoint_to_table

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = (
    "key long, length long, part long, sequence_id long, offset long, "
    "n_sequences long, lower_bound long, saved long, offered boolean"
)
_PARTS_PER_POOL = 4


@dataclass(frozen=True)
class PackingResult:
    """The packed pieces and optimality statistics for the packing.

    ``certificates`` has one row per round (``exchange``, 0 for the initial packing) and partition
    (``part``), with ``n_sequences``, ``lower_bound`` and the number of sequences ``saved``.
    """

    pieces: DataFrame
    certificates: DataFrame


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Each piece has ``doc_id``, its index ``piece``, its ``start`` in the document, its ``length``
    and its ``ids`` as little-endian uint32. Only a document's last piece can be shorter than
    ``capacity``. A null or empty text produces just the EOS token. Every row is processed, even if
    its ``doc_id`` is null or duplicated. Other columns are ignored.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        token_ids, offsets = load_encoder(tokenizer_path).encode_documents(
            batch["text"], eos_id
        )
        piece_counts = (np.diff(offsets) + capacity - 1) // capacity
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(0 * piece_counts, piece_counts)
        piece_offsets = np.append(
            offsets[row_indices] + piece_indices * capacity, len(token_ids)
        )
        return [
            batch["doc_id"].take(row_indices),
            piece_indices.astype(np.int32),
            piece_indices * capacity,
            np.diff(piece_offsets),
            to_binary_array(token_ids.astype("<u4"), piece_offsets),
        ]

    return frames.map_texts(
        documents.select(frames.doc_id(), frames.valid_text()),
        tokenize_batch,
        _PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, part_pieces: int = 100_000
) -> PackingResult:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Input columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate
    rows are packed like any others, and empty input returns an empty packing. Only keys and
    lengths are shuffled for packing, with about ``part_pieces`` rows per task.
    """
    row = struct(
        *frames.columns_with_replacements(pieces.drop("sequence_id", "offset"))
    ).alias("row")
    length = col("row.length").cast("long").alias("length")
    with frames.workspace(pieces.sparkSession) as scratch:
        # Surrogate keys distinguish duplicate rows; checkpointing keeps them stable.
        keyed = checkpoint_to_table(
            pieces.select(monotonically_increasing_id().alias("key"), row)
        )
        history = _pack_and_exchange(
            scratch, keyed.select("key", length), capacity, part_pieces
        )
        final_placements = history.filter(~col("offered")).select(
            "key", "sequence_id", "offset"
        )
        placements = checkpoint_to_table(final_placements)
        sequences_saved = (
            when(col("exchange") > 0, col("saved")).otherwise(0).alias("saved")
        )
        certificates = checkpoint_to_table(
            history.select(
                "exchange", "part", "n_sequences", "lower_bound", sequences_saved
            ).distinct()
        )
    packed = keyed.join(broadcast_if_small(placements), "key").select(
        "row.*", "sequence_id", "offset"
    )
    return PackingResult(packed, certificates)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = col("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
        )
        .select(
            "sequence_id",
            aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            pieces["doc_id"].alias("doc_ids"),
            pieces["offset"].alias("offsets"),
        )
    )


def _pack_and_exchange(
    scratch: Scratch, items: DataFrame, capacity: int, part_pieces: int
) -> DataFrame:
    """Return placements from all rounds. An item's final placement has ``offered`` set to false."""
    n_items, n_valid = items.agg(
        count("*"), count_if(items.length.between(1, capacity))
    ).first()
    if n_valid < n_items:
        raise ValueError(
            f"{n_items - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_partitions = max(math.ceil(n_items / part_pieces), 1)
    rounds = []
    pool = items.withColumns(
        {"part": pmod(xxhash64("key"), n_partitions), "sequence_id": items.key}
    )
    while not rounds or not pool.isEmpty():
        max_repack_items = part_pieces // _PARTS_PER_POOL if n_partitions > 1 else 0
        packed = scratch.table(_repack(pool, capacity, max_repack_items, n_partitions))
        rounds.append(packed.withColumn("exchange", lit(len(rounds))))
        n_partitions = math.ceil(n_partitions / _PARTS_PER_POOL)
        pool = packed.filter("offered").withColumn("part", col("part") % n_partitions)
    return reduce(DataFrame.unionByName, rounds)


def _repack(
    pool: DataFrame, capacity: int, max_repack_items: int, n_partitions: int
) -> DataFrame:
    """Repack each partition, check it against its lower bound and flag pieces for the next round."""

    def repack_partition(partition: pa.Table) -> list:
        partition = partition.sort_by("key")
        keys, lengths = partition["key"].to_numpy(), partition["length"].to_numpy()
        previous_bins = np.unique(
            partition["sequence_id"].to_numpy(), return_inverse=True
        )[1]
        bins = min(previous_bins, best_fit_decreasing(lengths, capacity), key=np.max)
        n_bins = bins.max() + 1
        min_bins = lower_bound(lengths, capacity)

        order = np.lexsort((-lengths, bins))
        keys, lengths, bins = keys[order], lengths[order], bins[order]
        bin_starts = find_run_starts(bins)
        offsets = lengths_to_offsets(lengths)[:-1]
        repack_mask = _select_emptiest_bin_items(
            bins, lengths, capacity, max_repack_items if n_bins > min_bins else 0
        )
        return [
            keys,
            lengths,
            partition["part"],
            reduce_over_runs(np.minimum, keys, bin_starts),
            offsets - reduce_over_runs(np.minimum, offsets, bin_starts),
            *(
                np.full(len(keys), metric)
                for metric in (n_bins, min_bins, previous_bins.max() + 1 - n_bins)
            ),
            repack_mask,
        ]

    pool = pool.select("key", "length", "part", "sequence_id")
    return frames.map_groups(
        pool, ["part"], repack_partition, _PLACEMENTS_SCHEMA, n_partitions
    )


def _select_emptiest_bin_items(
    bins: np.ndarray, lengths: np.ndarray, capacity: int, max_items: int
) -> np.ndarray:
    """Return a mask of up to ``max_items`` items, selecting whole bins, least-filled first.

    Full bins are excluded because repacking cannot improve them.
    """
    bin_loads = np.bincount(bins, lengths)
    order = np.argsort(bin_loads, kind="stable")
    is_selected = np.zeros(len(bin_loads), bool)
    is_selected[order] = np.cumsum(np.bincount(bins)[order]) <= max_items
    return (is_selected & (bin_loads < capacity))[bins]
