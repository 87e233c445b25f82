"""Exact substring deduplication across documents, using a distributed suffix sort.

Sampled splitters range-partition the suffixes by prefix. Each bucket is sorted with multikey
quicksort, which makes duplicates adjacent. A splitter may fall within a run of equal prefixes, so
even a passage found in a third of all documents spreads over many buckets without causing skew.
Windows that such a run leaves unresolved are then compared across bucket boundaries.

Suffixes are shuffled in compressed blocks. To keep the blocks large, a task writes to at most
``fan_out`` destinations: with more buckets than that, suffixes are first routed to a group of
buckets and repartitioned from there. Each shuffle round writes them to disk again, so the buckets
are processed in as many sequential ranges as there are rounds. This keeps the shuffle files at
about one copy of the suffixes at any scale, at the cost of one extra text scan per range.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_distinct,
    crc32,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    size,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from reviewmill.llm import frames
from reviewmill.llm.arrays import (
    binary_rows,
    to_bytes_and_offsets,
    binary_to_matrix,
    find_run_starts,
    slice_text_batches,
)
from reviewmill.llm.suffixes import KEY_BYTES, LEAD_BYTES, SuffixProcessor
from reviewmill.operators.skew import broadcast_if_small
from reviewmill.session import checkpoint_to_table, ship_package, get_shuffle_partitions

_PACKED_SUFFIXES_SCHEMA = "bucket long, count long, records binary"
_MATCHES_SCHEMA = "doc_id long, version long, start int, length int, window binary"
_SPANS_SCHEMA = "doc_id long, version long, spans array<struct<start: int, end: int>>"
_SUFFIXES_PER_BATCH = 150_000
_BUCKETS_PER_RELAY_TASK = 8
_SAMPLES_PER_BUCKET = 256
# Cap the sample (96 MB) and the splitters (6 MB). Past these limits, bucket size grows instead.
_MAX_SAMPLES = 4_000_000
_MAX_BUCKETS = 250_000


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 50,
    bucket_size: int = 150_000,
    fan_out: int = 1_024,
) -> DataFrame:
    """Find all bytes covered by a ``min_bytes`` substring also present in a lower ``doc_id``.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Returns one row
    per affected document: ``doc_id``, ``text_key`` and ``spans``, the maximal byte ranges as
    zero-based ``start`` and ``end``. ``text_key`` is null unless the table has duplicate IDs. The
    result is exact.

    Null, empty and too-short texts have no spans, and repeats within a single text do not count.
    Rows sharing a ``doc_id`` are evaluated independently, and none precedes another. Rows with a
    null ``doc_id`` are skipped. Empty input returns no rows. Other columns are ignored.
    """
    spark = documents.sparkSession
    suffixes = SuffixProcessor(min_bytes)
    ship_package(spark)
    texts = documents.select(frames.doc_id(), frames.text_bytes()).dropna()
    total_bytes, has_duplicate_ids = texts.agg(
        zeroifnull(F.sum(length("text"))), F.count("*") > count_distinct("doc_id")
    ).first()
    # A version would cost eight bytes per suffix, so leave it at zero when IDs are already unique.
    if has_duplicate_ids:
        texts = texts.distinct().withColumn("version", frames.text_key())
    else:
        texts = texts.withColumn("version", lit(0).cast("long"))

    est_suffixes = total_bytes * 2 // (min_bytes - LEAD_BYTES + 2)
    n_buckets = max(
        math.ceil(est_suffixes / bucket_size), spark.sparkContext.defaultParallelism
    )
    n_buckets = min(n_buckets, _MAX_BUCKETS)
    splitters = spark.sparkContext.broadcast(
        _sample_splitters(texts, suffixes, est_suffixes, n_buckets)
    )
    with frames.workspace(spark) as scratch:
        results = []
        for bucket_range in _split_bucket_ranges(len(splitters.value) + 1, fan_out):
            blocks = _shuffle_to_buckets(
                texts, suffixes, splitters, bucket_range, fan_out
            )
            results.append(
                scratch.table(
                    _compare_in_buckets(blocks, suffixes, splitters, bucket_range)
                )
            )
        matches = reduce(DataFrame.unionByName, results)
        within_buckets = matches.filter(col("window").isNull())
        across_buckets = _compare_across_buckets(
            matches.filter(col("window").isNotNull())
        )
        spans = _merge_spans(within_buckets.unionByName(across_buckets))
        text_key = when(lit(has_duplicate_ids), col("version")).alias("text_key")
        return checkpoint_to_table(spans.select("doc_id", text_key, "spans"))


def cut_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes."""
    joined, removed = _with_spans(documents.select("doc_id", "text"), spans)
    remaining_bytes = _concat_remaining_bytes(removed, whole_characters=False).cast(
        "binary"
    )
    return joined.select(
        frames.doc_id(),
        length(frames.text_bytes()).cast("long").alias("n_bytes"),
        coalesce(removed, array()).alias("spans"),
        coalesce(remaining_bytes, frames.text_bytes()).alias("kept"),
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans from ``text``, preserving all columns and updating ``n_chars``.

    Characters split by a span boundary are removed too. Fully covered documents are dropped.
    """
    joined, removed = _with_spans(documents, spans)
    is_fully_removed = removed[0]["end"] - removed[0]["start"] == octet_length("text")
    text = coalesce(_concat_remaining_bytes(removed, whole_characters=True), "text")
    columns = frames.columns_with_replacements(
        documents, text=text, n_chars=length(text)
    )
    return joined.filter(removed.isNull() | ~is_fully_removed).select(columns)


def _sample_splitters(
    texts: DataFrame, suffixes: SuffixProcessor, est_suffixes: int, n_buckets: int
) -> np.ndarray:
    """Sample suffixes from evenly spaced snippets of the corpus and return sort key quantiles."""
    n_samples = min(n_buckets * _SAMPLES_PER_BUCKET, _MAX_SAMPLES // 2)
    windows_per_snippet = 32
    stride = max(windows_per_snippet * est_suffixes // n_samples, windows_per_snippet)
    offset = pmod(xxhash64("doc_id", "version"), lit(stride)) + 1
    positions = explode(sequence(offset, length("text"), lit(stride))).alias("position")
    snippets = (
        texts.filter(offset <= length("text"))
        .select("doc_id", "text", positions)
        .withColumn(
            "text",
            substring(
                "text", col("position"), suffixes.window + windows_per_snippet - 1
            ),
        )
        .withColumnRenamed("position", "version")
    )

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _rebatch_records(_extract_suffixes(batches, suffixes), suffixes):
            keys = suffixes.sort_keys(records).view(np.uint8).reshape(-1, KEY_BYTES)
            yield pa.record_batch([binary_rows(keys)], names=["key"])

    sampled = (
        snippets.mapInArrow(extract_keys, "key binary")
        .limit(_MAX_SAMPLES)
        .toArrow()["key"]
    )
    if not len(sampled):
        return np.empty(0, f"S{KEY_BYTES}")
    keys = np.sort(binary_to_matrix(sampled, f"S{KEY_BYTES}").ravel())
    return np.unique(keys[np.arange(1, n_buckets) * len(keys) // n_buckets])


def _extract_suffixes(
    batches: Iterable[pa.RecordBatch], suffixes: SuffixProcessor
) -> Iterator[np.ndarray]:
    for batch in slice_text_batches(batches):
        doc_keys = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
        yield from suffixes.extract(*to_bytes_and_offsets(batch["text"]), *doc_keys)


def _unpack_suffixes(
    batches: Iterable[pa.RecordBatch], suffixes: SuffixProcessor
) -> Iterator[np.ndarray]:
    for batch in batches:
        for packed, count in zip(batch["records"], batch["count"].to_pylist()):
            yield suffixes.unpack(packed.as_py(), count)


def _rebatch_records(
    chunks: Iterable[np.ndarray], suffixes: SuffixProcessor
) -> Iterator[np.ndarray]:
    """Combine records into batches of bounded size, regardless of text length."""
    buffer, count = [], 0
    for records in chunks:
        buffer.append(records)
        if (count := count + len(records)) >= _SUFFIXES_PER_BATCH:
            yield suffixes.join(buffer)
            buffer, count = [], 0
    if count:
        yield suffixes.join(buffer)


def _count_shuffle_rounds(n_buckets: int, fan_out: int) -> int:
    return max(math.ceil(math.log(n_buckets, fan_out)), 1)


def _split_bucket_ranges(n_buckets: int, fan_out: int) -> list[range]:
    """Split the bucket IDs into as many ranges as there are shuffle rounds."""
    count = _count_shuffle_rounds(n_buckets, fan_out)
    return [
        range(*bounds)
        for bounds in pairwise(n_buckets * n // count for n in range(count + 1))
    ]


def _shuffle_to_buckets(
    texts: DataFrame,
    suffixes: SuffixProcessor,
    splitters: Broadcast,
    bucket_range: range,
    fan_out: int,
) -> DataFrame:
    """Route suffixes in ``bucket_range`` to their buckets in the fewest rounds of equal fan-out."""
    schema = frames.arrow_schema(_PACKED_SUFFIXES_SCHEMA)
    n_buckets = len(bucket_range)

    def extract(
        batches: Iterable[pa.RecordBatch], suffixes: SuffixProcessor
    ) -> Iterator[np.ndarray]:
        lower = splitters.value[: bucket_range.start][-1:]
        upper = splitters.value[bucket_range.stop - 1 :][:1]
        bounds = np.concatenate([lower, upper])
        for records in _extract_suffixes(batches, suffixes):
            if len(bounds):
                range_ids = np.searchsorted(
                    bounds, suffixes.sort_keys(records), side="right"
                )
                records = suffixes.take(
                    records, np.flatnonzero(range_ids == len(lower))
                )
            yield records

    def partition_and_pack(
        read_records: Callable, group_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for records in _rebatch_records(read_records(batches, suffixes), suffixes):
            targets = np.searchsorted(
                splitters.value, suffixes.sort_keys(records), side="right"
            )
            targets = (targets - bucket_range.start) // group_size
            order = np.sort(targets << 32 | np.arange(len(records))) & 0xFFFFFFFF
            starts = find_run_starts(targets[order])
            blocks = np.split(suffixes.take(records, order), starts[1:])
            counts = [len(block) for block in blocks]
            packed = map(suffixes.pack, blocks)
            yield pa.record_batch(
                [targets[order[starts]], counts, list(packed)], schema=schema
            )

    n_rounds = _count_shuffle_rounds(n_buckets, fan_out)
    group_sizes = [
        math.ceil(n_buckets ** (1 / n_rounds)) ** level
        for level in reversed(range(n_rounds))
    ]
    blocks = texts.mapInArrow(
        partial(partition_and_pack, extract, group_sizes[0]), _PACKED_SUFFIXES_SCHEMA
    )
    for group_size, next_size in pairwise(group_sizes):
        # Salt each bucket group across tasks so that each gets a few buckets' worth of blocks.
        n_salts = math.ceil(group_size / _BUCKETS_PER_RELAY_TASK)
        partition_id = col("bucket") * n_salts + pmod(crc32("records"), lit(n_salts))
        shuffled = blocks.repartitionById(
            math.ceil(n_buckets / group_size) * n_salts, partition_id.cast("int")
        )
        blocks = shuffled.mapInArrow(
            partial(partition_and_pack, _unpack_suffixes, next_size),
            _PACKED_SUFFIXES_SCHEMA,
        )
    return blocks.withColumn("bucket", col("bucket") + bucket_range.start)


def _compare_in_buckets(
    blocks: DataFrame,
    suffixes: SuffixProcessor,
    splitters: Broadcast,
    bucket_range: range,
) -> DataFrame:
    """Return the duplicates within each bucket, plus unresolved windows with their bytes."""

    def compare_bucket(bucket: pa.Table) -> list:
        bucket_id = bucket["bucket"][0].as_py()
        boundary_prefixes = splitters.value[
            max(bucket_id - 1, 0) : bucket_id + 1
        ].astype(f"S{LEAD_BYTES}")
        records = suffixes.join(list(_unpack_suffixes(bucket.to_batches(), suffixes)))
        matches = []
        for matched, first, last, is_duplicate in suffixes.compare(
            records, boundary_prefixes
        ):
            starts = matched["start"] + first
            lengths = matched["start"] + last + suffixes.window - starts
            if is_duplicate:
                windows = pa.nulls(len(matched), pa.binary())
            else:
                windows = binary_rows(
                    matched["context"][:, first : first + suffixes.window]
                )
            spans = starts.astype(np.int32), lengths.astype(np.int32)
            matches.append(
                (matched["doc_id"].copy(), matched["version"].copy(), *spans, windows)
            )
        return [pa.chunked_array(column).combine_chunks() for column in zip(*matches)]

    n_partitions = max(
        get_shuffle_partitions(blocks.sparkSession), len(bucket_range) // 2
    )
    return frames.map_groups(
        blocks, ["bucket"], compare_bucket, _MATCHES_SCHEMA, n_partitions
    )


def _compare_across_buckets(unresolved: DataFrame) -> DataFrame:
    """Return the unresolved windows that also occur in a document with a lower ``doc_id``.

    Each bucket contributes only one ``doc_id`` per distinct window.
    """
    id_ranges = unresolved.groupBy("window").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    shared = id_ranges.filter(col("earliest") < col("latest"))
    duplicates = unresolved.join(shared, "window").filter(
        col("doc_id") > col("earliest")
    )
    return duplicates.select(unresolved.columns)


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    schema = frames.arrow_schema(_SPANS_SCHEMA)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch["finds"].flatten().to_numpy()
            # Put the row index in the high bits so that spans from different rows never merge.
            starts = (
                batch["finds"].value_parent_indices().to_numpy() << 32 | packed >> 32
            )
            starts, ends = np.sort(starts), np.sort(starts + (packed & 0xFFFFFFFF))
            gaps = starts[1:] > ends[:-1]
            starts = starts[np.append(True, gaps)]
            ends = ends[np.append(gaps, True)]
            offsets = np.searchsorted(starts >> 32, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            span_columns = [starts.astype(np.int32), ends.astype(np.int32)]
            spans = pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(span_columns, ["start", "end"])
            )
            yield pa.record_batch(
                [batch["doc_id"], batch["version"], spans], schema=schema
            )

    packed = shiftleft(col("start").cast("long"), 32) + col("length")
    return (
        matches.select("doc_id", "version", packed.alias("find"))
        .repartition("doc_id", "version")
        .groupBy("doc_id", "version")
        .agg(collect_list("find").alias("finds"))
        .mapInArrow(merge, _SPANS_SCHEMA)
    )


def _with_spans(documents: DataFrame, spans: DataFrame) -> tuple[DataFrame, Column]:
    join_keys = {"doc_id": frames.doc_id()}
    if not spans.filter(col("text_key").isNotNull()).isEmpty():
        join_keys["text_key"] = frames.text_key()
    hinted_spans = broadcast_if_small(spans, 64 + 32 * size("spans"))
    joined, spans_struct = frames.join_as_struct(
        documents, hinted_spans, join_keys, "left"
    )
    return joined, spans_struct["spans"]


def _concat_remaining_bytes(removed: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes outside the removed spans, or return null if there are no spans."""

    def align_to_char(text: Column, position: Column, direction: int) -> Column:
        offsets = [position + direction * distance for distance in range(4)]
        is_continuation = [
            substring(text, i + 1, 1).between(b"\x80", b"\xbf") for i in offsets
        ]
        return coalesce(
            *map(when, [~flag for flag in is_continuation], offsets), position
        )

    def slice_text(text: Column, start: Column, end: Column) -> Column:
        if whole_characters:
            start = align_to_char(text, start, 1)
            end = align_to_char(text, end, -1)
        return substring(text, start + 1, end - start).cast("string")

    def concat_slices(text: Column) -> Column:
        starts = array_prepend(removed["end"], 0)
        ends = array_append(removed["start"], length(text))
        return array_join(zip_with(starts, ends, partial(slice_text, text)), "")

    # Bind the bytes to a lambda argument so they are evaluated once rather than once per slice.
    return transform(array(frames.text_bytes()), concat_slices)[0]
