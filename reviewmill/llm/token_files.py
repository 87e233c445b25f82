"""Write and read a tokenized corpus as flat binary files that a trainer can memory-map.

A directory contains shards in ascending ``doc_id`` order. All integers are little-endian::

    <shard>.ids       concatenated token ids of the shard's documents; unsigned, ``id_bytes`` wide
    <shard>.offsets   unsigned 64-bit: each document's start offset, followed by the end offset
    <shard>.docs      signed 64-bit: the non-null ``doc_id`` values
    manifest/         Parquet, one row per shard, with ``base``, the shard's global token offset

Each task attempt writes to unique file names, and a shard is committed only through the manifest.
Failed, retried or speculative tasks therefore cannot corrupt the output.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from reviewmill.llm import frames
from reviewmill.llm.arrays import to_binary_array, find_run_starts, slice_text_batches
from reviewmill.llm.tokenizing import Encoder, load_encoder
from reviewmill.session import ship_package, get_shuffle_partitions
from reviewmill.sources.filesystem import HadoopPath, get_worker_filesystem

_SHARDS_SCHEMA = "part int, sequence int, shard string, id_bytes int, n_documents long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    num_partitions: int | None = None,
    shard_tokens: int = 1 << 29,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, write the shards and return their manifest.

    ``output_dir`` must be on an Arrow-compatible file system shared by all executors, and must not
    already contain a manifest. Each of ``num_partitions`` tasks streams one ``doc_id`` range and
    rolls over to a new shard after about ``shard_tokens`` tokens. Base offsets are the prefix sums
    of the shard sizes.

    A null or empty text is written as just the EOS token. Rows with a duplicate ``doc_id`` are all
    written, ordered by text hash; null ids sort last. Empty input produces an empty manifest.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    output_path = HadoopPath(spark, output_dir)
    if HadoopPath(spark, f"{output_dir}/manifest").exists():
        raise FileExistsError(f"{output_dir} holds token files already")
    output_path.make_folder()
    uri = output_path.canonical()
    schema = frames.arrow_schema(_SHARDS_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches)
        for sequence, first_slice in enumerate(slices):
            encoder = load_encoder(tokenizer_path)
            shard = _write_shard(
                chain([first_slice], slices), uri, encoder, eos_id, shard_tokens
            )
            position = {"part": first_slice["part"][0].as_py(), "sequence": sequence}
            yield pa.RecordBatch.from_pylist([position | shard], schema)

    sort_cols = [asc_nulls_last("doc_id"), "text_key"]
    shards = (
        documents.select(frames.doc_id(), frames.text_key(), frames.valid_text())
        .repartitionByRange(num_partitions or get_shuffle_partitions(spark), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text", spark_partition_id().alias("part"))
        .mapInArrow(write_partition, _SHARDS_SCHEMA)
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("part", "sequence"))
    with frames.workspace(spark) as scratch:
        manifest = scratch.table(shards).withColumn(
            "base", running_total - col("n_tokens")
        )
        manifest.write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the shard manifest from a directory of token files."""
    return spark.read.schema(f"{_SHARDS_SCHEMA}, base long").parquet(
        f"{input_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    ship_package(spark)
    uri = HadoopPath(spark, input_dir).canonical()
    schema = frames.arrow_schema(_DOCUMENTS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(uri, entry["shard"], entry["id_bytes"])
            batch_starts = find_run_starts(
                shard.offsets[:-1] // _IDS_PER_BATCH
            ).tolist()
            for start, stop in zip(batch_starts, [*batch_starts[1:], len(shard)]):
                offsets = shard.offsets[start : stop + 1].astype(np.int64)
                doc_ids = pa.array(shard.doc_ids[start:stop])
                columns = [
                    pa.concat_arrays(
                        [doc_ids, pa.nulls(stop - start - len(doc_ids), pa.int64())]
                    ),
                    entry["base"] + offsets[:-1],
                    np.diff(offsets),
                    to_binary_array(
                        shard.ids(start, stop).astype("<u4"), offsets - offsets[0]
                    ),
                ]
                yield pa.record_batch(columns, schema=schema)

    shards = read_manifest(spark, input_dir).repartition(get_shuffle_partitions(spark))
    return shards.mapInArrow(read_partition, _DOCUMENTS_SCHEMA)


class TokenShard:
    """Random-access shard reader. Local files are memory-mapped; others use range reads."""

    def __init__(self, input_dir: str, name: str, id_bytes: int):
        filesystem, root = get_worker_filesystem(input_dir)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        open_file = pa.memory_map if is_local else filesystem.open_input_file
        self.offsets = np.frombuffer(
            open_file(f"{root}/{name}.offsets").read_buffer(), "<u8"
        )
        self.doc_ids = np.frombuffer(
            open_file(f"{root}/{name}.docs").read_buffer(), "<i8"
        )
        self._ids = open_file(f"{root}/{name}.ids")
        self._id_bytes = id_bytes

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids of the documents in the index range ``[start, stop)``."""
        start_byte, end_byte = (
            int(self.offsets[i]) * self._id_bytes for i in (start, stop)
        )
        self._ids.seek(start_byte)
        return np.frombuffer(
            self._ids.read_buffer(end_byte - start_byte), f"<u{self._id_bytes}"
        )


def _write_shard(
    slices: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Encoder,
    eos_id: int,
    shard_tokens: int,
) -> dict:
    """Write slices until the shard reaches ``shard_tokens``, and return its metadata."""
    filesystem, root = get_worker_filesystem(uri)
    name = uuid.uuid4().hex
    n_documents = 0
    n_tokens = 0
    with ExitStack() as stack:
        ids_file, offsets_file, docs_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{root}/{name}.{suffix}")
            )
            for suffix in ("ids", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in slices:
            ids, offsets = encoder.encode_documents(batch["text"], eos_id)
            ids_file.write(ids.astype(ids.dtype.newbyteorder("<"), copy=False))
            offsets_file.write((n_tokens + offsets[1:]).astype("<u8"))
            docs_file.write(
                batch["doc_id"].drop_null().to_numpy().astype("<i8").tobytes()
            )
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(ids)
            if n_tokens >= shard_tokens:
                break
    sizes = {"id_bytes": ids.itemsize, "n_documents": n_documents, "n_tokens": n_tokens}
    return {"shard": name, **sizes}
