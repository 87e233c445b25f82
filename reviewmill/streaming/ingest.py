"""Streaming ingestion into the event table and the review table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reviewmill import schemas
from reviewmill.operators import control, parsing
from reviewmill.session import cached
from reviewmill.sources.filesystem import HadoopPath
from reviewmill.sources.landing import LandingFolder
from reviewmill.sources.stores import open_line_quarantine
from reviewmill.sources.versioned import VersionedTable
from reviewmill.streaming.job import (
    StreamJob,
    append_to_folder,
    checkpoint_path,
    for_each_batch,
)

_INGESTED_FILES_SCHEMA = schemas.extend_schema(
    schemas.LANDING_OBJECTS, lot=schemas.BIGINT, load_day=schemas.STRING
)
_BATCHES_PER_COMPACTION = 100


def stream_control_ingest(records: DataFrame, output: str) -> StreamJob:
    """Append each control record exactly once to a table partitioned by ``verdict``.

    The ``event`` partition is the typed event table. The other two hold quarantined records with
    their raw bytes. Using one sink means records are parsed once and both outputs commit together.
    """
    decoded = control.drop_event_bytes(control.decode_control(records))
    return append_to_folder(decoded, output, "control_records", ["verdict"])


def stream_review_load(
    landing: LandingFolder, table: VersionedTable, output: str
) -> StreamJob:
    """Append each landing file's valid lines exactly once, and quarantine the malformed ones.

    New files are first registered in the ``files`` table as a numbered batch (``lot``), and the
    review table records the last one it loaded. No error budget applies, because a day is never
    complete while files are still arriving.
    """
    checkpoint = checkpoint_path(output, "review_load")
    writer_id = HadoopPath(table.spark, checkpoint).canonical()
    quarantine = open_line_quarantine(table.spark, output)
    file_registry = VersionedTable(
        table.spark, f"{output}/files", _INGESTED_FILES_SCHEMA, "load_day"
    )

    def load_pending_files() -> None:
        files = file_registry.latest()
        snapshot = table.latest()
        if (lot_id := files.progress.get("lot", 0)) == snapshot.progress.get(
            writer_id, 0
        ):
            return
        lines = landing.lines_of(files.read().filter(col("lot") == lot_id))
        staged, invalid_lines = table.draft(
            parsing.parse_lines(lines), ~parsing.is_valid_line()
        )
        if (quarantine_snapshot := quarantine.latest()).progress.get(
            writer_id
        ) != lot_id:
            quarantine_snapshot.append(
                parsing.get_rejected_lines(invalid_lines), {writer_id: lot_id}
            )
        snapshot.adopt(staged, [], {writer_id: lot_id})
        if lot_id % _BATCHES_PER_COMPACTION == 0:
            files.compact()

    def write_batch(manifest: DataFrame, _: int) -> None:
        load_pending_files()
        files = file_registry.latest()
        with cached(
            manifest.join(files.read(), "object_key", "left_anti")
        ) as new_files:
            if new_files.count():
                lot_id = files.progress.get("lot", 0) + 1
                files.append(
                    new_files.withColumn("lot", lit(lot_id).cast("bigint")),
                    {"lot": lot_id},
                )
                load_pending_files()

    return for_each_batch(
        landing.manifest_stream(), checkpoint, write_batch, table.read
    )
