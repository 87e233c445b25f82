"""Read Parquet inputs with their declared schemas, as tables or as streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewmill import schemas
from reviewmill.sources.filesystem import HadoopPath
from reviewmill.sources.stores import DocumentStore, review_table

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_STORES = {
    "reviews": ("reviews", review_table),
    "stored_documents": ("documents", DocumentStore),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the file or directory path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read table ``name`` from ``data_dir``, using :func:`read_repartitioned` if ``spread`` is set.

    Reviews and documents may also come from a review table or document store written by the load.
    These are read from the Parquet table's path or, if that does not exist, from the ``reviews``
    or ``documents`` subdirectory.
    """
    path = table_path(data_dir, name)
    schema = schemas.TABLES[name]
    if name in _STORES:
        store_dir, open_store = _STORES[name]
        root = path if HadoopPath(spark, path).exists() else f"{data_dir}/{store_dir}"
        if HadoopPath(spark, f"{root}/commits").exists():
            return open_store(spark, root).read()
    return (
        read_repartitioned(spark, path, schema)
        if spread
        else spark.read.schema(schema).parquet(path)
    )


def read_repartitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read rows that cost far more to process than to scan, such as JSON or text.

    A single file too small to give each core a split is repartitioned across the cores. Any other
    input keeps its scan partitioning and is not shuffled.
    """
    df = spark.read.schema(schema).parquet(path)
    source = HadoopPath(spark, path)
    cores = spark.sparkContext.defaultParallelism
    if source.is_file() and source.size() < cores * _MIN_SPLIT_BYTES:
        return df.repartition(cores)
    return df


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a directory of Parquet files, oldest first. A single file yields one micro-batch.

    Subdirectories are included. Partition discovery applies only to ``load_day``, if it is in the
    schema. Raises ``ValueError`` for a versioned table, because its files include superseded and
    uncommitted rows.
    """
    reader = spark.readStream.schema(schema)
    reader = reader.option("recursiveFileLookup", "load_day" not in schema.names)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopPath(spark, path).is_file():
        # The file source accepts only directories and globs, so match the file with a glob.
        parent_dir, sep, filename = path.rpartition("/")
        path = f"{parent_dir}{sep}{{{filename}}}"
    elif HadoopPath(spark, f"{path}/commits").exists():
        raise ValueError(
            f"{path} is a versioned table; only plain Parquet can be followed"
        )
    return reader.parquet(path)
