"""Read JSON Lines files from the landing directory as raw text so that no records are lost.

A delivery is either a single file or a ``file_name=<URL-encoded name>`` directory holding the parts
of a multipart file. Compression is detected from the file extension.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode, when

DELIVERY_FOLDER = "file_name"


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all lines in the directory as ``raw_record``, ``source_path`` and ``source_file``."""
    return _with_source(spark.read.text(landing_dir, recursiveFileLookup=True))


def stream_lines(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as ``read_lines``: existing files first, then each new file once.

    New files are identified by path, regardless of modification time. With the default
    ``maxFileAge``, Spark would silently skip backfilled files that keep their original timestamps.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_source(reader.text(landing_dir, recursiveFileLookup=True))


def _with_source(text_df: DataFrame) -> DataFrame:
    lines_df = text_df.select(
        col("value").alias("raw_record"), col("_metadata.file_path")
    )
    lines_df = lines_df.withColumnRenamed("file_path", "source_path")
    return lines_df.withColumn("source_file", _parse_source_file(col("source_path")))


def _parse_source_file(path: Column) -> Column:
    """Extract the original file name from a source path.

    Delivery directory names are encoded three times: by the sender, by Spark's writer, and in the
    URI.
    """
    parent_dir = substring_index(substring_index(path, "/", -2), "/", 1)
    escaped_name = substring_index(parent_dir, f"{DELIVERY_FOLDER}=", -1)
    return when(
        parent_dir.startswith(f"{DELIVERY_FOLDER}="),
        url_decode(_unescape(_unescape(escaped_name))),
    ).otherwise(_unescape(substring_index(path, "/", -1)))


def _unescape(text: Column) -> Column:
    """Decode percent-encoded characters, preserving plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
