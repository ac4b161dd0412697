"""Replay archived deliveries unchanged as incoming files, to backfill or test a stream.

The generators deliver one wave (a group of files) at a time and yield its number once the files
are in place.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    url_encode,
    when,
)

from paysift.operators.frames import coalesce_for_sketch
from paysift.operators.ordering import with_global_row_number
from paysift.session import task_rows
from paysift.sources.folders import Folder
from paysift.sources.landing import DELIVERY_FOLDER
from paysift.sources.scratch import checkpoint

_LINES_PER_PART = 100_000
_WAVE_QUANTILE_ERROR = 0.01


def land_files(archive_df: DataFrame, landing_dir: str) -> None:
    """Write archived lines (``file_name``, ``line_no``, ``raw_record``) to a landing directory.

    Each file name produces one file, or several part files if it is too large for one task. A blank
    line is inserted before any line starting with a byte-order mark (BOM); otherwise readers would
    treat it as the file's BOM and strip it.
    """
    line = concat_ws(
        "\n", when(col("raw_record").startswith("\ufeff"), ""), "raw_record"
    )
    (
        archive_df.select(url_encode("file_name"), "line_no", line)
        .toDF(DELIVERY_FOLDER, "line_no", "line")
        .repartition(DELIVERY_FOLDER, floor(col("line_no") / _LINES_PER_PART))
        .sortWithinPartitions(DELIVERY_FOLDER, "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy(DELIVERY_FOLDER)
        .text(landing_dir)
    )


def land_files_in_waves(
    archive_df: DataFrame, landing_dir: str, num_waves: int
) -> Iterator[int]:
    """Run ``land_files`` in waves, ordered by file name.

    File ``i`` (zero-based) of ``n`` is assigned to wave ``num_waves * i // n + 1``.
    """
    file_names_df = checkpoint(archive_df.select("file_name").distinct())
    num_files = max(file_names_df.count(), 1)
    lower_bounds_df = (
        with_global_row_number(file_names_df, "position", ["file_name"])
        .groupBy(floor(num_waves * (col("position") - 1) / num_files) + 1)
        .agg(F.min("file_name"))
    )
    file_wave = _get_wave_number(col("file_name"), sorted(lower_bounds_df.collect()))
    for wave in range(1, num_waves + 1):
        land_files(archive_df.filter(file_wave == wave), landing_dir)
        yield wave


def append_in_waves(
    df: DataFrame, time_column: str, path: str, num_waves: int
) -> Iterator[int]:
    """Append rows to a Parquet directory in time-ordered waves. Equal timestamps share a wave.

    A wave may span only a few partitions of ``df``. To use all cores, the waves are written
    concurrently to a hidden staging directory, in files small enough to balance across tasks.
    """
    spark = df.sparkSession
    probabilities = [wave / num_waves for wave in range(1, num_waves)]
    seconds_df = coalesce_for_sketch(
        df.select(unix_seconds(time_column).alias("second"))
    )
    bounds = seconds_df.approxQuantile("second", probabilities, _WAVE_QUANTILE_ERROR)
    output_dir = Folder(spark, path)
    staging_dir = f"_waiting-{uuid.uuid4().hex}"

    def write_wave(wave: int) -> None:
        writer = df.filter(_is_in_wave(col(time_column), bounds, wave)).write
        writer.option("maxRecordsPerFile", task_rows(spark)).parquet(
            f"{path}/{staging_dir}/{wave}"
        )

    waves = range(1, num_waves + 1)
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_wave), wave)
            for wave in waves
        ]
    for wave, future in zip(waves, futures):
        future.result()
        for staged_file in output_dir.find(f"{staging_dir}/{wave}/*.parquet"):
            output_dir.move(staged_file, staged_file.rpartition("/")[2])
        yield wave


def _is_in_wave(ts: Column, bounds: Sequence[float], wave: int) -> Column:
    """Build a filter for a wave's time range, in a form that allows predicate pushdown.

    Rows with a null timestamp belong to wave 1.
    """
    at_or_after = [
        ts.isNotNull() & (ts >= timestamp_seconds(lit(int(bound)))) for bound in bounds
    ]
    start_filters = dict(enumerate([lit(True), *at_or_after], 1))
    always_false = lit(False)
    return start_filters.get(wave, always_false) & ~start_filters.get(
        wave + 1, always_false
    )


def _get_wave_number(key: Column, lower_bounds: Iterable[tuple[int, object]]) -> Column:
    """Return the last wave whose lower bound is at most ``key``, defaulting to wave 1."""
    wave_expr = lit(1)
    for wave, lower_bound in lower_bounds:
        wave_expr = when(key >= lower_bound, wave).otherwise(wave_expr)
    return wave_expr
