"""Tests that rows are replayed in batches, as files that a stream can process in parallel."""

from paysift.session import TASK_ROWS
from paysift.sources.replay import append_in_waves
from tests.support import at, make_df


def test_single_partition_batch_is_written_as_small_files(spark, configure, tmp_path):
    configure(TASK_ROWS, 100)
    df = spark.range(900, numPartitions=1).selectExpr(
        "id", "timestamp_seconds(id) AS time"
    )
    row_counts = []
    for _ in append_in_waves(df, "time", str(tmp_path), 3):
        replayed_df = spark.read.parquet(str(tmp_path))
        ids = sorted(row.id for row in replayed_df.collect())
        assert ids == list(range(len(ids)))
        assert (
            max(
                row[1]
                for row in replayed_df.groupBy("_metadata.file_name").count().collect()
            )
            <= 100
        )
        row_counts.append(len(ids))
    assert [round(count, -2) for count in row_counts[:2]] == [300, 600] and row_counts[
        2
    ] == 900


def test_null_timestamps_replay_first_and_equal_timestamps_share_a_batch(
    spark, tmp_path
):
    def replay_ids(name, times):
        df = make_df(spark, enumerate(times), "id int, time timestamp")
        path = tmp_path / name
        return [
            sorted(
                row.id
                for row in spark.read.schema(df.schema).parquet(str(path)).collect()
            )
            for _ in append_in_waves(df, "time", str(path), 3)
        ]

    assert replay_ids("tied", [None, at(0.5), at(0.5), at(0.5)]) == [
        [0],
        [0],
        [0, 1, 2, 3],
    ]
    assert replay_ids("undated", [None, None]) == [[0, 1]] * 3
