"""Tests for job recovery, idempotency, and handling of late and duplicate rows."""

import os
import threading
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true

from paysift.cli import main
from paysift.functions.times import DAY
from paysift.model.forest import Forest, ForestSettings
from paysift.model.tree_kernel import NODE_SCHEMA
from paysift.operators.records import parse_bronze_records, conform_to_bronze
from paysift.plans import layers
from paysift.plans.end_to_end import rebuild_layers, run_detection
from paysift.plans.modelling import train_and_save
from paysift.plans.publishing import import_scores, republish_with_revisions
from paysift.schema import FEATURES, RAW_SCORE
from paysift.sources.dataset import SCHEMAS
from paysift.sources.landing import stream_lines
from paysift.sources.warehouse import Warehouse
from paysift.streaming import jobs
from paysift.streaming.retraining import RetrainingScorer
from tests import brute_force
from tests.extracts import make_edge_case_payments
from tests.support import (
    as_line,
    as_record,
    assert_same_rows,
    at,
    make_bronze_df,
    index_by_id,
    column,
    make_df,
    write_landing_file,
    make_payment,
)

ROWS = [
    make_payment(f"t{n}", seconds=1000 * n, amount=10 + n, country="EF"[n // 4])
    for n in range(6)
]


def records(spark, rows):
    return make_bronze_df(spark, map(as_record, rows))


def land_and_read_stream(spark, landing_dir, filename, rows):
    """Write a landing file and return a stream of all records in its directory."""
    write_landing_file(landing_dir, filename, map(as_line, rows))
    return parse_bronze_records(stream_lines(spark, str(landing_dir)))


def assert_stored_features_match(warehouse, rows):
    stored_df = warehouse.features.read().select("transaction_id", *FEATURES)
    assert_same_rows(stored_df, [brute_force.features(row, rows) for row in rows])


@contextmanager
def dying_after_upsert(table):
    """Fail the job right after it upserts into the table, before it can commit its progress."""
    original_upsert = table.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError("cut off")

    with patch.object(table, "upsert", upsert_then_fail):
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="cut off"
        ):
            yield


def test_ingestion_reads_each_file_once_regardless_of_age(warehouse, tmp_path):
    write_landing_file(tmp_path, "a.json", map(as_line, ROWS[:3]))
    layers.ingest(warehouse, str(tmp_path), run_no=1)
    layers.ingest(warehouse, str(tmp_path), run_no=2)
    write_landing_file(tmp_path, "backfill.json", [as_line(ROWS[2]), "{"])
    os.utime(tmp_path / "backfill.json", (10**9, 10**9))
    layers.ingest(warehouse, str(tmp_path), run_no=3)
    counts_df = (
        warehouse.spark.table(warehouse.bronze.name)
        .groupBy("source_file", "run_no")
        .count()
    )
    assert sorted(counts_df.collect()) == [("a.json", 1, 3), ("backfill.json", 3, 2)]


def test_ingestion_is_exactly_once_after_failure(spark, warehouse, tmp_path):
    for row in ROWS:
        stream = land_and_read_stream(
            spark, tmp_path, f"{row['transaction_id']}.json", [row]
        )
    failing_stream = stream.filter(
        assert_true(stream.transaction_id != "t4", "cut off").isNull()
    )
    with pytest.raises(StreamingQueryException, match="cut off"):
        warehouse.bronze.append_available(failing_stream)
    assert list(index_by_id(layers.ingest(warehouse, str(tmp_path)))) == column(
        ROWS, "transaction_id"
    )


def test_schema_evolution_does_not_drop_or_duplicate_rows(spark, warehouse, tmp_path):
    fields_per_batch = [
        {"fee": 1, "ref": None, "terminal": {"no": 1}, "note": 5},
        {"channel": "app", "terminal": {"city": "Oulu"}},
        {"fee": 0.5, "ref": 7, "note": "five"},
    ]
    for row, fields in zip(ROWS, fields_per_batch):
        write_landing_file(
            tmp_path, f"{row['transaction_id']}.json", [as_line(row, **fields)]
        )
        layers.ingest(
            Warehouse(spark, warehouse.namespace), str(tmp_path), infer_fields=True
        )
    write_landing_file(tmp_path, "last.json", [as_line(ROWS[3], channel="web")])
    run_detection(
        spark, str(tmp_path), warehouse.namespace, settings=ForestSettings(n_trees=5)
    )

    for bronze_df in (warehouse.bronze.read(), spark.table(warehouse.bronze.name)):
        evolved_df = bronze_df.orderBy("transaction_id").select(
            "fee", "ref", "terminal", "note", "channel"
        )
        assert evolved_df.collect() == [
            (1.0, None, (1, None), "5", None),
            (None, None, (None, "Oulu"), None, "app"),
            (0.5, 7, None, "five", None),
            (None, None, None, None, "web"),
        ]
    assert_stored_features_match(warehouse, ROWS[:4])


@pytest.mark.parametrize("last_written", ["features", "silver"])
def test_interrupted_rollback_removes_ingestion_date_on_retry(
    spark, warehouse, last_written
):
    bad_rows = [
        make_payment("f0", seconds=500, load=DAY),
        make_payment("f1", customer="B", load=DAY),
    ]
    expected = [make_payment("f1", seconds=1500, country="G", load=40 * DAY), *ROWS]
    warehouse.bronze.replace(conform_to_bronze(records(spark, expected + bad_rows)))
    layers.refresh_silver(warehouse, warehouse.bronze.read())
    layers.refresh_features(warehouse)

    with dying_after_upsert(getattr(warehouse, last_written)):
        layers.withdraw_deliveries(warehouse, at(DAY).date())
    layers.withdraw_deliveries(warehouse, at(DAY).date())
    assert index_by_id(warehouse.bronze.read()).keys() == index_by_id(expected).keys()
    assert index_by_id(warehouse.silver.read()) == index_by_id(expected)
    assert_stored_features_match(warehouse, expected)


def test_rolled_back_files_are_not_reingested(warehouse, tmp_path):
    for day, row in enumerate(ROWS[:2]):
        write_landing_file(tmp_path, f"{day}.json", [as_line(row)])
        layers.ingest(warehouse, str(tmp_path), at(day * DAY))
    layers.withdraw_deliveries(warehouse, at(DAY).date())
    assert list(index_by_id(layers.ingest(warehouse, str(tmp_path)))) == ["t0"]


def test_full_refresh_overwrites_existing_tables(spark, warehouse, tmp_path):
    write_landing_file(tmp_path, "a.json", map(as_line, ROWS))
    layers.ingest(warehouse, str(tmp_path))
    layers.refresh_silver(warehouse, records(spark, [make_payment("stale")]))
    rebuild_layers(spark, str(tmp_path), warehouse.namespace)
    assert warehouse.bronze.read().count() == len(ROWS)
    assert_stored_features_match(warehouse, ROWS)


def test_interrupted_merge_recovers_when_row_changes_customer(spark, warehouse):
    unaffected = make_payment("c0", customer="C")
    layers.refresh_silver(warehouse, records(spark, [*ROWS, unaffected]))
    layers.refresh_features(warehouse)
    reassigned = make_payment("t1", customer="B", load=-1)
    late = make_payment("late", seconds=2500, country="F")
    batch_df = records(
        spark, [reassigned, late, make_payment("t0", amount=999, load=1)]
    )

    with dying_after_upsert(warehouse.features):
        layers.merge_into_features(warehouse, batch_df)
    updated_ids = []
    for _ in range(2):
        layers.merge_into_silver(
            warehouse, batch_df, lambda df: updated_ids.append([*index_by_id(df)])
        )

    expected = [ROWS[0], reassigned, *ROWS[2:], late, unaffected]
    assert updated_ids == [["late", "t1", "t2", "t3", "t4", "t5"], []]
    assert index_by_id(warehouse.silver.read()) == index_by_id(expected)
    assert_stored_features_match(warehouse, expected)


def test_batch_replay_keeps_features_correct(spark, warehouse, tmp_path):
    stream = land_and_read_stream(spark, tmp_path, "a.json", ROWS[1:])
    jobs.maintain_features(warehouse, stream).awaitTermination()
    stream = land_and_read_stream(spark, tmp_path, "b.json", ROWS[:2])
    with dying_after_upsert(warehouse.silver):
        jobs.maintain_features(warehouse, stream).awaitTermination()
    jobs.maintain_features(warehouse, stream).awaitTermination()
    assert_stored_features_match(warehouse, ROWS)


def test_batch_replay_does_not_double_count_lines(spark, warehouse, tmp_path):
    write_landing_file(
        tmp_path,
        "a.json",
        [as_line(ROWS[0])] * 2 + [as_line(ROWS[1], amount_eur="x"), "{"],
    )
    lines = stream_lines(spark, str(tmp_path))
    with dying_after_upsert(warehouse.quality_counts):
        jobs.count_quality_statuses(warehouse, lines).awaitTermination()
    jobs.count_quality_statuses(warehouse, lines).awaitTermination()
    counts_df = warehouse.quality_counts.read().select("status", "records")
    assert sorted(counts_df.collect()) == [
        ("bad_amount", 1),
        ("broken", 1),
        ("valid", 2),
    ]


def test_arrival_features_are_emitted_once_and_never_updated(
    spark, warehouse, tmp_path
):
    with dying_after_upsert(warehouse.arrival_features):
        stream = land_and_read_stream(spark, tmp_path, "a.json", [ROWS[0], ROWS[2]])
        jobs.emit_arrival_features(warehouse, stream).awaitTermination()
    stream = land_and_read_stream(spark, tmp_path, "b.json", ROWS[1:4])
    jobs.emit_arrival_features(warehouse, stream).awaitTermination()
    emitted = index_by_id(warehouse.arrival_features.read()).values()
    assert column(emitted, "transaction_count_24h") == [1, 2, 2, 4]


def test_late_row_retracts_invalidated_alert(spark, warehouse, tmp_path):
    nodes = [
        (0, 1, "is_new_country", 0.5, 256),
        (0, 2, None, None, 255),
        (0, 3, None, None, 1),
    ]
    new_country_forest = Forest(
        pa.table(list(zip(*nodes)), schema=NODE_SCHEMA), ForestSettings(), 256
    )
    late = make_payment("late", seconds=10, country="F")
    for filename, rows, expected_ids in [
        ("a.json", ROWS, ["t4"]),
        ("b.json", [late, ROWS[4]], ["late"]),
    ]:
        stream = land_and_read_stream(spark, tmp_path, filename, rows)
        jobs.maintain_alerts(warehouse, stream, new_country_forest).awaitTermination()
        assert list(index_by_id(warehouse.alerts.read())) == expected_ids


def test_stream_with_trigger_interval_keeps_running(spark, warehouse, tmp_path):
    query = jobs.maintain_silver(
        warehouse, land_and_read_stream(spark, tmp_path, "a.json", ROWS[:2]), "1 second"
    )
    try:
        query.processAllAvailable()
        write_landing_file(tmp_path, "_incoming", map(as_line, ROWS[1:]))
        (tmp_path / "_incoming").rename(tmp_path / "b.json")
        query.processAllAvailable()
    finally:
        query.stop()
    assert list(index_by_id(warehouse.silver.read())) == column(ROWS, "transaction_id")


def test_ignores_late_arriving_stale_revision(spark, warehouse):
    layers.refresh_silver(warehouse, records(spark, ROWS))
    layers.refresh_features(warehouse)
    import_scores(
        warehouse, make_df(spark, [("t0", 0.1), ("t1", 0.9)], SCHEMAS["stored_scores"])
    )
    for revision in [("t0", 0.95, at(5)), ("t0", 0.2, at(1))]:
        revisions_df = make_df(spark, [revision], SCHEMAS["score_revisions"])
        queue_df = republish_with_revisions(warehouse, revisions_df).select(
            "transaction_id", RAW_SCORE
        )
        assert queue_df.collect() == [("t0", 0.95)]


def test_stream_scoring_requires_training_history(warehouse):
    with pytest.raises(ValueError, match="no features"):
        RetrainingScorer(warehouse)


def test_batches_use_previous_model_until_refit_completes(spark, warehouse, tmp_path):
    layers.refresh_silver(warehouse, records(spark, ROWS[:3]))
    layers.refresh_features(warehouse)
    refit_unblocked = threading.Event()

    def blocking_refit(*args):
        refit_unblocked.wait()
        train_and_save(*args)

    def land_and_process(row):
        write_landing_file(tmp_path, "_incoming", [as_line(row)])
        (tmp_path / "_incoming").rename(tmp_path / f"{row['transaction_id']}.json")
        query.processAllAvailable()

    with RetrainingScorer(warehouse, ForestSettings(n_trees=5)) as scorer:
        with patch("paysift.streaming.retraining.train_and_save", blocking_refit):
            query = scorer.start(
                parse_bronze_records(stream_lines(spark, str(tmp_path))), "0 seconds"
            )
            try:
                land_and_process(ROWS[3])
                land_and_process(ROWS[4])
                refit_unblocked.set()
                scorer.await_refits()
                land_and_process(ROWS[5])
            finally:
                refit_unblocked.set()
                query.stop()
    assert column(
        index_by_id(warehouse.delivery_scores.read()).values(), "training_rows"
    ) == [3, 3, 5]


def test_cli_processes_landing_files_into_filtered_queue(
    spark, warehouse, tmp_path, capsys
):
    def run_cli(*args):
        with patch("paysift.cli.build_session", return_value=spark):
            main([*args, "--namespace", warehouse.namespace])
        return capsys.readouterr().out

    write_landing_file(
        tmp_path, "a.json", [*map(as_line, make_edge_case_payments(100, seed=8)), "{"]
    )
    with patch("paysift.plans.modelling.publish_alerts", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            run_cli("run", "--landing", str(tmp_path), "--trees", "10")
    run_cli(
        "run", "--landing", str(tmp_path), "--trees", "10", "--contamination", "0.3"
    )
    assert warehouse.bronze.read().count() == 101

    output = run_cli("queue", "--customer", "hot", "--new-country", "0")
    alerts = index_by_id(warehouse.queue.read())
    expected_ids = [
        k
        for k, a in alerts.items()
        if (a["customer_id"], a["is_new_country"]) == ("hot", 0)
    ]
    assert (
        expected_ids and [id_ for id_ in alerts if f" {id_}|" in output] == expected_ids
    )
    assert "missing_transacti" in run_cli("quarantine")


def test_query_command_writes_result(spark, awkward_dir, tmp_path):
    with patch("paysift.cli.build_session", return_value=spark):
        main(
            [
                "query",
                "top_risk_scores",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path / "top"),
            ]
        )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 20
