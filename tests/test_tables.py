"""Tests for table read consistency after successful, repeated and failed writes."""

import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull

from paysift.session import BROADCAST_BYTES, PARTITION_PERIOD
from paysift.sources.scratch import get_checkpoint_dir
from paysift.sources.tables import BucketedTable
from paysift.sources.warehouse import Warehouse
from tests.support import at, make_df, get_physical_plan


def make_countries_df(spark, day=0, **values):
    rows = [(*pair, at(86_400 * day)) for pair in values.items()]
    return make_df(
        spark, rows, "transaction_id string, country string, ingested_at timestamp"
    )


def make_countries_table(warehouse):
    name = f"{warehouse.namespace}.countries"
    path = f"{warehouse.location}/countries"
    columns = ["transaction_id", "country", "ingested_at"]
    return BucketedTable(warehouse.spark, name, path, columns, "ingested_at")


def list_parquet_files(table):
    return set(Path(urlparse(table.folder.path).path).rglob("*.parquet"))


def content(table):
    """Return sorted rows without `ingested_at`, asserting that direct and catalog reads match."""
    df = table.read().drop("ingested_at")
    rows = sorted(df.collect())
    assert sorted(table.spark.table(table.name).select(df.columns).collect()) == rows
    return rows


def test_replace_overwrites_rows_and_schema_without_affecting_existing_readers(
    spark, warehouse
):
    with pytest.raises(FileNotFoundError):
        warehouse.queue.read()
    warehouse.queue.replace(make_countries_df(spark, a="EE", b="FI"))
    snapshot_df = warehouse.queue.read()
    warehouse.queue.replace(snapshot_df.groupBy().count())
    assert content(warehouse.queue) == [(2,)]
    assert snapshot_df.count() == 2


def test_upsert_inserts_updates_and_deletes(spark, warehouse):
    table = make_countries_table(warehouse)
    assert table.read().collect() == []
    table.upsert(make_countries_df(spark, a="EE", b="EE", c="EE"))
    table.upsert(
        make_countries_df(spark, b="FI", c=None, d=None), delete_where=isnull("country")
    )
    table.upsert(make_countries_df(spark, b="SE", d="NA"))
    assert content(table) == [("a", "EE"), ("b", "SE"), ("d", "NA")]


def test_upsert_rewrites_only_changed_partitions(spark, warehouse, configure):
    configure(PARTITION_PERIOD, "day")
    table = make_countries_table(warehouse)
    table.replace(
        make_countries_df(spark, 0, a="EE").union(make_countries_df(spark, 1, b="EE"))
    )
    snapshot_df = table.read()
    configure(PARTITION_PERIOD, "month")
    configure("spark.sql.shuffle.partitions", 3)
    make_countries_table(warehouse).upsert(make_countries_df(spark, 2, b="FI"))

    assert content(table) == [("a", "EE"), ("b", "FI")] and snapshot_df.count() == 2
    (unchanged_file,) = set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    assert "=2026-07-01/" in unchanged_file
    assert (
        table.matching(
            make_countries_df(spark, b=None).select("transaction_id")
        ).count()
        == 1
    )


def test_merge_by_key_does_not_shuffle_stored_rows(spark, warehouse, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = make_countries_table(warehouse)
    changes = make_countries_df(spark, a="FI", z="FI")
    table.replace(make_countries_df(spark, **dict.fromkeys("abcdefghijklmnop", "EE")))
    plans = [get_physical_plan(table.matching(changes.select("transaction_id")))]
    with patch.object(table, "_stage", wraps=table._stage) as spy:
        table.upsert(changes)
    for plan in [*plans, get_physical_plan(spy.call_args.args[0])]:
        assert re.search(
            r"MergeJoin .*\n(.*- (Sort|Project|Filter) .*\n)+.*Bucketed: true", plan
        )
    assert len(table.read().inputFiles()) <= 8


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_matching_excludes_superseded_rows(
    spark, warehouse, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    table = make_countries_table(warehouse)
    table.replace(make_countries_df(spark, a="EE", b="EE", c="FI"))
    table.upsert(make_countries_df(spark, b="FI", c="EE"))
    keys_df = make_countries_df(spark, x="EE", y="EE").select("country")
    assert sorted(row[:2] for row in table.matching(keys_df).collect()) == [
        ("a", "EE"),
        ("c", "EE"),
    ]


@pytest.mark.parametrize("write", [BucketedTable.replace, BucketedTable.upsert])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = make_countries_table(warehouse)
    table.replace(make_countries_df(spark, a="EE"))
    failing_df = spark.range(4).selectExpr(
        "string(id) AS transaction_id",
        "if(id = 3, raise_error('cut off'), 'FI') AS country",
        "now() AS ingested_at",
    )
    with pytest.raises(PySparkException, match="cut off"):
        write(table, failing_df)
    assert content(table) == [("a", "EE")]
    write(make_countries_table(warehouse), make_countries_df(spark, a="SE"))
    assert content(table) == [("a", "SE")]


def test_files_without_success_marker_are_ignored(spark, warehouse):
    table = make_countries_table(warehouse)
    table.replace(make_countries_df(spark, a="EE"))
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    path = f"{table.folder.path}/0000000002-parts/_part=2026-07-01"
    make_countries_df(spark, a="FI").write.options(**no_marker_options).parquet(path)
    table.upsert(make_countries_df(spark, b="SE"))
    assert content(table) == [("a", "EE"), ("b", "SE")]


def test_run_deletes_only_its_own_superseded_files_and_lists_the_rest(spark, warehouse):
    make_countries_table(warehouse).replace(make_countries_df(spark, a="EE"))
    table = make_countries_table(warehouse)
    (previous_run_file,) = list_parquet_files(table)
    for country in ("FI", "SE", "NA"):
        table.upsert(make_countries_df(spark, a=country))
    table.drop_own_superseded()

    assert content(table) == [("a", "NA")]
    assert len(list_parquet_files(table)) == 2 and previous_run_file.exists()
    superseded_dirs = [Path(urlparse(path).path) for path in table.superseded_folders()]
    assert superseded_dirs == [previous_run_file.parent]


def test_existing_managed_table_with_same_name_is_not_dropped(spark, warehouse):
    table = make_countries_table(warehouse)
    make_countries_df(spark, theirs="EE").write.saveAsTable(table.name)
    existing_files = list_parquet_files(table)
    with pytest.raises(ValueError, match="managed table"):
        table.replace(make_countries_df(spark, a="FI"))
    assert existing_files and existing_files <= list_parquet_files(table)


def test_later_run_discovers_tables_without_catalog(spark, tmp_path):
    location = str(tmp_path / "with space")
    Warehouse(spark, "first_run", location).queue.replace(
        make_countries_df(spark, a="EE")
    )
    reopened_warehouse = Warehouse(spark, "later_run", location)
    reopened_warehouse.queue.register()
    assert content(reopened_warehouse.queue) == [("a", "EE")]


@pytest.mark.parametrize(
    "arguments", [("a b", None), ("a", "/data/it's"), ("a", "/data/*")]
)
def test_rejects_sql_unsafe_namespace_or_location(spark, arguments):
    with pytest.raises(ValueError):
        Warehouse(spark, *arguments)


def test_cluster_requires_explicit_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
