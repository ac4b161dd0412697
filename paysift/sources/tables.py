"""Parquet tables with atomic writes that are safe to retry.

Overwriting Parquet in place loses data if the job fails, and the job cannot read from the path it
overwrites. Instead, a table, or each changed partition, is staged in a new versioned folder, and
the catalog is switched to it once Spark has written the ``_SUCCESS`` marker. Concurrent writers to
the same table are not supported.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trunc
from pyspark.sql.types import StructType

from paysift.functions.times import utc_date
from paysift.operators.joins import semi_join
from paysift.schema import PARTITION, schema_ddl
from paysift.session import partition_period, shuffle_partitions
from paysift.sources.folders import Folder
from paysift.sources.scratch import checkpoint

log = logging.getLogger(__name__)

_SNAPSHOT, _PARTS = "snapshot", "parts"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Table:
    """A table exposed as a catalog view. Each write replaces all of its data and its schema."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, path)
        self._own_writes: dict[str, StructType] = {}

    def exists(self) -> bool:
        return bool(self._current())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        if not (versions := self._current()):
            raise FileNotFoundError(f"table {self.name} has not been written yet")
        schema = self._own_writes.get(versions[0])
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder.path}/{versions[0]}")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        rows.write.option(_SUCCESS_MARKER_CONF, "true").parquet(
            self._new_folder(_SNAPSHOT, rows.schema)
        )
        self.register()

    def register(self) -> None:
        """Point the catalog entry to the current version. Called after every write."""
        source = f"parquet.`{self.folder.path}/{self._current()[0]}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT * FROM {source}")

    def superseded_folders(self) -> list[str]:
        """Return the paths of superseded folders for a retention job to archive or delete."""
        return [f"{self.folder.path}/{name}" for name in self._superseded()]

    def drop_own_superseded(self) -> None:
        """Delete superseded folders this instance wrote. DataFrames that read them will fail."""
        for name in self._superseded() if self._own_writes else []:
            if name.partition("/")[0] in self._own_writes:
                self.folder.delete(name)

    def _superseded(self) -> list[str]:
        versions = self._current()
        return [
            name
            for name in self.folder.find("[0-9]*")
            if versions and name < versions[0]
        ]

    def _current(self) -> list[str]:
        """Return the latest committed snapshot and the versions committed after it."""
        committed = [
            marker.partition("/")[0] for marker in self.folder.find("[0-9]*/_SUCCESS")
        ]
        snapshots = [version for version in committed if version.endswith(_SNAPSHOT)]
        return [
            version for version in committed if snapshots and version >= snapshots[-1]
        ]

    def _new_folder(self, suffix: str, schema: StructType) -> str:
        last_id = max(
            (int(name.split("-")[0]) for name in self.folder.find("[0-9]*")), default=0
        )
        version = f"{last_id + 1:010d}-{suffix}"
        self._own_writes[version] = schema
        log.info("%s: writing %s", self.name, version)
        return f"{self.folder.path}/{version}"


class PartitionedTable(Table, ABC):
    """A partitioned Spark catalog table whose writes overwrite whole partitions.

    Reading it before the first write returns an empty DataFrame.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        super().__init__(spark, name, path)
        self._registered: tuple[str, dict[str, str]] = ("", {})

    @property
    @abstractmethod
    def schema(self) -> StructType:
        """The table schema, excluding the partition column."""

    def read(self) -> DataFrame:
        if paths := [
            f"{self.folder.path}/{name}" for name in self._partitions().values()
        ]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return self.spark.createDataFrame([], self.schema).limit(0)

    def register(self) -> None:
        ddl = self._definition()
        partitions = self._partitions()
        registered_ddl, registered_partitions = self._registered
        if ddl != registered_ddl or registered_partitions.keys() - partitions.keys():
            self._forget(self.name)
            self.spark.sql(
                f"CREATE TABLE {self.name} {ddl} LOCATION '{self.folder.path}'"
            )
            registered_partitions = {}
        add_clauses = []
        for value, folder in partitions.items() - registered_partitions.items():
            spec = f"PARTITION ({PARTITION} = '{value}')"
            location = f"'{self.folder.path}/{folder}'"
            if value in registered_partitions:
                self.spark.sql(
                    f"ALTER TABLE {self.name} {spec} SET LOCATION {location}"
                )
            else:
                add_clauses.append(f"{spec} LOCATION {location}")
        if add_clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(add_clauses)}"
            )
        self._registered = ddl, partitions

    def _forget(self, name: str) -> None:
        """Drop a catalog entry, unless that would delete files, as it does for a managed table."""
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} is taken by a view or a managed table")
            self.spark.sql(f"DROP TABLE {name}")

    def _catalog_table(self) -> DataFrame:
        """Read with the partition column and bucketing. Unlike ``read``, reflects later writes."""
        self.register()
        return self.spark.table(self.name)

    def _definition(self) -> str:
        columns = f"{self.schema.toDDL()}, {PARTITION} string"
        options = f"'{_SUCCESS_MARKER_CONF}' 'true', 'snapshot' '{''.join(self._current()[:1])}'"
        return f"({columns}) USING parquet OPTIONS ({options}) PARTITIONED BY ({PARTITION})"

    def _staged_partitions(self) -> list[str]:
        versions = tuple(self._current())
        return [
            name
            for name in self.folder.find(f"*/{PARTITION}=*")
            if name.startswith(versions)
        ]

    def _partitions(self) -> dict[str, str]:
        """Map each partition value to its folder in the latest version that contains it."""
        return {name.partition("=")[2]: name for name in self._staged_partitions()}

    def _superseded(self) -> list[str]:
        active_folders = set(self._partitions().values())
        stale_versions = set(self._current()[1:]) - {
            name.partition("/")[0] for name in active_folders
        }
        candidates = {
            name
            for name in self._staged_partitions()
            if not name.startswith(tuple(stale_versions))
        }
        return super()._superseded() + sorted(
            stale_versions | candidates - active_folders
        )

    def _folder_for_partitions(
        self, partition_values: Collection[str], schema: StructType
    ) -> str:
        """Create partition folders up front so a partition is overwritten even if it is empty."""
        folder = Folder(self.spark, self._new_folder(_PARTS, schema))
        for value in partition_values:
            folder.make(f"{PARTITION}={value}")
        return folder.path


class BucketedTable(PartitionedTable):
    """A table with one row per ``key``, partitioned by ``time_column`` period and bucketed by key.

    Each ``replace`` reads the partition period and bucket count from the session configuration.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        columns: Sequence[str],
        time_column: str,
        key: Sequence[str] = ("transaction_id",),
    ):
        super().__init__(spark, name, path)
        self.columns = list(columns)
        self.time_column = time_column
        self.key = list(key)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(schema_ddl(self.columns))

    def by_key(self) -> DataFrame:
        """Read the table with its bucketing so that a join on the key does not shuffle it.

        Use the result before the next write.
        """
        return (
            self._catalog_table().select(self.columns) if self.exists() else self.read()
        )

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the table with ``lookup_df`` on all columns of ``lookup_df``.

        Unmatched rows are not shuffled. Use the result before the next write.
        """
        if not self.exists():
            return self.read()
        if lookup_df.columns != self.key:
            return semi_join(self.read(), lookup_df).select(self.columns)
        matched_df = self._catalog_table().join(
            lookup_df.hint("merge"), self.key, "left_semi"
        )
        return matched_df.select(self.columns)

    def replace(self, rows: DataFrame, dealt: bool = False) -> None:
        """Overwrite the table with ``rows``.

        Set ``dealt`` to skip the shuffle when ``rows`` is already hash-partitioned by key into a
        multiple of the shuffle partition count.
        """
        period = partition_period(self.spark)
        num_buckets = shuffle_partitions(self.spark)
        folder = self._new_folder(f"{period}-{num_buckets}-{_SNAPSHOT}", self.schema)
        df = rows.select(
            *self.columns, _period_partition_column(self.time_column, period)
        )
        self._stage(
            df if dealt else df.repartition(num_buckets, *self.key), folder, num_buckets
        )

    def upsert(
        self,
        rows: DataFrame,
        delete_where: Column | bool = False,
        new_where: Column | bool = False,
        checkpointed: bool = False,
        dealt: bool = False,
    ) -> None:
        """Insert or update ``rows`` by key. Rows matching ``delete_where`` are applied as deletes.

        Only affected partitions are rewritten, bucket by bucket. ``new_where`` marks rows whose
        key is known to be new, which skips the lookup for them. Set ``checkpointed`` if ``rows``
        is already checkpointed, to avoid materializing it again. See ``replace`` for ``dealt``.
        """
        if not self.exists():
            self.replace(rows.filter(~lit(delete_where)), dealt)
            return
        (period, num_buckets), target_df = self._layout(), self._catalog_table()
        metadata_cols = _period_partition_column(self.time_column, period), lit(
            delete_where
        ).alias("_deleted")
        changes_df = rows.select(
            *self.columns, *metadata_cols, lit(new_where).alias("_new")
        )
        changes_df = changes_df if checkpointed else checkpoint(changes_df)
        keys_df = changes_df.filter("_new IS NOT TRUE").select(self.key).hint("merge")
        upserts_df = changes_df.filter("NOT _deleted").drop("_deleted", "_new")

        affected_partitions = _collect_partition_values(upserts_df)
        if other_partitions := sorted(self._partitions().keys() - affected_partitions):
            stale_df = target_df.filter(col(PARTITION).isin(other_partitions)).join(
                keys_df, self.key, "left_semi"
            )
            affected_partitions += _collect_partition_values(stale_df)
        if affected_partitions:
            unchanged_df = target_df.filter(
                col(PARTITION).isin(affected_partitions)
            ).join(keys_df, self.key, "left_anti")
            is_bucket_aligned = dealt and num_buckets == shuffle_partitions(
                rows.sparkSession
            )
            upserts_df = (
                upserts_df
                if is_bucket_aligned
                else upserts_df.repartition(num_buckets, *self.key)
            )
            merged_df = unchanged_df.unionByName(upserts_df)
            self._stage(
                merged_df,
                self._folder_for_partitions(affected_partitions, self.schema),
                num_buckets,
            )

    def _stage(self, rows: DataFrame, folder: str, num_buckets: int) -> None:
        """Write to ``folder`` via a staging table, as Spark only writes bucketed data to tables."""
        staging_table = f"{self.name}_staged"
        self._forget(staging_table)
        self.spark.sql(
            f"CREATE TABLE {staging_table} {self._definition(num_buckets)} LOCATION '{folder}'"
        )
        try:
            # A micro-batch DataFrame belongs to a different session with its own table cache.
            rows.sparkSession.catalog.refreshTable(staging_table)
            rows.select(*self.columns, PARTITION).write.insertInto(staging_table)
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")
        self.register()

    def _layout(self) -> tuple[str, int]:
        _, period, num_buckets, _ = self._current()[0].split("-")
        return period, int(num_buckets)

    def _definition(self, num_buckets: int | None = None) -> str:
        key = ", ".join(self.key)
        num_buckets = num_buckets or self._layout()[1]
        return (
            f"{super()._definition()} CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS"
        )


class StreamTable(PartitionedTable):
    """A streaming sink with one partition per micro-batch, which makes batch replays idempotent.

    A batch may add columns, which are null for earlier rows. The streaming checkpoint is tied to
    the latest snapshot, so ``replace`` resets the data and the checkpoint atomically.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, initial_schema: str):
        super().__init__(spark, name, path)
        self._first_schema = initial_schema

    @property
    def schema(self) -> StructType:
        for version in reversed(self._current()):
            if version in self._own_writes:
                return self._own_writes[version].toNullable()
            if files := self.folder.find(f"{version}/*/*.parquet", limit=1):
                return self.spark.read.parquet(f"{self.folder.path}/{files[0]}").schema
        return StructType.fromDDL(self._first_schema)

    def replace(self, rows: DataFrame) -> None:
        partition_col = _period_partition_column(
            "ingested_at", partition_period(self.spark)
        )
        self._stage(
            rows.select("*", partition_col), self._new_folder(_SNAPSHOT, rows.schema)
        )

    def clear(self) -> None:
        """Truncate the table and reset its streaming checkpoint."""
        self.replace(self.spark.createDataFrame([], self._first_schema).limit(0))

    def append_available(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Apply ``transform`` to each unprocessed batch of ``stream_df`` and append the result."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            rows = transform(batch_df)
            partition_value = f"batch-{batch_id}"
            folder = self._folder_for_partitions([partition_value], rows.schema)
            self._stage(rows.withColumn(PARTITION, lit(partition_value)), folder)

        if not self.exists():
            self.clear()
        checkpoint_path = f"{self.folder.path}/{self._current()[0]}-progress"
        writer = stream_df.writeStream.foreachBatch(append_batch).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=checkpoint_path).awaitTermination()

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], condition: Column
    ) -> None:
        """Apply ``transform`` to every partition with a row matching ``condition``.

        The streaming checkpoint is preserved.
        """
        if not self.exists():
            return
        target_df = self._catalog_table()
        if affected_partitions := _collect_partition_values(
            target_df.filter(condition)
        ):
            rows = transform(target_df.filter(col(PARTITION).isin(affected_partitions)))
            self._stage(
                rows,
                self._folder_for_partitions(
                    affected_partitions, rows.drop(PARTITION).schema
                ),
            )

    def _catalog_table(self) -> DataFrame:
        df = super()._catalog_table()
        for field in self.schema:
            df = df.withMetadata(field.name, field.metadata) if field.metadata else df
        return df

    def _stage(self, rows: DataFrame, folder: str) -> None:
        rows.write.option(_SUCCESS_MARKER_CONF, "true").parquet(
            folder, "append", PARTITION
        )
        self.register()


def _period_partition_column(time_column: str, period: str) -> Column:
    day = utc_date(time_column)
    period_start = day if period == "day" else trunc(day, period)
    return coalesce(period_start.cast("string"), lit("undated")).alias(PARTITION)


def _collect_partition_values(rows: DataFrame) -> list[str]:
    return [value for (value,) in rows.select(PARTITION).distinct().collect()]
