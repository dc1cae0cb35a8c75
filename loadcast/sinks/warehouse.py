"""Parquet tables and run reports maintained by the jobs."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    struct,
    to_json,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from loadcast.functions.clock import utc_date
from loadcast.operators.joins import split_by_match
from loadcast.sinks.files import Journal, ManagedFolder, SharedPath, unique_name
from loadcast.sinks.scratch import COMPRESSION, resolve_checkpoint_dir
from loadcast.sources.local import create_local_dataframe

log = logging.getLogger(__name__)

PARTITION, BUCKET = "partition_date", "bucket"

# Partitions are identified by their start date or bucket number.
Partitions = frozenset[date | int]

# Session config for a new warehouse's partition granularity. It affects how much a write rewrites, never the results.
PARTITION_GRAIN = "spark.loadcast.partitionGrain"
DEFAULT_GRAIN = "month"

# Date fields to replace when truncating a date to the start of its partition.
_PARTITION_START_FIELDS = {
    "day": {},
    "month": {"day": 1},
    "year": {"month": 1, "day": 1},
}

# An upsert that changes more partitions than this rebalances by partition first to avoid many small files.
_MAX_PARTITIONS_PER_TASK = 32

# Spark assigns files to tasks by size and count. Capping rows per file bounds how many rows a publishing task sorts.
_STAGED_FILE_ROWS = 100_000


@dataclass(frozen=True)
class TableSpec:
    """The name, key and partitioning of a warehouse table.

    ``key`` is the primary key. ``time`` is the timestamp column that partitions the table; the key must determine it.
    ``version`` lists the columns that order the revisions of a key, if the table is versioned. A table without a time
    column may be split into ``buckets`` by a hash of its first key column.
    """

    name: str
    key: tuple[str, ...] = ()
    time: str | None = None
    version: tuple[str, ...] = ()
    buckets: int = 0


@dataclass(frozen=True)
class UpsertCounts:
    """Counts of the batch keys that were inserted and of those that matched existing rows."""

    inserted: int
    matched: int


class Warehouse:
    """A directory of tables, models and reports. Supports one writer per table at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open or create the warehouse at ``root``, which defaults to a new path under the checkpoint directory."""
        self.spark = spark
        self.root = (
            SharedPath(spark, root)
            if root
            else resolve_checkpoint_dir(spark) / f"warehouse-{unique_name()}"
        )
        settings_path = self.root / "_warehouse.json"
        if not settings_path.exists():
            if any(
                not name.startswith("_warehouse.json") for name in self.root.names()
            ):
                raise ValueError(
                    f"{self.root.uri} holds other files; a new warehouse needs an empty folder"
                )
            if (
                grain := spark.conf.get(PARTITION_GRAIN, DEFAULT_GRAIN)
            ) not in _PARTITION_START_FIELDS:
                raise ValueError(
                    f"{PARTITION_GRAIN} must be one of {list(_PARTITION_START_FIELDS)}, not {grain}"
                )
            settings_path.create_json({"grain": grain})
        self.grain: str = settings_path.read_json()["grain"]

    def table(self, spec: TableSpec) -> "Table":
        return Table(self, spec)

    def partition_of(self, timestamp: Column | str) -> Column:
        """Return a timestamp's partition value: the first day of its UTC day, month or year."""
        return (
            utc_date(timestamp)
            if self.grain == "day"
            else trunc(utc_date(timestamp), self.grain)
        )

    def partitions_holding(self, days: Iterable[date]) -> Partitions:
        return frozenset(
            day.replace(**_PARTITION_START_FIELDS[self.grain]) for day in days
        )

    def report(self, job: str, metrics: dict[str, Any]) -> None:
        """Log a run's metrics and save them as a JSON document under ``reports/<job>``."""
        log.info("%s: %s", job, metrics)
        Journal(self.root / f"reports/{job}").append(metrics)

    def last_report(self, job: str) -> dict[str, Any] | None:
        """Return the job's latest run report, or None if it has never run."""
        return Journal(self.root / f"reports/{job}").last()


class Table:
    """A plain, optionally partitioned Parquet table that any Spark reader can open.

    ``changes`` logs the UTC dates of the changed rows for each upsert that modifies a time-partitioned table.

    Input is ``clustered`` if each task holds long contiguous runs of its series, as in the output of ``Groups`` and
    of these tables. It is written without another shuffle, unless daily granularity makes for too many partitions.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spec = spec
        self.path = warehouse.root / spec.name
        self.changes = Journal(warehouse.root / f"_changes/{spec.name}")
        self._column = PARTITION if spec.time else BUCKET if spec.buckets else None
        # Written after the initial data, so a table whose creation was interrupted still counts as absent.
        self._schema_file = self.path / "_schema.json"
        self._staging = warehouse.root / f"_staging/{spec.name}"

    def exists(self) -> bool:
        return self._schema_file.exists()

    def scan(self) -> DataFrame:
        """Read the table with its partition column, so that filters can prune partitions."""
        schema = self._schema()
        if self._column:
            schema = schema.add(
                StructType.fromDDL(
                    f"{self._column} {'date' if self.spec.time else 'int'}"
                )[0]
            )
        return self.warehouse.spark.read.schema(schema).parquet(self.path.uri)

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the files of the others."""
        if self._column is None:
            return self.scan()
        if partitions is None:
            return self.scan().drop(self._column)
        spark = self.warehouse.spark
        schema = self._schema()
        paths = [
            f"{self.path.uri}/{self._column}={value}"
            for value in sorted(partitions & self._stored_partitions())
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(spark, [], schema.toDDL())
        )

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the rows for the given UTC dates."""
        days = sorted(days)
        return self.read(self.warehouse.partitions_holding(days)).filter(
            utc_date(self.spec.time).isin(days)
        )

    def read_span(self, start_date: date, end_date: date) -> DataFrame:
        """Read the partitions that overlap the inclusive UTC range from ``start_date`` to ``end_date``."""
        (first_partition,) = self.warehouse.partitions_holding([start_date])
        return self.read(
            frozenset(
                day
                for day in self._stored_partitions()
                if first_partition <= day <= end_date
            )
        )

    def partitions_of(self, batch_df: DataFrame) -> Partitions | None:
        """Return the batch's distinct partition values, or None for an unpartitioned table."""
        if self._column is None:
            return None
        return frozenset(
            value
            for (value,) in batch_df.select(self._partition()).distinct().collect()
        )

    def create_if_absent(self, df: DataFrame, clustered: bool = False) -> None:
        """Create the table from ``df`` if it doesn't exist."""
        self.recover()
        if not self.exists():
            self._write(df, "overwrite", gather=self._must_gather(clustered))

    def replace(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Overwrite the whole table with ``df`` and read it back."""
        self.recover()
        self._write(df, "overwrite", gather=self._must_gather(clustered))
        return self.read()

    def insert_new(self, batch_df: DataFrame) -> None:
        """Append only rows with new keys, so that replays are idempotent. Keys must be unique within the batch."""
        self.recover()
        if not self.exists():
            self._write(batch_df, "overwrite")
            return
        existing_df = self.read(self.partitions_of(batch_df))
        self._write(
            batch_df.join(existing_df, list(self.spec.key), "left_anti"), "append"
        )

    def upsert(self, batch_df: DataFrame) -> UpsertCounts:
        """Update the rows that match a batch key, insert rows with new keys and leave the rest unchanged.

        Keys must be unique within the batch. In a versioned table a row only replaces one of a lower version, so
        upserts are idempotent and independent of batch order.

        Only the partitions that the batch touches are read, and only those in which a row changes are rewritten.
        Parquet cannot replace several partitions atomically, so the merged rows are staged first: if publishing is
        interrupted, the next write completes it. Existing rows that aren't match candidates are copied without a
        shuffle. The batch is read several times, so materialize it if it is expensive to compute.
        """
        self.recover()
        n_keys, partitions = self._inspect(batch_df)
        if not self.exists():
            self._write(batch_df, "overwrite")
            return UpsertCounts(n_keys, 0)
        if not n_keys:
            return UpsertCounts(0, 0)

        existing_df = self.read(partitions)
        staging_dir = ManagedFolder(self._staging, "upsert")
        observation = Observation()
        day = utc_date(self.spec.time) if self.spec.time else lit(None)
        candidates_df, unaffected_df = self._split(existing_df, batch_df)
        merged_df = self._merge(candidates_df, batch_df).observe(
            observation,
            count_if("_is_new").alias("inserted"),
            collect_set(
                when(col("_is_changed"), self._partition().cast("string"))
            ).alias("partitions"),
            collect_set(when(col("_is_changed"), day.cast("string"))).alias("days"),
        )
        output_df = merged_df.select(*existing_df.columns).unionByName(unaffected_df)
        output_df.write.option("maxRecordsPerFile", _STAGED_FILE_ROWS).parquet(
            staging_dir.uri, compression=COMPRESSION
        )
        metrics = observation.get
        if metrics["partitions"]:
            if metrics["days"]:
                self.changes.append(sorted(metrics["days"]))
            manifest = {
                "schema": existing_df.schema.jsonValue(),
                "partitions": metrics["partitions"],
            }
            (staging_dir / "_staged.json").create_json(manifest)
            self._publish(staging_dir)
        staging_dir.discard()
        return UpsertCounts(metrics["inserted"], n_keys - metrics["inserted"])

    def recover(self) -> None:
        """Complete any interrupted upsert. Every write calls this first; a writer must also call it before reading."""
        for name in self._staging.names():
            staging_dir = self._staging / name
            if (staging_dir / "_staged.json").exists() and not (
                staging_dir / "_published.json"
            ).exists():
                log.warning(
                    "completing the interrupted upsert staged in %s", staging_dir.uri
                )
                self._publish(staging_dir)

    def _schema(self) -> StructType:
        return StructType.fromJson(self._schema_file.read_json())

    def _partition(self) -> Column:
        """Return the partition value expression. An unpartitioned table is treated as a single bucket."""
        if self.spec.time:
            return self.warehouse.partition_of(self.spec.time)
        return pmod(F.hash(self.spec.key[0]), max(self.spec.buckets, 1))

    def _must_gather(self, clustered: bool) -> bool:
        return not clustered or self.warehouse.grain == "day"

    def _stored_partitions(self) -> Partitions:
        dir_name_parts = (name.partition("=") for name in self.path.names())
        parse = date.fromisoformat if self.spec.time else int
        return frozenset(
            parse(value)
            for column, _, value in dir_name_parts
            if column == self._column
        )

    def _inspect(self, batch_df: DataFrame) -> tuple[int, Partitions]:
        """Return the batch's key count and partitions, checking for duplicate keys in the same pass."""
        key_counts_df = batch_df.groupBy(
            *self.spec.key, self._partition().alias("_partition")
        ).count()
        duplicate_expr = F.max(when(col("count") > 1, to_json(struct(*self.spec.key))))
        n_keys, partitions, duplicate_key = key_counts_df.agg(
            count("*"), collect_set("_partition"), duplicate_expr
        ).first()
        if duplicate_key:
            raise ValueError(
                f"the batch for {self.spec.name} repeats a key: {duplicate_key}"
            )
        return n_keys, frozenset(partitions)

    def _split(
        self, existing_df: DataFrame, batch_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split existing rows into match candidates and the rest. Timestamps match by date to keep the key set small."""
        keys_df = batch_df.select(
            *(
                col(name).try_cast(existing_df.schema[name].dataType).alias(name)
                for name in self.spec.key
            )
        )
        join_keys = [
            utc_date(name) if name == self.spec.time else name for name in self.spec.key
        ]
        return split_by_match(existing_df, keys_df, join_keys)

    def _merge(self, existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Merge the batch into the existing rows with one full outer join, adding ``_is_new`` and ``_is_changed``."""
        key_cols = list(self.spec.key)
        old = col("old")
        new = col("new")
        values = struct(*(name for name in existing_df.columns if name not in key_cols))
        joined_df = existing_df.select(*key_cols, values.alias("old")).join(
            batch_df.select(*key_cols, values.alias("new")), key_cols, "full"
        )

        def get_version(row: Column) -> Column:
            return struct(*(row[name].alias(name) for name in self.spec.version))

        should_update = (
            get_version(new) > get_version(old) if self.spec.version else new != old
        )
        is_changed = old.isNull() | (new.isNotNull() & should_update)
        flags = old.isNull().alias("_is_new"), is_changed.alias("_is_changed")
        return joined_df.select(
            *key_cols, *flags, when(is_changed, new).otherwise(old).alias("_row")
        ).select("*", "_row.*")

    def _publish(self, staging_dir: SharedPath) -> None:
        manifest = (staging_dir / "_staged.json").read_json()
        staged_df = self.warehouse.spark.read.schema(
            StructType.fromJson(manifest["schema"])
        ).parquet(staging_dir.uri)
        changed_df = staged_df.filter(
            self._partition().cast("string").isin(manifest["partitions"])
        )
        should_rebalance = (
            not self.spec.time or len(manifest["partitions"]) > _MAX_PARTITIONS_PER_TASK
        )
        self._write(
            changed_df, "overwrite", overwrite="dynamic", gather=should_rebalance
        )
        (staging_dir / "_published.json").create_json({})

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite: Literal["static", "dynamic"] = "static",
        gather: bool = True,
    ) -> None:
        if self._column is None:
            writer = df.write
        else:
            partitioned_df = df.withColumn(self._column, self._partition())
            if gather:
                # Rebalance so each task doesn't open a file in many partitions. Large partitions still get many tasks.
                partitioned_df = partitioned_df.hint("rebalance", self._column)
            # Sorting by key lets readers of a few series skip most row groups.
            sorted_df = partitioned_df.sortWithinPartitions(
                self._column, *self.spec.key
            )
            writer = sorted_df.write.partitionBy(self._column).option(
                "partitionOverwriteMode", overwrite
            )
        writer.mode(mode).parquet(self.path.uri, compression=COMPRESSION)
        if not self.exists():
            self._schema_file.create_json(df.schema.jsonValue())
