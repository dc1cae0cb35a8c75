"""Incremental discovery of unprocessed files in a landing table."""

from pyspark.sql import DataFrame

from loadcast.sinks.warehouse import TableSpec, Warehouse
from loadcast.sources.tables import SCHEMAS, repartition_for_parsing

_FILE_KEYS = ("path", "length", "modificationTime")


class NewFiles:
    """An input table's files that aren't in the warehouse's processed-file ledger, or all of them with ``replay``.

    Files are identified by path, size and modification time. There is no high-water mark, so late-arriving files with
    old rows or an old timestamp are processed like any other. Discovery reads only the file listing.
    """

    def __init__(
        self, warehouse: Warehouse, data_dir: str, name: str, replay: bool = False
    ):
        self._spark = warehouse.spark
        self._schema = SCHEMAS[name]
        self._ledger = warehouse.table(TableSpec(f"absorbed/{name}", _FILE_KEYS))
        files_df = (
            self._spark.read.format("binaryFile")
            .load(f"{data_dir}/{name}.parquet")
            .select(*_FILE_KEYS)
        )
        if self._ledger.exists() and not replay:
            files_df = files_df.join(self._ledger.read(), list(_FILE_KEYS), "left_anti")
        # Safe to collect: Spark already holds a scan's full file listing on the driver.
        self._files = files_df.toArrow()

    def __len__(self) -> int:
        return len(self._files)

    def read(self) -> DataFrame:
        """Read the files, repartitioning for parsing if needed."""
        return repartition_for_parsing(
            self._spark.read.schema(self._schema).parquet(
                *self._files["path"].to_pylist()
            )
        )

    def mark_absorbed(self) -> None:
        """Mark the files as processed. Call this last, so that an interrupted run's files are processed again."""
        self._ledger.insert_new(self._spark.createDataFrame(self._files).coalesce(1))
