"""Registry table of per-series model versions. The ``prod`` alias marks the version that serves each series."""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from loadcast.operators.champions import PROD, get_champion_models
from loadcast.operators.groups import Groups
from loadcast.operators.joins import join_dimension
from loadcast.operators.latest import get_latest_records
from loadcast.sinks import layout
from loadcast.sinks.scratch import materialize
from loadcast.sinks.warehouse import Warehouse
from loadcast.sources.local import create_local_dataframe
from loadcast.sources.tables import read_table


class SeriesRegistry:
    """Reads the ``model_versions`` input table until the first write, and only the warehouse table afterwards.

    A model shared by all series is stored as one row with a null ``series_id``. Each series that uses it gets a version
    with no terms, whose ``shared_model_id`` references that row. Versions are never deleted.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str):
        self._spark = warehouse.spark
        self._data_dir = data_dir
        self._table = warehouse.table(layout.SERIES_REGISTRY)
        self._table.recover()

    def versions(self) -> DataFrame:
        if self._table.exists():
            return self._table.read()
        source_df = read_table(self._spark, self._data_dir, "model_versions")
        return source_df.withColumn("shared_model_id", lit(None).cast("long"))

    def holders(self) -> DataFrame:
        """Return each series' latest ``prod`` version, valid or not, with shared model references resolved."""
        versions_df = self.versions()
        model = struct("model_id", "intercept", "terms")
        shared_df = versions_df.filter("series_id IS NULL").select(
            expr("model_id AS shared_model_id"), model.alias("to")
        )
        prod_df = get_latest_records(
            versions_df.filter(col("model_alias") == PROD), ["series_id"], ["model_id"]
        )
        resolved_df = join_dimension(
            prod_df, shared_df, ["shared_model_id"], "left"
        ).withColumn("model", coalesce("to", model))
        return resolved_df.select("series_id", "model_alias", "model.*")

    def in_service(self) -> DataFrame:
        """Return the valid ``prod`` models, materialized so the planner can tell if they are small enough to broadcast.

        A series whose ``prod`` version has no valid linear terms is omitted, with no fallback to its previous model.
        """
        return materialize(
            get_champion_models(
                self.holders() if self._table.exists() else self.versions()
            )
        )

    def next_id(self, column: str) -> int:
        return (self.versions().agg(F.max(column)).first()[0] or 0) + 1

    def move_aliases(self, champions_df: DataFrame) -> None:
        """Assign the ``prod`` alias to each listed series' ``champion_id`` and clear it from its other versions."""
        self._table.upsert(_with_aliases(self.versions(), champions_df))

    def add_run(
        self,
        run_id: int,
        models_df: DataFrame,
        shared_model: dict[str, Any] | None = None,
    ) -> None:
        """Append a run's models with new ids and, in the same write, assign ``prod`` to the ``promoted`` ones.

        If a ``shared_model`` record is given, it is stored once and every new series version references it.
        """
        first_id = self.next_id("model_id")
        versions_df = self.versions()
        numbered_df = Groups.measure(models_df, []).numbered(
            models_df, ["series_id", "family"], "place", "size"
        )
        new_df = numbered_df.withColumn("model_id", col("place") + first_id + 1)
        if shared_model is not None:
            shared_df = create_local_dataframe(
                self._spark,
                [{**shared_model, "model_id": first_id}],
                versions_df.schema.toDDL(),
            )
            new_df = new_df.withColumn("shared_model_id", lit(first_id)).unionByName(
                shared_df, allowMissingColumns=True
            )
        run_metadata = {
            "run_id": lit(run_id),
            "version": lit(f"run {run_id}"),
            "registered_at": lit(datetime.now(UTC)),
        }
        new_df = materialize(new_df.withColumns(run_metadata))
        combined_df = versions_df.unionByName(new_df, allowMissingColumns=True).select(
            *versions_df.columns
        )
        self._table.upsert(
            _with_aliases(
                combined_df,
                new_df.filter("promoted").withColumn("champion_id", col("model_id")),
            )
        )


def _with_aliases(versions_df: DataFrame, champions_df: DataFrame) -> DataFrame:
    alias = col("model_alias")
    updates_df = champions_df.select(
        "series_id", "champion_id", lit(True).alias("is_listed")
    )
    new_alias = when(col("model_id") == col("champion_id"), PROD).when(
        isnull("is_listed") | (alias != PROD), alias
    )
    return (
        join_dimension(versions_df, updates_df, ["series_id"], "left")
        .withColumn("model_alias", new_alias)
        .select(*versions_df.columns)
    )
