"""Warehouse-backed registry of pooled models, with numbered versions and mutable aliases."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel

from loadcast.models.family import FittedModel
from loadcast.session import map_concurrently
from loadcast.sinks.files import Journal, SharedPath
from loadcast.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class AliasedVersion:
    """The model version an alias points to, and its test MAPE at promotion."""

    version: int
    mape: float | None


@dataclass(frozen=True)
class PooledModel(AliasedVersion):
    """An aliased version with its model loaded for inference."""

    model: FittedModel


class ModelRegistry:
    """Stores each version as a saved Spark pipeline and a ``model.json`` metadata file. Versions are immutable."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._root = warehouse.root / "registry"

    def register(
        self, models: Sequence[FittedModel], input_example: Sequence[dict[str, Any]]
    ) -> list[int]:
        """Save the models as consecutive new versions, in input order, and return their version numbers."""
        existing_versions = [
            int(name) for name in (self._root / "versions").names() if name.isdigit()
        ]
        versioned_models = list(
            enumerate(models, start=max(existing_versions, default=0) + 1)
        )

        def save(entry: tuple[int, FittedModel]) -> int:
            version, model = entry
            version_dir = self._folder(version)
            model.pipeline.write().save((version_dir / "pipeline").uri)
            (version_dir / "model.json").create_json(
                {
                    "family": model.family,
                    "params": model.params,
                    "features": [
                        {"name": name, "type": dtype}
                        for name, dtype in model.input_schema.items()
                    ],
                    "input_example": [
                        {name: row[name] for name in model.input_schema}
                        for row in input_example
                    ],
                    "details": model.details,
                }
            )
            return version

        return map_concurrently(self._spark, save, versioned_models)

    def describe(self, version: int) -> dict[str, Any]:
        return (self._folder(version) / "model.json").read_json()

    def load(self, version: int) -> FittedModel:
        metadata = self.describe(version)
        input_schema = {
            feature["name"]: feature["type"] for feature in metadata["features"]
        }
        pipeline = PipelineModel.load((self._folder(version) / "pipeline").uri)
        return FittedModel(
            metadata["family"],
            metadata["params"],
            input_schema,
            pipeline,
            metadata["details"],
        )

    def set_alias(self, alias: str, target: AliasedVersion) -> None:
        """Point the alias at a version, preserving its assignment history."""
        Journal(self._root / f"aliases/{alias}").append(
            {"version": target.version, "mape": target.mape}
        )

    def promote(
        self,
        alias: str,
        challenger: AliasedVersion,
        default_threshold: float = math.inf,
    ) -> bool:
        """Promote the challenger if its MAPE is strictly below the champion's (``default_threshold`` if missing)."""
        champion = self.holder(alias)
        threshold = (
            champion.mape
            if champion and champion.mape is not None
            else default_threshold
        )
        should_promote = challenger.mape is not None and challenger.mape < threshold
        if should_promote:
            self.set_alias(alias, challenger)
        return should_promote

    def holder(self, alias: str) -> AliasedVersion | None:
        entry = Journal(self._root / f"aliases/{alias}").last()
        return AliasedVersion(**entry) if entry else None

    def load_alias(self, alias: str) -> PooledModel | None:
        target = self.holder(alias)
        return (
            PooledModel(target.version, target.mape, self.load(target.version))
            if target
            else None
        )

    def _folder(self, version: int) -> SharedPath:
        return self._root / f"versions/{version:06d}"
