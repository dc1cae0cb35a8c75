"""Base classes for model families: hyperparameter search spaces, fitting and trial evaluation."""

import math
import random
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, ClassVar

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from loadcast.columns import PREDICTION
from loadcast.models.dataset import Dataset

SEED = 42

Params = dict[str, float]


@dataclass(frozen=True)
class ParamRange:
    """An inclusive hyperparameter range on a linear or ``log`` scale. Values are integers if both bounds are."""

    low: float
    high: float
    log: bool = False

    def at(self, quantile: float) -> float:
        """Return the value at the given ``quantile`` of the range, in [0, 1)."""
        is_integer = isinstance(self.low, int) and isinstance(self.high, int)
        high = self.high + 1 if is_integer else self.high
        value = (
            self.low * (high / self.low) ** quantile
            if self.log
            else self.low + (high - self.low) * quantile
        )
        return math.floor(value) if is_integer else value


SearchSpace = Mapping[str, ParamRange]


def latin_hypercube(space: SearchSpace, n_points: int, seed: int) -> list[Params]:
    """Sample parameter sets by randomly pairing the midpoints of ``n_points`` equal strata of each range."""
    rng = random.Random(seed)
    points: list[Params] = [{} for _ in range(n_points)]
    for name, param_range in space.items():
        for point, stratum in zip(points, rng.sample(range(n_points), n_points)):
            point[name] = param_range.at((stratum + 0.5) / n_points)
    return points


@dataclass(frozen=True)
class FittedModel:
    """A trained pipeline with its ordered input schema. ``details`` holds any additional model metadata."""

    family: str
    params: Params
    input_schema: dict[str, str]
    pipeline: PipelineModel
    details: dict[str, Any] = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming DataFrame. Input columns must not contain nulls."""
        if missing := [name for name in self.input_schema if name not in df.columns]:
            raise ValueError(f"the {self.family} model needs the features {missing}")
        return self.pipeline.transform(df).select(*df.columns, PREDICTION)


class Family(ABC):
    """Base class for a family of regression models fitted on the pooled series.

    ``defaults`` holds the hyperparameters used without tuning, and ``space`` defines the search space.
    """

    name: ClassVar[str]
    defaults: ClassVar[Params]
    space: ClassVar[SearchSpace] = {}

    @abstractmethod
    def fit(
        self, dataset: Dataset, splits: Sequence[str], params: Params
    ) -> FittedModel:
        """Fit one model on the given splits."""

    def features_of(self, dataset: Dataset) -> tuple[str, ...]:
        """Return the dataset features that this family uses."""
        return dataset.features

    def fitted(
        self,
        dataset: Dataset,
        params: Params,
        stages: list,
        details: dict[str, Any] | None = None,
    ) -> FittedModel:
        input_schema = {
            name: dataset.input_schema[name] for name in self.features_of(dataset)
        }
        return FittedModel(
            self.name, dict(params), input_schema, PipelineModel(stages), details or {}
        )


class TunableFamily(Family):
    """A model family that supports hyperparameter search.

    All trials are sampled up front. This rules out adaptive sampling, but lets trials share passes over the data, which
    dominate the cost of a trial on a cluster.
    """

    # Controls how values from the different ranges are paired into candidates.
    search_seed: ClassVar[int] = SEED

    def candidates(self, space: SearchSpace, n_trials: int, seed: int) -> list[Params]:
        return latin_hypercube(space, n_trials, seed)

    @abstractmethod
    def validation_errors(
        self, dataset: Dataset, candidates: Sequence[Params]
    ) -> list[float]:
        """Return each candidate's MAPE on the ``tune_val`` split after fitting on ``tune_train``."""
