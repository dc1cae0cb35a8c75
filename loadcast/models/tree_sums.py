"""Regression trees over binned features, and a pipeline stage that sums their predictions."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param import Param
from pyspark.ml.param import Params as SparkParams
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from loadcast.columns import PREDICTION
from loadcast.models.moments import as_matrix
from loadcast.operators.features import to_double_array

# Near the root, evaluating every node's split on all rows is cheaper than gathering the split for each row.
_SWEPT_LEVELS = 5

_NO_SPLIT = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Binning:
    """Feature names and the ascending bin ``edges`` of each feature."""

    features: Sequence[str]
    edges: Sequence[Sequence[float]]

    @property
    def n_bins(self) -> int:
        return max(map(len, self.edges)) + 1

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.n_bins)

    def bins(self, columns: Iterable[np.ndarray]) -> np.ndarray:
        """Map feature values to bin indices, returning a matrix of shape ``(n_features, n_rows)``."""
        return np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, columns)
            ],
            self.dtype,
        )


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as parallel arrays indexed by node ID. A leaf is its own ``left`` child.

    A row goes to the right child (``left + 1``) if its bin for ``feature`` exceeds ``cut``, and to ``left`` otherwise.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def leaf(cls, value: float) -> "Tree":
        return cls(
            np.array([0]), np.array([_NO_SPLIT]), np.array([0]), np.array([value]), 0
        )

    def split(
        self,
        nodes: np.ndarray,
        level: int,
        features: np.ndarray,
        thresholds: np.ndarray,
        child_values: np.ndarray,
    ) -> "Tree":
        """Return a copy with the leaf ``nodes`` at ``level`` split and their children appended with ``child_values``."""
        children = len(self.left) + np.arange(child_values.size)
        feature = np.append(self.feature, np.zeros_like(children))
        cut = np.append(self.cut, np.full_like(children, _NO_SPLIT))
        left = np.append(self.left, children)
        feature[nodes], cut[nodes], left[nodes] = features, thresholds, children[::2]
        return Tree(
            feature,
            cut,
            left,
            np.append(self.value, child_values),
            max(self.depth, level + 1),
        )

    def scaled(self, factor: float) -> "Tree":
        return replace(self, value=factor * self.value)

    def look_up(self, node_values: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Traverse the tree and return the ``node_values`` entry for each row's leaf."""
        n_rows = bins.shape[1]
        level_nodes = np.array([0])
        positions = np.zeros(n_rows, np.uint8)
        for _ in range(min(self.depth, _SWEPT_LEVELS)):
            left_children = self.left[level_nodes]
            goes_right = np.zeros(n_rows, bool)
            for position in np.flatnonzero(left_children != level_nodes).tolist():
                node = level_nodes[position]
                goes_right |= (positions == position) & (
                    bins[self.feature[node]] > int(self.cut[node])
                )
            positions += positions + goes_right.view(np.uint8)
            level_nodes = np.array(
                [left_children, left_children + (left_children != level_nodes)]
            ).T.ravel()
        if self.depth <= _SWEPT_LEVELS:
            return node_values[level_nodes].take(positions)
        nodes = level_nodes.take(positions)
        row_indices = np.arange(n_rows)
        for _ in range(self.depth - _SWEPT_LEVELS):
            feature_bins = bins.take(self.feature.take(nodes) * n_rows + row_indices)
            nodes = self.left.take(nodes) + (feature_bins > self.cut.take(nodes))
        return node_values.take(nodes)


def sum_tree_predictions(trees: Iterable[Tree], bins: np.ndarray) -> np.ndarray:
    total = np.zeros(bins.shape[1])
    for tree in trees:
        total += tree.look_up(tree.value, bins)
    return total


class TreeSumModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that bins the input features and sums the predictions of its trees."""

    ensemble = Param(
        SparkParams._dummy(),
        "ensemble",
        "binning, trees and the bounds of a prediction",
    )

    @classmethod
    def of(
        cls,
        binning: Binning,
        trees: Iterable[Tree],
        bounds: Sequence[float] | None = None,
    ) -> "TreeSumModel":
        serialized_trees = [
            {name: np.asarray(value).tolist() for name, value in vars(tree).items()}
            for tree in trees
        ]
        stage = cls()
        stage.set(
            stage.ensemble,
            {"binning": vars(binning), "trees": serialized_trees, "bounds": bounds},
        )
        return stage

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a feature matrix to predictions, for use on executors."""
        ensemble = self.getOrDefault(self.ensemble)
        binning = Binning(**ensemble["binning"])
        bounds = ensemble["bounds"] or (-np.inf, np.inf)
        trees = [
            Tree(**{name: np.array(value) for name, value in tree.items()})
            for tree in ensemble["trees"]
        ]
        return lambda matrix: sum_tree_predictions(trees, binning.bins(matrix.T)).clip(
            *bounds
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score = self.scorer()
        features = self.getOrDefault(self.ensemble)["binning"]["features"]

        @arrow_udf("double")
        def predict(inputs: pa.Array) -> pa.Array:
            return pa.array(score(as_matrix(inputs)))

        return dataset.withColumn(PREDICTION, predict(to_double_array(features)))
