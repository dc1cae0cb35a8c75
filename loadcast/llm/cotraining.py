"""A semi-supervised quality classifier based on co-training (Blum and Mitchell 1998).

One classifier uses a document's content features and the other its page features. In each round, both pseudo-label the
unlabelled documents they predict with high confidence. Each is then refitted with the other's pseudo-labels, since the
two views make different errors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from loadcast.llm.logistic import Logistic, sigmoid
from loadcast.llm.views import VIEW_WIDTHS, describe, to_feature_matrix
from loadcast.operators.joins import join_dimension
from loadcast.sinks.scratch import materialize

VIEWS = tuple(VIEW_WIDTHS)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training parameters. The training and calibration sets are each capped at ``max_labelled`` labelled rows.

    Every round scans all unlabelled documents for predictions that reach ``confidence`` in a view. A uniform sample of
    at most ``max_pseudo_labelled`` of these is added to the other view's training set, replacing the previous round's
    sample. ``tags`` names the categorical metadata columns.
    """

    rounds: int = 3
    confidence: float = 0.95
    max_labelled: int = 10_000
    max_pseudo_labelled: int = 10_000
    tags: tuple[str, ...] = ("source", "lang")
    penalty: float = 0.02
    keep_from: float = 0.5
    seed: int = 42


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return each document's per-view and combined probabilities of being high quality, and a ``kept`` flag.

    ``labels`` maps a subset of ``doc_id`` values to a ``quality`` of 0 or 1. Labelled documents are assigned a ``role``
    by a hash of the id: 70% ``train``, 20% ``calibrate`` and 10% ``held_out``, which is reserved for evaluation. Each
    view is calibrated by Platt scaling, and a final calibration fit blends the two.

    Labels that are null, invalid, conflicting or match no document are ignored. Null metadata is a separate category,
    and empty or null text is scored like any other. Without labels, every document scores 0.5 and is kept.
    """
    features_df = materialize(
        _assign_roles(describe(docs, config.tags), labels, config.seed)
    )
    training, calibration = (
        _sample(
            features_df.filter(col("role") == role).select(*VIEWS, "label", "draw"),
            config.max_labelled,
        )
        for role in ("train", "calibrate")
    )

    def fit_view(view: str, pseudo_labelled: pa.Table) -> Logistic:
        features = np.vstack(
            [
                to_feature_matrix(training, view),
                to_feature_matrix(pseudo_labelled, view),
            ]
        )
        raw = Logistic.fit(
            features,
            np.concatenate([training["label"], pseudo_labelled["label"]]),
            config.penalty,
        )
        platt = Logistic.calibrate(
            raw.log_odds(to_feature_matrix(calibration, view))[:, None],
            calibration["label"].to_numpy(),
        )
        return Logistic(
            raw.weights * platt.weights[0],
            raw.intercept * platt.weights[0] + platt.intercept,
        )

    models = {view: fit_view(view, training[:0]) for view in VIEWS}
    for round_index in range(config.rounds):
        unlabelled = features_df.filter(col("label").isNull()).withColumn(
            "draw", xxhash64("draw", lit(round_index))
        )
        pseudo_labelled = _sample(
            assign_pseudo_labels(unlabelled, models, config.confidence),
            config.max_pseudo_labelled,
        )
        models = {
            view: fit_view(view, pseudo_labelled.filter(pc.field("teacher") != view))
            for view in VIEWS
        }

    ensemble = Logistic.calibrate(
        _predict_log_odds(calibration, models), calibration["label"].to_numpy()
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = _predict_log_odds(batch, models)
            scores = {
                f"{view}_score": column
                for view, column in zip(VIEWS, sigmoid(log_odds).T)
            }
            passthrough = {name: batch[name] for name in ("doc_id", "label", "role")}
            yield pa.record_batch(
                passthrough
                | scores
                | {"quality_score": sigmoid(ensemble.log_odds(log_odds))}
            )

    schema = "doc_id long, label int, role string, content_score double, page_score double, quality_score double"
    return features_df.mapInArrow(score_batches, schema).withColumn(
        "kept", col("quality_score") >= config.keep_from
    )


def assign_pseudo_labels(
    features_df: DataFrame, models: dict[str, Logistic], min_confidence: float
) -> DataFrame:
    """Emit a row with a ``label`` for each confident ``teacher`` view. If views disagree, use the more confident."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = _predict_log_odds(batch, models)
            confidence = sigmoid(np.abs(log_odds))
            is_positive = log_odds > 0
            matches_vote = is_positive == (log_odds.sum(axis=1, keepdims=True) > 0)
            for view, mask, predictions in zip(
                VIEWS, (matches_vote & (confidence >= min_confidence)).T, is_positive.T
            ):
                labelled = batch.append_column(
                    "label", pa.array(predictions.astype(np.int32))
                )
                yield labelled.append_column(
                    "teacher", pa.repeat(view, len(batch))
                ).filter(mask)

    schema = "content binary, page binary, draw long, label int, teacher string"
    return features_df.select(*VIEWS, "draw").mapInArrow(label_batches, schema)


def _predict_log_odds(
    features: pa.RecordBatch | pa.Table, models: dict[str, Logistic]
) -> np.ndarray:
    return np.column_stack(
        [models[view].log_odds(to_feature_matrix(features, view)) for view in VIEWS]
    )


def _assign_roles(features_df: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    by_doc = labels.filter(col("quality").isin(0, 1)).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = by_doc.agg(
        when(F.min("quality") == F.max("quality"), F.min("quality"))
        .cast("int")
        .alias("label")
    )
    bucket = pmod(xxhash64("doc_id", lit(seed)), 10)
    role = (
        when(col("label").isNull(), "unlabelled")
        .when(bucket == 0, "held_out")
        .when(bucket <= 2, "calibrate")
    )
    new_columns = {
        "role": role.otherwise("train"),
        "draw": xxhash64(lit(seed), "doc_id", *VIEWS),
    }
    return join_dimension(features_df, doc_labels, ["doc_id"], "left").withColumns(
        new_columns
    )


def _sample(df: DataFrame, size: int) -> pa.Table:
    """Collect the ``size`` rows with the smallest ``draw`` hash, prefiltering by a cutoff based on the row count."""
    fraction = min((1.25 * size + 100) / max(df.count(), 1), 1)
    candidates = df.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
    return (
        candidates.orderBy("draw", *df.drop("draw", *VIEWS).columns)
        .limit(size)
        .toArrow()
    )
