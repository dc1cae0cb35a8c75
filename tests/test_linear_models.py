"""Tests for linear models fitted from distributed moments against reference fits on the raw rows."""

import json
import math
from functools import cache

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sin

from loadcast.columns import FEATURES, LABEL, SIGNIFICANT_FEATURES
from loadcast.models.linear import elastic_net, compute_significance, two_sided_p_value
from loadcast.models.moments import Moments, moments_per_group
from loadcast.plans import training
from tests.support import run_reference_sql, collect_sorted_rows


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@cache
def usable_rows(data_dir: str, split: str) -> pd.DataFrame:
    df = (
        run_reference_sql(data_dir, "build_feature_table")
        .merge(run_reference_sql(data_dir, split))
        .query("usable")
    )
    return df.astype(dict.fromkeys(FEATURES, float))


def split_train_test(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df[df.split != "test"], df[df.split == "test"]


def design_matrix(df: pd.DataFrame, feature_names) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(feature_names)]])


def select_independent_features(df: pd.DataFrame, feature_names) -> list[str]:
    selected = []
    for name in [
        *(name for name in feature_names if name != "temperature_2m"),
        "temperature_2m",
    ]:
        design = design_matrix(df, selected)
        column = df[name].to_numpy()
        residual = column - design @ np.linalg.lstsq(design, column)[0]
        if np.ptp(column) > 1e-9 and residual.var() >= 1e-9 * column.var():
            selected.append(name)
    return selected


def ols_predictions(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    selected = select_independent_features(train, SIGNIFICANT_FEATURES)
    return (
        design_matrix(test, selected)
        @ np.linalg.lstsq(design_matrix(train, selected), train[LABEL])[0]
    )


def coordinate_descent(df: pd.DataFrame, alpha: float, l1_ratio: float):
    """Fit an elastic net by coordinate descent and return the feature centers, scales and weights."""
    inputs = df[list(FEATURES)].to_numpy()
    center = inputs.mean(axis=0)
    scale = np.where(inputs.std(axis=0) < 1e-9, 1, inputs.std(axis=0))
    scaled = (inputs - center) / scale
    gram = scaled.T @ scaled / len(df)
    label_cov = scaled.T @ (df[LABEL] - df[LABEL].mean()) / len(df)
    weights, max_change = np.zeros(len(FEATURES)), 1.0
    while max_change > 1e-12:
        previous_weights = weights.copy()
        for j in range(len(weights)):
            residual_cov = label_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
            soft_thresholded = math.copysign(
                max(abs(residual_cov) - alpha * l1_ratio, 0), residual_cov
            )
            weights[j] = soft_thresholded / (gram[j, j] + alpha * (1 - l1_ratio))
        max_change = np.abs(weights - previous_weights).max()
    return center, scale, weights


def elastic_net_predictions(
    train: pd.DataFrame, test: pd.DataFrame, alpha: float, l1_ratio: float
) -> np.ndarray:
    center, scale, weights = coordinate_descent(train, alpha, l1_ratio)
    return (
        train[LABEL].mean()
        + (test[list(FEATURES)].to_numpy() - center) / scale @ weights
    )


def reference_metrics(df: pd.DataFrame, predictions) -> tuple:
    """Return RMSE, MAE, MAPE and R-squared. R-squared is None if the label is constant."""
    actual = df[LABEL].to_numpy()
    error = np.abs(actual - np.asarray(predictions))
    r2 = 1 - np.mean(error**2) / actual.var() if np.ptp(actual) else None
    return (
        math.sqrt(np.mean(error**2)),
        error.mean(),
        np.mean(error / np.maximum(np.abs(actual), 2**-52)),
        r2,
    )


def assert_rows(result, expected: list[tuple]) -> None:
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-7)
            if isinstance(value, float)
            else value
        )

    assert expected
    assert collect_sorted_rows(result) == [
        tuple(map(approx_if_float, row)) for row in sorted(expected)
    ]


def series_splits(data_dir: str):
    for series_id, series_df in usable_rows(data_dir, "chronological_split").groupby(
        "series_id"
    ):
        train, test = split_train_test(series_df)
        if len(train) >= 168 and len(test):
            yield series_id, train, test


def test_moments_merge_across_tasks_without_losing_precision(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    monkeypatch.setattr("loadcast.models.moments._OPEN_GROUPS", 2)
    df = spark.range(3000, numPartitions=7).select(
        (col("id") % 5).alias("key"),
        (1e9 + sin("id")).alias("x"),
        lit(0.1).alias("constant"),
    )
    summaries = moments_per_group(df, "key", ["x", "constant"]).collect()
    pandas_df = df.toPandas()
    assert sorted(row.key for row in summaries) == list(range(5))
    for key, serialized in summaries:
        moments = Moments.from_bytes(["x", "constant"], serialized)
        assert moments.n == 600
        assert moments.deviation.tolist() == [
            pytest.approx(pandas_df.x[pandas_df.key == key].std(ddof=0), rel=1e-6),
            0,
        ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 10**6), st.integers(2, 40), st.floats(1e-4, 100), st.floats(0, 1))
def test_elastic_net_satisfies_kkt_conditions_on_collinear_features(
    seed, n_rows, alpha, l1_ratio
):
    rng = np.random.default_rng(seed)
    inputs = rng.normal(size=(n_rows, 4)) @ rng.normal(size=(4, 7))
    inputs = np.column_stack([inputs, inputs[:, 0], np.full(n_rows, 3.0)])
    label = 50 * inputs[:, 1] + rng.normal(size=n_rows)
    feature_names = list("abcdefghi")

    fit = elastic_net(
        Moments.of([*feature_names, LABEL], np.column_stack([inputs, label])),
        feature_names,
        alpha,
        l1_ratio,
    )
    _, center, scale, weights = map(np.array, zip(*fit.terms))
    scaled = (inputs - center) / scale
    neg_gradient = (
        scaled.T @ (label - fit.intercept - scaled @ weights) / n_rows
        - alpha * (1 - l1_ratio) * weights
    )
    assert np.abs(neg_gradient).max() <= alpha * l1_ratio + 1e-6
    assert neg_gradient[weights != 0] == pytest.approx(
        alpha * l1_ratio * np.sign(weights[weights != 0]), abs=1e-6
    )
    assert weights[-1] == 0


@pytest.mark.parametrize("t_value", [0.0, -0.3, 1.96, 4.0, 60.0])
def test_student_t_p_value_matches_closed_forms(t_value):
    abs_t = abs(t_value)
    assert two_sided_p_value(t_value, 1) == pytest.approx(
        1 - 2 * math.atan(abs_t) / math.pi, abs=1e-12
    )
    assert two_sided_p_value(t_value, 2) == pytest.approx(
        1 - abs_t / math.sqrt(2 + abs_t**2), abs=1e-12
    )
    assert two_sided_p_value(t_value, 10**12) == pytest.approx(
        math.erfc(abs_t / math.sqrt(2)), abs=1e-10
    )


@pytest.mark.parametrize(
    ("freedom", "critical"), [(5, 2.570582), (30, 2.042272), (1000, 1.962339)]
)
def test_student_t_p_value_at_tabulated_critical_values(freedom, critical):
    assert two_sided_p_value(critical, freedom) == pytest.approx(0.05, abs=1e-7)


def test_perfect_fit_reports_coefficients_without_test_statistics():
    points = np.array([[x, 3 * x + 1] for x in (0.1, 0.7, 2.3, 5.9)])
    assert compute_significance(Moments.of(["x", LABEL], points), ["x"], 0.05) == [
        {
            "feature": "intercept",
            "status": "not_significant",
            "coefficient": pytest.approx(1),
        },
        {"feature": "x", "status": "not_significant", "coefficient": pytest.approx(3)},
    ]
