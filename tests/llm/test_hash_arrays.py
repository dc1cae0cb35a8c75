import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import format_string

from loadcast.llm.corpus import MAX_BROADCAST_BYTES, take_top_levels
from loadcast.llm.hash_arrays import _broadcast_entries, map_with_model
from loadcast.sinks.scratch import materialize
from tests.support import make_dataframe, collect_sorted_rows

ENTRY_BYTES = 12


@pytest.mark.parametrize("room, n_broadcast", [(100, 100), (99, 66), (10, 3), (0, 0)])
def test_scores_match_with_full_partial_or_no_broadcast(
    spark, configure, monkeypatch, room, n_broadcast
):
    """Each text lists its lookup keys: shared keys 0, 1 and 2, one unique key, and 500, which is not in the model."""

    def get_lookup_keys(batch):
        return (np.array(text.split(), np.int64) for text in batch["text"].to_pylist())

    def score_batch(batch, model):
        sums = [
            model.find(keys, weight=0.5)[0].sum() for keys in get_lookup_keys(batch)
        ]
        return pa.record_batch({"id": batch["id"], "sum": sums})

    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    configure(
        {
            MAX_BROADCAST_BYTES: str(room * ENTRY_BYTES),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    model = materialize(
        spark.range(100).selectExpr("id AS key", "float(10 * id) AS weight")
    )
    texts = spark.range(3, 66, numPartitions=3).withColumn(
        "text", format_string("2 1 0 500 %d", "id")
    )

    scored = map_with_model(
        texts, model, get_lookup_keys, score_batch, "id long, sum double"
    )
    assert collect_sorted_rows(scored) == [
        (row_id, 30.5 + 10 * row_id) for row_id in range(3, 66)
    ]
    assert [len(arrays["keys"]) for arrays in broadcast_values] == [n_broadcast]


def test_broadcast_keeps_one_model_copy_in_driver_memory(spark):
    n_entries = 1_000_000
    model = materialize(
        spark.range(n_entries).selectExpr(
            "xxhash64(id) AS key", "float(xxhash64(id) & 255) AS weight"
        )
    )
    _broadcast_entries(model.limit(1)).destroy()
    tracemalloc.start()
    try:
        broadcast_model = _broadcast_entries(model)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    keys = broadcast_model.value["keys"]
    weights = broadcast_model.value["values"]["weight"]
    assert (
        len(keys) == n_entries
        and (keys[:-1] < keys[1:]).all()
        and (weights == keys & 255).all()
    )
    assert peak_bytes < 1.4 * n_entries * ENTRY_BYTES


def test_take_top_levels_never_splits_or_skips_a_level(spark):
    df = make_dataframe(spark, zip([9, 9, 5, 5, 5, 1]), "level int")
    level_counts = [
        Counter(
            level
            for (level,) in collect_sorted_rows(take_top_levels(df, "level", max_rows))
        )
        for max_rows in (1, 4, 5)
    ]
    assert level_counts == [{}, {9: 2}, {9: 2, 5: 3}]
