"""Tests for the corpus pipeline. The documents, benchmark item and credential are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

import corpus_pipeline
from loadcast.llm.batches import coalesce_batches
from loadcast.llm.corpus import (
    MAX_BATCH_BYTES,
    SCHEMAS,
    batch_limit_scope,
    limit_arrow_batch_size,
)
from loadcast.llm.sentence_pieces import decode_ids
from loadcast.sinks.scratch import materialize
from tests.llm.texts import generate_text
from tests.support import arrow_table, write_input_file, collect_sorted_rows

BENCHMARK_ITEM = generate_text(20, 1000)


@pytest.fixture(autouse=True)
def lifted_batch_limit(spark):
    with batch_limit_scope(spark):
        yield


@pytest.fixture
def corpus_dir(data_dir) -> str:
    write_input_file(
        data_dir, "benchmark", arrow_table([(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"])
    )
    return data_dir


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, corpus_dir, piece_model
):
    clean = {doc_id: generate_text(150, doc_id) for doc_id in range(1, 60)} | {
        60: generate_text(3000, 60)
    }
    dirty = {
        0: "too short",
        61: clean[1].replace(" ", "  "),
        62: clean[60] + " Ta.",
        63: f"{generate_text(70, 63)} {BENCHMARK_ITEM} {generate_text(70, 163)}",
        64: f"{generate_text(150, 64)} password = hunter2hunter2",
        65: "again and " * 100,
    }
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (clean | dirty).items()
    ]
    write_input_file(corpus_dir, "documents", arrow_table(rows, SCHEMAS["documents"]))
    texts = corpus_pipeline.run(spark, corpus_dir).select(
        "doc_id", decode_ids("ids", piece_model)
    )
    assert dict(collect_sorted_rows(texts)) == clean | {
        64: f"{generate_text(150, 64)} password = [SECRET]"
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, odd_docs, no_docs, name, stage
):
    result = materialize(stage(spark, odd_docs, corpus_dir))
    if stage is corpus_pipeline.STAGES[-1][1]:
        assert result.count() == odd_docs.count()
    else:
        assert result.columns == odd_docs.columns
        input_rows = set(collect_sorted_rows(odd_docs))
        assert (
            {row for row in input_rows if row[0] in (None, 8, 10)}
            <= set(collect_sorted_rows(result))
            <= input_rows
        )
    assert materialize(stage(spark, no_docs, corpus_dir)).count() == 0


@pytest.mark.parametrize(
    "name, operator",
    [
        ("quality_rules", "drop_low_quality"),
        ("near_duplicates", "drop_near_duplicates"),
        ("secret_scan", "mask_secrets"),
        ("sentence_pieces", "encode_documents"),
    ],
)
def test_stage_limits_arrow_batches_to_one_megabyte(
    spark, corpus_dir, monkeypatch, name, operator
):
    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    monkeypatch.setattr(
        corpus_pipeline, operator, lambda docs, *_: docs.select(batch_bytes("text"))
    )
    docs = spark.range(1000, 2000, numPartitions=1).selectExpr(
        "repeat(string(id), 2000) AS text"
    )
    sizes = collect_sorted_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    )
    assert len(sizes) == 1000 and max(sizes) < (2**20,)


def test_batch_limit_scope_restores_session_config(spark, no_docs, configure):
    with batch_limit_scope(spark):
        limit_arrow_batch_size(no_docs)
    assert spark.conf.get(MAX_BATCH_BYTES, None) is None

    configure({MAX_BATCH_BYTES: "8m"})
    with batch_limit_scope(spark):
        limit_arrow_batch_size(no_docs)
    assert spark.conf.get(MAX_BATCH_BYTES) == "8m"


def test_coalesces_small_batches_without_losing_rows():
    rows = pa.record_batch({"number": range(25)})
    batches = list(
        coalesce_batches([rows[:12], rows[12:16], rows[16:22], rows[22:]], 80)
    )
    assert list(map(len, batches)) == [12, 10, 3] and pa.concat_batches(batches) == rows
