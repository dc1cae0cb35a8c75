"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, mask secrets and tokenize.

Each stage consumes the previous stage's output. All stages except the last preserve the input schema.
See the operator docstrings for how null, empty and duplicate rows are handled. Empty input produces empty output.

The stages share executors, and the early stages fill the JVM heap. Texts are therefore sent to Python workers in small
Arrow batches to limit memory use outside the heap.
"""

from pyspark.sql import DataFrame, SparkSession

from loadcast.llm.corpus import (
    batch_limit_scope,
    limit_arrow_batch_size,
    read_corpus_table,
)
from loadcast.llm.decontamination import drop_contaminated
from loadcast.llm.jobs import PIECE_MODEL, get_tokenizer_path
from loadcast.llm.quality_rules import drop_low_quality
from loadcast.llm.secret_scan import mask_secrets
from loadcast.llm.sentence_pieces import PieceModel, encode_documents
from loadcast.llm.simhash import drop_near_duplicates
from loadcast.sinks.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outside the perplexity range for their language."""
    return drop_low_quality(limit_arrow_batch_size(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (4-word shingles, Hamming distance <= 4), keeping the lowest id in each cluster."""
    return drop_near_duplicates(limit_arrow_batch_size(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each document without dropping any rows."""
    return mask_secrets(limit_arrow_batch_size(docs))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's n-best segmentations and whether the best one decodes back to the original text."""
    return encode_documents(
        limit_arrow_batch_size(docs), PieceModel.load(get_tokenizer_path(PIECE_MODEL))
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with batch_limit_scope(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
