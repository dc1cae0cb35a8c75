"""Corpus jobs, each of which applies one operator to a whole table under ``data_dir``."""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from loadcast.llm.corpus import read_corpus_table
from loadcast.llm.cotraining import classify_quality
from loadcast.llm.decontamination import find_leaks
from loadcast.llm.lm_scoring import every_tenth, score_documents
from loadcast.llm.quality_rules import evaluate_quality
from loadcast.llm.repeats import remove_repeats, repeated_word_spans
from loadcast.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from loadcast.llm.sentence_pieces import PieceModel, encode_documents
from loadcast.llm.simhash import find_near_duplicate_groups
from loadcast.llm.token_counts import ByteVocabulary, count_tokens
from loadcast.operators.joins import join_dimension
from loadcast.sources.tables import repartition_for_parsing

# Default vocabulary files, loaded from $TOKENIZER_DIR when a job is not given a path.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, by co-training from the labelled documents."""
    return classify_quality(
        _read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document as a list of ``kind:start:end`` spans, without exposing their values.

    The counts and ``base_sha256`` cover only the base rules, so they stay comparable as formats are added. A base
    span covers the whole match, so the span of an assignment starts at the variable name.
    """
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_read_documents(spark, data_dir), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hexadecimal, and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics and perplexity, and whether it passes the quality rules."""
    return evaluate_quality(_read_documents(spark, data_dir))


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's top four SentencePiece segmentations, and whether the best round-trips to its text."""
    return encode_documents(
        _read_documents(spark, data_dir),
        PieceModel.load(model_path or get_tokenizer_path(PIECE_MODEL)),
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicated 400-byte passages, and a digest of the remaining text.

    ``n_repeated_words`` counts the words in duplicated passages of over 50 words, including those too short to remove.
    """
    docs = _read_documents(spark, data_dir)
    n_words = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    word_stats = repeated_word_spans(docs).select(
        "key", n_words.alias("n_repeated_words")
    )
    byte_stats = remove_repeats(docs).select(
        "key",
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return (
        join_dimension(byte_stats, word_stats, ["key"], "left")
        .fillna({"n_repeated_words": 0})
        .drop("key")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under language models trained on 90% of the corpus."""
    return score_documents(_read_documents(spark, data_dir), held_out=every_tenth())


def sentence_token_counts(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count each document's tokens, in total and per sentence."""
    return count_tokens(
        _read_documents(spark, data_dir),
        ByteVocabulary.load(ranks_path or get_tokenizer_path(BYTE_RANKS)),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, with their ids and positions."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_corpus_table(spark, data_dir, "documents"))
