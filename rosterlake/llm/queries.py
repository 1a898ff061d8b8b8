"""Queries that run the corpus operators with production settings on an input folder's tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size, when

from rosterlake.llm import (
    chat,
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    neighbours,
    quality,
    sentence_pieces,
    token_files,
    toxicity,
)
from rosterlake.llm.shingles import SimilarityConfig
from rosterlake.runtime import scratch_folder
from rosterlake.sources.folders import Folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

LOW_QUALITY = "low_quality"
# Weight English at 2x and low-quality text at 0.25x relative to any other language.
MIX_TARGETS = mixing.MixTargets({"en": 2.0, LOW_QUALITY: 0.25}, other_weight=1.0)

EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER copies AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER copies = 1 AS kept,
       text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS characters,
             sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
      FROM documents)
WINDOW copies AS (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id)
"""


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Folder(spark, input_dir) / f"{name}.parquet").pattern)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def build_domain_classifier(
    documents: DataFrame, labels: DataFrame
) -> mixing.DomainClassifier:
    """Fit a classifier with one high-quality domain per language and one low-quality domain."""
    labelled = documents.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    domain = when(col("quality") == 1, col("lang")).when(
        col("quality") == 0, LOW_QUALITY
    )
    return mixing.fit_domain_classifier(documents, labelled.withColumn("label", domain))


def soft_domain_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's domain posteriors and sampling rate for the target domain weights."""
    documents = read_table(spark, input_dir, "documents")
    classifier = build_domain_classifier(
        documents, read_table(spark, input_dir, "labels")
    )
    return mixing.plan_mix(documents, classifier, MIX_TARGETS)


def chat_perspectives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render each conversation once per participant, marking that speaker's text as loss spans."""
    return chat.render_perspectives(read_table(spark, input_dir, "conversations"))


def sentence_piece_ids(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_documents(read_table(spark, input_dir, "documents"), tokenizer_dir)


def encode_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, **options: int
) -> DataFrame:
    model_file = resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    encoded = sentence_pieces.encode_pieces(documents, model_file, **options)
    return encoded.select("doc_id", size("ids").alias("n_tokens"), "ids", "round_trip")


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each document's connected component at 90% Jaccard similarity of three-word shingles."""
    documents = read_table(spark, input_dir, "documents")
    similarity = SimilarityConfig(words=3, percent=90)
    return jaccard_join.jaccard_components(documents, similarity, count_links=False)


def hilbert_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, input_dir, "embeddings")
    matches = neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10
    )
    return matches.orderBy("query_id", "rank")


def exact_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    groups = exact_dedup.find_duplicate_groups(
        read_table(spark, input_dir, "documents")
    )
    return groups.withColumnRenamed("digest", "text_sha256")


def packed_token_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Simple-8b shards, then read them back to get per-document checksums."""
    folder = output_dir or scratch_folder(spark, "tokens").path
    documents = read_table(spark, input_dir, "documents")
    vocab_path = resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    token_files.write_token_files(documents, folder, vocab_path, end_id=0)
    return token_files.read_token_checksums(spark, folder)


def pairwise_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    held_out, pass_score = _assign_fold(4) == 2, 0.7
    labels = _read_training_labels(spark, input_dir, "quality", held_out)
    documents = read_table(spark, input_dir, "documents")
    scored = quality.score_quality(documents, labels, pass_score=pass_score)
    return _select_predictions(scored, held_out, pass_score)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    held_out = _assign_fold(5) == 0
    documents = read_table(spark, input_dir, "documents")
    model = toxicity.fit_toxicity(
        documents, _read_training_labels(spark, input_dir, "toxic", held_out)
    )
    return _select_predictions(toxicity.score_toxicity(documents, model), held_out, 0.5)


def rank_order_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    held_out = _assign_fold(5) == 0
    documents = read_table(spark, input_dir, "documents")
    profiles = language_id.fit_language_profiles(documents.filter(~held_out))
    predictions = language_id.identify_languages(documents, profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _read_training_labels(
    spark: SparkSession, input_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, input_dir, "labels")
    return labels.filter(~held_out).select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
