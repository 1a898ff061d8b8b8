"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input directory, and fits any
models it needs on its own input. All but the last preserve the schema and values of the rows they
return, including extra columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.llm import exact_dedup, jaccard_join, language_id, mixing, queries
from rosterlake.llm.shingles import SimilarityConfig
from rosterlake.runtime import scratch_folder, temporary_tables
from rosterlake.sources.folders import Folder

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match no fitted language profile.

    Rows with a null `lang` may be kept.
    """
    _limit_arrow_batch_size(spark)
    return language_id.filter_known_languages(
        docs, language_id.fit_language_profiles(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by text, ignoring whitespace. Keep the longest, or the first on a tie."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus all texts with no words."""
    _limit_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(
        docs, SimilarityConfig(words=5, percent=80)
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the target domain weights. Null texts have zero weight."""
    classifier = queries.build_domain_classifier(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return mixing.resample_documents(docs, classifier, queries.MIX_TARGETS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into `doc_id`, `n_tokens`, `ids` and `round_trip`. Null texts have no ids."""
    _limit_arrow_batch_size(spark)
    # Executor heaps have peaked by this stage, leaving less memory for the Python workers.
    return queries.encode_documents(docs, memo_bits=18)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_domains),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each stage's output as Parquet.

    Rerunning with the same `output_dir` resumes after the last completed stage.
    """
    folder = (
        Folder(spark, output_dir) if output_dir else scratch_folder(spark, "corpus")
    )
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (folder / name).exists():
            with temporary_tables(spark), folder.staging() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
                staging_dir.publish_as(folder / name)
        docs = spark.read.parquet((folder / name).pattern)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Executors retain the buffers of their largest batch, and Spark's 64 MB default is too large
    for small executors.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")
