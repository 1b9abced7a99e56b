"""Pipeline that turns raw documents into packed training sequences using the ``earshot.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Every stage except the last returns only the ``documents`` columns. Nulls, ties and
duplicate rows are handled as documented by each operator, texts are never truncated, and empty input produces empty
output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.mixing import mix_sources, compute_sampling_rates
from earshot.llm.near_dedup import drop_near_duplicates
from earshot.llm.packing import pack_sequences, explode_sequence_pieces
from earshot.llm.quality import filter_high_quality
from earshot.llm.queries import read_table, train_quality_model
from earshot.llm.substring_dedup import remove_repeated_passages
from earshot.llm.tokenizing import Vocabulary
from earshot.plans.workspace import frugal_scratch, materialize_step, release

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Keep all of them if there are no labels."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return filter_high_quality(docs, train_quality_model(spark, docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, drop documents emptied by the removal, and update ``n_chars`` for shortened texts."""
    cleaned = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        cleaned.filter("n_removed = 0 OR n_removed < n_words")
        .withColumn("n_chars", length)
        .select(DOCUMENT_COLUMNS)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources in proportion to the square root of their size, then shuffle. Upsampled rows keep their id."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return mix_sources(docs, compute_sampling_rates(docs)).select(DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences and return each document chunk with its position and token ids."""
    return explode_sequence_pieces(pack_sequences(docs, Vocabulary(spark)))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with frugal_scratch(spark):
        for _, stage in STAGES:
            previous, docs = docs, materialize_step(partial(stage, spark, docs, sf_dir))
            release(previous)
    return docs
