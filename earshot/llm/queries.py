"""Predefined corpus queries that take ``(spark, data_dir)`` and read ``<data_dir>/<table>.parquet``.

Each query applies one operator to a full table and returns output digests for comparing runs. Queries that can be
expressed in plain SQL are followed by the equivalent statement.
"""

from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import mixing, packing, quality, token_files
from earshot.llm.embedding_dedup import find_embedding_duplicate_groups
from earshot.llm.near_dedup import near_duplicate_groups
from earshot.llm.substring_dedup import remove_repeated_passages
from earshot.llm.suffix_dedup import remove_repeated_bytes
from earshot.llm.tokenizing import Vocabulary
from earshot.plans.workspace import resolve_output_folder

_WORDS = r"""(SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents)"""

# Connected components CTEs. Must follow a symmetric edge list ``links(a, b)`` with a self-loop for every linked id.
_COMPONENTS = """
    reached(id, other) AS (FROM links WHERE b <= a UNION SELECT a, other FROM links JOIN reached ON b = id),
    components AS (SELECT id, min(other) AS smallest FROM reached GROUP BY id)"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def export_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token files, then read them back for each document's position and checksum."""
    path = resolve_output_folder(spark, output_dir, "token_files")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), path, Vocabulary(spark)
    )
    return token_files.read_documents(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1024-token sequences and return the position of each document piece."""
    sequences = packing.pack_sequences(
        read_table(spark, data_dir, "documents"), Vocabulary(spark)
    )
    return packing.explode_sequence_pieces(sequences).drop("ids")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus at the same total size, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.compute_sampling_rates(docs))


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 5 <=> 0")


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train a quality model, excluding the labels of the 20% holdout set."""
    return quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = quality.with_quality(docs, train_quality_model(spark, docs, data_dir))
    return scored_docs.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking pairs with five-word shingle Jaccard similarity >= 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, translate(array_to_string(words[i:i + 4], ' '), '{ascii_uppercase}',
                                          '{ascii_uppercase.lower()}') AS shingle
        FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS i FROM {_WORDS} WHERE words <> [])),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT x.doc_id AS a, y.doc_id AS b FROM sized AS x JOIN sized AS y USING (shingle)
        GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 85 * (x.n + y.n - count(*))),
    {_COMPONENTS}
    SELECT doc_id, count(shingle) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
           doc_id = component_id AS kept
    FROM documents LEFT JOIN shingles USING (doc_id) LEFT JOIN components ON id = doc_id GROUP BY doc_id, smallest"""


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's removal counts and a hash of what remains."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's removal counts and a hash of the remaining words."""
    cleaned_docs = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\t-\r][\t-\r ]*| [\t-\r ]+", " "
        )
    )
    return cleaned_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
    WITH places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i FROM {_WORDS}),
    windows AS (
        SELECT doc_id, i, string_agg(word, ' ') OVER ahead AS passage FROM places
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
        QUALIFY count(*) OVER ahead = 35),
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(first, first + 35)) AS i, true AS gone
        FROM (SELECT doc_id, i AS first FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1))
    SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (gone IS NULL), '')) AS kept_sha256
    FROM documents LEFT JOIN places USING (doc_id) LEFT JOIN removed USING (doc_id, i) GROUP BY doc_id"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group and direct link count, linking pairs with cosine similarity >= 0.9."""
    return find_embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))


NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])),
    links AS (
        SELECT x.vec_id AS a, y.vec_id AS b
        FROM usable AS x JOIN usable AS y ON list_cosine_similarity(x.vector, y.vector) >= 0.9),
    {_COMPONENTS}
    SELECT vec_id, count(*) FILTER (a <> b) AS n_links, coalesce(smallest, vec_id) AS component_id,
           vec_id = component_id AS kept
    FROM embeddings LEFT JOIN links ON a = vec_id LEFT JOIN components ON id = vec_id GROUP BY vec_id, smallest"""
