"""Tests for the corpus pipeline and predefined queries, run on the sample tables."""

from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from earshot.llm import queries
from earshot.plans.workspace import materialize
from tests.llm.brute_force import (
    repeated_window_masks,
    jaccard_edges,
    build_shingles,
    label_connected_components,
    mask_to_spans,
    split_words,
)
from tests.llm.corpus import documents, edge_case_rows


@pytest.fixture(scope="module")
def sample(spark, small_dir):
    return dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )


def test_each_stage_processes_previous_stage_output(
    spark, small_dir, sample, plain_ids
):
    docs_df = queries.read_table(spark, small_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == queries.read_table(spark, small_dir, "documents").dtypes
        )
        docs_df = materialize(stage(spark, docs_df, small_dir))
        results.append(docs_df.orderBy("doc_id").collect())
    filtered, deduplicated, cleaned, mixed, pieces = results

    accepted = (
        queries.quality_scores(spark, small_dir)
        .filter("predicted = 1")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in filtered] == [row.doc_id for row in accepted] and len(
        filtered
    ) < len(sample)
    labels = label_connected_components(
        len(filtered),
        jaccard_edges([build_shingles(row.text) for row in filtered], 0.8),
    )
    assert deduplicated == [filtered[label] for label in sorted(set(labels))] and len(
        deduplicated
    ) < len(filtered)

    texts = [split_words(row.text) for row in deduplicated]
    remaining_words = [
        tuple(w for w, is_repeated in zip(words, mask) if not is_repeated)
        for words, mask in zip(texts, repeated_window_masks(texts, 35))
    ]
    assert (
        [split_words(row.text) for row in cleaned]
        == [words for words in remaining_words if words]
        != texts
    )
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert set(mixed) < set(cleaned) and len(set(mixed)) < len(mixed)
    assert sum(piece.length for piece in pieces) == sum(
        len(plain_ids(row.text)) for row in mixed
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, small_dir, stage):
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, documents(spark, edge_case_rows()), small_dir
    )
    assert {row.doc_id for row in result_df.collect()} <= {
        doc_id for doc_id, _ in edge_case_rows()
    }
    assert stage == "packing" or result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_repeat_reports_match_brute_force(spark, small_dir, sample):
    texts = [text.encode() for text in sample.values()]
    expected = []
    for doc_id, text, mask in zip(sample, texts, repeated_window_masks(texts, 400)):
        cleaned_text = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        expected.append(
            (
                doc_id,
                len(text),
                sum(mask),
                len(mask_to_spans(mask)),
                sha256(cleaned_text).hexdigest(),
            )
        )
    assert sorted(queries.repeated_byte_strings(spark, small_dir).collect()) == expected

    texts = [split_words(text) for text in sample.values()]
    expected = []
    for doc_id, words, mask in zip(sample, texts, repeated_window_masks(texts, 35)):
        cleaned_text = b" ".join(
            word for word, is_repeated in zip(words, mask) if not is_repeated
        )
        expected.append(
            (doc_id, len(words), sum(mask), sha256(cleaned_text).hexdigest())
        )
    assert sorted(queries.repeated_passages(spark, small_dir).collect()) == expected


def assert_equals_sql(spark, query, statement, data_dir, table_name):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
    )
    actual_df = query(spark, data_dir)
    expected = connection.sql(statement)
    assert (actual_df.columns, sorted(actual_df.collect())) == (
        list(expected.columns),
        sorted(expected.fetchall()),
    )


@pytest.mark.parametrize("name", ["near_duplicate_documents", "repeated_passages"])
def test_document_queries_match_reference_sql(spark, medium_dir, name):
    assert_equals_sql(
        spark,
        getattr(queries, name),
        getattr(queries, f"{name.upper()}_SQL"),
        medium_dir,
        "documents",
    )


def test_embedding_query_matches_reference_sql_for_similar_vectors(
    spark, small_dir, tmp_path
):
    truncated_df = queries.read_table(spark, small_dir, "embeddings").selectExpr(
        "vec_id", "slice(embedding, 1, 6) embedding"
    )
    pq.write_table(truncated_df.toArrow(), tmp_path / "embeddings.parquet")
    query = queries.near_duplicate_embeddings
    statement = queries.NEAR_DUPLICATE_EMBEDDINGS_SQL
    assert_equals_sql(spark, query, statement, tmp_path, "embeddings")


def test_quality_model_classifies_both_held_out_classes(spark, medium_dir):
    scored_df = queries.quality_scores(spark, medium_dir).join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        scored_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert acceptance_rates[0] < 0.15 and acceptance_rates[1] > 0.95


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df = queries.read_table(spark, small_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before_df, after_df = (
        queries.quality_scores(spark, path).select("doc_id", "score")
        for path in (small_dir, tmp_path)
    )
    assert dict(after_df.collect()) == pytest.approx(dict(before_df.collect()))
