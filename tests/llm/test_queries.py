"""Integration tests for the corpus queries and pipeline on the sample tables."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from duckdb import connect
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger import catalog
from skyledger.llm import queries
from skyledger.llm.__main__ import main
from skyledger.llm.corpus import read
from skyledger.llm.tokenizing import get_tokenizer_path
from skyledger.sources.workspace import stage_as_parquet
from tests.compare import assert_rows, assert_same_table, get_sql_statements, to_tuples
from tests.llm.test_line_dedup import brute_force as plain_line_dedup
from tests.llm.test_near_duplicates import brute_force as plain_groups


def table(directory, name):
    return pd.read_parquet(Path(directory, f"{name}.parquet"))


def fold(rows, n_folds):
    return rows.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize("name", get_sql_statements("llm"))
def test_query_matches_reference_sql(spark, data_dir, name):
    with connect() as connection:
        path = Path(data_dir, "documents.parquet")
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')"
        )
        expected = pa.table(connection.sql(get_sql_statements("llm")[name]))
    assert_same_table(catalog.queries("llm")[name](spark, data_dir), expected)


def test_token_files_match_reference_tokenizer(spark, data_dir):
    docs = table(data_dir, "documents").sort_values("doc_id")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows(queries.token_files(spark, data_dir), expected)


def test_neighbours_meet_recall_target(spark, data_dir):
    embeddings = table(data_dir, "embeddings").set_index("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    scores = pd.DataFrame(vectors @ vectors.T, embeddings.index, embeddings.index)
    query_ids = embeddings.index[embeddings.index % 20 == 0]
    expected = {
        (query_id, n)
        for query_id in query_ids
        for n in scores[query_id].drop(query_id).nlargest(20).index
    }
    result = to_tuples(
        queries.embedding_neighbours(spark, data_dir).select("query_id", "vec_id")
    )
    assert len(result) == len(expected) and len(
        expected.intersection(result)
    ) >= 0.9 * len(expected)


def test_language_detection_is_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = table(data_dir, "documents")
    result = queries.document_languages(spark, data_dir)
    rows = result.toPandas().merge(docs)
    assert (rows.held_out == (fold(rows, 4) == 2)).all()
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() >= 0.98
    docs.loc[fold(docs, 4) == 2, "lang"] = "xx"
    docs.to_parquet(tmp_path / "documents.parquet")
    assert_rows(queries.document_languages(spark, tmp_path), to_tuples(result))


def test_quality_prediction_is_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = table(data_dir, "labels")
    result = queries.document_quality(spark, data_dir)
    rows = result.toPandas().merge(labels)
    assert (rows.held_out == (fold(rows, 5) == 0)).all()
    assert (rows.quality == rows.predicted)[rows.held_out].mean() >= 0.97
    flipped_labels = labels.quality.mask(fold(labels, 5) == 0, 1 - labels.quality)
    labels.assign(quality=flipped_labels).to_parquet(tmp_path / "labels.parquet")
    table(data_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    assert_rows(queries.document_quality(spark, tmp_path), to_tuples(result))


def test_context_mixing_beats_unigram_baseline_without_data_leakage(
    spark, data_dir, tmp_path
):
    docs = table(data_dir, "documents")
    result = queries.language_model_scores(spark, data_dir)
    rows = result.toPandas()
    assert len(rows) == len(docs) and (rows.held_out == (fold(rows, 7) == 2)).all()
    assert rows.score.sum() > rows.base_score.sum()
    assert rows.bits_per_byte[rows.held_out].median() < 2.5
    docs.loc[fold(docs, 7) == 2, "text"] = "x"
    docs.to_parquet(tmp_path / "documents.parquet")
    rescored = queries.language_model_scores(spark, tmp_path).where("NOT held_out")
    assert_rows(rescored, list(rows[~rows.held_out].itertuples(index=False, name=None)))


def test_each_pipeline_stage_produces_expected_output(spark, data_dir):
    results = [read(spark, data_dir, "documents")]
    for name, run_stage in corpus_pipeline.STAGES:
        results.append(stage_as_parquet(run_stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    assert all(
        result.where("n_chars != length(text)").isEmpty() for result in results[:-1]
    )
    filtered, cleaned, deduplicated, mixed = (
        to_tuples(result.select("doc_id", "text")) for result in results[1:5]
    )

    labels = table(data_dir, "labels")
    assert (labels.doc_id.isin(dict(filtered)) == labels.quality).mean() >= 0.99
    assert sorted(cleaned) == sorted(
        row[:2] for row in plain_line_dedup(filtered, 2) if row[1]
    )
    assert sorted(dict(deduplicated)) == sorted(
        row[0] for row in plain_groups(cleaned, 80) if row[3]
    )
    assert (
        set(mixed) <= set(deduplicated) <= set(cleaned)
        and max(Counter(mixed).values()) == 2
    )
    n_words_before, n_words_after = (
        sum(len(text.split()) for _, text in rows) for rows in (deduplicated, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.03)

    reference = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [(doc_id, reference.encode(text)) for doc_id, text in mixed]
    assert_rows(results[-1].select("doc_id", "ids"), expected)
    assert_rows(corpus_pipeline.run(spark, data_dir).select("doc_id", "ids"), expected)


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(Path(data_dir, name))[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, tmp_path).collect() == []


def test_cli_saves_query_output(spark, data_dir, tmp_path):
    main(["document_fingerprints", data_dir, "--save", str(tmp_path / "out.parquet")])
    assert len(table(tmp_path, "out")) == len(table(data_dir, "documents"))
