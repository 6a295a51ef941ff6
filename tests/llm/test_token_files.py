"""Tests for Huffman coding and lossless token file round trips."""

import random
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from skyledger.llm.huffman import BLOCK_IDS, HuffmanCode, code_lengths
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokenizing import JsonEncoder, get_tokenizer_path
from tests.compare import to_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
)

WORD_TOKENIZER = get_tokenizer_path("word_bpe_49k.json")
BYTE_TOKENIZER = get_tokenizer_path("byte_bpe_50k.json")


def read_in_order(spark, directory):
    rows = to_tuples(
        read_token_files(spark, str(directory)).orderBy("start", "n_tokens")
    )
    assert [row[1] for row in rows] == [0, *accumulate(len(row[3]) for row in rows)][
        :-1
    ]
    assert all(row[2] == len(row[3]) for row in rows)
    return [(row[0], row[3]) for row in rows]


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_limit(counts, limit):
    candidate_lengths = np.array(list(product(range(1, limit + 1), repeat=len(counts))))
    min_cost = (
        candidate_lengths[(0.5**candidate_lengths).sum(axis=1) <= 1] @ counts
    ).min()
    lengths = code_lengths(np.array(counts), limit)
    assert (
        lengths @ counts == min_cost
        and lengths.max() <= limit
        and (0.5**lengths).sum() == 1
    )


def test_codes_are_canonical():
    code = HuffmanCode(np.array([7, 3, 9, 5]), np.array([3, 3, 1, 2]))
    assert code.encode(np.array([9, 5, 3, 7]))[0] == bytes([0b0_10_110_11, 0b1_0000000])


@pytest.mark.parametrize("count", [1, BLOCK_IDS - 1, BLOCK_IDS, 5 * BLOCK_IDS + 1])
@pytest.mark.parametrize("limit", [6, 24])
def test_blocks_decode_independently(count, limit):
    code = HuffmanCode(np.arange(40) * 3, code_lengths(2 ** np.arange(40), limit))
    assert code.lengths.max() == limit
    ids = np.random.default_rng(count).choice(code.ids, count)
    stream, checkpoints = code.encode(ids)
    assert code.decode(stream, checkpoints, count).tolist() == ids.tolist()
    for i, checkpoint in enumerate(checkpoints):
        block = ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS]
        decoded = code.decode(stream[checkpoint // 8 :], [checkpoint % 8], len(block))
        assert decoded.tolist() == block.tolist()


def test_rejects_too_many_ids_for_code_length_limit():
    with pytest.raises(ValueError, match="Cannot code"):
        code_lengths(np.ones(9, int), 3)


@pytest.mark.parametrize("path", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_round_trip_returns_token_ids_in_document_order(spark, tmp_path, path):
    rng = random.Random(0)
    rows = [
        (n * 7 % 300, generate_text(rng, rng.randrange(300))) for n in range(300)
    ] + EDGE_CASE_ROWS
    encoder = JsonEncoder(spark, path, by_word=path == WORD_TOKENIZER)
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    write_token_files(docs, str(tmp_path), encoder=encoder, end_id=2, frame_ids=2000)

    encode = Tokenizer.from_file(path).encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    result = read_in_order(spark, tmp_path)
    assert sorted(result, key=str) == sorted(expected, key=str)
    frames = pq.read_table(sorted(Path(tmp_path, "frames").glob("part-*"))).to_pydict()
    sorted_doc_ids = [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert (
        sum(frames["doc_ids"], []) == [doc_id for doc_id, _ in result] == sorted_doc_ids
    )
    assert sum(map(len, frames["stream"])) < 1.3 * sum(len(ids) for _, ids in result)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [(1, [5] * 1000)],
        [(1, []), (2, [0, 70_000, 2**22 - 1]), (3, [0])],
    ],
)
def test_pretokenized_input_round_trips_without_eos_token(spark, tmp_path, rows):
    write_token_files(
        spark.createDataFrame(rows, "doc_id int, ids array<bigint>"), str(tmp_path)
    )
    assert read_in_order(spark, tmp_path) == [
        (doc_id, ids or []) for doc_id, ids in rows
    ]


def test_shard_count_scales_with_corpus_size(spark, tmp_path):
    rows = [(n, [n % 7] * 50) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    write_token_files(docs, str(tmp_path), shard_ids=1000)
    shard_sizes = pq.read_table(tmp_path / "shards")["n_tokens"].to_pylist()
    assert len(shard_sizes) == 20 and max(shard_sizes) <= 1500
    assert read_in_order(spark, tmp_path) == rows


@pytest.mark.parametrize("ids", [[-1], [None], [2**22]])
def test_rejects_invalid_token_ids(spark, tmp_path, ids):
    docs = spark.createDataFrame([(1, ids)], "doc_id int, ids array<int>")
    with pytest.raises(PySparkException, match="Token ids must lie"):
        write_token_files(docs, str(tmp_path))


def test_per_word_encoding_matches_full_text_encoding(spark):
    encoder = JsonEncoder(spark, WORD_TOKENIZER, by_word=True)
    reference = Tokenizer.from_file(WORD_TOKENIZER)
    fragments = [
        *"aJsÉßİΣµª.,!'-(1<| \n\x1c\x85\xa0́̌",
        "'s",
        "<|endoftext|>",
        "ENDOFTEXT",
    ]
    text_strategy = st.lists(st.sampled_from(fragments)).map("".join) | st.text()

    @settings(deadline=None, max_examples=300)
    @given(st.lists(text_strategy, min_size=1))
    def assert_matches_reference(batch):
        result = [
            ids for chunk in encoder(pa.array(batch)) for ids in chunk.to_pylist()
        ]
        assert result == [
            reference.encode(text, add_special_tokens=False).ids for text in batch
        ]

    assert_matches_reference()
    with pytest.raises(ValueError, match="word by word"):
        JsonEncoder(spark, BYTE_TOKENIZER, by_word=True)
