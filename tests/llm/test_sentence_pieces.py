"""Parity tests for the reimplemented tokenizer against the sentencepiece library on full texts."""

import random
import struct
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from skyledger.llm import piece_model, sentence_pieces
from skyledger.llm.piece_model import PieceModel
from skyledger.llm.tokenizing import get_tokenizer_path
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
)

MODEL = get_tokenizer_path("piece_bpe_32k.model")


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def field(number, value):
    if isinstance(value, bytes):
        return encode_varint(number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(number * 8) + encode_varint(value)


def build_unigram_model(byte_fallback, normalizer=b""):
    """Build and serialize a small synthetic unigram model with random scores."""
    rng = random.Random(0)
    alphabet = "aeioubdgklmnprst<>0x41"
    subwords = {"".join(rng.choices(alphabet, k=rng.randint(2, 3))) for _ in range(400)}
    normal_pieces = [
        "▁",
        *alphabet,
        *sorted(subwords),
        *[f"▁{piece}" for piece in sorted(subwords)[::3]],
    ]
    pieces = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    pieces += [("[sep]", 0.0, piece_model.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (piece, -rng.randrange(512, 2048) / 256, piece_model.NORMAL)
        for piece in normal_pieces
    ]
    serialized_pieces = (
        b"".join(map(field, (1, 2, 3), (text.encode(), *rest)))
        for text, *rest in pieces
    )
    trainer = field(2, field(3, piece_model.UNIGRAM) + field(35, int(byte_fallback)))
    return (
        b"".join(field(1, entry) for entry in serialized_pieces)
        + trainer
        + field(3, normalizer)
    )


def sample_rows(extra_fragments):
    rng = random.Random(1)
    fragments = [
        *"ab.  \n\t=-é",
        "the",
        " " * 7,
        "<s>",
        "<unk>",
        "<0x41>",
        "[sep]",
        *extra_fragments,
    ]
    texts = [generate_text(rng, rng.randrange(200)) for _ in range(60)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        f"{affix}{char * n}{affix}"
        for char in " =a"
        for n in range(70)
        for affix in ("", "x")
    ]
    return list(enumerate(texts))


def assert_parity(spark, model_path, rows):
    reference = SentencePieceProcessor(model_file=str(model_path))
    expected_ids = [reference.encode(text or "") for _, text in rows]
    expected_texts = [reference.decode(ids) or "" for ids in expected_ids]
    encoded = sentence_pieces.encode(
        with_conflicting_columns(create_documents_df(spark, rows)),
        model_path,
        verify=True,
    )
    expected = [
        (doc_id, ids, len(ids), True, decoded == (text or ""))
        for (doc_id, text), ids, decoded in zip(rows, expected_ids, expected_texts)
    ]
    assert_rows(encoded, expected)
    decoded = sentence_pieces.decode(encoded, model_path)
    assert_rows(decoded, [(row[0], text) for row, text in zip(rows, expected_texts)])


def test_bpe_model_with_byte_fallback_matches_reference(spark):
    long_text_rows = [(10**6, generate_text(random.Random(2), 300_000))]
    assert_parity(
        spark, MODEL, sample_rows("▁Ł🌧\x00雨́") + EDGE_CASE_ROWS + long_text_rows
    )


@pytest.mark.parametrize(
    "model",
    [
        build_unigram_model(True),
        build_unigram_model(False),
        build_unigram_model(True, field(3, 0) + field(4, 0)),
        build_unigram_model(
            True,
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
            + b"".join(field(number, 1) for number in (3, 4, 5)),
        ),
    ],
    ids=["byte fallback", "unknown pieces", "spaces as they are", "character map"],
)
def test_unigram_models_match_reference(spark, tmp_path, model):
    (tmp_path / "model").write_bytes(model)
    assert_parity(spark, tmp_path / "model", sample_rows("ﬁ² Ａ🌧") + EDGE_CASE_ROWS[:8])


def test_parity_check_detects_corrupted_model(spark, monkeypatch):
    model = PieceModel.parse(Path(MODEL).read_bytes())
    model.scores.reverse()
    monkeypatch.setattr(sentence_pieces, "vars", lambda _: vars(model), raising=False)
    docs = create_documents_df(
        spark, [(1, "a"), (2, "international weather observations")]
    )
    result = sentence_pieces.encode(docs, MODEL, verify=True).select("doc_id", "parity")
    assert_rows(result, [(1, True), (2, False)])


def test_decodes_edge_cases_and_rejects_out_of_range_ids(spark):
    def decode_ids(*id_lists):
        docs = spark.createDataFrame(
            list(enumerate(id_lists)), "doc_id int, ids array<int>"
        )
        return [
            text
            for _, text in sorted(
                to_tuples(sentence_pieces.decode(docs.coalesce(1), MODEL))
            )
        ]

    assert decode_ids(None, [], [1, 272, None, 2], [3 + 0xFF], [0]) == [
        "",
        "",
        "the",
        "�",
        " ⁇ ",
    ]
    assert (
        decode_ids()
        == sentence_pieces.encode(create_documents_df(spark, []), MODEL).collect()
        == []
    )
    with pytest.raises(PySparkException, match="between 0 and 31999"):
        decode_ids([32_000])


def test_rejects_truncated_or_unsupported_models():
    with pytest.raises(ValueError, match="not a complete"):
        PieceModel.parse(Path(MODEL).read_bytes()[:-3])
    with pytest.raises(ValueError, match="Only unigram and BPE"):
        PieceModel.parse(build_unigram_model(False) + field(2, field(3, 4)))
