from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from siteroll.llm.corpus import resolve_tokenizer_path
from siteroll.llm.lattice import build_suffix_array
from siteroll.llm.pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_pieces,
    encode_pieces,
    sentence_pieces,
)
from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, load_sample_texts


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(DEFAULT_MODEL)


def make_fuzz_texts() -> list[str]:
    rng = Random(7)
    parts = [*"aaeeinst-=*.\n\t0é中😀▁\x00", " ", "  ", " " * 9]
    parts += ["the", "ing", "tion", "<s>", "<0x41>"]
    return ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)]


def test_suffix_array_is_sorted():
    symbols = np.random.default_rng(1).choice([0, 1, 2, 0x10FFFF], 2000).tolist()
    padded = symbols + [0] * 16
    suffixes = [
        padded[start : start + 16]
        for start in build_suffix_array(np.array(symbols), 16)
    ]
    assert suffixes == sorted(suffixes)


def test_sentence_pieces_matches_reference_tokenizer(spark, sample_dir, model_path):
    texts = load_sample_texts(sample_dir)
    encoded = SentencePieceProcessor(model_file=model_path).encode(list(texts.values()))
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in zip(texts, encoded, strict=True)
    ]
    assert collect_sorted(sentence_pieces(spark, sample_dir)) == sorted(expected)


def test_bpe_segmentation_matches_reference_on_fuzzed_texts(model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    texts = make_fuzz_texts()
    codec = PieceCodec(Path(model_path).read_bytes())
    for batch in (texts[:1000], texts):
        ids = codec.encode(pa.array(batch))
        assert ids.to_pylist() == reference.encode(batch)
        assert codec.decode(ids).to_pylist() == [
            reference.decode(token_ids) for token_ids in ids.to_pylist()
        ]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_segmentation_matches_reference(model_path, byte_fallback):
    # Simulate a unigram model by assigning random scores to the public vocabulary.
    model = ModelProto.FromString(Path(model_path).read_bytes())
    rng = Random(1)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.trainer_spec.byte_fallback = byte_fallback
    for piece in model.pieces:
        piece.score = -rng.randrange(64, 1024) / 64
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    serialized = model.SerializeToString()
    texts = make_fuzz_texts()
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert PieceCodec(serialized).encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    rows = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    encoded_df = encode_pieces(documents(spark, EDGE_CASE_ROWS), model_path)
    expected = [
        (doc_id, reference.encode(text), "▁" not in text) for doc_id, text in rows
    ]
    assert collect_sorted(encoded_df, "doc_id", "ids", "round_trip") == sort_rows(
        expected
    )
    decoded = collect_sorted(decode_pieces(encoded_df, model_path))
    assert decoded == sort_rows(
        (doc_id, text.replace("▁", " ")) for doc_id, text in rows
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model_path):
    rows = [
        (1, None),
        (2, []),
        (3, [1, 264, 2]),
        (4, [264, None, -1, 10**6]),
        (5, [3 + 0xFF]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id int, ids array<int>"), model_path
    )
    assert collect_sorted(decoded_df) == [
        (1, ""),
        (2, ""),
        (3, "a"),
        (4, "a" + " ⁇ " * 3),
        (5, "�"),
    ]


def test_empty_input_returns_no_rows(spark, model_path):
    assert decode_pieces(
        encode_pieces(documents(spark, []), model_path), model_path
    ).isEmpty()
