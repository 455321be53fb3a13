"""SentencePiece encoding and decoding for BPE and unigram models.

The ``sentencepiece`` library is used only to load the model and normalize text. Segmentation is
done in ``lattice``, and only for words not already in the task's cache. No shuffle is required.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from siteroll.llm.corpus import read_table, select_texts, resolve_tokenizer_path
from siteroll.llm.lattice import UNKNOWN, Segmenter
from siteroll.llm.word_cache import WordCache
from siteroll.llm.words import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    get_text_buffers,
    split_text_batches,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
_ENCODE_BYTES, _DECODE_IDS = 2 << 20, 1 << 20


class PieceCodec:
    """Encodes Arrow arrays of text to lists of token ids, and decodes them back."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        piece_types = model.SentencePiece
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        if (
            trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
            or trainer.treat_whitespace_as_suffix
            or any(
                piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for piece in model.pieces
            )
        ):
            raise ValueError("only plain byte-pair and unigram models are supported")
        normal_pieces, surfaces = {}, []
        self._byte_ids = np.zeros(256, np.int32) if trainer.byte_fallback else None
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == piece_types.NORMAL:
                normal_pieces[piece_id] = (piece.piece, piece.score)
                surfaces.append(piece.piece.replace(_SPACE_MARKER, " ").encode())
            elif piece.type == piece_types.BYTE:
                surfaces.append(bytes([int(piece.piece[1:-1], 16)]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            else:
                surfaces.append(
                    trainer.unk_surface.encode() * (piece.type == piece_types.UNKNOWN)
                )
        self._processor = SentencePieceProcessor(model_proto=model_bytes)
        self._segmenter = Segmenter(
            normal_pieces, by_merges=trainer.model_type == trainer.BPE
        )
        self._cache = WordCache(self._encode_words)
        self._by_word = not any(
            _SPACE_MARKER in text.lstrip(_SPACE_MARKER)
            for text, _ in normal_pieces.values()
        )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._adds_space = normalizer.add_dummy_prefix

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        normalized = [self._processor.normalize(text) for text in texts.to_pylist()]
        data, offsets = get_text_buffers(pa.array(normalized, pa.string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            first, second, third = _SPACE_MARKER.encode()
            spaces = np.flatnonzero(data[:-2] == first)
            spaces = spaces[(data[spaces + 1] == second) & (data[spaces + 2] == third)]
            is_boundary[spaces] = True
            is_boundary[spaces + 3] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._cache.encode(
            to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unk_id = self._processor.unk_id()
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, unk_id
        )
        data, offsets = get_text_buffers(self._surfaces.take(flat_ids))
        texts = to_binary_array(
            data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0))]
        ).to_pylist()
        prefix = b" " * self._adds_space
        return pa.array(
            [t.removeprefix(prefix).decode(errors="replace") for t in texts], "string"
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, using byte fallback for unknown characters if the model supports it.

        Otherwise, each run of unknown characters becomes a single unknown token.
        """
        ids, offsets = self._segmenter.segment(
            words.to_numpy(zero_copy_only=False).tolist()
        )
        is_unknown = ids >= UNKNOWN
        token_counts = np.ones(len(ids), np.int64)
        if self._byte_ids is None:
            continues_run = np.append(False, is_unknown) & np.append(is_unknown, False)
            continues_run[offsets] = False
            token_counts[continues_run[:-1]] = 0
            fallback_ids = self._processor.unk_id()
        else:
            characters = [
                chr(code_point).encode()
                for code_point in (ids[is_unknown] - UNKNOWN).tolist()
            ]
            token_counts[is_unknown] = [len(character) for character in characters]
            fallback_ids = self._byte_ids[np.frombuffer(b"".join(characters), np.uint8)]
        ids = np.repeat(ids, token_counts)
        ids[ids >= UNKNOWN] = fallback_ids
        return to_list_array(ids, lengths_to_offsets(token_counts)[offsets])


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` indicates whether the ids decode to exactly the input text; it is false if the
    model's normalization changed the text. The model is read on the driver and shipped with the job.

    Texts are never truncated. Null or empty texts produce no ids, and invalid UTF-8 is replaced
    with U+FFFD. Tied merges are applied left to right. Rows are processed independently, so
    ``doc_id`` may be null or duplicated. Other columns are ignored regardless of name, and empty
    input produces empty output.
    """
    model_bytes = Path(model_path).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in split_text_batches(batches, _ENCODE_BYTES):
            codec = codec or PieceCodec(model_bytes)
            ids = codec.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "round_trip": pc.equal(codec.decode(ids), batch["text"]),
            }
            yield pa.record_batch(columns)

    texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return texts.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null list decodes to an empty string, and control tokens are dropped. Null or out-of-range ids
    decode as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    model_bytes = Path(model_path).read_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_bytes)
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for rows in slice_by_size(lengths, _DECODE_IDS):
                texts = codec.decode(batch["ids"][rows])
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": texts})

    token_ids = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<long>")
    )
    return token_ids.mapInArrow(decode, "doc_id long, text string")


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize every document with SentencePiece and report whether its text round-trips."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(docs, resolve_tokenizer_path(DEFAULT_MODEL, tokenizer_dir))
