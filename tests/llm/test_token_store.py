import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from siteroll.llm import word_cache
from siteroll.llm.corpus import resolve_tokenizer_path
from siteroll.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from siteroll.llm.token_store import TokenStore, stored_token_ids, write_token_store
from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, load_sample_texts


def reference_token_ids(
    tokenizer_name: str, texts: dict[int, str], end_id: int
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, end_id]
        for doc_id, encoding in sorted(zip(texts, encodings, strict=True))
    }


@pytest.mark.parametrize("count", [1, 2, 3, 50, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys = np.arange(count, dtype=np.uint64) * np.uint64(2**40 + 1)
    slots = compute_slots(keys, find_pilots(keys)[compute_buckets(keys, count)], count)
    assert sorted(slots) == list(range(count))


def test_stored_token_ids_matches_reference_tokenizer(spark, sample_dir):
    expected, offset = [], 0
    for doc_id, ids in reference_token_ids(
        "word_bpe_49k.json", load_sample_texts(sample_dir), 1
    ).items():
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert collect_sorted(stored_token_ids(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [("word_bpe_49k.json", True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_key_lookup_handles_edge_case_rows(
    spark, tmp_path, monkeypatch, name, by_word, end_id
):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 100)
    docs = documents(spark, [*EDGE_CASE_ROWS, (4, "Other"), (11, "a b ́c ΑΣ Σ\x1cx")])
    write_token_store(
        docs, tmp_path / "a b", resolve_tokenizer_path(name), end_id, by_word
    )
    texts = {
        key: text or ""
        for key, text in collect_sorted(docs, "doc_id", "text")[::-1]
        if key
    }
    expected = reference_token_ids(name, texts, end_id)

    store = TokenStore.open(f"file:{tmp_path}/a b")
    assert {key: store.get(key).tolist() for key in expected} == expected
    assert all(store.get(key) is None for key in range(100, 150))
    fetched_df = store.fetch(
        documents(spark, [(key, "") for key in (7, 7, 2, 99, None)])
    )
    ids_by_doc = {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in fetched_df.collect()
    }
    assert fetched_df.count() == 2 and ids_by_doc == {2: expected[2], 7: expected[7]}
    payload = b"".join(file.read_bytes() for file in sorted(tmp_path.rglob("*.ids")))
    assert np.frombuffer(payload, store.id_type).tolist() == sum(expected.values(), [])


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        tmp_path,
        resolve_tokenizer_path("word_bpe_49k.json"),
        1,
    )
    store = write_token_store(*args)
    assert store.get(1) is None and store.fetch(store.keys(spark)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(*args)
