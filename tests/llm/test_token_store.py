"""Test token IDs against the reference tokenizer, and Simple-8b files by round trip."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    unpacked,
)
from tests.support import SMALL_DATA_DIR, collect_sorted_tuples
from volspark.llm import jobs, simple8b
from volspark.llm.memo import MemoCache
from volspark.llm.task_files import open_file, publishing
from volspark.llm.token_store import (
    TokenFile,
    read_manifest,
    read_token_store,
    write_token_store,
)
from volspark.llm.tokenizing import TextEncoder, resolve_tokenizer_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *(
        "the",
        "It",
        "'s",
        "'",
        ".",
        "<",
        "42",
        "é",
        "e\u0301",
        "\u0301",
        "ΟΣ",
        "İ",
        "中",
        "😀",
    ),
    *(" ", " ", "\n", "\r", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u3000"),
    "<|endoftext|>",
]
RUNS_OF_VALUES = st.lists(
    st.tuples(
        st.integers(0, 64).flatmap(lambda n: st.integers(0, 2**n - 1)),
        st.integers(1, 300),
    )
)


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_memoized_encoding_matches_full_text_tokenization(spark, name):
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(EDGE_CASE_FRAGMENTS, i % 12)) for i in range(8000)]
    encoder = TextEncoder(spark, resolve_tokenizer_path(name), end_id=7)
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            tokens.tolist() for tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(name, texts, 7)


def test_full_memo_cache_handles_key_collisions():
    cache = MemoCache(entries=32)
    rng = np.random.default_rng(0)
    cache_misses = []

    def reverse(keys: pa.Array) -> pa.Array:
        cache_misses.extend(keys)
        return pc.binary_reverse(keys)

    for _ in range(100):
        keys = pa.array([b"key %d" % n for n in rng.choice(40, 10, replace=False)])
        assert cache.apply(reverse, keys) == pc.binary_reverse(keys)
    assert 40 < len(cache_misses) < 800


def test_encoder_falls_back_to_full_text_when_splitting_is_unsafe(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    ids, _ = TextEncoder(spark, path, end_id=70_000).encode(
        pa.array(["one.\ntwo, three"])
    )
    assert ids.tolist() == [*tokenizer.encode("one.\ntwo, three").ids, 70_000]


def test_special_tokens_can_be_encoded_as_text(spark):
    for as_text in (False, True):
        encoder = TextEncoder(
            spark,
            resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
            2,
            specials_as_text=as_text,
        )
        assert (50256 in encoder.encode(pa.array(["a <|endoftext|>"]))[0]) != as_text


@given(RUNS_OF_VALUES, st.sampled_from([1, 7, 1024]))
@settings(deadline=None, database=None)
def test_blocks_decode_independently(runs, block_size):
    values = np.array(
        [value for value, count in runs for _ in range(count)][:1500], np.uint64
    )
    words, escapes, blocks = simple8b.encode(values, block_size)
    assert simple8b.decode(words, escapes).tolist() == values.tolist()
    ends = np.cumsum(blocks, axis=0)
    for (start, word_start, escape_start), (end, word_end, escape_end) in zip(
        ends - blocks, ends
    ):
        decoded = simple8b.decode(
            words[word_start:word_end], escapes[escape_start:escape_end]
        )
        assert decoded.tolist() == values[start:end].tolist()


def test_each_selector_packs_maximum_value_count():
    for selector, (count, bits) in enumerate(
        zip(simple8b.COUNTS, simple8b.BITS.tolist())
    ):
        words, escapes, _ = simple8b.encode(np.full(count, (1 << bits) // 2, np.uint64))
        assert ((words >> 60).tolist(), len(escapes)) == ([selector], 0)
    words, escapes, _ = simple8b.encode(np.array([1, 2, 3, 2**63], np.uint64))
    assert words.tolist() == [13 << 60 | 3 << 40 | 2 << 20 | 1, 2**64 - 1]
    assert escapes.tolist() == [2**63]


def test_edge_case_rows_round_trip_in_order_across_files(spark, small_pieces, tmp_path):
    rows = [*((n * 37 % 101, generate_text(n, n)) for n in range(101)), *EDGE_CASE_ROWS]
    store_dir = f"{tmp_path}/a store"
    encoder = TextEncoder(spark, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), end_id=2)
    write_token_store(documents(spark, rows), store_dir, encoder, file_ids=1000)
    stored = read_token_store(spark, store_dir).orderBy("start").collect()
    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_token_ids(BYTE_LEVEL_TOKENIZER, (t for _, t in rows), 2),
    )
    actual = [(row.doc_id, unpacked(row.ids)) for row in stored]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        -5,
        -4,
        -3,
        -2,
        -1,
        -1,
        *range(101),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    manifest = read_manifest(spark, store_dir).orderBy("start").collect()
    assert len(manifest) > 8
    all_tokens = [token for _, ids in actual for token in ids]
    largest = max(manifest, key=lambda entry: entry.n_tokens)
    with open_file(f"{store_dir}/{largest.file}") as stream:
        token_slice = TokenFile(stream).ids(5000, 7500).tolist()
    assert token_slice == all_tokens[largest.start + 5000 : largest.start + 7500]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    encoder = TextEncoder(spark, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), end_id=2)
    write_token_store(documents(spark, []), str(tmp_path), encoder)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(tmp_path), encoder)


def test_failed_write_does_not_publish_partial_file(tmp_path):
    with pytest.raises(ConnectionError), publishing(
        str(tmp_path), "part.s8b"
    ) as stream:
        stream.write(b"half")
        raise ConnectionError("made-up loss of an executor")
    assert not list(tmp_path.glob("*.s8b"))
    for content in (b"first", b"retry"):
        with publishing(str(tmp_path), "part.s8b") as stream:
            stream.write(content)
    assert [path.read_bytes() for path in tmp_path.glob("*.s8b")] == [b"retry"]


def test_job_computes_digests_of_sample_documents(spark):
    table = pq.read_table(f"{SMALL_DATA_DIR}/documents.parquet").sort_by("doc_id")
    ids = reference_token_ids(BYTE_LEVEL_TOKENIZER, table["text"].to_pylist(), 2)
    checksums = [zlib.crc32(np.array(tokens, "<u4").tobytes()) for tokens in ids]
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(table["doc_id"].to_pylist(), starts, map(len, ids), checksums)
    assert collect_sorted_tuples(
        jobs.token_store_digests(spark, SMALL_DATA_DIR)
    ) == list(expected)
