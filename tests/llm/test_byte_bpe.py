"""Test byte-level BPE against tiktoken and verify lossless round trips."""

from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    frame,
    generate_text,
    with_conflicting_columns,
)
from unspent.llm import chunks, queries
from unspent.llm.byte_bpe import ByteBpe, decode_documents, encode_documents, read_ranks
from unspent.llm.chunks import SPLIT_PATTERN

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(queries.get_vocabulary_path(queries.BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return ByteBpe(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return build_reference_encoder(ranks, SPLIT_PATTERN)


def build_reference_encoder(ranks, pattern):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode(codec, texts):
    batch = pa.array([text.encode() for text in texts], pa.binary())
    return [ids for part in codec.encode(batch) for ids in part.to_pylist()]


def test_query_matches_tiktoken(spark, corpus_source, corpus_rows, library):
    def get_count_and_digests(text):
        ids = library(text)
        ids_csv = ",".join(map(str, ids))
        return (
            len(ids),
            sha256(ids_csv.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, corpus_source)
    ) == to_sorted_tuples(
        (row["doc_id"], *get_count_and_digests(row["text"] or ""))
        for row in corpus_rows
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("  \n\t\r\x0b\x1c\x85\u00a0\u3000'stlrevmdA1².,@[`{é語👍", max_size=24)
    )
)
def test_chunking_preserves_token_ids(codec, library, texts):
    assert encode(codec, texts) == [library(text) for text in texts]


def test_merges_match_tiktoken_across_piece_lengths(codec, library):
    letters = "".join(filter(str.isalpha, generate_text(2, 12_000)))
    lengths = [*range(1, 70), 127, 128, 129, 511, 512, 513, 2_000, len(letters)]
    texts = [
        (unit * n)[:n]
        for n in lengths
        for unit in (letters[:n], "a", "ab", "語", " ", "=")
    ]
    assert encode(codec, texts) == [library(text) for text in texts]


def test_ties_merge_leftmost_first_and_whole_tokens_take_precedence():
    tokenizer = ByteBpe({**BYTE_RANKS, b"bc": 256, b"aa": 257, b"ab": 258, b"xyz": 259})
    assert encode(tokenizer, ["aaa", "abc", "xyz", "xyzx"]) == [
        [257, 97],
        [97, 256],
        [259],
        [120, 121, 122, 120],
    ]


def test_matches_tiktoken_with_small_slices_full_cache_and_custom_pattern(
    ranks, monkeypatch
):
    monkeypatch.setattr(chunks, "SLICE_BYTES", 40)
    monkeypatch.setattr(chunks, "MEMO_BYTES", 1_000)
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1]] * 2
    for pattern in (SPLIT_PATTERN, r"(\S+) ?|\s"):
        assert encode(ByteBpe(ranks, pattern), texts) == list(
            map(build_reference_encoder(ranks, pattern), texts)
        )


def test_round_trip_restores_text_and_preserves_other_columns(spark, ranks):
    rows = [(1, "héllo wörld"), (1, "héllo wörld"), (None, "no id"), (2, None)]
    encoded = encode_documents(with_conflicting_columns(frame(spark, rows)), ranks)
    decoded = decode_documents(encoded, ranks).select("doc_id", "decoded", "row")
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        (doc_id, (text or "").encode(), "mine") for doc_id, text in rows
    )


def test_null_and_unknown_ids_decode_to_null(spark):
    rows = enumerate([[104, 105], [], None, [104, None], [256], [-1]])
    decoded = decode_documents(
        frame(spark, rows, "n int, ids array<int>"), BYTE_RANKS
    ).orderBy("n")
    assert [row.decoded for row in decoded.collect()] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert encode_documents(frame(spark, []), BYTE_RANKS, decode=True).collect() == []
    with pytest.raises(ValueError, match="256"):
        encode_documents(frame(spark, []), {b"a": 0})
