"""Test the token store against the tokenizers library, including lookups by document id."""

import hashlib
import shutil
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.corpus import (
    to_sorted_tuples,
    frame,
    generate_text,
    with_conflicting_columns,
)
from unspent.llm import queries
from unspent.llm.token_store import (
    COMPRESSION_LEVEL,
    SAMPLE_TEXT_BYTES,
    TokenStore,
    write_token_store,
)


def build_reference_encoder(vocabulary_name, eos_token_id):
    tokenizer = Tokenizer.from_file(str(queries.get_vocabulary_path(vocabulary_name)))
    tokenizer.encode_special_tokens = True

    def encode(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, eos_token_id], "<u4")

    return encode


@pytest.fixture(scope="module")
def wanted_ids(corpus_rows):
    encode = build_reference_encoder(queries.STORE_TOKENIZER, queries.EOS_TOKEN_ID)
    return dict(sorted((row["doc_id"], encode(row["text"])) for row in corpus_rows))


@pytest.fixture(scope="module")
def written(spark, corpus_source, tmp_path_factory):
    """Write the sample corpus using multiple tasks and return the token store and query rows."""
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return (
        TokenStore(spark, path),
        queries.stored_token_ids(session, corpus_source, path).collect(),
    )


def test_stored_token_ids_match_tokenizers_library(written, wanted_ids):
    start_offsets = np.cumsum([0, *map(len, wanted_ids.values())]).tolist()
    assert to_sorted_tuples(row[:4] for row in written[1]) == to_sorted_tuples(
        (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        for start, (doc_id, ids) in zip(start_offsets, wanted_ids.items())
    )


def test_reads_individual_documents_through_index(written, wanted_ids):
    store, doc_ids = written[0], [-1, 0, 77, 199]
    actual_df = store.read([*doc_ids, 10**12]).select("doc_id", "ids")
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        (doc_id, wanted_ids[doc_id].tobytes()) for doc_id in doc_ids
    )
    assert store.read([]).collect() == []
    index_entries = store.index().orderBy("part", "block", "offset").collect()
    assert [entry.doc_id for entry in index_entries] == list(wanted_ids)
    assert index_entries[-1].part > 0


def test_files_are_readable_without_spark_and_dictionary_improves_compression(
    written, wanted_ids
):
    (manifest,) = pq.read_table(f"{written[0].path}/manifest").to_pylist()
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(manifest["dictionary"])
    )
    stored_bytes = bytes_without_dictionary = 0
    for block in pq.read_table(f"{written[0].path}/blocks").to_pylist():
        assert (
            block["dictionary_sha256"]
            == hashlib.sha256(manifest["dictionary"]).hexdigest()
        )
        for entry in block["entries"]:
            data = decompressor.decompress(
                block["frames"][entry["offset"] :][: entry["length"]]
            )
            assert (
                np.frombuffer(data, manifest["id_type"]) == wanted_ids[entry["doc_id"]]
            ).all()
            stored_bytes += entry["length"]
            bytes_without_dictionary += len(zstandard.compress(data, COMPRESSION_LEVEL))
    assert stored_bytes < 0.9 * bytes_without_dictionary


def test_long_documents_do_not_reduce_dictionary_sample_size(spark, tmp_path):
    texts = [generate_text(n, 200) for n in range(40)] + [
        "long " * (SAMPLE_TEXT_BYTES // 5 + 1)
    ] * 1_000
    vocabulary_path = queries.get_vocabulary_path(queries.STORE_TOKENIZER)
    write_token_store(
        frame(spark, enumerate(texts)),
        str(tmp_path),
        vocabulary_path,
        2,
        sample_documents=32,
    )
    (manifest,) = pq.read_table(tmp_path / "manifest").to_pylist()
    # Only a trained dictionary has a nonzero id.
    assert zstandard.ZstdCompressionDict(manifest["dictionary"]).dict_id() != 0
    assert (manifest["dictionary_trained"], manifest["dictionary_samples"]) == (
        True,
        32,
    )


@pytest.mark.parametrize("short", [[], ["Too little to train on"]])
def test_untrained_dictionary_is_recorded_and_preserves_token_ids(
    spark, tmp_path, short
):
    texts = [*short, "long " * SAMPLE_TEXT_BYTES]
    vocabulary_path = queries.get_vocabulary_path(queries.STORE_TOKENIZER)
    store = write_token_store(
        frame(spark, enumerate(texts)), str(tmp_path), vocabulary_path, 2
    )
    (manifest,) = pq.read_table(tmp_path / "manifest").to_pylist()
    assert (manifest["dictionary_trained"], manifest["dictionary_samples"]) == (
        False,
        len(short),
    )
    encode = build_reference_encoder(queries.STORE_TOKENIZER, 2)
    expected = enumerate(encode(text).tobytes() for text in texts)
    assert to_sorted_tuples(store.read().select("doc_id", "ids")) == to_sorted_tuples(
        expected
    )


def test_low_code_points_match_tokenizers_library_in_any_position(spark, tmp_path):
    texts = [f"{c}a b{c}c {c} {c}{c}'s\n{c}.{c}" for c in map(chr, range(0x300))]
    vocabulary_path = queries.get_vocabulary_path(queries.STORE_TOKENIZER)
    store = write_token_store(
        frame(spark, enumerate(texts)), str(tmp_path), vocabulary_path, 0
    )
    encode = build_reference_encoder(queries.STORE_TOKENIZER, 0)
    expected = enumerate(encode(text).tobytes() for text in texts)
    assert to_sorted_tuples(store.read().select("doc_id", "ids")) == to_sorted_tuples(
        expected
    )


def test_edge_case_rows_with_32_bit_token_ids_and_alternate_tokenizer(spark, tmp_path):
    rows = [(None, "No id"), (2, "Twice over"), (-7, None), (2, "Twice over")]
    docs_df = with_conflicting_columns(frame(spark, rows))
    vocabulary_name = "word_bpe_49k.json"
    store = write_token_store(
        docs_df, str(tmp_path), queries.get_vocabulary_path(vocabulary_name), 70_000
    )
    encode = build_reference_encoder(vocabulary_name, 70_000)
    assert [
        (r.doc_id, r.start, r.ids) for r in store.read().orderBy("start").collect()
    ] == [
        (doc_id, start, encode(text).tobytes())
        for start, (doc_id, text) in zip(
            [0, 1, 4, 7], [rows[2], rows[1], rows[3], rows[0]]
        )
    ]


def test_empty_store_rejects_overwrite_and_blocks_with_mismatched_dictionary(
    spark, tmp_path, written
):
    write_args = (
        str(tmp_path),
        queries.get_vocabulary_path(queries.STORE_TOKENIZER),
        2,
    )
    store = write_token_store(frame(spark, []), *write_args)
    assert store.read().collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_store(frame(spark, []), *write_args)
    for table in ("blocks", "parts"):
        shutil.copytree(
            f"{written[0].path}/{table}", tmp_path / table, dirs_exist_ok=True
        )
    with pytest.raises(Exception, match="another dictionary"):
        store.read().collect()
