"""On-disk token id storage, with one zstandard frame per document and a shared trained dictionary.

Short documents have too little redundancy to compress well on their own. The dictionary captures
patterns from across the corpus while still allowing each document to be decompressed independently.

A store consists of three Parquet tables, so Spark can commit the files on any file system:

- `blocks`: about 64 KB of frames per row, in ascending `doc_id` order, with the dictionary's SHA-256
  and an offset index of the frames. Each row's `doc_id` range enables row group pruning.
- `parts`: the global token offset at which each write task's output starts.
- `manifest`: the dictionary, its hash and provenance, and the token id format. It is written last.
"""

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    expr,
    inline,
    length,
    lit,
    raise_error,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from unspent.functions.draws import uniform
from unspent.llm.chunks import TOKEN_ID_DTYPE, ChunkEncoder, cache_per_worker
from unspent.llm.text import encode_utf8

# Limits on the dictionary training sample: document count and bytes per document.
SAMPLE_DOCUMENTS = 1_024
SAMPLE_TEXT_BYTES = 16_384
DICTIONARY_BYTES = 112_640
COMPRESSION_LEVEL = 6

BLOCK_BYTES = 65_536
ROW_GROUP_BYTES = 8 * 2**20
FRAMES_PER_BATCH = 512

# A chunk of this form is a single match of the pre-tokenizer's split pattern.
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
BYTE_TO_CODEPOINT = {
    byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}

BLOCKS_SCHEMA = (
    "part int, block int, first_doc_id long, last_doc_id long, block_tokens long,"
    " dictionary_sha256 string, frames binary,"
    " entries array<struct<doc_id long, start long, n_tokens long, offset int, length int>>"
)
DOCUMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, stored_bytes int, ids binary"
)


class TokenStore(NamedTuple):
    """Reader for a store written by `write_token_store`."""

    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """Return each document's token offset and storage location without reading any frames."""
        location_cols = ("part", "block", "offset", "length", "dictionary_sha256")
        return self._entries().select("doc_id", "start", "n_tokens", *location_cols)

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Read all or selected documents as `doc_id`, `start`, `n_tokens`, `stored_bytes` and `ids`.

        `start` is the total token count of all preceding documents. `ids` holds little-endian
        uint32 values, ready for `numpy.frombuffer`. A corrupt frame or a dictionary mismatch raises
        an error.
        """
        manifest = self.spark.read.parquet(f"{self.path}/manifest").first()
        dictionary = bytes(manifest.dictionary)
        id_type = manifest.id_type

        def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for batch in batches:
                for offset in range(0, len(batch), FRAMES_PER_BATCH):
                    rows = batch.slice(offset, FRAMES_PER_BATCH)
                    decompressed = (
                        codec.decompress(frame.as_py()) for frame in rows["frame"]
                    )
                    ids = [
                        np.frombuffer(data, id_type).astype("<u4").tobytes()
                        for data in decompressed
                    ]
                    yield rows.drop_columns("frame").append_column("ids", pa.array(ids))

        frame_col = when(
            col("dictionary_sha256") == hashlib.sha256(dictionary).hexdigest(),
            substring("frames", col("offset") + 1, col("length")),
        ).otherwise(raise_error(lit(f"{self.path} holds blocks of another dictionary")))
        metadata_cols = (
            "doc_id",
            "start",
            "n_tokens",
            col("length").alias("stored_bytes"),
        )
        frames = self._entries(doc_ids).select(*metadata_cols, frame_col.alias("frame"))
        return frames.mapInArrow(decompress, DOCUMENTS_SCHEMA)

    def _entries(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        blocks = self.spark.read.schema(BLOCKS_SCHEMA).parquet(f"{self.path}/blocks")
        if doc_ids:
            blocks = blocks.where(_build_pushdown_filter(sorted(doc_ids)))
        # Small enough to broadcast: two numbers per write task.
        parts = broadcast(self.spark.read.parquet(f"{self.path}/parts"))
        entries = blocks.join(parts, "part").select("*", inline("entries"))
        entries = entries.withColumn("start", expr("part_start + start"))
        return (
            entries
            if doc_ids is None
            else entries.where(col("doc_id").isin(list(doc_ids)))
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    eos_token_id: int,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> TokenStore:
    """Tokenize each `text` in full, append `eos_token_id` and write the ids to a new directory.

    `tokenizer_file` is a JSON file in the `tokenizers` library format. The tokenizer adds no special
    tokens and treats special token strings in the input as ordinary text. A null or empty text
    yields only the EOS token. Every row is stored, including duplicates. Rows are ordered by
    `doc_id`, nulls last, with ties broken by text hash.

    The dictionary is trained on at most `sample_documents` short documents, sampled by hash. The
    sample affects only file size. If it is too small to train on, its raw token ids are used as the
    dictionary. The manifest records whether training succeeded in `dictionary_trained` and the
    sample count in `dictionary_samples`. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(
        eos_token_id, *Tokenizer.from_str(definition).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 2**16 else "<u4"
    get_encoder = cache_per_worker(spark, _build_chunk_encoder, definition)

    def encode_texts(texts: pa.Array) -> Iterator[bytes]:
        eos_bytes = np.array(eos_token_id, id_type).tobytes()
        for token_lists in get_encoder().encode(texts):
            ids = token_lists.values.to_numpy().astype(id_type)
            for start, end in pairwise(token_lists.offsets.to_numpy()):
                yield ids[start:end].tobytes() + eos_bytes

    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    samples = _sample_encoded_documents(texts, encode_texts, sample_documents)
    dictionary, is_trained = _train_dictionary(samples)
    _write_blocks(
        texts, f"{path}/blocks", encode_texts, dictionary, np.dtype(id_type).itemsize
    )

    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    tokens_per_part = blocks.groupBy("part").agg(F.sum("block_tokens").alias("tokens"))
    part_start = expr("sum(tokens) OVER (ORDER BY part) - tokens AS part_start")
    tokens_per_part.select("part", part_start).write.parquet(f"{path}/parts")

    manifest = {
        "dictionary": dictionary,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "dictionary_trained": is_trained,
        "dictionary_samples": len(samples),
        "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
        "id_type": id_type,
        "end_id": eos_token_id,
    }
    manifest_cols = (lit(value).alias(name) for name, value in manifest.items())
    spark.range(1, numPartitions=1).select(*manifest_cols).write.parquet(
        f"{path}/manifest"
    )
    return TokenStore(spark, path)


def _build_pushdown_filter(doc_ids: Sequence[int]) -> str:
    """Build a block predicate, as a balanced OR tree, that Parquet can check against statistics."""
    if len(doc_ids) == 1:
        return (
            f"(first_doc_id <= {int(doc_ids[0])} AND last_doc_id >= {int(doc_ids[0])})"
        )
    mid = len(doc_ids) // 2
    return f"({_build_pushdown_filter(doc_ids[:mid])} OR {_build_pushdown_filter(doc_ids[mid:])})"


def _build_chunk_encoder(definition: str) -> ChunkEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    uses_default_split = _uses_default_split_pattern(json.loads(definition))

    def encode(chunk: str) -> list[int]:
        # Fast path: pre-tokenization dominates the library's runtime, and a plain word can skip it.
        if uses_default_split and LATIN_WORD.fullmatch(chunk):
            byte_level_text = (
                chunk.encode().decode("latin-1").translate(BYTE_TO_CODEPOINT)
            )
            return [token.id for token in model.tokenize(byte_level_text)]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return ChunkEncoder(
        lambda chunks: [np.array(encode(c), TOKEN_ID_DTYPE).tobytes() for c in chunks],
        uses_default_split,
    )


def _uses_default_split_pattern(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _sample_encoded_documents(
    texts: DataFrame,
    encode_texts: Callable[[pa.Array], Iterator[bytes]],
    sample_documents: int,
) -> list[bytes]:
    @arrow_udf("binary")
    def encode_batch(batch: pa.Array) -> pa.Array:
        return pa.array(encode_texts(batch), pa.binary())

    short_texts = texts.where(length("text") <= SAMPLE_TEXT_BYTES)
    sampled = (
        short_texts.withColumn("draw", uniform(0, "doc_id"))
        .where(col("draw") < 2 * sample_documents / max(1, short_texts.count()))
        .orderBy("draw", "text")
        .limit(sample_documents)
    )
    return [
        bytes(sample) for (sample,) in sampled.select(encode_batch("text")).collect()
    ]


def _train_dictionary(samples: list[bytes]) -> tuple[bytes, bool]:
    """Return the compression dictionary and whether training succeeded."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Too few samples to train on, so use them directly as a raw content dictionary.
        return bytes(8) + b"".join(samples)[:DICTIONARY_BYTES], False
    return dictionary.as_bytes(), True


def _write_blocks(
    texts: DataFrame,
    path: str,
    encode_texts: Callable[[pa.Array], Iterator[bytes]],
    dictionary: bytes,
    bytes_per_token: int,
) -> None:
    schema = to_arrow_schema(StructType.fromDDL(BLOCKS_SCHEMA))
    digest = hashlib.sha256(dictionary).hexdigest()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        frames = (
            (doc_id, len(ids) // bytes_per_token, codec.compress(ids))
            for batch in batches
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode_texts(batch["text"])
            )
        )
        metadata = {
            "part": TaskContext.get().partitionId(),
            "dictionary_sha256": digest,
        }
        for block_idx, block in enumerate(_pack_blocks(frames)):
            yield pa.RecordBatch.from_pylist(
                [{**metadata, "block": block_idx, **block}], schema
            )

    sort_cols = (asc_nulls_last("doc_id"), "text_hash")
    partitioned = texts.withColumn("text_hash", xxhash64("text")).repartitionByRange(
        *sort_cols
    )
    blocks = partitioned.sortWithinPartitions(*sort_cols).mapInArrow(
        compress, BLOCKS_SCHEMA
    )
    blocks.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def _pack_blocks(frames: Iterable[tuple[int | None, int, bytes]]) -> Iterator[dict]:
    """Pack `(doc_id, n_tokens, frame)` tuples into blocks of concatenated frames with an index."""

    def build_block() -> dict:
        non_null_ids = [
            entry["doc_id"] for entry in entries if entry["doc_id"] is not None
        ]
        return {
            "first_doc_id": min(non_null_ids, default=None),
            "last_doc_id": max(non_null_ids, default=None),
            "block_tokens": token_offset - entries[0]["start"],
            "frames": bytes(payload),
            "entries": entries,
        }

    token_offset, entries, payload = 0, [], bytearray()
    for doc_id, n_tokens, frame in frames:
        byte_range = {"offset": len(payload), "length": len(frame)}
        entries.append(
            {
                "doc_id": doc_id,
                "start": token_offset,
                "n_tokens": n_tokens,
                **byte_range,
            }
        )
        payload += frame
        token_offset += n_tokens
        if len(payload) >= BLOCK_BYTES:
            yield build_block()
            entries, payload = [], bytearray()
    if entries:
        yield build_block()
