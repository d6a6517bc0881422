"""Tokenization that encodes each distinct word once instead of at every occurrence.

A byte-level tokenizer splits a text by `SPLIT_PATTERN` and encodes each match independently. Many
split points can be detected from two adjacent ASCII bytes. Splitting a whole Arrow buffer at those
points yields word-sized chunks whose concatenated token IDs are exactly those of the full text.
"""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")

# The split pattern of GPT-2, which most byte-level vocabularies share.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-worker limits on the text encoded per batch and on the size of the chunk cache.
SLICE_BYTES = 3 * 2**20
MEMO_BYTES = 48 * 2**20

TOKEN_ID_DTYPE = np.dtype("<i4")


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *arguments: object
) -> Callable[[], Built]:
    """Return a getter for use in tasks that caches `build(*arguments)` in each Python worker."""
    # Workers reuse a broadcast value across tasks, so anything stored in it is reused too.
    cache = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Built:
        if "built" not in cache.value:
            cache.value["built"] = build(*cache.value["arguments"])
        return cache.value["built"]

    return get_or_build


class ChunkEncoder:
    """Tokenizes texts chunk by chunk, caching the token IDs of distinct chunks.

    `encode_chunks` must return the token IDs of each string as `TOKEN_ID_DTYPE` bytes. For a
    tokenizer that does not split by `SPLIT_PATTERN`, set `cut=False` to make each text one chunk.
    """

    def __init__(
        self, encode_chunks: Callable[[list[str]], list[bytes]], cut: bool = True
    ):
        self._encode_chunks = encode_chunks
        self._cut = cut
        self._memo = pa.schema(
            {"chunk": pa.large_binary(), "ids": pa.binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token IDs of non-null UTF-8 texts in order, in batches of a few MB of text."""
        offsets, data = _get_offsets_and_bytes(texts)
        start = 0
        while start < len(texts):
            end = min(
                np.searchsorted(offsets, offsets[start] + SLICE_BYTES), len(texts)
            )
            slice_offsets = offsets[start : end + 1]
            yield self._encode_slice(
                slice_offsets - slice_offsets[0],
                data[slice_offsets[0] : slice_offsets[-1]],
            )
            start = end
            pa.default_memory_pool().release_unused()

    def _encode_slice(self, text_offsets: np.ndarray, data: np.ndarray) -> pa.ListArray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cut:
            is_boundary[1:-1] = _find_safe_splits(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        )
        chunks = chunks.dictionary_encode()
        id_offsets, ids = _get_offsets_and_bytes(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        offsets = (
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.view(TOKEN_ID_DTYPE)
        )

    def _ids_of(self, unique_chunks: pa.Array) -> pa.Array:
        indices = pc.index_in(self._memo["chunk"], unique_chunks)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(indices.is_valid())
        misses = np.delete(np.arange(len(unique_chunks)), hits)
        new_chunks = unique_chunks.take(misses)
        decoded = [
            c.decode(errors="replace")
            for c in new_chunks.to_numpy(zero_copy_only=False)
        ]
        new_ids = pa.array(self._encode_chunks(decoded), pa.binary())
        # Frequent chunks appear early, so a full cache stops growing and needs no eviction.
        if len(misses) and self._memo.get_total_buffer_size() < MEMO_BYTES:
            new_entries = pa.table({"chunk": new_chunks, "ids": new_ids})
            self._memo = pa.concat_tables([self._memo, new_entries])
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.append(hits, misses).argsort()
        )


def _get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return offsets, np.frombuffer(data or b"", np.uint8)


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that `SPLIT_PATTERN` splits in any context."""
    is_visible = (data > 32) & (data < 127)
    is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    is_control_space = (data >= 9) & (data <= 13)
    is_space = is_control_space | (data == 32)
    splits = is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
    splits |= is_visible[:-1] & is_space[1:]
    # The last whitespace character before a word is matched with that word or on its own.
    splits[:-1] |= is_space[1:-1] & is_visible[2:]
    splits |= is_control_space[:-1] & is_visible[1:]
    return splits
