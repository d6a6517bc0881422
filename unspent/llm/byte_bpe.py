"""Byte-level BPE encoding and decoding, with merges vectorized over padded NumPy matrices.

The pieces in a batch are bucketed by length, and each bucket is a matrix with one piece per row.
Each iteration merges the leftmost lowest-rank pair in every row, drops finished rows and shrinks
the matrix by one column. Ranks are looked up in a hash table of id pairs. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from unspent.llm.chunks import (
    TOKEN_ID_DTYPE,
    SPLIT_PATTERN,
    ChunkEncoder,
    cache_per_worker,
)
from unspent.llm.frames import pack_columns, unpack_columns
from unspent.llm.text import encode_utf8

# Sentinel used for row padding and as the rank of a pair that cannot be merged.
NO_RANK = np.iinfo(TOKEN_ID_DTYPE).max

# A matrix needs one iteration per merge, so the rare longer pieces are merged with a heap instead.
PADDED_WIDTHS = (4, 8, 12, 16, 24, 32, 48, 64, 128, 256, 512)
MAX_CELLS = 2**18


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file with one base64 token and its rank (the token id) per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each full `text` into `ids`. If `decode` is set, also add their bytes as `decoded`.

    Each match of `pattern` is encoded separately, with no special tokens. Null or empty text
    produces no ids. Rows are encoded independently, so duplicates are preserved.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, ByteBpe, _validate_ranks(ranks), pattern
    )
    fields = {"ids": "array<int>", **({"decoded": "binary"} if decode else {})}

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for ids in get_codec().encode(texts):
                results = [ids, get_codec().decode(ids)] if decode else [ids]
                yield pa.StructArray.from_arrays(results, list(fields))

    return unpack_columns(
        pack_columns(docs, result=encode_udf(encode_utf8("text"))).select(
            "row", "result.*"
        ),
        *fields,
    )


def decode_documents(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `ids` to bytes as `decoded`, which is null if `ids` is null or has an unknown id."""
    get_codec = cache_per_worker(docs.sparkSession, ByteBpe, _validate_ranks(ranks))

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return docs.withColumn("decoded", decode_udf("ids"))


def _validate_ranks(ranks: Mapping[bytes, int]) -> dict[bytes, int]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    return dict(ranks)


class MergeRankTable:
    """Linear-probing hash table that maps a pair of token ids to the merged token's rank."""

    _FIBONACCI = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        keys = np.array(list(merges), np.int64)
        values = np.array(list(merges.values()), TOKEN_ID_DTYPE)
        self._bits = len(merges).bit_length() + 2
        self._keys = np.full(2**self._bits, -1, np.int64)
        self._ranks = np.full(2**self._bits, NO_RANK, TOKEN_ID_DTYPE)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `NO_RANK` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = self._next(slots[pending])
        return self._ranks[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * self._FIBONACCI >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self._keys)


class ByteBpe:
    """Encoder and decoder for a single vocabulary, operating on a task's Arrow batches."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._pairs = MergeRankTable(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], TOKEN_ID_DTYPE
        )
        tokens = {rank: token for token, rank in ranks.items()}
        # All unknown ids map to the last entry, which is null.
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary()
        )
        self._chunks = ChunkEncoder(self._encode_chunks, cut=pattern == SPLIT_PATTERN)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield token ids for non-null texts in input order, a few megabytes of text at a time."""
        return self._chunks.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self._tokens) - 1
        flat_ids = ids.values.fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
        return pc.if_else(ids.is_valid(), joined, None)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        chunk_pieces = [
            [match[0].encode() for match in self._pattern.finditer(text)]
            for text in chunks
        ]
        ids, piece_offsets = self._encode_pieces(
            [piece for pieces in chunk_pieces for piece in pieces]
        )
        offsets = (
            piece_offsets[np.cumsum([0, *map(len, chunk_pieces)])]
            * TOKEN_ID_DTYPE.itemsize
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each piece's offsets into it."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.append(0, np.cumsum(lengths))
        byte_ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        # A piece never has more ids than bytes, so its ids can be written at its byte offset.
        ids = np.full(len(byte_ids), NO_RANK, TOKEN_ID_DTYPE)
        piece_ranks = np.array(
            [self._ranks.get(piece, NO_RANK) for piece in pieces], TOKEN_ID_DTYPE
        )
        ids[starts[:-1][piece_ranks != NO_RANK]] = piece_ranks[piece_ranks != NO_RANK]
        buckets = np.where(
            piece_ranks == NO_RANK, np.searchsorted(PADDED_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(PADDED_WIDTHS):
            bucket_rows = np.flatnonzero(buckets == bucket)
            for batch_start in range(0, len(bucket_rows), MAX_CELLS // width):
                rows = bucket_rows[batch_start : batch_start + MAX_CELLS // width]
                mask = np.arange(width) < lengths[rows, None]
                positions = (starts[rows, None] + np.arange(width))[mask]
                matrix = np.full(mask.shape, NO_RANK, TOKEN_ID_DTYPE)
                matrix[mask] = byte_ids[positions]
                ids[positions] = self._merge_rows(matrix)[mask]
        for row in np.flatnonzero(buckets == len(PADDED_WIDTHS)):
            merged = self._merge_long(pieces[row])
            ids[starts[row] : starts[row] + len(merged)] = merged
        token_positions = np.flatnonzero(ids != NO_RANK)
        return ids[token_positions], np.searchsorted(token_positions, starts)

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply all merges to each row and return a right-padded matrix of the same shape."""
        merged = np.full_like(matrix, NO_RANK)
        rows = np.arange(len(matrix))
        # Pad both ends so that every merged token has two neighbours.
        tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=NO_RANK)
        ranks = self._pairs.lookup(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), pos]
            done = min_rank == NO_RANK
            merged[rows[done], : tokens.shape[1] - 2] = tokens[done, 1:-1]
            rows = rows[~done]
            pos = pos[~done]
            min_rank = min_rank[~done]
            tokens = _delete_cell_per_row(tokens[~done], pos)
            ranks = _delete_cell_per_row(ranks[~done], pos)
            row_idx = np.arange(len(rows))
            tokens[row_idx, pos] = min_rank
            ranks[row_idx, pos - 1] = self._pairs.lookup(
                tokens[row_idx, pos - 1], min_rank
            )
            ranks[row_idx, pos] = self._pairs.lookup(min_rank, tokens[row_idx, pos + 1])
        return merged

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a long piece with a heap in O(n log n), in the same order as `_merge_rows`."""
        size = len(piece)
        # Indexed by a token's start offset: its end offset and the previous token's start offset.
        token_ends = dict(enumerate(range(1, size + 1)))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            end = token_ends.get(token_ends.get(start))
            if end and piece[start:end] in self._ranks:
                heapq.heappush(heap, (self._ranks[piece[start:end]], start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if token_ends.get(token_ends.get(start)) == end:
                del token_ends[token_ends[start]]
                token_ends[start], prev_starts[end] = end, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [self._ranks[piece[start:end]] for start, end in token_ends.items()]


def _delete_cell_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Remove the cell at `columns[i]` from each row i, shifting later cells left."""
    is_before = np.arange(matrix.shape[1] - 1) < columns[:, None]
    return np.where(is_before, matrix[:, :-1], matrix[:, 1:])
