"""Distributed n-gram counting and lookup.

Shuffling one row per n-gram would take ten times the size of the text. Instead, each block of documents
deduplicates its n-grams and emits one row per shard, with that shard's n-grams packed as varints.
Shards are range-partitioned by the hash of the whole n-gram, so even the most frequent word or passage
adds at most one entry per block to its shard.

Counted n-grams stay packed, one row per shard. A requester (`asker`), either a block or a shard of longer
n-grams, sends the hashes to look up. Responses hold only the values, in request order.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetpulse.llm.documents import text_bytes
from fleetpulse.llm.workers import split_into_blocks, offsets, to_python_objects

# End-of-text token. It also precedes the first word, as its left context.
BOUNDARY = 0
# Target number of n-grams held in memory per shard.
SHARD_GRAMS = 1_000_000
LOOKUP_REQUEST_SCHEMA = "asker long, n long, shard long, keys binary"

# Values processed per chunk, sized so that intermediate results stay in the CPU cache.
_CHUNK_SIZE = 1 << 15
_PACKING_CHUNKS = 8
_MIN_HASH_CODE = 1 << 62
_EIGHT_SPACES = np.uint64(0x2020202020202020)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_columns(n: int) -> list[str]:
    return [f"w{position}" for position in range(1, n + 1)]


def choose_shard_count(rows: DataFrame, grams: int) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, -(-grams // SHARD_GRAMS)
    )


class Wave(NamedTuple):
    """One of several sequential shuffles that an exchange is split into to reduce peak disk usage."""

    number: int
    among: int

    def takes(self, ids: np.ndarray | Column) -> np.ndarray | Column:
        return ids % self.among == self.number


def waves(count: int) -> list[Wave]:
    return [Wave(number, count) for number in range(count)]


class KeyIndex:
    """Hash index over distinct 64-bit keys: about two memory reads per lookup, versus twenty for binary search."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys * _MULTIPLIER
        self._bits = len(keys).bit_length() + 1
        self._rows = np.full(1 << self._bits, -1, np.int32)
        slots = self._slots(self._keys)
        rows = np.arange(len(keys), dtype=np.int32)
        self._rows[slots] = rows
        self._displaced = np.flatnonzero(self._rows[slots] != rows)
        self._others = (
            KeyIndex(self._keys[self._displaced]) if len(self._displaced) else None
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 64 - self._bits).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is not found."""
        keys = keys * _MULTIPLIER
        rows = self._rows[self._slots(keys)].astype(np.int64)
        if len(self._keys):
            misses = np.flatnonzero((rows >= 0) & (self._keys[rows] != keys))
            rows[misses] = (
                np.append(self._displaced, -1)[self._others.find(keys[misses])]
                if self._others
                else -1
            )
        return rows


class WordCodes:
    """Maps each word to an integer code: its rank if it is in `frequent_hashes`, otherwise a 63-bit hash.

    Ranks only save space. No word is dropped or mapped to a shared out-of-vocabulary code.
    """

    def __init__(self, frequent_hashes: Sequence[int] | np.ndarray = ()):
        self._hashes = np.concatenate(
            ([BOUNDARY], np.asarray(frequent_hashes, np.int64))
        ).astype(np.uint64)

    @cached_property
    def _ranks(self) -> KeyIndex:
        return KeyIndex(self._hashes)

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Encode the ASCII-lowercased words of UTF-8 texts, with boundary tokens around each text."""
        tokens = self._encode(texts)
        # Arrow's pool would otherwise retain the tokenization memory, where NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
        return tokens

    def _encode(self, texts: pa.Array) -> np.ndarray:
        # Build the index first. Allocating it later would stop the process from releasing the tokenization memory.
        index = self._ranks
        words, indices, text_bounds = _tokenize(texts)
        hashes = (
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)) >> 1
            | _MIN_HASH_CODE
        )
        ranks = index.find(hashes)
        codes = np.where(ranks < 0, hashes, ranks.view(np.uint64))
        return np.insert(codes[indices], text_bounds, BOUNDARY)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a dictionary of ASCII-lowercased words, each token's index into it, and each text's token offsets.

    Words of up to eight bytes are compared as integers and deduplicated in the dictionary.
    """
    chars = _lowercase_and_pad(texts)
    edges = np.flatnonzero(
        np.diff(
            (chars == 32) | (chars >= 9) & (chars <= 13), prepend=True, append=False
        )
    )
    representatives, indices = _factorize(
        _encode_short_words(chars, edges[:-1:2], edges[1::2])
    )
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(chars)]
    words_and_separators = pa.Array.from_buffers(
        pa.large_binary(), len(edges) - 1, buffers
    )
    text_bounds = (
        np.searchsorted(edges, offsets(pc.binary_length(texts).to_numpy() + 1), "right")
        // 2
    )
    return (
        to_python_objects(words_and_separators.take(2 * representatives)),
        indices,
        text_bounds,
    )


def _lowercase_and_pad(texts: pa.Array) -> np.ndarray:
    """Concatenate the ASCII-lowercased texts as bytes, with a space around each and eight more at the end."""
    lowercased = pc.ascii_lower(
        texts.view(pa.string() if texts.type == pa.binary() else pa.large_string())
    )
    return np.frombuffer(
        b" ".join([b"", *to_python_objects(lowercased.view(texts.type)), b" " * 8]),
        np.uint8,
    )


def _encode_short_words(
    chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Encode each word of up to eight bytes as a unique integer, and longer words as 0."""
    byte_windows = np.ndarray(len(chars) - 7, "<u8", chars, strides=1)
    codes = np.empty(len(starts), np.uint64)
    for chunk in _chunk_slices(len(starts)):
        pad = 8 - (ends[chunk] - starts[chunk])
        # A word can contain a zero byte but never a space, so XOR swaps the two before zero-padding.
        codes[chunk] = (
            (byte_windows[starts[chunk]] ^ _EIGHT_SPACES)
            << (8 * pad & 63).view(np.uint64)
        ) * (pad >= 0)
    return codes


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative row per group of equal values, and each row's group. Every 0 gets its own group."""
    encoded = pa.array(values).dictionary_encode()
    zero_rows = np.flatnonzero(values == 0)
    groups = encoded.indices.to_numpy().copy()
    representatives = np.empty(len(encoded.dictionary), np.int32)
    representatives[groups] = np.arange(len(groups), dtype=np.int32)
    groups[zero_rows] = len(representatives) + np.arange(len(zero_rows))
    return np.concatenate((representatives, zero_rows)), groups


def _chunk_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNK_SIZE) for start in range(0, length, _CHUNK_SIZE)
    )


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode values as LEB128 varints, with one binary per slice between consecutive `bounds`."""
    parts = [np.empty(0, np.uint8)]
    byte_offsets = np.zeros(len(bounds), np.int64)
    size = 0
    for chunk in _chunk_slices(len(values)):
        part, starts = _pack_chunk(values[chunk])
        in_chunk = slice(*np.searchsorted(bounds, (chunk.start, chunk.stop), "right"))
        byte_offsets[in_chunk] = size + starts[bounds[in_chunk] - chunk.start]
        parts.append(part)
        size += len(part)
    return to_binary_array(np.concatenate(parts), byte_offsets)


def _pack_chunk(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the varint bytes of a chunk of values, and the values' byte offsets."""
    sizes = np.ones(len(values), np.uint8)
    rows = slice(None)
    byte_planes = []
    while len(values):
        has_more = values > 127
        byte_planes.append(
            (
                len(byte_planes),
                rows,
                values.astype(np.uint8) | has_more.view(np.uint8) * 128,
            )
        )
        sizes[rows] += has_more.view(np.uint8)
        rows, values = _compact_active_rows(has_more, rows, values)
        values = values >> 7
    starts = offsets(sizes)
    packed = np.empty(starts[-1] + len(byte_planes), np.uint8)
    # Write the last bytes first, so that anything written past a value's end is overwritten by the next values.
    for position, rows, plane in reversed(byte_planes):
        packed[position:][starts[:-1][rows]] = plane
    return packed[: starts[-1]], starts


def unpack(payloads: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode binaries produced by `pack` into one flat array."""
    packed = from_binary_array(payloads, np.uint8)
    starts = np.flatnonzero(np.concatenate(([True], packed < 128)))[:-1]
    # Reuse the buffer: each decoded value overwrites its start offset.
    values = starts.view(np.uint64)
    for chunk in _chunk_slices(len(starts)):
        values[chunk] = _unpack_chunk(packed, starts[chunk])
    return values


def _unpack_chunk(packed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    byte = packed.take(starts)
    values = (byte & 127).astype(np.uint64)
    rows = slice(None)
    position = 1
    while (has_more := byte > 127).any():
        rows, starts, has_more = _compact_active_rows(has_more, rows, starts, has_more)
        byte = packed[position:].take(starts, mode="clip") * has_more.view(np.uint8)
        values[rows] |= (byte & 127).astype(np.uint64) << 7 * position
        position += 1
    return values


def _compact_active_rows(
    is_active: np.ndarray, rows: np.ndarray | slice, *columns: np.ndarray
) -> tuple:
    """Drop finished rows once few rows remain active. Until then it is cheaper to keep processing them."""
    if np.count_nonzero(is_active) > len(is_active) // 6:
        return rows, *columns
    active = np.flatnonzero(is_active)
    return active if isinstance(rows, slice) else rows[active], *(
        column[active] for column in columns
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each slice between consecutive `bounds`."""
    byte_offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary_array(payloads: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """Convert the output of `to_binary_array` back to a flat array of dtype `kind`, skipping nulls."""
    return np.frombuffer(b"".join(to_python_objects(payloads.drop_null())), kind)


def pack_single_binary(values: np.ndarray) -> pa.Array:
    """Pack all values into a single binary."""
    return pack(values, np.array([0, len(values)]))


def keys_of(grams: np.ndarray) -> np.ndarray:
    """Hash each row of word codes to the 64-bit key used to sort and look up the n-gram."""
    keys = np.ones(len(grams), np.uint64)
    for chunk in _chunk_slices(len(keys)):
        chunk_keys = keys[chunk]
        for words in grams[chunk].T:
            chunk_keys += words
            chunk_keys *= _MULTIPLIER
            chunk_keys ^= chunk_keys >> 32
            chunk_keys *= _MULTIPLIER
    return keys


def ngram_windows(tokens: np.ndarray, n: int) -> np.ndarray:
    """Return a sliding-window view of the n-gram ending at each token."""
    padded = np.concatenate((np.full(n - 1, BOUNDARY, np.uint64), tokens))
    return np.lib.stride_tricks.sliding_window_view(padded, n)


def take_ngrams(grams: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return `grams[rows]`, several times faster than indexing directly."""
    selected = np.empty((len(rows), grams.shape[1]), grams.dtype)
    for chunk in _chunk_slices(len(rows)):
        for position, words in enumerate(grams.T):
            selected[chunk, position] = words[rows[chunk]]
    return selected


class ShardedNgrams:
    """Deduplicated n-grams, partitioned by shard.

    Partitioning is deterministic, whether it covers all shards or only those of one `wave`.
    """

    def __init__(self, grams: np.ndarray, shards: int, wave: Wave | None = None):
        keys = keys_of(grams)
        self._order, keys = _sort_by_key(keys, _rows_in_wave(keys, shards, wave))
        self._firsts = _run_starts(keys)
        self._keys = keys[self._firsts]
        self._grams = grams
        self.shards, self.cuts = _shard_boundaries(self._keys, shards)

    @property
    def repeats(self) -> np.ndarray:
        return np.diff(self._firsts, append=len(self._order))

    def parcels(self) -> dict[str, pa.Array | np.ndarray]:
        """Return the `shard` and packed `grams` columns, with one row per non-empty shard."""
        # Unpacked n-grams need several times the memory, so process a few shards at a time.
        chunk_bounds = np.linspace(0, len(self.shards), _PACKING_CHUNKS + 1).astype(int)
        packed = [
            self._packed(self.cuts[first : last + 1])
            for first, last in pairwise(chunk_bounds)
        ]
        return {"shard": self.shards, "grams": pa.concat_arrays(packed)}

    def _packed(self, bounds: np.ndarray) -> pa.Array:
        words = take_ngrams(
            self._grams, self._order[self._firsts[bounds[0] : bounds[-1]]]
        )
        return pack(words.ravel(), (bounds - bounds[0]) * words.shape[1])

    def questions(self, asker: int) -> dict[str, pa.Array | np.ndarray]:
        """Return the `LOOKUP_REQUEST_SCHEMA` columns, with one row per non-empty shard."""
        return _request_columns(
            asker, self._grams.shape[1], self._keys, self.shards, self.cuts
        )

    def spread(self, ngram_values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct n-gram to one value per input n-gram."""
        expanded = np.empty(
            (len(self._order), *ngram_values.shape[1:]), ngram_values.dtype
        )
        expanded[self._order] = np.repeat(ngram_values, self.repeats, axis=0)
        return expanded

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one per input n-gram, grouped by distinct n-gram."""
        return np.add.reduceat(values[self._order], self._firsts)


def build_lookup_requests(
    asker: int, grams: np.ndarray, shards: int, wave: Wave | None = None
) -> dict:
    """Build the same requests as `ShardedNgrams.questions`, without the cost of tracking input positions."""
    keys = keys_of(grams)
    keys = keys[_rows_in_wave(keys, shards, wave)]
    keys.sort()
    keys = keys[_run_starts(keys)]
    return _request_columns(
        asker, grams.shape[1], keys, *_shard_boundaries(keys, shards)
    )


def _request_columns(
    asker: int, n: int, keys: np.ndarray, shards: np.ndarray, bounds: np.ndarray
) -> dict:
    return {
        "asker": np.full(len(shards), asker),
        "n": np.full(len(shards), n),
        "shard": shards,
        "keys": to_binary_array(keys, bounds),
    }


def _sort_by_key(
    keys: np.ndarray, rows: np.ndarray | slice = slice(None)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the selected rows in key order, and the sorted keys.

    Storing the indices in the low bits of the keys and sorting those is much faster than `argsort`,
    which is needed only as a fallback for the rare keys that differ in their low bits alone.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    indexed_keys = keys[rows] & ~index_mask
    indexed_keys |= (
        np.arange(len(keys))[rows] if isinstance(rows, slice) else rows
    ).view(np.uint64)
    indexed_keys.sort()
    indexed_keys &= index_mask
    order = indexed_keys.view(np.int64)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        exact_order = np.argsort(keys, kind="stable")
        return order[exact_order], keys[exact_order]
    return order, keys


def _rows_in_wave(
    keys: np.ndarray, shards: int, wave: Wave | None
) -> np.ndarray | slice:
    """Select the rows whose shard belongs to `wave`."""
    if not wave or wave.among == 1:
        return slice(None)
    shard_mask = wave.takes(np.arange(shards))
    row_mask = np.empty(len(keys), bool)
    for chunk in _chunk_slices(len(keys)):
        row_mask[chunk] = shard_mask.take(_shard_of(keys[chunk], shards))
    return np.flatnonzero(row_mask)


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(shards) >> 32).view(np.int64)


def _shard_boundaries(
    sorted_keys: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty shards and their boundary offsets in `sorted_keys`."""
    min_keys = (
        (np.arange(shards, dtype=np.uint64) << 32) + (shards - 1)
    ) // shards << 32
    bounds = np.append(np.searchsorted(sorted_keys, min_keys), len(sorted_keys))
    non_empty = np.flatnonzero(np.diff(bounds))
    return non_empty, np.append(bounds[non_empty], len(sorted_keys))


def _run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_keys), bool)
    is_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return np.flatnonzero(is_start)


def _single_row_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def count_ngrams(
    docs: DataFrame, codes: Broadcast, order: int, shards: int, min_count: int = 1
) -> DataFrame:
    """Count n-grams of up to `order` tokens within texts, packed into `grams` and `counts` per `n` and `shard`.

    `times` and `types` hold the count-of-counts: `types[i]` distinct n-grams occur `times[i]` times.
    N-grams of two or more tokens with a count below `min_count` appear only in this histogram.
    """

    def count_block(tokens: np.ndarray, n: int) -> pa.RecordBatch:
        sharded = ShardedNgrams(ngram_windows(tokens, n)[1:], shards)
        counts = pack(sharded.repeats, sharded.cuts)
        return pa.record_batch(
            {"n": np.full(len(counts), n), **sharded.parcels(), "counts": counts}
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            yield from map(
                partial(count_block, codes.value.encode(block["text"])),
                range(1, order + 1),
            )

    def aggregate_shard(partial_counts: pa.Table) -> pa.Table:
        n = partial_counts["n"][0].as_py()
        grams, counts = _merge_counts(partial_counts, n)
        is_within_text = (grams[:, 1:-1] != BOUNDARY).all(axis=1)
        frequencies, type_counts = np.unique(counts[is_within_text], return_counts=True)
        retained_rows = np.flatnonzero(
            is_within_text & (counts >= (min_count if n > 1 else 1))
        )
        # Sort by first word so that it can be delta-encoded.
        # Ranks are shifted left, out of the low bits that store the row indices.
        first_word = grams[:, 0]
        retained_rows, _ = _sort_by_key(
            np.where(first_word < _MIN_HASH_CODE, first_word << 32, first_word),
            retained_rows,
        )
        words = take_ngrams(grams, retained_rows).T.copy()
        words[0, 1:] = np.diff(words[0])
        return pa.table(
            {
                "n": [n],
                "shard": partial_counts["shard"][:1],
                "grams": pack_single_binary(words.ravel()),
                "counts": pack_single_binary(counts[retained_rows]),
                "times": pa.array([frequencies], pa.list_(pa.int64())),
                "types": pa.array([type_counts], pa.list_(pa.int64())),
            }
        )

    return (
        docs.select(text_bytes().alias("text"))
        .mapInArrow(count_partition, "n long, shard long, grams binary, counts binary")
        .groupBy("n", "shard")
        .applyInArrow(
            aggregate_shard,
            "n long, shard long, grams binary, counts binary, times array<long>, types array<long>",
        )
    )


def _merge_counts(partial_counts: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge a shard's partial counts into its distinct n-grams and their total counts."""
    grams = unpack(partial_counts["grams"]).reshape(-1, n)
    sort_order, keys = _sort_by_key(keys_of(grams))
    run_starts = _run_starts(keys)
    counts = np.add.reduceat(unpack_counts(partial_counts)[sort_order], run_starts)
    return take_ngrams(grams, sort_order[run_starts]), counts


def unpack_ngrams(shard: pa.Table | pa.RecordBatch, n: int) -> np.ndarray:
    """Decode the word codes in one output row of `count_ngrams`."""
    words = unpack(shard["grams"]).reshape(n, -1)
    np.cumsum(words[0], out=words[0])
    return words.T


def unpack_counts(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode the packed `counts` column into one flat array."""
    return unpack(rows["counts"]).view(np.int64)


def _unpack_sums(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return from_binary_array(rows["sums"], np.float64).reshape(-1, 2)


def unpack_shards(table: DataFrame, n: int) -> DataFrame:
    """Unpack shards to one row per n-gram, with its word codes, `count` and, if present, `sums`."""
    has_sums = "sums" in table.columns

    def unpack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _single_row_batches(batches):
            columns = {
                **dict(zip(word_columns(n), unpack_ngrams(shard, n).T.view(np.int64))),
                "count": unpack_counts(shard),
            }
            if has_sums:
                sums = _unpack_sums(shard).ravel()
                columns["sums"] = pa.ListArray.from_arrays(
                    np.arange(0, len(sums) + 1, 2), sums
                )
            yield pa.record_batch(columns)

    schema = [f"{name} long" for name in (*word_columns(n), "count")] + [
        "sums array<double>"
    ] * has_sums
    return table.mapInArrow(unpack_partition, ", ".join(schema))


def encode_blocks(docs: DataFrame, codes: Broadcast) -> DataFrame:
    """Encode each block of documents as one row of `doc_ids`, `n_tokens` and packed `tokens`."""

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            tokens = codes.value.encode(block["text"])
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "n_tokens": [len(tokens)],
                    "tokens": pack_single_binary(tokens),
                }
            )

    texts = docs.select(docs["doc_id"].cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(
        encode_partition, "doc_ids array<long>, n_tokens long, tokens binary"
    )


def request_ngrams(
    requesters: DataFrame,
    get_ngrams: Callable[[pa.RecordBatch], np.ndarray],
    shards: int,
    wave: Wave,
) -> DataFrame:
    """Build lookup requests for the n-grams that `get_ngrams` returns for each row, identified by `asker`."""

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _single_row_batches(batches):
            yield pa.record_batch(
                build_lookup_requests(
                    row["asker"][0].as_py(), get_ngrams(row), shards, wave
                )
            )

    return requesters.mapInArrow(build_requests, LOOKUP_REQUEST_SCHEMA)


def look_up(
    requests: DataFrame, table: DataFrame, n: int, column: str, num_replicas: int = 1
) -> DataFrame:
    """Look up the requested `counts` or `sums` in a packed table, to be decoded by `read_counts` or `read_sums`.

    Each shard is replicated `num_replicas` times, and its requests are salted by requester across the replicas.
    """

    def look_up_in_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        indices = _find_row_indices(unpack_ngrams(shard, n), shard_requests)
        bounds = offsets(pc.binary_length(shard_requests["keys"]).to_numpy()) // 8
        if column == "counts":
            results = pack(np.append(unpack_counts(shard), 0)[indices], bounds)
        else:
            results = to_binary_array(
                np.vstack((_unpack_sums(shard), (0, 0)))[indices].ravel(), bounds * 2
            )
        return shard_requests.select(["asker", "n", "shard"]).append_column(
            column, results
        )

    salted_requests = requests.withColumn(
        "copy", F.pmod(F.hash("asker"), F.lit(num_replicas))
    )
    replicas = table.select(
        "shard",
        "grams",
        column,
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias("copy"),
    )
    return (
        salted_requests.groupBy("shard", "copy")
        .cogroup(replicas.groupBy("shard", "copy"))
        .applyInArrow(
            look_up_in_shard, f"asker long, n long, shard long, {column} binary"
        )
    )


def aggregate_sums(parts: DataFrame, table: DataFrame, n: int) -> DataFrame:
    """Sum the value pairs attached to lookup requests by n-gram, giving `sums` per `shard` of a packed table."""

    def aggregate_shard(partial_sums: pa.Table, shard: pa.Table) -> pa.Table:
        # Sum in a fixed order so that the floating-point results are bit-for-bit reproducible.
        grams, partial_sums = unpack_ngrams(shard, n), partial_sums.sort_by("asker")
        indices = _find_row_indices(grams, partial_sums)
        sums = np.stack(
            [
                np.bincount(indices, values, len(grams))
                for values in _unpack_sums(partial_sums).T
            ],
            axis=1,
            dtype=float,
        )
        return pa.table(
            {
                "shard": shard["shard"],
                "sums": to_binary_array(sums.ravel(), np.array([0, sums.size])),
            }
        )

    shards = table.select("shard", "grams").groupBy("shard")
    return (
        parts.groupBy("shard")
        .cogroup(shards)
        .applyInArrow(aggregate_shard, "shard long, sums binary")
    )


def _find_row_indices(grams: np.ndarray, requests: pa.Table) -> np.ndarray:
    """Return the row index in `grams` of each requested key, or -1 if it is not found."""
    return KeyIndex(keys_of(grams)).find(from_binary_array(requests["keys"], np.uint64))


def read_counts(responses: pa.Table, grams: np.ndarray, shards: int) -> np.ndarray:
    """Read the count of each requested n-gram from one requester's responses. Missing n-grams get 0."""
    return ShardedNgrams(grams, shards).spread(
        unpack_counts(_select_responses(responses, grams, "counts"))
    )


def read_sums(responses: pa.Table, grams: np.ndarray, shards: int) -> np.ndarray:
    """Like `read_counts`, but return the two sums of each n-gram."""
    return ShardedNgrams(grams, shards).spread(
        _unpack_sums(_select_responses(responses, grams, "sums"))
    )


def _select_responses(responses: pa.Table, grams: np.ndarray, column: str) -> pa.Table:
    return (
        responses.select(["shard", column])
        .filter(pc.equal(responses["n"], grams.shape[1]))
        .sort_by("shard")
    )
