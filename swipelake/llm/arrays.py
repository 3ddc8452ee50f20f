"""Numpy helpers for use inside tasks: 64-bit hashing and probing of sorted hash arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The seed of Spark's xxhash64 function.
XXHASH_SEED = 42

_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)

# XXH64 processes inputs of at least this many bytes in stripes; shorter ones take a simpler path.
_XXHASH_STRIPE = 32

_MAX_SLOT_BITS = 22

# Elements per slice, chosen so that a few arrays of this length fit in the CPU cache together.
_CACHED = 1 << 14


def hash_texts(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the XXH64 hash of each non-null text, matching Spark's ``xxhash64``."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = map(xxhash.xxh64_intdigest, encoded, repeat(XXHASH_SEED))
    return np.fromiter(digests, np.uint64, len(encoded)).view(np.int64)


def iter_cache_slices(count: int) -> Iterator[slice]:
    """Split ``count`` elements into slices that stay in the CPU cache across operations."""
    return (slice(start, start + _CACHED) for start in range(0, count, _CACHED))


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    encoded = texts.cast(pa.large_binary())
    _, offsets, data = encoded.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(encoded) + 1, 8 * encoded.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans like :func:`hash_texts`, without creating a Python object per short span."""
    padded = data.tobytes() + bytes(8)
    sizes = ends - starts
    hashes = np.empty_like(starts)
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    for chunk in iter_cache_slices(len(starts)):
        hashes[chunk] = _hash_short(lanes, starts[chunk], sizes[chunk])
    long_idx = np.flatnonzero(sizes >= _XXHASH_STRIPE)
    texts = [
        padded[start:end]
        for start, end in zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    ]
    hashes[long_idx] = hash_texts(pa.array(texts, pa.large_binary()))
    return hashes


def _hash_short(lanes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    prime1, prime2, prime3, _, prime5 = _XXHASH_PRIMES
    acc = sizes.astype(np.uint64) + (XXHASH_SEED + prime5)
    for offset in range(0, _XXHASH_STRIPE - 8, 8):
        idx = np.flatnonzero(sizes >= offset + 8)
        acc[idx] = _mix_lane(acc[idx], lanes[starts[idx] + offset])
    tail = lanes[starts + (sizes & ~7)]
    idx = np.flatnonzero(sizes & 4 > 0)
    acc[idx] = (
        _rotate_left(acc[idx] ^ (tail[idx] & 0xFFFFFFFF) * prime1, 23) * prime2 + prime3
    )
    tail[idx] >>= 32
    for offset in range(3):
        idx = np.flatnonzero(sizes & 3 > offset)
        acc[idx] = (
            _rotate_left(acc[idx] ^ (tail[idx] >> 8 * offset & 0xFF) * prime5, 11)
            * prime1
        )
    return _avalanche(acc)


def hash_longs(values: np.ndarray, seeds: np.ndarray | int = XXHASH_SEED) -> np.ndarray:
    """Return Spark's ``xxhash64`` of each long. For multiple columns, each hash seeds the next."""
    acc = np.asarray(seeds).astype(np.uint64) + _XXHASH_PRIMES[-1] + 8
    return _avalanche(_mix_lane(acc, values.astype(np.uint64)))


def _rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
    return (bits << shift) | (bits >> (64 - shift))


def _mix_lane(acc: np.ndarray, lane: np.ndarray) -> np.ndarray:
    prime1, prime2, _, prime4, _ = _XXHASH_PRIMES
    return (
        _rotate_left(acc ^ _rotate_left(lane * prime2, 31) * prime1, 27) * prime1
        + prime4
    )


def _avalanche(acc: np.ndarray) -> np.ndarray:
    _, prime2, prime3, _, _ = _XXHASH_PRIMES
    acc = (acc ^ (acc >> 33)) * prime2
    acc = (acc ^ (acc >> 29)) * prime3
    return (acc ^ (acc >> 32)).view(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers bijectively with the SplitMix64 finaliser."""
    bits = values.astype(np.uint64)
    shifted = np.empty_like(bits)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= np.right_shift(bits, shift, out=shifted)
        bits *= np.uint64(factor)
    bits ^= np.right_shift(bits, 31, out=shifted)
    return bits.view(np.int64)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) ^ second)


def hash_records(lines: Iterable[np.ndarray]) -> np.ndarray:
    """Return a multilinear hash per record, given one array per field. Prefer its high bits."""
    first_field, *other_fields = lines
    factors = mix(mix(np.arange(1, 2 + len(other_fields)))) | 1
    hashes = np.empty(len(first_field), np.int64)
    for chunk in iter_cache_slices(len(first_field)):
        acc = np.multiply(first_field[chunk], factors[0], out=hashes[chunk])
        for field, factor in zip(other_fields, factors[1:]):
            acc += field[chunk] * factor
    return hashes


def spread(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket in ``[0, num_buckets)`` using its high bits."""
    buckets = hashes.view(np.uint64) >> 32
    buckets *= num_buckets
    buckets >>= 32
    return buckets.view(np.int64)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode ranges into their elements, returning the range index and value of each."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    shifts = starts - (np.cumsum(lengths) - lengths)
    return range_ids, np.arange(len(range_ids)) + shifts[range_ids]


def find_all_matches(
    keys: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe index and key index of every matching pair. ``keys`` must be sorted."""
    starts = np.searchsorted(keys, probes, "left")
    return expand_ranges(starts, np.searchsorted(keys, probes, "right") - starts)


def look_up(
    keys: np.ndarray, values: np.ndarray, probes: np.ndarray, default
) -> np.ndarray:
    """Return each probe's value, or ``default`` if absent. ``keys`` must be sorted and distinct."""
    if not len(keys):
        return np.broadcast_to(default, probes.shape)
    positions = np.minimum(np.searchsorted(keys, probes), len(keys) - 1)
    return np.where(keys[positions] == probes, values[positions], default)


def index_in(keys: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Return the index of each probe in ``keys``, or -1 if absent. ``keys`` may be unsorted."""
    return pc.index_in(probes, pa.array(keys)).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class HashIndex:
    """An index for repeated lookups in sorted, distinct hashes, with an offset per high-bit prefix.

    Most probes take two reads instead of a binary search, and no hash table has to be built.
    """

    keys: np.ndarray
    firsts: np.ndarray
    shift: int

    @classmethod
    def of(cls, keys: np.ndarray) -> "HashIndex":
        slot_bits = min(len(keys).bit_length() + 5, _MAX_SLOT_BITS)
        lower_bounds = np.arange(1 << slot_bits) << 64 - slot_bits
        return cls(
            keys, np.searchsorted(keys, lower_bounds).astype(np.int32), 64 - slot_bits
        )

    def holds(self, probes: np.ndarray) -> np.ndarray:
        found = np.empty(len(probes), bool)
        for chunk in iter_cache_slices(len(probes)):
            _, found[chunk] = self._search(probes[chunk])
        return found

    def find(self, probes: np.ndarray) -> np.ndarray:
        """Return the index of each probe in ``keys``, or -1 if absent."""
        indices = np.empty(len(probes), np.intp)
        for chunk in iter_cache_slices(len(probes)):
            positions, found = self._search(probes[chunk])
            indices[chunk] = (positions + 1) * found - 1
        return indices

    def _search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = self.firsts.take(
            (probes.view(np.uint64) >> self.shift).view(np.int64)
        )
        if not len(self.keys):
            return positions, np.zeros(len(probes), bool)
        candidates = self.keys.take(positions, mode="clip")
        unresolved = np.flatnonzero(candidates < probes)
        positions[unresolved] = np.searchsorted(self.keys, probes[unresolved])
        candidates[unresolved] = self.keys.take(positions[unresolved], mode="clip")
        return positions, candidates == probes


def factorize_values(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Encode values as zero-based integer codes, returning the codes and the distinct count."""
    codes, uniques = pd.factorize(values, size_hint=1024)
    return codes, len(uniques)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """Like :func:`factorize_values`, but sort-based, which is faster for mostly distinct hashes."""
    order, is_first = argsort_hashes(hashes)
    codes = np.zeros_like(order)
    codes[order[1:]] = np.cumsum(is_first[1:])
    return codes, np.count_nonzero(is_first)


def argsort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes and a mask of first occurrences in that order."""
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        # Re-sort: some hashes differ only in the low bits that were overwritten with the index.
        sorted_hashes, order = sort_by_key(sorted_hashes, order)
    is_first = np.ones(len(hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    return order, is_first


def merge_counts(records: np.ndarray) -> np.ndarray:
    """Sum the last field of the records, grouping by all other fields."""
    group_ids, num_groups = factorize_hashes(hash_records(records[:-1]))
    representatives = np.empty(num_groups, np.intp)
    representatives[group_ids] = np.arange(len(group_ids))
    merged = records.take(representatives, axis=1)
    merged[-1] = np.bincount(group_ids, records[-1], num_groups)
    return merged


def sort_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys, kind="stable")
    return tuple(column[order] for column in (keys, *values))


def chunk_by_size(target_size: int, sizes: np.ndarray) -> Iterator[slice]:
    """Split items into chunks totalling under ``target_size``, excluding each one's first item."""
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // target_size
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(bounds))
