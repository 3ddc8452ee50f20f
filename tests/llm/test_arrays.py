"""Test the language-model array helpers against plain Python equivalents."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from swipelake.llm.arrays import (
    HashIndex,
    hash_records,
    hash_texts,
    merge_counts,
    mix,
    spread,
)
from swipelake.llm.documents import WHITESPACE, WORD
from swipelake.llm.packets import partition_into_packets, merge_packets, pack, unpack
from swipelake.llm.words import hash_words

BOUNDARY_VALUES = [
    0,
    1,
    -1,
    254,
    255,
    2**16 - 1,
    2**24,
    2**32 - 2,
    2**32 - 1,
    2**63 - 1,
    -(2**63),
]


def test_hash_words_matches_xxhash_across_word_lengths():
    # Synthetic text: words of random letters and control characters, with mixed whitespace.
    rng = random.Random(0)
    alphabet = "ab9é語😀\x00\x08\x0e\x1c\x85\xa0"
    words = ["".join(rng.choices(alphabet, k=n % 40)) for n in range(20_000)]
    texts = [
        "cut",
        "",
        "a",
        "b ",
        " ",
        "".join(w + rng.choice(WHITESPACE) for w in words),
        "",
    ]
    expected = [re.findall(WORD, text) for text in texts[1:]]
    hashes, offsets = hash_words(pa.array(texts)[1:])
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert hashes.tolist() == hash_texts(pa.array(sum(expected, []))).tolist()


@pytest.mark.parametrize(
    "keys", [[], [0], BOUNDARY_VALUES, mix(np.arange(9000)).tolist()]
)
def test_hash_index_finds_only_indexed_keys(keys):
    positions = {key: i for i, key in enumerate(sorted(keys))}
    index = HashIndex.of(np.array(list(positions), np.int64))
    probes = np.append(BOUNDARY_VALUES, mix(np.arange(20_000)))
    assert index.find(probes).tolist() == [positions.get(probe, -1) for probe in probes]
    assert index.holds(probes).tolist() == [probe in positions for probe in probes]


def test_small_integer_records_hash_uniquely_and_evenly_into_nested_buckets():
    hashes = hash_records(np.indices((8, 50, 50, 50)).reshape(4, -1))
    assert np.diff(np.sort(hashes)).all()
    assert np.bincount(spread(hashes, 10)) == pytest.approx(len(hashes) / 10, rel=0.02)
    assert (spread(hashes, 20) // 2 == spread(hashes, 10)).all()


def test_merge_counts_sums_by_key():
    records = np.random.default_rng(0).integers(0, 9, (3, 500))
    expected = Counter()
    for *key, count in records.T.tolist():
        expected[tuple(key)] += count
    assert sorted(merge_counts(records).T.tolist()) == sorted(
        [*k, n] for k, n in expected.items()
    )


def test_merges_packets_with_different_integer_widths():
    parts = [
        np.array([[n, n], [value, value], [7, value]])
        for n, value in enumerate(BOUNDARY_VALUES)
    ]
    parts.append(np.empty((3, 0), np.int64))
    packets = [
        partition_into_packets(part, np.zeros(part.shape[1], int))
        for part in reversed(parts)
    ]
    assert (
        merge_packets(pa.concat_tables(packets), 3).tolist()
        == np.hstack(parts).tolist()
    )
    assert [unpack(pack(part)).tolist() for part in parts] == [
        part.tolist() for part in parts
    ]
