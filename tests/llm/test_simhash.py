"""Tests for SimHash and anchor-point matching against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from swipelake.llm import anchors
from swipelake.llm.documents import WORD
from swipelake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_numbered_docs, generate_prose
from tests.samples import make_df


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def compute_reference_fingerprint(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in bits))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@given(st.text("aAbÉé \t\n\x0b\x1c\u00a0😀", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3) == compute_reference_fingerprint(text)


def test_fingerprint_does_not_truncate_long_text():
    assert fingerprint(
        b"a " * 70_000 + b"b " * 70_010, 3
    ) == compute_reference_fingerprint("b b b")


def test_replicates_to_every_anchor_within_radius_plus_threshold(spark):
    def is_anchor(bits):
        positions = [bit + 1 for bit in range(31) if bits >> bit & 1]
        return not any(
            sum(pos >> parity_bit & 1 for pos in positions) % 2
            for parity_bit in range(5)
        )

    value = 0x1234567_0FEDCBA8
    flip_masks = [0, *(1 << bit for bit in range(31))]
    expected = []
    for half, bits in enumerate([value & 2**31 - 1, value >> 32]):
        nearby_anchors = {
            bits ^ a ^ b
            for a in flip_masks
            for b in flip_masks
            if is_anchor(bits ^ a ^ b)
        }
        [nearest_anchor] = [
            anchor for anchor in nearby_anchors if hamming_distance(anchor, bits) <= 1
        ]
        expected += [
            (nearest_anchor * 2 + half, True),
            *((anchor * 2 + half, False) for anchor in nearby_anchors),
        ]
    replicated_df = anchors.replicate_to_anchors(
        make_df(spark, "fingerprint long", [(value,)]), threshold=1
    )
    assert_same_rows(replicated_df.select("anchor", "resident"), expected)


@pytest.mark.parametrize(
    "max_distance, tile_side", [(1, 4096), (3, 4096), (3, 16), (4, 4096)]
)
def test_spanning_edges_preserve_connected_components(
    spark, workspace, monkeypatch, configured, max_distance, tile_side
):
    monkeypatch.setattr(anchors, "TILE_SIDE", tile_side)
    rng, fingerprints = random.Random(max_distance), set()

    def flip_random_bits(bits, count, positions=range(64)):
        return to_signed_int64(
            bits ^ sum(1 << bit for bit in rng.sample(positions, count))
        )

    for _ in range(400):
        bits = rng.getrandbits(64)
        fingerprints |= {
            to_signed_int64(bits),
            flip_random_bits(bits, rng.randint(1, 5)),
        }
    fingerprints |= {
        flip_random_bits(12345, rng.randrange(8), range(28, 64)) for _ in range(400)
    }
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= max_distance
    ]

    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        edges = collect_rows(
            anchors.find_spanning_edges(fingerprints_df, max_distance, workspace)
        )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected_edges
    )


def test_skewed_anchor_is_salted_and_does_not_emit_all_pairs(
    spark, workspace, monkeypatch
):
    dense_df = make_df(spark, "fingerprint long", [(n,) for n in range(1024)])
    assert anchors.find_spanning_edges(dense_df, 3, workspace).count() < 16 * 1024
    monkeypatch.setattr(anchors, "TILE_SIDE", 100)
    salted_df = anchors._salt_skewed_anchors(
        anchors.replicate_to_anchors(dense_df, 1), workspace
    )
    assert max(Counter(collect_rows(salted_df.select("cell"))).values()) < 300


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [generate_prose(n % 12, 400) + " extra" * (n // 12) for n in range(60)]
    texts += ["", None, "A b", "a\tB"]
    fingerprints = [compute_reference_fingerprint(text or "") for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    groups = find_connected_components(ids, edges)
    group_sizes = Counter(groups.values())
    docs = make_numbered_docs(spark, texts)
    assert len(group_sizes) < len(set(fingerprints))
    expected = [(n, fingerprints[n], groups[n], group_sizes[groups[n]]) for n in ids]
    assert_same_rows(near_duplicate_groups(docs), expected)
    assert_same_rows(
        drop_near_duplicates(docs),
        [row for row in collect_rows(docs) if row[0] in group_sizes],
    )


def test_deduplicates_rows_with_duplicate_or_null_ids(spark):
    rows = [
        (None, "a"),
        (5, "a"),
        (5, "a"),
        (6, "a"),
        (None, "b"),
        (None, "b"),
        (5, "c"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(deduplicated_df, [(5, "a"), (None, "b"), (5, "c")])
