"""Hamming-distance similarity join for 64-bit fingerprints, using covering-code anchor points.

Anchors are the codewords of the length-31 Hamming code. Its covering radius is 1: every 31-bit
value is within one bit of exactly one anchor. Each fingerprint probes all anchors within the
covering radius plus the threshold, which includes the nearest anchor of every value within the
threshold (Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances", ICDT 2014).

A code over all 64 bits would need hundreds or thousands of probes to be as selective. Instead, the
code is applied to each half of the fingerprint with half the threshold: fingerprints that differ in
d bits differ in at most d // 2 bits in one half. For d = 3 this gives 32 probes among 2^27 anchors.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    count_if,
    explode,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from swipelake.llm.arrays import expand_ranges, chunk_by_size
from swipelake.llm.documents import materialize_lookup
from swipelake.workspace import Workspace

CHECK_BITS = 5
CODE_LENGTH = 2**CHECK_BITS - 1
COVERING_RADIUS = 1
MAX_DISTANCE = 5

# Anchors with more build or probe rows than this are tiled into about this many rows per side.
TILE_SIDE = 4096

_PAIRS_AT_ONCE = 1 << 20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, workspace: Workspace
) -> DataFrame:
    """Return edges ``a``-``b`` spanning the connected components of pairs within ``max_distance``.

    ``fingerprint`` values must be distinct. Each task reduces its edges to star graphs to avoid
    emitting every pair in a near-duplicate cluster.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The bit distance must be from 0 to {MAX_DISTANCE}.")

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_cell(batches):
            for a, b in _find_close_pairs(batch, max_distance):
                yield pa.record_batch(list(_to_star_edges(a, b)), names=["a", "b"])

    salted = _salt_skewed_anchors(
        replicate_to_anchors(fingerprints, max_distance // 2), workspace
    )
    partitioned = salted.repartition("cell").sortWithinPartitions("cell")
    return partitioned.mapInArrow(find_partition_edges, "a long, b long").distinct()


def replicate_to_anchors(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """Replicate each fingerprint to the anchors of both its halves.

    Each half emits one build row (``resident`` is true) at its nearest anchor and one probe row at
    every anchor within the covering radius plus ``threshold``.
    """
    fingerprint = col("fingerprint")
    half = col("half")
    bits = col("bits")
    halves = [
        shiftright(fingerprint, shift).bitwiseAND(2**CODE_LENGTH - 1)
        for shift in (0, 32)
    ]
    # The minimum-weight error pattern gives the nearest anchor. Prepend a copy for the build row.
    errors = [
        [patterns[0], *patterns]
        for patterns in _errors_by_syndrome(COVERING_RADIUS + threshold)
    ]
    syndrome_table = from_json(lit(str(errors)), "array<array<long>>")
    return (
        fingerprints.select(
            fingerprint, posexplode(array(*halves)).alias("half", "bits")
        )
        .select(
            "*", posexplode(get(syndrome_table, _syndrome(bits))).alias("turn", "error")
        )
        .select(
            (bits.bitwiseXOR(col("error")) * 2 + half).alias("anchor"),
            (col("turn") == 0).alias("resident"),
            fingerprint,
        )
    )


def _syndrome(bits: Column) -> Column:
    """Compute the syndrome: the XOR of the 1-based positions of all set bits, 0 for an anchor."""
    parity_masks = [
        sum(1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> check_bit & 1)
        for check_bit in range(CHECK_BITS)
    ]
    return sum(
        bit_count(bits.bitwiseAND(mask)) % 2 * 2**i
        for i, mask in enumerate(parity_masks)
    )


def _errors_by_syndrome(radius: int) -> list[list[int]]:
    """List, per syndrome, the error patterns of up to ``radius`` bits that yield an anchor."""
    errors = [[] for _ in range(2**CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(CODE_LENGTH), weight):
            syndrome = reduce(xor, (bit + 1 for bit in bits), 0)
            errors[syndrome].append(sum(1 << bit for bit in bits))
    return errors


def _salt_skewed_anchors(replicas: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign the join key ``cell``: the anchor, salted with a grid tile if the anchor is skewed.

    Build rows are replicated across a grid row and probe rows across a grid column, so each
    build-probe pair still shares exactly one tile.
    """
    is_build = col("resident")
    grid_sizes = replicas.groupBy("anchor").agg(
        ceil(count_if(is_build) / TILE_SIDE).alias("rows"),
        ceil(count_if(~is_build) / TILE_SIDE).alias("columns"),
    )
    skewed_anchors = materialize_lookup(
        grid_sizes.filter(col("columns") > 1), workspace
    )
    grid_rows, grid_cols = (greatest(dim, lit(1)) for dim in ("rows", "columns"))
    salt = pmod(xxhash64("fingerprint"), when(is_build, grid_rows).otherwise(grid_cols))
    replica_index = explode(
        sequence(lit(0), when(is_build, grid_cols).otherwise(grid_rows) - 1)
    )
    tile = when(is_build, array(salt, "across")).otherwise(array("across", salt))
    cell = when(grid_cols > 1, xxhash64("anchor", tile)).otherwise(col("anchor"))
    return (
        replicas.join(skewed_anchors, "anchor", "left")
        .withColumn("across", replica_index)
        .select(cell.alias("cell"), "resident", "fingerprint")
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``cell`` so that no cell spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        cells = rows["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        yield rows[:last_cell_start]
        pending = [rows[last_cell_start:]]
    yield from pending


def _find_close_pairs(
    rows: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each cell's build-probe pairs within ``max_distance``, comparing all 64 bits."""
    cells, is_build, fingerprints = (
        column.to_numpy(zero_copy_only=False) for column in rows.columns
    )
    build_side = fingerprints[is_build]
    probe_side = fingerprints[~is_build]
    starts = np.searchsorted(cells[~is_build], cells[is_build], "left")
    counts = np.searchsorted(cells[~is_build], cells[is_build], "right") - starts
    for chunk in chunk_by_size(_PAIRS_AT_ONCE, counts):
        build_idx, probe_idx = expand_ranges(starts[chunk], counts[chunk])
        a = build_side[chunk][build_idx]
        b = probe_side[probe_idx]
        is_match = (a < b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance)
        if is_match.any():
            yield a[is_match], b[is_match]


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star graph rooted at its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes[roots] != nodes
    return nodes[roots][is_leaf], nodes[is_leaf]
