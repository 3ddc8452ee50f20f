"""Serialize many small integer records into a few compressed rows to reduce shuffle size.

One row per word takes several times the disk space of the corpus text. A packet is a single row
(``group``, ``data``) holding all records that a task sends to one group. Records are the columns
of an int64 matrix with one row per field.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

PACKET_SCHEMA = "group int, data binary"

# Base value for delta decoding, field count, record count, and uncompressed size.
_HEADER_FORMAT = "<4q"

# Negative values and values at or above this are stored as full int64, marked by a 0 sentinel.
_OVERFLOW_THRESHOLD = 2**32 - 1


def pack(records: np.ndarray) -> bytes:
    """Compress records. Values are split into byte planes, so small ones take the least space."""
    return _pack_runs(
        map(_downcast_field, records), np.array([0, records.shape[1]]), [0]
    )[0]


def unpack(*payloads: bytes) -> np.ndarray:
    """Decompress one or more payloads with the same fields and concatenate their records."""
    headers = [_read_header(data) for data in payloads]
    num_fields = headers[0][1]
    num_records = sum(header[2] for header in headers)
    start = 0
    planes = np.zeros((num_fields, 4, num_records), np.uint8)
    used_planes = np.zeros((num_fields, 4), bool)
    overflows = [[] for _ in range(num_fields)]
    for data, (_, _, count, size) in zip(payloads, headers):
        body = memoryview(data)[struct.calcsize(_HEADER_FORMAT) :]
        raw = np.frombuffer(pa.decompress(body, size, "zstd"), np.uint8)
        plane_mask = raw[: 4 * num_fields].view(bool).reshape(num_fields, 4)
        offset = 12 * num_fields
        for chunks, overflow_size in zip(
            overflows, raw[4 * num_fields : offset].view(np.int64).tolist()
        ):
            if overflow_size:
                chunks.append(raw[offset : offset + overflow_size])
                offset += overflow_size
        planes[plane_mask, start : start + count] = raw[offset:].reshape(
            np.count_nonzero(plane_mask), count
        )
        used_planes |= plane_mask
        start += count
    records = np.empty((num_fields, num_records), np.int64)
    for field, field_planes, width, chunks in zip(
        records, planes, used_planes.sum(axis=1), overflows
    ):
        *lower_planes, top_plane = field_planes[: max(width, 1)]
        encoded = top_plane.astype(np.min_scalar_type(256 ** len(lower_planes)))
        for plane in reversed(lower_planes):
            encoded <<= 8
            encoded |= plane
        overflow_indices = np.flatnonzero(encoded == 0)
        encoded -= 1
        field[:] = encoded
        if chunks:
            field[overflow_indices] = np.concatenate(chunks).view(np.int64)
    return records


def _read_header(data: bytes) -> tuple[int, ...]:
    return struct.unpack_from(_HEADER_FORMAT, data)


def _downcast_field(
    line: np.ndarray, order: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return values + 1 in the smallest dtype that fits, and the overflow values, in ``order``."""
    max_value = int(line.view(np.uint64).max(initial=0))
    clipped = (
        np.minimum(line.view(np.uint64), _OVERFLOW_THRESHOLD)
        if max_value >= _OVERFLOW_THRESHOLD
        else line
    )
    encoded = clipped.astype(
        np.min_scalar_type(min(max_value + 1, _OVERFLOW_THRESHOLD))
    )
    encoded += 1
    encoded = encoded if order is None else encoded.take(order)
    overflow_indices = np.flatnonzero(encoded == 0)
    return encoded, line[overflow_indices if order is None else order[overflow_indices]]


def _pack_runs(
    fields: Iterable[tuple], bounds: np.ndarray, base_values: Sequence[int]
) -> list[bytes]:
    """Compress the records between consecutive bounds, omitting each field's unused byte planes.

    Each payload body holds the plane mask, the overflow size per field, the overflow values, and
    the byte planes, in that order.
    """
    planes = []
    widths = []
    overflows = []
    overflow_offsets = []
    payloads = []
    for encoded, overflow_values in fields:
        overflows.append(overflow_values.tobytes())
        overflow_offsets.append(
            8 * np.searchsorted(np.flatnonzero(encoded == 0), bounds)
        )
        widths.append((int(encoded.max(initial=0)).bit_length() + 7) // 8)
        for _ in range(widths[-1]):
            planes.append(encoded.astype(np.uint8))
            encoded >>= 8
    planes = np.array(planes, np.uint8).reshape(len(planes), bounds[-1])
    plane_mask = (np.arange(4) < np.array(widths)[:, None]).tobytes()
    runs = zip(base_values, pairwise(bounds), pairwise(np.transpose(overflow_offsets)))
    for base_value, (start, end), (lows, highs) in runs:
        run_overflows = (
            values[low:high] for values, low, high in zip(overflows, lows, highs)
        )
        raw = b"".join(
            [
                plane_mask,
                (highs - lows).tobytes(),
                *run_overflows,
                planes[:, start:end].copy(),
            ]
        )
        header = struct.pack(
            _HEADER_FORMAT, base_value, len(widths), end - start, len(raw)
        )
        payloads.append(header + pa.compress(raw, "zstd", asbytes=True))
    return payloads


def partition_into_packets(
    records: Sequence[np.ndarray], groups: np.ndarray
) -> pa.Table:
    """Build one packet per non-empty group.

    The first field is delta-encoded, so it compresses best in ascending order.
    """
    groups = groups.astype(np.min_scalar_type(groups.max(initial=0)))
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    deltas = records[0][order]
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = groups[1:] != groups[:-1]
    bounds = np.flatnonzero(is_boundary)
    group_ids = groups[bounds[:-1]]
    base_values = deltas[bounds[:-1]]
    deltas[1:] = np.diff(deltas)
    deltas[bounds[:-1]] = 0
    fields = [
        _downcast_field(deltas),
        *(_downcast_field(field, order) for field in records[1:]),
    ]
    data = _pack_runs(fields, bounds, base_values)
    return pa.table(
        {"group": pa.array(group_ids, pa.int32()), "data": pa.array(data, pa.binary())}
    )


def merge_packets(packets: pa.Table, num_fields: int) -> np.ndarray:
    """Decode the packets and concatenate their records, ordering the packets by base value."""
    payloads = sorted(packets["data"].to_pylist(), key=_read_header)
    start = 0
    records = unpack(*payloads) if payloads else np.empty((num_fields, 0), np.int64)
    for base_value, _, count, _ in map(_read_header, payloads):
        deltas = records[0, start : start + count]
        deltas[0] = base_value
        np.cumsum(deltas, out=deltas)
        start += count
    return records


def coalesce_batches(
    batches: Iterable[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    """Merge consecutive batches until they reach ``target_size`` records to avoid small packets."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += batch.shape[1]
        if count >= target_size:
            merged, buffer, count = np.hstack(buffer), [], 0
            yield merged
    if count:
        yield np.hstack(buffer)
