"""Pack integer matrices into compressed binary values, reducing shuffle size to a few bytes per entry."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from kerbstone.llm.arrays import run_offsets


def pack(matrix: np.ndarray, rising: int = 0) -> bytes:
    """Compress an integer matrix one byte plane at a time. The first ``rising`` rows are delta-encoded."""
    matrix = np.vstack([np.diff(matrix[:rising], prepend=0), matrix[rising:]]).astype(
        "<i8", order="C", copy=False
    )
    byte_width = (
        8 if matrix.min() < 0 else max((int(matrix.max()).bit_length() + 7) // 8, 1)
    )
    planes = (
        matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(2, 0, 1)[:byte_width]
    )
    # Byte distributions differ between planes, so compress each one as a separate zstd frame.
    frames = (
        pa.compress(plane.tobytes(), "zstd", asbytes=True)
        for plane in planes.reshape(-1, matrix.shape[1])
    )
    return b"".join([np.array([rising, *planes.shape], "<u4").tobytes(), *frames])


def unpack(payload: bytes) -> np.ndarray:
    """Decode the output of ``pack`` back into an integer matrix."""
    num_delta_rows, byte_width, *shape = np.frombuffer(payload, "<u4", 4).tolist()
    planes = np.frombuffer(
        pa.decompress(payload[16:], byte_width * math.prod(shape), "zstd"), np.uint8
    )
    raw_bytes = np.zeros((*shape, 8), np.uint8)
    for byte_idx, plane in enumerate(planes.reshape(byte_width, *shape)):
        raw_bytes[..., byte_idx] = plane
    matrix = raw_bytes.view("<i8").reshape(shape)
    np.cumsum(matrix[:num_delta_rows], axis=1, out=matrix[:num_delta_rows])
    return matrix


def unpack_batches(
    batches: Iterable[pa.RecordBatch], columns: list[str], target_entries: int
) -> Iterator[list[np.ndarray]]:
    """Unpack and concatenate packed columns, yielding chunks with about ``target_entries`` in the first column."""
    buffer, num_entries = [], 0

    def flush() -> list[np.ndarray]:
        matrices = [np.hstack(parts) for parts in zip(*buffer, strict=True)]
        buffer.clear()
        return matrices

    for batch in batches:
        for payloads in zip(*(batch[column] for column in columns), strict=True):
            buffer.append([unpack(payload.as_py()) for payload in payloads])
            num_entries += buffer[-1][0].shape[1]
            if num_entries >= target_entries:
                num_entries = 0
                yield flush()
    if buffer:
        yield flush()


def group_indices(group_ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct group ids and, for each one, the indices where it occurs in ascending order."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(group_ids[order])
    return (
        group_ids[order[offsets[:-1]]].astype(np.int64),
        np.split(order, offsets[1:])[:-1],
    )


def sum_by_key(matrix: np.ndarray, keys: int) -> np.ndarray:
    """Sort and group the entries (matrix columns) by the first ``keys`` rows, and sum the other rows per group."""
    key_bits = int(matrix[:keys].max()).bit_length()
    if keys * key_bits < 64 and matrix[:keys].min() >= 0:
        order = np.argsort(
            sum(row << key_bits * i for i, row in enumerate(matrix[keys - 1 :: -1]))
        )
    else:
        order = np.lexsort(matrix[keys - 1 :: -1])
    group_starts = run_offsets(*(row[order] for row in matrix[:keys]))[:-1]
    totals = matrix.take(order[group_starts], axis=1)
    for i in range(keys, len(matrix)):
        totals[i] = np.add.reduceat(matrix[i, order], group_starts)
    return totals
