"""Arrow string columns as flat byte arrays, cut into words and hashed with numpy.

Spark hands a task its rows as Arrow batches whose texts already lie one after
another in memory. The helpers here work on that memory as a whole instead of
on one Python string at a time. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20  # texts handled at once; a longer text is a chunk of its own

_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF93  # odd, so powers of it have inverses modulo 2**64

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
NOT_BLANK = ~BLANKS

#: Digits, ASCII letters of lower case and every byte of a non-ASCII character.
ALNUM = np.zeros(256, bool)
ALNUM[0x30:0x3A] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _GAMMA)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """The first n powers of the base, and of its inverse."""
    if len(_powers[0]) < n:
        inverse = pow(_BASE, -1, 1 << 64)
        for k, base in enumerate((_BASE, inverse)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts; the last entry is the end."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(
    batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES,
    most_rows: int = 1 << 20,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``limit`` bytes of text at most, each with its bytes and offsets."""
    for batch in batches:
        data, offsets = flat(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
            end = min(max(end, row + 1), row + most_rows, batch.num_rows)
            part = offsets[row : end + 1]
            yield batch.slice(row, end - row), data[part[0] : part[-1]], part - part[0]
            row = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of marked bytes that stay within one text.

    Returns their starts, their ends, and for each text the index of its first
    run (the last entry is the number of runs).
    """
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(inside)]] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[offsets[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def prefix_codes(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hashes` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_tables(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, whatever its place."""
    inverse = _power_tables(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def joined_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """One hash for each span of at most ``length`` items, told apart by its length too."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(length):
        at = starts + k
        there = at < ends
        total = total * _GAMMA + np.where(there, items[np.where(there, at, 0)], np.uint64(k + 1))
        total ^= total >> np.uint64(31)
    return mix(total)


def sequence_hashes(
    items: np.ndarray, first: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length`` consecutive items of one text.

    ``first`` holds each text's first item, as :func:`runs` returns it. A text
    with fewer items, but not none, gives one hash of all it has. Returns the
    hashes and, for each text, the index of its first hash.
    """
    counts = np.diff(first)
    windows = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], windows)
    if not len(at):
        return np.zeros(0, np.uint64), starts
    return joined_hashes(items, at, np.minimum(at + length, np.repeat(first[1:], windows)), length), starts
