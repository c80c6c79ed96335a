"""64-bit hashes of the words of many texts at once, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, which bounds the scratch arrays.
SLICE_BYTES = 1 << 20

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_CODE[ord("A") : ord("Z") + 1] = _CODE[ord("a") : ord("z") + 1]
_CODE[_SPACE] = 0
_BASE = np.uint64(0xD6E8FEB86659FD93)


def _word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < ends[1:]]
    first[heads] = inside[heads]
    return first


def hashed_slices(texts: pa.Array, prefixes: tuple[int, ...] = ()) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """Yields ``(row, hashes, bounds)`` for consecutive slices of ``texts``.

    ``hashes[0]`` holds the hash of every word of the slice in order, and text
    ``row + i`` owns ``bounds[i]:bounds[i + 1]`` of it. ``hashes[1:]`` hold the
    hashes of each word's first ``prefixes[j]`` bytes. Null texts have no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        ends = offsets[row : stop + 1] - offsets[row]
        part = data[offsets[row] : offsets[stop]]
        if not len(part):
            yield row, [np.zeros(0, np.uint64)] * (1 + len(prefixes)), np.zeros(stop - row + 1, np.int64)
            row = stop
            continue
        first = _word_starts(part, ends)
        starts = np.flatnonzero(first)
        bounds = np.searchsorted(starts, ends)
        if not len(starts):
            hashes = [np.zeros(0, np.uint64)] * (1 + len(prefixes))
        else:
            begin = starts[0]
            place = np.arange(begin, len(part)) - np.repeat(starts, np.diff(starts, append=len(part)))
            powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _BASE))
            value = _CODE[part[begin:]] * powers[place]
            hashes = [mix(np.add.reduceat(value, starts - begin))]
            for n in prefixes:
                hashes.append(mix(np.add.reduceat(np.where(place < n, value, np.uint64(0)), starts - begin) + np.uint64(n)))
        yield row, hashes, bounds
        row = stop
