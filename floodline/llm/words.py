"""Word and shingle hashes of whole text columns, computed on Arrow buffers.

A word is a run of bytes that are not separators.  Hashes are 64-bit and
depend only on the word's letters, so tasks on different machines agree.
Work goes through the text in blocks of a quarter megabyte cut at separators,
which bounds memory whatever the length of a single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
_RNG = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUE = _RNG.integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)
PLACE = _RNG.integers(1, 2**64, 64, dtype=np.uint64, endpoint=False) | np.uint64(1)

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: Everything but ASCII letters, digits and the bytes of non-ASCII characters.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[48:58] = PUNCTUATION[65:91] = PUNCTUATION[97:123] = PUNCTUATION[128:] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 limits between them.  NULL is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, limits, data = texts.buffers()
    limits = np.frombuffer(limits, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[limits[0]:limits[-1]], limits - limits[0]


def word_hashes(texts: pa.Array, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts in a row, and the n + 1 limits between the texts' words."""
    data, limits = text_bytes(texts)
    firsts, found = [], []
    ahead = _powers(_STEP, BLOCK + 1)
    back = _powers(_STEP_BACK, BLOCK + 1)
    at = 0
    while at < len(data):
        end = min(len(data), at + BLOCK)
        if end < len(data):  # move the cut back to a separator or a text's limit
            gaps = np.flatnonzero(separators[data[at:end]])
            k = np.searchsorted(limits, end, "right") - 1
            cut = max(at + int(gaps[-1]) + 1 if len(gaps) else 0, int(limits[k]))
            if cut > at:
                end = cut
            else:  # a single word longer than a block: take it whole
                while end < len(data) and end < limits[k + 1] and not separators[data[end]]:
                    end += 1
                ahead, back = _powers(_STEP, end - at + 1), _powers(_STEP_BACK, end - at + 1)
        part = data[at:end]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~separators[part]
        edge = np.zeros(len(part) + 1, bool)
        a, b = np.searchsorted(limits, [at, end])
        edge[limits[a:b + 1][limits[a:b + 1] <= end] - at] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        stop = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[part] * ahead[:len(part)], out=total[1:])
        found.append(mix((total[stop] - total[start]) * back[start]))
        firsts.append(start + at)
        at = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(limits), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(firsts), limits)


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words."""
    out = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size if len(out) else 0):
        out += words[k:len(words) - size + 1 + k] * PLACE[k]
    return mix(out)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words; one for the whole sequence if it is shorter, none without words."""
    if len(words) == 0:
        return words
    return runs(words, min(size, len(words)))


def shingle_sets(texts: pa.Array, size: int, separators: np.ndarray = SPACES) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, limits = word_hashes(texts, separators)
    for a, b in zip(limits[:-1], limits[1:], strict=True):
        yield np.unique(shingles(words[a:b], size))
