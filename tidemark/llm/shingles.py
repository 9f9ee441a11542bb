"""Words and word shingles of Arrow text columns as 64-bit hashes, computed a block at a time.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return, with A-Z lower-cased. All steps are numpy operations over the column's byte buffer, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20
SLICE_BYTES = 1 << 22
SEPARATORS = b" \t\n\x0b\x0c\r"

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    out = values ^ (values >> _U64(33))
    out *= _U64(0xFF51AFD7ED558CCD)
    out ^= out >> _U64(33)
    out *= _U64(0xC4CEB9FE1A85EC53)
    out ^= out >> _U64(33)
    return out


@lru_cache(maxsize=1)
def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    """A random code per byte, equal for both cases of A-Z, and whether a byte separates words."""
    codes = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE)) | _U64(1)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    separates = np.zeros(256, dtype=bool)
    separates[list(SEPARATORS)] = True
    codes[separates] = 0
    return codes, separates


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and n + 1 text offsets of a string or binary column; null reads as empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and the n + 1 word offsets of the texts.

    Byte positions count from the start of the word's own text.
    """
    data, offsets = text_bytes(column)
    codes, separates = _byte_codes()
    hashes, starts, ends = [], [], []
    begin = 0
    while begin < len(data):
        size = BLOCK_BYTES
        while True:  # a block ends at a separator or a text's end, so that no word is cut
            end = min(begin + size, len(data))
            if end == len(data):
                break
            border = offsets[np.searchsorted(offsets, end, side="right") - 1]
            gaps = np.flatnonzero(separates[data[max(begin, end - 4096):end]])
            cut = max(border, max(begin, end - 4096) + gaps[-1] + 1 if len(gaps) else 0)
            if cut > begin:
                end = cut
                break
            size *= 2
        block = data[begin:end]
        inside = ~separates[block]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        borders = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        first[borders] = inside[borders]
        before = borders[borders > 0] - 1
        last[before] = inside[before]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        size = 1 << max(20, int(len(block)).bit_length())
        sums = np.zeros(len(block) + 1, _U64)
        np.cumsum(codes[block] * _powers(size, _BASE)[:len(block)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * _powers(size, _BASE_INVERSE)[first]))
        starts.append(first + begin)
        ends.append(last + begin)
        begin = end
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, _U64)
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    ends = np.concatenate(ends) if ends else np.zeros(0, np.int64)
    word_offsets = np.searchsorted(starts, offsets)
    shift = np.repeat(offsets[:-1], np.diff(word_offsets))
    return hashes, starts - shift, ends - shift, word_offsets


def shingles(hashes: np.ndarray, word_offsets: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `width` words inside a text, and the n + 1 shingle offsets.

    A text of fewer words gives one shingle of all its words; a text without words gives none.
    """
    counts = np.diff(word_offsets)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    total = int(offsets[-1])
    at = np.arange(total) + np.repeat(word_offsets[:-1] - offsets[:-1], sizes)
    ends = np.repeat(word_offsets[1:], sizes)
    padded = np.concatenate([hashes, np.zeros(width, _U64)])
    short = np.flatnonzero(np.repeat(counts < width, sizes))
    out = np.zeros(total, _U64)
    for k in range(width):
        part = padded[at + k] * _U64(pow(_BASE, 2 * k + 1, 1 << 64))
        part[short] *= (at[short] + k < ends[short]).astype(_U64)
        out += part
    return mix(out), offsets


def distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and their n + 1 offsets."""
    sets = [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    out = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else values[:0]), out


def minima(values: np.ndarray, offsets: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Per text and universal hash `factor * x + term`, the upper half of the smallest value.

    Texts without values get the largest number. The work goes block by block to stay in cache.
    """
    n = len(offsets) - 1
    out = np.full((n, len(factors)), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(offsets) > 0)
    begin = 0
    while begin < len(full):
        end = max(begin + 1, int(np.searchsorted(offsets[full], offsets[full[begin]] + (1 << 14))))
        rows = full[begin:end]
        low = offsets[rows[0]]
        part, cuts = values[low:offsets[rows[-1] + 1]], offsets[rows] - low
        buffer = np.empty_like(part)
        found = np.empty((len(factors), len(rows)), _U64)
        for k in range(len(factors)):
            np.multiply(part, factors[k], out=buffer)
            np.add(buffer, terms[k], out=buffer)
            np.minimum.reduceat(buffer, cuts, out=found[k])
        out[rows] = (found >> _U64(32)).T
        begin = end
    return out


def universal_hashes(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and terms of `n` universal hash functions, equal on every machine."""
    draw = np.random.default_rng(seed)
    return draw.integers(0, 1 << 63, n, dtype=_U64) * _U64(2) + _U64(1), draw.integers(0, 1 << 63, n, dtype=_U64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds about SLICE_BYTES of text, or one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)
