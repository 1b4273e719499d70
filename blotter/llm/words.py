"""Hashing of all words in a batch of texts, vectorised over the batch's UTF-8 bytes.

A word is a maximal run of word bytes; which bytes those are is a parameter.
Every byte of a multi-byte character is 0x80 or more, so any set of ASCII
separators can be given this way.  A-Z count as a-z.  Words are compared by
64-bit hashes throughout.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_class(is_separator) -> np.ndarray:
    """A 256-entry table: true for the bytes that belong to words."""
    return np.array([not is_separator(b) for b in range(256)])


#: Words end at a space or at one of the control characters tab to carriage return.
SPACED = byte_class(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Words are runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_class(lambda b: b < 0x80 and not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value per byte; upper-case letters share the value of their lower-case form.
_BYTE_VALUES = mix(np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64) + _BASE)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, end to end, and the offsets of the texts in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the index of each text's first word.

    The index has one entry more than there are texts.  Memory beyond the
    hashes is bounded by CHUNK_BYTES or the longest single word.
    """
    data, bounds = utf8(texts)
    hashes, begins, at = [], [], 0
    while at < len(data):
        stop = min(at + CHUNK_BYTES, len(data))
        while stop < len(data) and word_bytes[data[stop]] and word_bytes[data[stop - 1]]:
            stop += 1
        part = data[at:stop]
        inner = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, stop, "left")] - at
        inside = word_bytes[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[inner], last[inner - 1] = inside[inner], inside[inner - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        usual = CHUNK_BYTES + 1024
        powers, inverses = _powers(usual if len(part) <= usual else 1 << len(part).bit_length())
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers[: len(part)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[start]) * inverses[start]))
        begins.append(start + at)
        at = stop
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), bounds, "left")


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2 * CHUNK_BYTES):
    """Cut a record batch into runs of rows whose texts have about max_bytes together."""
    _, bounds = utf8(batch.column(column))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, ascending, of one text's runs of ``size`` words.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    n = min(size, len(words))
    if not n:
        return words
    count = len(words) - n + 1
    runs = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        runs = runs * _BASE + words[k : k + count]
    return np.unique(mix(runs))
