"""Words of Arrow text columns as 64-bit hashes, computed on whole buffers.

Texts are read as UTF-8 bytes. Word characters are given as a table of bytes,
so every character outside ASCII must be a word character or none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
SHARD_BYTES = 4 << 20


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags that are set in the given ranges, ends included."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


NOT_WHITE_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
LETTERS_AND_DIGITS = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def shards(offsets: np.ndarray, limit: int = SHARD_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of at most ``limit`` bytes; a longer text is alone."""
    at = 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, end
        at = end


def word_places(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of every word, in bytes; words end with their text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    cuts = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens, closes = inside[:-1].copy(), ~inside[1:]
    opens[1:] &= ~inside[:-2]
    opens[cuts] = inside[cuts]
    closes[cuts[1:] - 1] = True
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes & inside[:-1]) + 1 - starts


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, A-Z lower-cased, and the offsets of the
    texts in them."""
    data = LOWER[data]
    starts, sizes = word_places(data, offsets, word_bytes)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    powers = np.cumprod(np.full(int(sizes.max()), BASE))
    codes = BYTE_CODES[data[place]] * powers[place - np.repeat(starts, sizes)]
    return mixed(np.add.reduceat(codes, np.cumsum(sizes) - sizes)), np.searchsorted(starts, offsets)


def hash_beginnings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, lengths: tuple[int, ...]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, in rising order, the hashes of the first so many bytes
    of words in lower-cased bytes. Shorter words count whole."""
    total = np.zeros(len(starts), np.uint64)
    own = np.arange(len(starts))
    powers = np.cumprod(np.full(max(lengths), BASE))
    for k in range(max(lengths)):
        own = own[sizes[own] > k]
        total[own] += BYTE_CODES[data[starts[own] + k]] * powers[k]
        if k + 1 in lengths:
            yield k + 1, mixed(total)


def hash_pairs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every two neighbouring characters that belong to scripts
    written without spaces (Thai, Lao, Chinese, Japanese), and where they are.
    In UTF-8 these characters have three bytes each."""
    padded = np.append(data, 0)
    wide = (data >= 0xE3) & (data <= 0xE9) | (data == 0xE0) & (padded[1:] >= 0xB8) & (padded[1:] <= 0xBB)
    places = np.flatnonzero(wide)
    places = places[:-1][np.diff(places) == 3]
    total = np.zeros(len(places), np.uint64)
    for k, power in enumerate(np.cumprod(np.full(6, BASE))):
        total += BYTE_CODES[data[places + k]] * power
    return mixed(total), places
