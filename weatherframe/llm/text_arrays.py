"""Words, lines and n-grams of many texts at once, as numpy arrays.

Texts arrive as Arrow string arrays. Their UTF-8 bytes lie in one buffer, so
words and lines of a whole batch are found and hashed with array operations
instead of a loop over strings. Words are runs of bytes other than the ASCII
white space 0x20 and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once; a longer text is handled alone. Bounds the memory of the arrays below.
CHUNK_BYTES = 1 << 19

# Odd multiplier that carries the hash of what came before into the next step.
STEP = np.uint64(0xC2B2AE3D27D4EB4F)

IS_SPACE = bytes(byte in b" \t\n\v\f\r" for byte in range(256))
IS_LINE_FEED = bytes(byte == 0x0A for byte in range(256))
FOLDED = bytes(range(256)).lower()

# Keeps the first k bytes of eight.
FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so equal results mean equal values)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Texts:
    """UTF-8 bytes of some texts and where each text begins and ends in them."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def utf8(texts: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of an Arrow string array; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def chunks(texts: Texts, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, Texts]]:
    """Consecutive parts of at most ``limit`` bytes, each with the index of its first text."""
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(texts.bounds, texts.bounds[at] + limit, "right")) - 1
        end = min(max(end, at + 1), len(texts))
        low, high = texts.bounds[at], texts.bounds[end]
        yield at, Texts(texts.data[low:high], texts.bounds[at : end + 1] - low)
        at = end


@dataclass
class Spans:
    """Words or lines: first byte, end, and for text i the spans ``of[i]:of[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    of: np.ndarray


def marked(texts: Texts, table: bytes) -> np.ndarray:
    """Whether ``table`` marks each byte."""
    return np.frombuffer(texts.data.tobytes().translate(table), bool)


def _runs(inside: np.ndarray, bounds: np.ndarray) -> Spans:
    """Runs of ``inside`` bytes, cut where a text ends."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    padded = np.zeros(len(inside) + 2, bool)
    padded[1:-1] = inside
    before, after = padded[:-1], padded[1:]
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    return Spans(start, end, np.searchsorted(start, bounds))


def runs(texts: Texts, table: bytes) -> Spans:
    """The longest runs of bytes that ``table`` marks, within each text."""
    return _runs(marked(texts, table), texts.bounds)


def words(texts: Texts) -> Spans:
    return _runs(~marked(texts, IS_SPACE), texts.bounds)


def lines(texts: Texts) -> Spans:
    """Lines between line feeds, without the empty ones."""
    return _runs(~marked(texts, IS_LINE_FEED), texts.bounds)


def span_hashes(texts: Texts, spans: Spans, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes, eight bytes at a time; A-Z as a-z if asked."""
    data = texts.data.tobytes()
    data = (data.translate(FOLDED) if fold_case else data) + bytes(8)
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    length = spans.end - spans.start
    hashes = mix(length.astype(np.uint64) + STEP)
    left, at = np.arange(len(length)), 0
    while len(left):
        block = eights[spans.start[left] + at] & FIRST_BYTES[np.minimum(length[left] - at, 8)]
        hashes[left] = mix(hashes[left] * STEP ^ block)
        at += 8
        left = left[length[left] > at]
    return hashes


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each word on (texts' ends ignored), one per full window."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total *= STEP
        total += hashes[k : k + count]
    return mix(total)
