"""Byte-level BPE: texts to token ids and back.

A text is first cut into pieces (contractions, words, numbers, runs of other
characters, white space), then each piece is encoded by itself. The cuts are
found without a regular expression: every character has a class, every class
is a transition between a few states, and transitions compose associatively,
so long stretches of text are scanned side by side. Pieces go through a cache
in front of the pair merging, as most pieces of a corpus recur.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.llm.batches import bound_batches
from weatherframe.sources.tables import read_table

# Characters scanned at once, in rows of WIDTH that advance side by side.
CHUNK_CHARS = 1 << 19
WIDTH = 512
# Pieces a task remembers; it starts afresh when they are full.
CACHED_PIECES = 120_000

# Symbols: kinds of characters as the cuts depend on them. An apostrophe that may begin a
# contraction of one or two letters is a symbol of its own, and the last white space before
# other text is told from the rest.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, LAST_SPACE, LAST_BLANK, BREAK = range(9)
# States: what the next character meets.
FRESH, LETTERS, NUMBERS, OTHERS, BLANK, SPACES, ONE_MORE, TWO_MORE = range(8)

SUFFIXES = ("s", "t", "m", "d", "re", "ve", "ll")



def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a character, and whether a piece begins with it."""
    if state in (ONE_MORE, TWO_MORE) and symbol == LETTER:
        return (FRESH if state == ONE_MORE else ONE_MORE), False
    if symbol == BREAK:
        return FRESH, True
    if symbol == SPACE:
        return SPACES, state != SPACES
    if symbol == LAST_SPACE:
        return FRESH, True
    if symbol == LAST_BLANK:
        return BLANK, True
    if symbol in (SHORT, LONG) and state not in (OTHERS, BLANK):
        return (ONE_MORE if symbol == SHORT else TWO_MORE), True
    run = {LETTER: LETTERS, NUMBER: NUMBERS}.get(symbol, OTHERS)
    return run, state not in (run, BLANK)


# Both flat, at 9 * state + symbol; NEXT holds 9 * the next state.
NEXT, BEGINS = map(np.array, zip(*[_step(state, symbol) for state in range(8) for symbol in range(9)]))
NEXT = 9 * NEXT.astype(np.intp)


@lru_cache(maxsize=1)
def _compositions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that sequences of symbols apply to the states, and what each symbol makes of them.

    The second table is flat: function f followed by symbol s is at 9 * f + s, and holds 9 * the result.
    """
    functions = [tuple(range(8))]
    number, after = {functions[0]: 0}, []
    for function in functions:  # grows as new functions turn up
        after.append([])
        for symbol in range(9):
            longer = tuple(_step(state, symbol)[0] for state in function)
            if longer not in number:
                number[longer] = len(functions)
                functions.append(longer)
            after[-1].append(number[longer])
    return np.array(functions, np.uint8), 9 * np.array(after, np.intp).reshape(-1)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point, as the tokenizer library sees it.

    Its tables may be of another Unicode version than Python's.
    """
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        # What a pattern leaves out of a text has no tokens.
        single = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        matched = bytes(single.encode_ordinary(every)).decode()
        table[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = kind
    return table


def piece_starts(joined: str, breaks: np.ndarray) -> np.ndarray:
    """Where the pieces of several texts begin in their joined string.

    ``breaks`` has the position of the one character that ends each text; it is a piece of its own.
    """
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = np.take(_classes(), codes)
    symbols[breaks] = BREAK
    space = np.flatnonzero(symbols == SPACE)
    last = space[(symbols[np.minimum(space + 1, len(symbols) - 1)] != SPACE)]
    last = last[symbols[np.minimum(last + 1, len(symbols) - 1)] != BREAK]
    symbols[last] = np.where(codes[last] == 0x20, LAST_BLANK, LAST_SPACE)
    quotes = np.flatnonzero(codes == ord("'"))
    quotes = quotes[symbols[quotes] != BREAK]
    for at in quotes.tolist():
        for suffix in SUFFIXES:
            if joined.startswith(suffix, at + 1) and BREAK not in symbols[at + 1 : at + 1 + len(suffix)]:
                symbols[at] = SHORT if len(suffix) == 1 else LONG

    functions, after = _compositions()
    rows = -(-len(symbols) // WIDTH)
    grid = np.full(rows * WIDTH, BREAK, np.uint8)
    grid[: len(symbols)] = symbols
    grid = np.ascontiguousarray(grid.reshape(rows, WIDTH).T)
    whole = np.zeros(rows, np.intp)
    for column in grid:
        whole = after[whole + column]
    entry, state = np.zeros(rows, np.intp), FRESH
    for row, function in enumerate(whole.tolist()):
        entry[row] = 9 * state
        state = functions[function // 9, state]
    begins = np.empty(grid.shape, bool)
    for k, column in enumerate(grid):
        met = entry + column
        begins[k] = BEGINS[met]
        entry = NEXT[met]
    return np.flatnonzero(begins.T.reshape(-1)[: len(symbols)])


class PieceCache(dict):
    """Token ids of a piece as little-endian 32-bit integers, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        merges = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.merge = merges.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = ids = array("I", self.merge(piece)).tobytes()
        return ids


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by token from the lines of a rank file: base64 of the token, then its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def piece_cache(content: bytes) -> PieceCache:
    return PieceCache(parse_ranks(content))


@lru_cache(maxsize=2)
def _tokens(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and where each id's token begins and how long it is."""
    tokens = {rank: token for token, rank in parse_ranks(content).items()}
    lengths = np.zeros(max(tokens) + 1, np.int64)
    lengths[list(tokens)] = [len(token) for token in tokens.values()]
    data = b"".join(tokens[rank] for rank in sorted(tokens))
    return np.frombuffer(data, np.uint8), np.cumsum(lengths) - lengths, lengths


def decoded(ids: np.ndarray, content: bytes) -> bytes:
    """The bytes that ids of a rank file's tokens stand for, put together from parts of a long text."""
    data, starts, lengths = _tokens(content)
    parts = []
    for at in range(0, len(ids), CHUNK_CHARS):
        some = ids[at : at + CHUNK_CHARS]
        length = lengths[some]
        if some.min() < 0 or not length.all():
            raise ValueError("an id has no token in the vocabulary")
        ends = np.cumsum(length)
        parts.append(data[np.arange(ends[-1]) + np.repeat(starts[some] - ends + length, length)].tobytes())
    return b"".join(parts)


def encoded_pieces(texts: list[str], cache: PieceCache) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Per text: where its pieces begin (and its end), and the ids of each piece."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) < CHUNK_CHARS):
            size += len(texts[end]) + 1
            end += 1
        joined = "\0".join(texts[at:end]) + "\0"
        breaks = np.cumsum([len(t) + 1 for t in texts[at:end]]) - 1
        starts = piece_starts(joined, breaks)
        bounds = starts.tolist()
        stops = np.searchsorted(starts, breaks).tolist()
        low, first = 0, 0
        for stop, final in zip(stops, breaks.tolist()):
            pieces = [joined[a:b] for a, b in zip(bounds[low:stop], bounds[low + 1 : stop + 1])]
            yield starts[low : stop + 1] - first, list(map(cache.__getitem__, pieces))
            low, first = stop + 1, final + 1
        at = end


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """A rank file's content for every task; its size is that of the vocabulary."""
    bound_batches(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _lists(rows: list[bytes]) -> pa.ListArray:
    """Arrays of 32-bit integers from their bytes."""
    bounds = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(row) // 4 for row in rows], out=bounds[1:])
    values = pa.Array.from_buffers(pa.int32(), int(bounds[-1]), [None, pa.py_buffer(b"".join(rows))])
    return pa.ListArray.from_arrays(pa.array(bounds), values)


def encode(text: Column, ranks: Broadcast) -> Column:
    """Token ids of a text as an array; of a null text, an empty one."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        cache = piece_cache(ranks.value)
        return _lists([b"".join(p) for _, p in encoded_pieces([t or "" for t in texts.to_pylist()], cache)])

    # Otherwise Spark would encode a text once for every use of its ids.
    return ids.asNondeterministic()(text)


def encode_with_offsets(text: Column, ranks: Broadcast) -> Column:
    """``ids`` of a text with the offsets of its pieces: their first ``chars`` and their first ``tokens``.

    Both arrays end with the length of the text and the number of ids.
    """

    @F.arrow_udf("struct<ids array<int>, chars array<int>, tokens array<int>>")
    def pieces(texts: pa.Array) -> pa.Array:
        cache, ids, chars, tokens = piece_cache(ranks.value), [], [], []
        for starts, found in encoded_pieces([t or "" for t in texts.to_pylist()], cache):
            ids.append(b"".join(found))
            chars.append(starts.astype(np.int32).tobytes())
            tokens.append(np.cumsum([0, *[len(f) // 4 for f in found]]).astype(np.int32).tobytes())
        return pa.StructArray.from_arrays([_lists(ids), _lists(chars), _lists(tokens)], ["ids", "chars", "tokens"])

    return pieces.asNondeterministic()(text)


def decode_span(encoded: Column, start: Column, end: Column, ranks: Broadcast) -> Column:
    """Characters ``start`` to ``end`` (excluded) of a text from its ids and offsets.

    Only the pieces that overlap the span are decoded. A span may reach beyond the text or be empty.
    """
    chars, tokens = encoded["chars"], encoded["tokens"]
    start, end = F.greatest(start, F.lit(0)), F.least(end, F.element_at(chars, -1))
    # Pieces that begin at or before a position; the last entry of chars is the end of the text.
    first = F.greatest(F.size(F.filter(chars, lambda at: at <= start)), F.lit(1))
    last = F.size(F.filter(chars, lambda at: at < end)) + 1
    low = F.element_at(tokens, first)
    ids = F.slice(encoded["ids"], low + 1, F.greatest(F.element_at(tokens, last) - low, F.lit(0)))
    text = F.substring(decode(ids, ranks).cast("string"), start - F.element_at(chars, first) + 1, end - start)
    return F.when(start < end, text).otherwise("")


def _rows(ids: pa.Array) -> list[np.ndarray]:
    """Each row's ids; none for a null row."""
    values, bounds = ids.values.to_numpy(), ids.offsets.to_numpy().tolist()
    return [values[low:high] for low, high in zip(bounds, bounds[1:])]


def decode(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that token ids stand for; none for null ids.

    An id outside the vocabulary is an error. Ids cut inside a character give incomplete UTF-8.
    """

    @F.arrow_udf("binary")
    def contents(rows: pa.Array) -> pa.Array:
        return pa.array([decoded(row, ranks.value) for row in _rows(rows)], pa.binary())

    return contents(ids)


def packed_ids(ids: Column) -> Column:
    """Ids as little-endian unsigned 32-bit integers, one after the other."""

    @F.arrow_udf("binary")
    def packed(rows: pa.Array) -> pa.Array:
        return pa.array([row.astype("<u4").tobytes() for row in _rows(rows)], pa.binary())

    return packed(ids)


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; returns the number of ids and digests of ids and text.

    The digest of the decoded text equals that of the stored text, so a comparison of the two
    shows that nothing was lost.
    """
    ranks = load_ranks(spark, ranks_path or rank_file())
    documents = read_table(spark, tables_dir, "documents")
    encoded = documents.select("doc_id", encode(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(packed_ids(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
