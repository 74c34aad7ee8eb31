"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree over its pre-token pieces: a leaf stands for
some consecutive pieces and holds their characters and tokens, and every inner
node holds the sums below it. An edit finds its leaves from the sums, encodes
their new text together with the piece before it, and corrects the sums on the
way up. The root always holds the document's count.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.llm.byte_bpe import PieceCache, encoded_pieces, load_ranks, piece_cache, rank_file
from weatherframe.sources.tables import read_table

LEAF_PIECES = 16
# Where a piece begins depends on so many characters after it at most.
LOOKAHEAD = 3

TREE = "array<struct<chars: int, tokens: int>>"
EDITS = "array<struct<at: int, length: int, text: string>>"

# E-mail addresses, phone numbers, card numbers and IPv4 addresses.
CONTACT_DATA = r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+|\+?\d[\d ().-]{7,}\d"


def build_tree(starts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Rows (characters, tokens) in heap order: the root at 1, the children of i at 2i and 2i + 1."""
    firsts = np.arange(0, len(tokens), LEAF_PIECES)
    size = 1 << max(0, len(firsts) - 1).bit_length()
    tree = np.zeros((2 * size, 2), np.int64)
    if len(firsts):
        ends = np.append(starts[firsts[1:]], starts[-1])
        tree[size : size + len(firsts), 0] = ends - starts[firsts]
        tree[size : size + len(firsts), 1] = np.add.reduceat(tokens, firsts)
    for i in range(size - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def find_leaf(tree: np.ndarray, position: int) -> tuple[int, int]:
    """The leaf with the character at ``position`` (the last one at the end), and where it begins."""
    i, begin = 1, 0
    while i < len(tree) // 2:
        i *= 2
        if position >= begin + tree[i, 0] and tree[i + 1, 0]:
            begin += int(tree[i, 0])
            i += 1
    return i, begin


def count_tokens(text: str, cache: PieceCache) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of a text begin (and its end), and their numbers of tokens."""
    starts, ids = next(encoded_pieces([text], cache))
    return starts, np.array([len(i) // 4 for i in ids], np.int64)


def apply_edit(
    text: str, tree: np.ndarray, at: int, length: int, new: str, cache: PieceCache
) -> tuple[str, int]:
    """Replace ``length`` characters at ``at``, bring the tree up to date, return the new text.

    The second value is the number of characters encoded for it. Encoding starts at a leaf that
    the edit can't move and ends at the first leaf boundary where a piece begins again.
    """
    first, begin = find_leaf(tree, max(0, at - LOOKAHEAD))
    last, end = find_leaf(tree, at + length)
    end += int(tree[last, 0])
    edited = text[:at] + new + text[at + length :]
    grown, spent = len(new) - length, 0
    while True:
        region = edited[begin : end + grown + LOOKAHEAD]
        starts, tokens = count_tokens(region, cache)
        spent += len(region)
        stop = int(np.searchsorted(starts, end + grown - begin))
        if starts[stop] == end + grown - begin:
            break
        last += 1
        end += int(tree[last, 0])
    tree[first : last + 1] = 0
    tree[first] = end + grown - begin, tokens[:stop].sum()
    low, high = first // 2, last // 2
    while low:
        for i in range(low, high + 1):
            tree[i] = tree[2 * i] + tree[2 * i + 1]
        low, high = low // 2, high // 2
    return edited, spent


def _tree_rows(trees: list[np.ndarray]) -> pa.Array:
    bounds = np.zeros(len(trees) + 1, np.int32)
    np.cumsum([len(t) for t in trees], out=bounds[1:])
    rows = np.concatenate([*trees, np.zeros((0, 2), np.int64)]).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["chars", "tokens"])
    return pa.ListArray.from_arrays(pa.array(bounds), values)


def count_tree(text: Column, ranks: Broadcast) -> Column:
    """The count tree of a text; its second element is the root. A null text counts as empty."""

    @F.arrow_udf(TREE)
    def trees(texts: pa.Array) -> pa.Array:
        pieces = encoded_pieces([t or "" for t in texts.to_pylist()], piece_cache(ranks.value))
        return _tree_rows([build_tree(s, np.array([len(i) // 4 for i in ids], np.int64)) for s, ids in pieces])

    return trees(text)


def recount(text: Column, tree: Column, edits: Column, ranks: Broadcast) -> Column:
    """The count tree after edits, with the number of characters that were encoded again.

    ``tree`` belongs to ``text``. Edits are in the order of the text, don't overlap and use its
    positions. Null edits change nothing.
    """

    @F.arrow_udf(f"struct<tree: {TREE}, encoded_chars: int>")
    def updated(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        cache = piece_cache(ranks.value)
        bounds = trees.offsets.to_numpy().tolist()
        rows = np.stack([column.to_numpy() for column in trees.values.flatten()], axis=1)
        found, spent = [], []
        for i, todo in enumerate(changes):
            tree, chars = rows[bounds[i] : bounds[i + 1]], 0
            if todo.is_valid and len(todo):
                tree, text = tree.astype(np.int64), texts[i].as_py() or ""
                for edit in reversed(todo.as_py()):
                    text, more = apply_edit(text, tree, edit["at"], edit["length"], edit["text"] or "", cache)
                    chars += more
            found.append(tree), spent.append(chars)
        return pa.StructArray.from_arrays([_tree_rows(found), pa.array(spent, pa.int32())], ["tree", "encoded_chars"])

    return updated(text, tree, edits)


def replacements(text: Column, pattern: str, new: str) -> Column:
    """Edits that put ``new`` in the place of every match of a pattern."""

    @F.arrow_udf(EDITS)
    def found(texts: pa.Array) -> pa.Array:
        matcher = re.compile(pattern)
        edits = [
            [{"at": m.start(), "length": m.end() - m.start(), "text": new} for m in matcher.finditer(t or "")]
            for t in texts.to_pylist()
        ]
        return pa.array(edits, pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("text", pa.string())])))

    return found(text)


def counts_without_contacts(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every document before and after its contact data is masked.

    ``encoded_chars`` is how much text the second count had to encode.
    """
    ranks = load_ranks(spark, ranks_path or rank_file())
    counted = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "text",
        count_tree(F.col("text"), ranks).alias("tree"),
        replacements(F.col("text"), CONTACT_DATA, "[contact]").alias("edits"),
    )
    after = counted.withColumn("after", recount(F.col("text"), F.col("tree"), F.col("edits"), ranks))
    return after.select(
        "doc_id",
        F.col("tree")[1]["tokens"].cast("long").alias("n_tokens"),
        F.size("edits").alias("n_edits"),
        F.col("after.tree")[1]["tokens"].cast("long").alias("n_tokens_after"),
        F.col("after.encoded_chars").alias("encoded_chars"),
    )
