"""Ranked lexical search of many items at once over all documents.

Every batch of documents becomes a segment: for each term of the items, the list
of documents that hold it. A segment answers an item in two steps:

1. *Term at a time.* The item's short lists are summed into one score a document.
2. *Document at a time.* These sums then count as one more list beside the long
   ones. All of them advance together through windows of documents. A window is
   skipped in every list when the greatest scores in it can't reach the item's
   best documents so far.

Segments are stored once, as scores need counts over all documents. The best of
each segment are compared in the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherframe.llm.batches import bound_batches
from weatherframe.llm.text_arrays import Texts, chunks, runs, span_hashes, utf8
from weatherframe.session import materialize
from weatherframe.sources.tables import read_table

BEST = 10
# Texts of items that are searched for together; more items take more turns over the documents.
ITEM_BYTES = 4 << 20
# A segment is complete at so many documents or entries of lists.
SEGMENT_DOCS = 1 << 16
SEGMENT_ENTRIES = 1 << 21
WINDOW_DOCS = 512
# Lists are short as long as all of them together have one entry for so many documents.
DOCS_PER_SHORT_ENTRY = 8

# ASCII letters and digits, and all characters beyond ASCII.
IN_TERM = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

SEGMENT = (
    "ids array<long>, lengths binary, filled long, words long, "
    "terms array<int>, holders array<int>, docs binary, times binary"
)


def term_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term, A-Z as a-z, and where each text's terms begin."""
    spans = runs(texts, IN_TERM)
    return span_hashes(texts, spans, fold_case=True), spans.of


def _entries(texts: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; text and vocabulary position of every known term."""
    hashes, of = term_hashes(texts)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == hashes)
    return np.diff(of), np.searchsorted(of, known, "right") - 1, at[known]


def build_segments(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Segments of ``docs`` (id, text) with the lists of the terms in a sorted ``vocabulary`` of hashes."""

    def segment(ids: list, lengths: list, keys: list) -> pa.RecordBatch:
        length = np.concatenate(lengths).astype(np.int64)
        found, times = np.unique(np.concatenate(keys), return_counts=True)
        terms, holders = np.unique(found >> 32, return_counts=True)
        row = {
            "ids": pa.chunked_array(ids).to_pylist(),
            "lengths": length.tobytes(),
            "filled": int(np.count_nonzero(length)),
            "words": int(length.sum()),
            "terms": terms.astype(np.int32),
            "holders": holders.astype(np.int32),
            "docs": (found & 0xFFFFFFFF).astype(np.int32).tobytes(),
            "times": times.astype(np.int32).tobytes(),
        }
        kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
        fields = [field.split() for field in SEGMENT.split(", ")]
        return pa.record_batch([pa.array([row[name]], kinds[kind]) for name, kind in fields], list(row))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, keys, size, entries = [], [], [], 0, 0
        for batch in batches:
            for at, part in chunks(utf8(batch.column(1))):
                length, doc, term = _entries(part, vocabulary)
                # Term and document in one number, so that sorting gives the lists.
                ids.append(batch.column(0).slice(at, len(part)))
                lengths.append(length)
                keys.append(term.astype(np.int64) << 32 | doc + size)
                size, entries = size + len(part), entries + len(doc)
                if size >= SEGMENT_DOCS or entries >= SEGMENT_ENTRIES:
                    yield segment(ids, lengths, keys)
                    ids, lengths, keys, size, entries = [], [], [], 0, 0
        if size:
            yield segment(ids, lengths, keys)

    return docs.mapInArrow(index, SEGMENT)


class Segment:
    """The scores of a segment's documents, term by term."""

    def __init__(self, row: dict, weights: np.ndarray, docs: int, words: int):
        self.ids = row["ids"].values
        self.order = self.ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        # Python's integers, as the product may exceed 64 bits.
        length = np.frombuffer(row["lengths"].as_py(), np.int64).astype(object)
        norm = (10 + 90 * docs * length // max(words, 1)).astype(np.int64)
        self.docs = np.frombuffer(row["docs"].as_py(), np.int32)
        times = np.frombuffer(row["times"].as_py(), np.int32).astype(np.int64)
        terms, holders = row["terms"].values.to_numpy(), row["holders"].values.to_numpy()
        self.scores = np.repeat(weights[terms], holders) * (10**9 * times // (1000 * times + 8 * norm[self.docs]))
        ends = np.cumsum(holders)
        self.lists = dict(zip(terms.tolist(), zip((ends - holders).tolist(), ends.tolist())))
        self.edges = np.append(np.arange(0, len(self.order), WINDOW_DOCS), len(self.order))
        self.long: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def windows(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each window begins in a term's list, and the greatest score in each window."""
        if term not in self.long:
            low, high = self.lists[term]
            starts = np.searchsorted(self.docs[low:high], self.edges)
            filled = np.flatnonzero(np.diff(starts))
            most = np.zeros(len(self.edges) - 1, np.int64)
            most[filled] = np.maximum.reduceat(self.scores[low:high], starts[filled])
            self.long[term] = low + starts, most
        return self.long[term]

    def best(self, terms: list[int], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the documents that score highest for some terms, ties by id."""
        by_length = sorted((high - low, term) for term in terms if term in self.lists for low, high in [self.lists[term]])
        sums, entries, long = np.zeros(len(self.order), np.int64), 0, []
        for length, term in by_length:
            entries += length
            if entries * DOCS_PER_SHORT_ENTRY <= len(sums):
                low, high = self.lists[term]
                sums[self.docs[low:high]] += self.scores[low:high]
            else:
                long.append(self.windows(term))
        reach = np.maximum.reduceat(sums, self.edges[:-1]) + sum(most for _, most in long)
        # The sums so far are what documents score at least.
        least = max(1, int(np.partition(sums, -count)[-count])) if len(sums) >= count else 1
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for window in np.flatnonzero(reach >= least).tolist():
            if reach[window] < least:
                continue
            first, end = self.edges[window], self.edges[window + 1]
            total = sums[first:end].copy()
            for starts, _ in long:
                low, high = starts[window], starts[window + 1]
                total[self.docs[low:high] - first] += self.scores[low:high]
            found = np.flatnonzero(total >= least)
            docs, scores = np.append(docs, found + first), np.append(scores, total[found])
            kept = np.lexsort((self.order[docs], -scores))[:count]
            docs, scores = docs[kept], scores[kept]
            if len(docs) == count:
                least = max(least, int(scores[-1]))
        return docs, scores


def _search_block(docs: DataFrame, items: DataFrame, count: int) -> DataFrame:
    rows = items.toArrow()
    names = rows["item"].unique()
    place = {name: at for at, name in enumerate(names.to_pylist())}
    hashes, of = term_hashes(utf8(rows["text"]))
    vocabulary = np.unique(np.append(hashes, np.uint64(0)))
    terms: list[set[int]] = [set() for _ in place]
    for name, low, high in zip(rows["item"].to_pylist(), of.tolist(), of[1:].tolist()):
        terms[place[name]].update(np.searchsorted(vocabulary, hashes[low:high]).tolist())

    segments = materialize(build_segments(docs, vocabulary), "term-lists")
    filled, words = segments.agg(F.coalesce(F.sum("filled"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    holders = segments.select(F.inline(F.arrays_zip("terms", "holders"))).groupBy("terms").agg(F.sum("holders"))
    weights = np.zeros(len(vocabulary), np.int64)
    for term, n in holders.collect():
        weights[term] = math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                segment = Segment({name: batch.column(name)[at] for name in batch.schema.names}, weights, filled, words)
                for item, wanted in enumerate(terms):
                    found, scores = segment.best(sorted(wanted), count)
                    item_ids = names.take(pa.array(np.full(len(found), item)))
                    yield pa.record_batch([item_ids, segment.ids.take(pa.array(found)), pa.array(scores)], ["item_id", "doc_id", "score"])

    return segments.mapInArrow(search, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, count: int = BEST) -> DataFrame:
    """The ``count`` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. A null text has no terms. Rows of items with the same id, null included, are one item
    with the terms of all. Every row of ``docs`` is a document of its own, also if its id recurs or is
    null; equal scores go by id, null last. Only scores above 0 count, so an item may have fewer
    rows or none, as in an empty table.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BYTES
    own = F.pmod(F.xxhash64("item"), F.lit(blocks))
    found = [_search_block(docs, items.where(own == block), count) for block in range(blocks)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that answer each item of ``benchmark`` best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
