"""Quality rules on repeated text, from rolling hashes over whole batches.

For several n-gram lengths, the rules measure which share of a document's
characters lies inside n-grams that occur more than once, and inside repeated
lines. Positions that repeat at one length are the only ones looked at for the
next longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.llm.batches import bound_batches
from weatherframe.llm.text_arrays import Spans, Texts, chunks, lines, marked, mix, ngram_hashes, span_hashes, utf8, words
from weatherframe.sources.tables import read_table

# Largest share of characters in repeated n-grams of so many words, as common for web text.
MOST_IN_NGRAMS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MOST_IN_LINES = 0.20
WINDOW = 8

IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
BEGINS_CHARACTER = bytes(byte & 0xC0 != 0x80 for byte in range(256))

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SHARES = ", ".join(f"share_{n} double" for n in MOST_IN_NGRAMS) + ", share_lines double"


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive bounds."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(hashes: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Which hashes occur more than once; with ``later_only``, without their first time."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    found = np.zeros(len(hashes), bool)
    found[order[1:]] = same
    if not later_only:
        found[order[:-1]] |= same
    return found


def _covered(starts: np.ndarray, n: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a window of ``n`` words from one of these starts."""
    edges = np.zeros(count + 1, np.int64)
    edges[starts] += 1
    edges[starts + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Counts and shares of repeated characters for each text."""
    found = words(texts)
    per_text = np.diff(found.of)
    chars = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(marked(texts, BEGINS_CHARACTER), out=chars[1:])
    word_chars = chars[found.end] - chars[found.start]
    total = _sums(word_chars, found.of)
    text_of = np.repeat(np.arange(len(texts)), per_text)
    last = np.repeat(found.of[1:], per_text)
    # The text's number goes into the hash, so only repeats within a text are equal.
    hashes = span_hashes(texts, found)
    result = {"n_words": per_text, "word_chars": total, "n_symbols": _sums(marked(texts, IS_SYMBOL), texts.bounds)}

    split = lines(texts)
    first_word = np.searchsorted(found.start, split.start)
    holds = np.append(found.start, len(texts.data) + 1)[first_word] < split.end
    split = Spans(split.start[holds], split.end[holds], np.append(0, np.cumsum(holds))[split.of])
    line_text = np.repeat(np.arange(len(texts)), np.diff(split.of)).astype(np.uint64)
    again = _repeated(mix(span_hashes(texts, split) + mix(line_text)), later_only=True)
    result["n_dup_lines"] = _sums(again, split.of)
    line_chars = (chars[split.end] - chars[split.start]) * again
    shares = {"share_lines": _sums(line_chars, split.of) / np.maximum(1, _sums(chars[split.end] - chars[split.start], split.of))}

    starts = np.arange(len(hashes))
    for n in MOST_IN_NGRAMS:
        grams = ngram_hashes(hashes, n)
        starts = starts[starts + n <= last[starts]]
        starts = starts[_repeated(mix(grams[starts] + mix(text_of[starts].astype(np.uint64))))]
        inside = _covered(starts, n, len(hashes))
        shares[f"share_{n}"] = _sums(word_chars * inside, found.of) / np.maximum(1, total)
        if n == WINDOW:
            result["n_repeat_words"] = _sums(inside, found.of)
    return result | shares


def repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: word, symbol and repetition counts, and the shares of repeated characters.

    ``share_5`` to ``share_10`` are the shares of word characters inside n-grams of that many
    words that occur again in the text, ``share_lines`` that of lines which repeat an earlier one.
    A null or empty text has no words and shares of 0. Other columns are ignored.
    """
    columns = [c.split()[0] for c in f"{COUNTS}, {SHARES}".split(", ")]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in chunks(utf8(batch.column(1))):
                found = measure(part)
                ids = batch.column(0).slice(at, len(part))
                yield pa.record_batch([ids, *(pa.array(found[c]) for c in columns)], ["doc_id", *columns])

    bound_batches(docs.sparkSession)
    pair = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return pair.mapInArrow(measured, f"doc_id long, {COUNTS}, {SHARES}")


def judge(measures: DataFrame) -> DataFrame:
    """Add ``base_failed`` (very short, or mostly repeated windows) and ``kept`` (no rule broken)."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    within = F.col("share_lines") <= MOST_IN_LINES
    for n, most in MOST_IN_NGRAMS.items():
        within &= F.col(f"share_{n}") <= most
    return measures.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & within)


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the repetition rules for every document."""
    return judge(repetition(read_table(spark, tables_dir, "documents")))
