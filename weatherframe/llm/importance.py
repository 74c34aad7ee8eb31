"""Importance resampling: draw the documents that look like a target corpus.

Features are runs of one or two words, hashed into buckets. A bucket's gain tells
how much more frequent it is in the target than in the documents. A document
weighs the mean gain of its features, and noise from its id makes the highest
scores a weighted sample without replacement.

Words lie in lower-case text with single spaces between them. There an overlapped
search meets every word once, and each match gives the runs that begin with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherframe.llm.batches import bound_batches
from weatherframe.session import materialize
from weatherframe.sources.tables import read_table

BUCKETS = 10_000  # at most 65,536, as they are stored in 16 bits
WORDS = 2
LEAST_WORDS = 20
PERCENT = 25
SEED = 7

# A-Z in lower case; a space for everything but letters, digits and characters beyond ASCII.
SPACED = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)).lower()


def gram_pattern(words: int) -> regex.Pattern:
    """Exactly ``words`` words from a word's beginning on."""
    return regex.compile(rb"(?<![^ ])[^ ]++" + rb" [^ ]++" * (words - 1))


def features(text: str | None, patterns: list[regex.Pattern], buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of words."""
    spaced = b" ".join((text or "").encode().translate(SPACED).split())
    found = []
    for pattern in patterns:
        grams = map(itemgetter(0), pattern.finditer(spaced, overlapped=True))
        found.append(np.fromiter(map(crc32, grams), np.uint32))
    return len(found[0]), (np.concatenate(found) % buckets).astype(np.uint16)


def bucketed(texts: DataFrame, words: int = WORDS) -> DataFrame:
    """``id, n_words, n_features, buckets`` for rows of an id and a text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [gram_pattern(n) for n in range(1, words + 1)]
        for batch in batches:
            rows = [features(text.as_py(), patterns) for text in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([n for n, _ in rows], pa.int64()),
                pa.array([len(found) for _, found in rows], pa.int64()),
                pa.array([found.tobytes() for _, found in rows], pa.binary()),
            ]
            yield pa.record_batch(columns, ["id", "n_words", "n_features", "buckets"])

    return texts.mapInArrow(hashed, "id long, n_words long, n_features long, buckets binary")


def bucket_counts(hashed: DataFrame) -> np.ndarray:
    """How many features fall in each bucket. A task returns one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for found in batch.column(0):
                total += np.bincount(np.frombuffer(found.as_buffer(), np.uint16), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in hashed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the corpus."""
    of_corpus, of_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    odds = ((t + 1) * of_corpus / ((s + 1) * of_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in odds], np.int64)


def weighted(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``hashed`` with the floored mean gain of each row's features in the place of its buckets."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (gains[np.frombuffer(b.as_buffer(), np.uint16)] for b in batch.column("buckets"))
            weights = pa.array([int(g.sum()) // len(g) if len(g) else 0 for g in found], pa.int64())
            yield pa.record_batch([*batch.columns[:3], weights], ["id", "n_words", "n_features", "weight"])

    return hashed.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def noise(doc: Column, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number that the seed and a document's id decide."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(doc.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(even)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every document; those not drawn have no rank.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are ignored. Of the
    documents with at least ``LEAST_WORDS`` words, ``percent`` in a hundred are drawn, rounded down:
    the highest scores, ties by id, null last. A null text has no words, weight 0 and no rank. Rows
    with the same id have the same noise and count one by one.
    """
    bound_batches(docs.sparkSession)
    hashed = materialize(bucketed(docs.select(F.col("doc_id").cast("long"), "text")), "hashed-features")
    wanted = bucketed(target.select(F.lit(0).cast("long"), "text"))
    gains = bucket_gains(bucket_counts(hashed), bucket_counts(wanted))
    scored = weighted(hashed, gains).select("*", (F.col("weight") + noise(F.col("id"), seed)).alias("score"))
    scored = materialize(scored.withColumn("long", F.col("n_words") >= LEAST_WORDS), "scored-documents")

    # Scores are whole numbers in a narrow range, so their counts are few and give each score's first rank.
    counts = scored.where("long").groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("ahead"), F.lit(True).alias("long"))
    drawn = scored.where("long").count() * percent // 100
    same = Window.partitionBy("score", "long").orderBy(F.asc_nulls_last("id"))
    rank = F.col("ahead") + F.row_number().over(same)
    ranked = scored.join(ahead, ["score", "long"], "left").withColumn("rank", rank)
    return ranked.select(
        F.col("id").alias("doc_id"), "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents for a sample that resembles the items of ``benchmark``."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
