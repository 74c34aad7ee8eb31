"""Quality classifier: a document's own evidence combined with its site's record.

A logistic model fitted on labelled documents gives each text a log-odds of
being good. Sites are judged at several levels (host, then path, and so on) by
the mean of that evidence over all their documents. Empirical Bayes shrinks
the mean of a sparse site toward that of the level above, as strongly as sites
of that level resemble each other. The site's log-odds shift those of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.llm.batches import bound_batches
from weatherframe.llm.text_arrays import Texts, chunks, marked, mix, span_hashes, utf8, words
from weatherframe.session import materialize
from weatherframe.sources.tables import read_table

# Labelled documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 9_000
# Words whose presence the model weighs: those that tell the two kinds apart best.
TELLING_WORDS = 400
# Rows per site at the least that shrinkage adds from the level above, and at the most.
PRIOR_ROWS = (5.0, 1000.0)

STYLE_BYTES = [b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?", b"#*$%&|<>{}[]=_~^", b".,;:'\"-()", b"\n"]
STYLE_TABLES = [bytes(byte in group for byte in range(256)) for group in STYLE_BYTES]


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Style measures of each text, the hashes of all words, and each word's text."""
    found = words(texts)
    count = np.diff(found.of)
    text_of = np.repeat(np.arange(len(texts)), count)
    hashes = span_hashes(texts, found, fold_case=True)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    size, n = np.maximum(1, np.diff(texts.bounds)), np.maximum(1, count)
    shares = [_per_text(marked(texts, table), texts.bounds) / size for table in STYLE_TABLES]
    style = [np.log1p(count), np.minimum(size / n, 40) / 10, _per_text(again, found.of) / n, count < 20]
    return np.stack([*style, *(np.sqrt(s) for s in shares)], axis=1).astype(float), hashes, text_of


class Model:
    """Weights of the style measures and of the presence of telling words."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, telling: np.ndarray, weights: np.ndarray):
        self.mean, self.spread, self.telling, self.weights = mean, spread, telling, weights

    def rows(self, style: np.ndarray, hashes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(style), 1 + style.shape[1] + len(self.telling)))
        matrix[:, 0] = 1
        matrix[:, 1 : 1 + style.shape[1]] = np.clip((style - self.mean) / self.spread, -5, 5)
        at = np.minimum(np.searchsorted(self.telling, hashes), len(self.telling) - 1)
        known = self.telling[at] == hashes
        matrix[text_of[known], 1 + style.shape[1] + at[known]] = 1
        return matrix

    def log_odds(self, texts: Texts) -> np.ndarray:
        return self.rows(*text_features(texts)) @ self.weights


def fit(texts: Texts, good: np.ndarray, penalty: float = 1.0) -> Model:
    """A penalised logistic regression, by Newton steps. Labels of one kind only give log-odds of 0."""
    styles, hashes, text_of = [], [], []
    for at, part in chunks(texts):
        style, found, owner = text_features(part)
        _, first = np.unique(mix(found + mix(owner.astype(np.uint64))), return_index=True)
        styles.append(style), hashes.append(found[first]), text_of.append(owner[first] + at)
    style, hashes, text_of = np.concatenate(styles), np.concatenate(hashes), np.concatenate(text_of)
    found, word = np.unique(hashes, return_inverse=True)
    has = np.bincount(word, minlength=len(found)) + 1.0
    has_good = np.bincount(word, weights=good[text_of], minlength=len(found))
    rate = good.mean()
    telling = np.abs(has_good - rate * has) / np.sqrt(has * max(rate * (1 - rate), 1e-9))
    telling[has < 6] = 0
    best = np.sort(found[np.argsort(-telling, kind="stable")[:TELLING_WORDS]])
    best = best if len(best) else np.zeros(1, np.uint64)
    model = Model(style.mean(axis=0), style.std(axis=0) + 1e-6, best, np.zeros(1 + style.shape[1] + len(best)))
    if 0 < rate < 1:
        matrix = model.rows(style, hashes, text_of)
        ridge = np.full(matrix.shape[1], penalty)
        ridge[0] = 1e-6
        for _ in range(12):
            odds = 1 / (1 + np.exp(-np.clip(matrix @ model.weights, -30, 30)))
            slope = matrix.T @ (good - odds) - ridge * model.weights
            bend = (matrix * (odds * (1 - odds) + 1e-9)[:, None]).T @ matrix + np.diag(ridge)
            model.weights = model.weights + np.linalg.solve(bend, slope)
    return model


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Fit the model on at most ``most`` labelled documents, chosen by a hash of their ids.

    Good documents are labelled ``quality`` 1 and not ``toxic``; rows with null labels are left out.
    """
    marks = labels.where("quality is not null and toxic is not null").groupBy("doc_id").agg(
        F.min(F.expr("cast(quality = 1 and toxic = 0 as int)")).alias("good")
    )
    sample = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "good").toArrow()
    if not rows.num_rows:
        return fit(utf8(pa.array([""])), np.ones(1))
    return fit(utf8(rows["text"]), rows["good"].to_numpy().astype(float))


def evidence(text: Column, model: Model, spark: SparkSession) -> Column:
    """Log-odds of a text being good by the model alone; far below 0 without any word."""
    bound_batches(spark)
    known = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def log_odds(texts: pa.Array) -> pa.Array:
        found = [known.value.log_odds(part) - 50.0 * (np.diff(words(part).of) == 0) for _, part in chunks(utf8(texts))]
        return pa.array(np.concatenate([*found, np.zeros(0)]))

    return log_odds(text)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_records(scored: DataFrame, levels: Sequence[str]) -> DataFrame:
    """``site, shift``: by how much the record of each lowest-level site moves its documents' log-odds.

    ``scored`` has a key column for each level, outermost first, and ``good``, the documents' odds as
    a share. Rows are summed before they are shuffled, so a large site is no hot key.
    """
    sites = scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    sites = materialize(sites, "site-records")
    every = sites.agg(F.greatest(F.lit(1e-3), F.least(F.lit(0.999), F.sum("good") / F.sum("n"))).alias("overall"))
    known = sites.select(*levels).crossJoin(F.broadcast(every)).withColumn("rate", F.col("overall"))
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        own = sites.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        above = known.select(*keys, "rate").distinct()
        own = own.join(above, keys)
        apart = F.sum(F.expr("n * pow(good / n - rate, 2) - rate * (1 - rate)")) / F.sum("n")
        alike = own.agg((F.sum(F.expr("n * rate * (1 - rate)")) / F.sum("n") / F.greatest(apart, F.lit(1e-6))).alias("k"))
        low, high = PRIOR_ROWS
        weight = F.greatest(F.lit(low), F.least(F.lit(high), F.coalesce("k", F.lit(high))))
        shrunk = own.crossJoin(F.broadcast(alike)).select(
            *keys, ((F.col("good") + weight * F.col("rate")) / (F.col("n") + weight)).alias("rate")
        )
        known = known.drop("rate").join(shrunk, keys)
    shift = _logit(F.col("rate")) - _logit(F.col("overall"))
    return materialize(known.select(F.col(levels[-1]).alias("site"), shift.alias("shift")), "site-shifts")


def classify(docs: DataFrame, model: Model, levels: Sequence[str] = ("source", "lang")) -> DataFrame:
    """``doc`` (the row as it was) with ``quality`` from 0 to 1 and ``kept``.

    ``levels`` names the columns that place a document, outermost first; null is a place of its own.
    A text that is null or has no words is not kept. An empty table gives an empty result.
    """
    place = [F.xxhash64(*levels[:depth]).alias(f"level_{depth}") for depth in range(1, len(levels) + 1)]
    names = [f"level_{depth}" for depth in range(1, len(levels) + 1)]
    odds = evidence(F.col("text"), model, docs.sparkSession)
    good = 1 / (1 + F.exp(-odds))
    sites = site_records(docs.select(*place, good.alias("good")), names)
    judged = docs.select(F.struct("*").alias("doc"), place[-1].alias("site"), odds.alias("odds"))
    quality = 1 / (1 + F.exp(-F.col("odds") - F.coalesce("shift", F.lit(0.0))))
    return judged.join(sites, "site", "left").select("doc", quality.alias("quality"), (quality >= 0.5).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and verdict for every document, by a model fitted on the ``labels`` table."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return classify(docs.select("doc_id", "text", "source", "lang"), model).select("doc.doc_id", "quality", "kept")
