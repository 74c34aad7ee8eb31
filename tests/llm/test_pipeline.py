"""The corpus pipeline's stages on small tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weatherframe.llm import mixing
from weatherframe.session import materialize


@pytest.fixture
def many_files(spark):
    """Sorted tables are written as several files."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_tokens_keep_the_order_of_a_mixture_in_several_files(spark, many_files):
    rows = [(i, "big" if i % 5 else "small", "word " * (i * 37 % 4000)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("position", F.lit("x"))
    chars = F.length("text")
    keyed = docs.select(F.col("doc_id").alias("own"), F.xxhash64("*").alias("doc_id"), "source", "text")
    mixture = mixing.interleave(keyed, mixing.size_weights(docs, chars), chars)
    places = {r.own: (r.slot, r["rank"], r.doc_id) for r in mixture.select("doc.own", "slot", "rank", "doc.doc_id").collect()}

    mixed = materialize(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    assert len(mixed.inputFiles()) > 3 and mixed.columns == docs.columns
    tokens = materialize(corpus_pipeline.to_tokens(spark, mixed, ""), "tokens")
    found = [places[r.doc_id] for r in tokens.orderBy("position").select("doc_id").collect()]
    assert found == sorted(places.values())


def test_documents_without_an_id_stay(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (None, "another text"), (1, text), (2, text), (3, "a third text"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted((row for row in rows if row[0] != 2), key=str)
