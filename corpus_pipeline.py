"""From raw documents to token ids: the stages of a training corpus, in their order.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as Parquet
and read again for the next one. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.llm.byte_bpe import decode, encode, load_ranks, rank_file
from weatherframe.llm.jaccard_join import near_duplicate_groups
from weatherframe.llm.mixing import in_mixed_order
from weatherframe.llm.pseudonyms import pseudonym_key, pseudonymise
from weatherframe.llm.quality import classify, train
from weatherframe.session import materialize
from weatherframe.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return classify(docs, model).where("kept").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    A document without an id belongs to no group and stays.
    """
    groups = near_duplicate_groups(docs.where("doc_id is not null"))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data."""
    return docs.withColumn("text", pseudonymise(F.col("text"), pseudonym_key(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents in the order of the mixture, which follows the target weights."""
    return in_mixed_order(docs, F.length("text"))


def written_position() -> Column:
    """Where a row of a stored Parquet table stands in the order in which Spark wrote it.

    Spark reads the files of a table in another order than it wrote them. Their names hold the number
    of the task and, where a task wrote several, of the file. Positions grow but leave gaps: they have
    room for a thousand files a task and 2**33 rows a file.
    """
    name = F.col("_metadata.file_name")
    task, file = (
        F.coalesce(F.regexp_extract(name, number, 1).try_cast("long"), F.lit(0)) for number in (r"^part-(\d+)", r"-c(\d+)\.")
    )
    return F.shiftleft(F.shiftleft(task, 10) + file, 33) + F.col("_metadata.row_index")


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, whether they decode to its text, and its ``position`` in the mixture.

    ``docs`` is the stored mixture. Sort by ``position`` to get its order.
    """
    ranks = load_ranks(spark, rank_file())
    encoded = docs.select(
        "doc_id", "source", "text", encode(F.col("text"), ranks).alias("token_ids"), written_position().alias("place")
    )
    exact = decode(F.col("token_ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "source", "token_ids", exact.alias("decodes_to_text"), F.col("place").alias("position"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("source mixture", mix_sources),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
