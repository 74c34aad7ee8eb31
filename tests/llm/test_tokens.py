"""Byte-level BPE and token counts against the tokenizer library."""

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from weatherframe.llm import byte_bpe, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "'s", "'re", "'r", "'ll", "l", " ", "  ", "\n", "\t", "a", "é", "Z", "1", "½", "!", "　", "́", "\0", "日本", "👍🏽"]


@pytest.fixture(scope="module")
def content():
    with open(byte_bpe.rank_file(), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(content):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.parse_ranks(content), special_tokens={})


def mixed_text(draw: random.Random, most: int) -> str:
    return "".join(draw.choice(PARTS) for _ in range(draw.randint(0, most)))


def test_random_texts_encode_like_the_library(content, library):
    draw = random.Random(1)
    texts = [mixed_text(draw, 15) for _ in range(3000)] + ["ab" * 40_000, "", " " * 3000 + "x"]
    pieces = byte_bpe.encoded_pieces(texts, byte_bpe.piece_cache(content))
    for text, (_, ids) in zip(texts, pieces, strict=True):
        assert np.frombuffer(b"".join(ids), "<u4").tolist() == library.encode_ordinary(text)


def test_letters_newer_than_pythons_tables(content, library):
    # U+1C8A is a letter since Unicode 16, so the contraction behind it is a piece of its own.
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["\u1c8a's", *["".join(f"{c}'s {c}1" for c in every[at : at + 5000]) for at in range(0, len(every), 5000)]]
    for text, (_, ids) in zip(texts, byte_bpe.encoded_pieces(texts, byte_bpe.piece_cache(content)), strict=True):
        assert np.frombuffer(b"".join(ids), "<u4").tolist() == library.encode_ordinary(text)


def test_parts_of_a_text_from_ids_and_offsets(spark):
    ranks, draw = byte_bpe.load_ranks(spark, byte_bpe.rank_file()), random.Random(3)
    texts = [mixed_text(draw, 30) for _ in range(300)] + [None, ""]
    spans = [(i, t, at, at + draw.randint(-1, 12)) for i, t in enumerate(texts) for at in (-1, draw.randint(0, 40))]
    rows = spark.createDataFrame(spans, "i int, text string, a int, b int")
    encoded = rows.withColumn("found", byte_bpe.encode_with_offsets(F.col("text"), ranks))
    part = byte_bpe.decode_span(F.col("found"), F.col("a"), F.col("b"), ranks)
    for row in encoded.select("text", "a", "b", part.alias("part")).collect():
        assert row.part == (row.text or "")[max(row.a, 0) : max(row.b, 0)]


def test_round_trip_with_nulls_and_other_columns(spark):
    ranks = byte_bpe.load_ranks(spark, byte_bpe.rank_file())
    docs = spark.createDataFrame([(1, "It's  é\n", 1), (2, None, 2), (3, "", 3), (3, "", 3)], "doc_id int, text string, ids int")
    encoded = docs.withColumn("tokens", byte_bpe.encode(F.col("text"), ranks))
    rows = encoded.select("text", "ids", byte_bpe.decode(F.col("tokens"), ranks).cast("string").alias("back")).collect()
    assert [(r.text or "", r.ids) for r in rows] == [(r.back, r.ids) for r in rows]
    assert encoded.limit(0).count() == 0


def test_counts_follow_random_edits(content):
    draw, cache = random.Random(2), byte_bpe.piece_cache(content)
    for _ in range(400):
        text = mixed_text(draw, 200)
        tree = token_counts.build_tree(*token_counts.count_tokens(text, cache))
        for _ in range(3):
            at = draw.randint(0, len(text))
            length = draw.randint(0, min(9, len(text) - at))
            text, _ = token_counts.apply_edit(text, tree, at, length, mixed_text(draw, 6), cache)
            assert tree[1].tolist() == [len(text), token_counts.count_tokens(text, cache)[1].sum()]


def test_an_edit_in_a_long_text_encodes_little(content):
    cache, text = byte_bpe.piece_cache(content), "some words go on " * 5000
    tree = token_counts.build_tree(*token_counts.count_tokens(text, cache))
    _, encoded = token_counts.apply_edit(text, tree, 40_000, 5, "others", cache)
    assert encoded < 500


def test_recount_of_null_and_unedited_texts(spark):
    ranks = byte_bpe.load_ranks(spark, byte_bpe.rank_file())
    # Invented contact data.
    docs = spark.createDataFrame([(None,), ("",), ("plain",), ("write to a.b@c.example now",)], "text string")
    text = F.col("text")
    edits = token_counts.replacements(text, token_counts.CONTACT_DATA, "[contact]")
    after = docs.withColumns({"tree": token_counts.count_tree(text, ranks), "edits": edits})
    rows = after.select(token_counts.recount(text, F.col("tree"), F.col("edits"), ranks).alias("x")).collect()
    assert [r.x.tree[1].chars for r in rows] == [0, 0, 5, len("write to [contact] now")]
    assert [r.x.encoded_chars > 0 for r in rows] == [False, False, False, True]
