"""Near duplicates, repetition rules, quality, mixing and pseudonyms on small tables."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from weatherframe.llm import components, jaccard_join, mixing, pseudonyms, quality, repetition
from weatherframe.llm.text_arrays import utf8

WORD = r"[^\x20\x09-\x0D]+"


def shingles(text, size=5):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_by_brute_force(texts):
    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_brute_force(spark, seed):
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    bases = [[draw.choice(vocabulary) for _ in range(draw.randint(6, 120))] for _ in range(8)]
    texts = []
    for i in range(260):
        words = list(draw.choice(bases[:2] if i % 2 else bases))
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        texts.append((i, " ".join(words[: draw.choice([len(words), len(words), 4])])))
    texts += [(300, None), (301, ""), (302, " \n"), (303, "One Two"), (304, "one  two"), (305, "one two")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, size int")
    found = {tuple(row) for row in jaccard_join.near_duplicate_groups(docs).collect()}
    assert found == groups_by_brute_force(texts)


def test_no_documents_have_no_groups(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.near_duplicate_groups(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_repetition_counts(spark):
    draw = random.Random(3)
    texts = [None, "", "a", "Two  words\nTwo  words\n\n \n", "é#x " * 60]
    texts += ["".join(draw.choice(["ab ", "c ", "d\n", "$", "é "]) for _ in range(200)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("x"))
    rows = repetition.judge(repetition.repetition(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def prose(draw, good):
    words = [draw.choice("river stone cloud green walks under seven lamp".split()) for _ in range(60)]
    return " ".join(words) if good else " ".join(f"{w.upper()}!!" if draw.random() < 0.5 else "buy" for w in words)


def test_quality_on_held_out_documents(spark):
    draw = random.Random(4)
    rows = [(i, prose(draw, i % 3 > 0), f"s{i % 7}" if i % 7 else None, "en", 1) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, "s1", None, 1), (601, "", "s1", "en", 1)], "doc_id long, text string, source string, lang string, odds int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)] + [(5, None, None)], "doc_id long, quality int, toxic int")
    judged = quality.classify(docs, quality.train(docs, labels)).select("doc.doc_id", "doc.odds", "kept").collect()
    assert len(judged) == 602
    right = [row.kept == (row.doc_id % 3 > 0) for row in judged if 300 <= row.doc_id < 600]
    assert np.mean(right) > 0.97
    assert not any(row.kept for row in judged if row.doc_id >= 600)


def test_quality_without_labels_keeps_texts():
    model = quality.fit(utf8(pa.array([""])), np.ones(1))
    assert model.log_odds(utf8(pa.array(["some words"]))).tolist() == [0.0]


def test_sparse_sites_follow_the_level_above(spark):
    scored = spark.createDataFrame([(1, 10, 0.9)] * 400 + [(1, 11, 0.1)] + [(2, 20, 0.2)] * 400, "a long, b long, good double")
    shift = {r.site: r["shift"] for r in quality.site_records(scored, ["a", "b"]).collect()}
    assert shift[10] > shift[11] > 0 > shift[20]


def test_no_source_is_a_block_away_from_its_target():
    shares = mixing.cycle_shares({"a": 5.0, "b": 3.0, "c": 1.0, None: 0.1, "d": 0.0})
    order = mixing.cycle_order(shares)
    given = Counter()
    for slot, name in enumerate(order, 1):
        given[name] += 1
        assert all(abs(given[s] - slot * n / len(order)) < 1 for s, n in shares.items())
    assert given == shares


def test_order_of_many_sources_meets_all_deadlines():
    shares = mixing.cycle_shares({str(i): 1.0 + i % 7 for i in range(3000)})
    given, order = Counter(), mixing.cycle_order(shares)
    for slot, name in enumerate(order):
        assert given[name] * len(order) // shares[name] <= slot < -(-(given[name] + 1) * len(order) // shares[name])
        given[name] += 1
    assert given == shares


def test_order_of_rows_with_equal_or_no_ids(spark):
    rows = [(None, "a", "x" * (i % 50)) for i in range(300)] + [(1, None, None), (1, "b", "same"), (1, "b", "same")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("slot", F.lit(1))
    found = mixing.in_mixed_order(docs, F.length("text")).drop("slot").collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)
    assert mixing.in_mixed_order(docs.limit(0), F.length("text")).count() == 0


def test_mixture_keeps_all_rows_and_follows_the_weights(spark):
    rows = [(i, "big" if i % 3 else None, 20_000 if i % 2 else None, "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int, slot string")
    mixed = mixing.interleave(docs, {"big": 1.0, None: 1.0}, F.col("n")).select("doc.*", F.col("slot").alias("at"), "rank").collect()
    assert sorted(row.doc_id for row in mixed) == list(range(3000))
    early = Counter()
    for row in mixed:
        if row.at < 100:
            early[row.source] += row.n or 0
    assert abs(early["big"] / sum(early.values()) - 0.5) < 0.02
    assert mixing.interleave(docs.limit(0), {}, F.col("n")).count() == 0


# Invented personal data; the card numbers are valid only by their check digit.
PERSONAL = "Ask bob.42@mail3.example.com, 4539578763621486, 10.255.3.4, 1987-02-28, +1 (543) 555-9258."


def test_pseudonyms_keep_format_and_links(spark):
    docs = spark.createDataFrame([(1, PERSONAL), (2, "4539578763621486"), (3, None), (4, ""), (5, "v1.2, 4539578763621487, 1999-02-30 and 300.1.1.1")], "i int, text string")
    new = {r.i: r.new for r in docs.select("i", pseudonyms.pseudonymise(F.col("text"), "key").alias("new")).collect()}
    shape = r"Ask [a-z]{3}\.\d\d@mail3\.example\.com, (\d{16}), (\d+\.){3}\d+, 19\d\d-\d\d-\d\d, \+1 \(\d{3}\) \d{3}-\d{4}\."
    card = re.fullmatch(shape, new[1])[1]
    assert new[2] == card != "4539578763621486"
    assert (new[3], new[4], new[5]) == (None, "", "v1.2, 4539578763621487, 1999-02-30 and 300.1.1.1")
    assert not set(re.findall(r"[\w.]*\d[\w.@]*", PERSONAL)) & set(new[1].split(", "))
    assert spark.createDataFrame([(card,)], "c string").select(pseudonyms.luhn_sum(F.col("c")) % 10).first()[0] == 0


# Invented secrets.
@pytest.mark.parametrize("label", ['token = "', 'TOKEN = "', "Password=", "API_KEY: ", "Secret:", 'client_secret = "', "access_token=", "db-password:", '"apiKey": "'])
def test_secrets_are_hidden_however_their_names_are_written(spark, label):
    secret = "9233A8ECF7C5B09FE594"
    docs = spark.createDataFrame([(f"SEE {label}{secret}",)], "text string")
    new = docs.select(pseudonyms.pseudonymise(F.col("text"), "key")).first()[0]
    assert re.fullmatch(rf"SEE {label}\d{{4}}[A-Z]\d[A-Z]{{3}}\d[A-Z]\d[A-Z]\d\d[A-Z]{{2}}\d{{3}}", new)
    assert secret not in new


def test_phones_and_cards_in_other_groups(spark):
    # Invented numbers; the card is valid only by its check digit.
    texts = ["ring +44 20 7946 0958 now", "+49 (30) 901820", "3782 822463 10005", "3782-822463-10005", "1 + 1 2 and +5 points"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    new = [r[0] for r in docs.select(pseudonyms.pseudonymise(F.col("text"), "key")).collect()]
    assert [re.sub(r"\d", "0", t) for t in new] == [re.sub(r"\d", "0", t) for t in texts]
    assert new[0].startswith("ring +44 ") and new[1].startswith("+49 (")
    assert [a == b for a, b in zip(new, texts)] == [False] * 4 + [True]


def test_different_values_get_different_pseudonyms(spark):
    values = [f"token={i:08d}" for i in range(3000)] + [f"+1 (555) {i // 100:03d}-{i % 100:04d}" for i in range(3000)]
    docs = spark.createDataFrame([(t,) for t in values], "text string")
    assert docs.select(pseudonyms.pseudonymise(F.col("text"), "key")).distinct().count() == len(values)


def test_a_session_without_a_key_gets_a_random_one(spark):
    spark.conf.unset(pseudonyms.KEY_CONF)
    first = pseudonyms.pseudonym_key(spark)
    assert len(first) == 64 and pseudonyms.pseudonym_key(spark) == first
    spark.conf.unset(pseudonyms.KEY_CONF)
    assert pseudonyms.pseudonym_key(spark) != first


def test_number_permutation_is_one_to_one(spark):
    new = spark.range(36524).select(pseudonyms.permuted_number(F.col("id"), 92, 397, "key").alias("n"))
    assert tuple(new.agg(F.countDistinct("n"), F.min("n"), F.max("n")).first()) == (36524, 0, 36523)
