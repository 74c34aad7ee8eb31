"""URL filter, WARC archives and nearest neighbours on small tables."""

import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from weatherframe.llm import nearest, url_filter, warc


def test_rules_and_parts_of_urls(spark):
    urls = {
        1: ("http://WWW.Example.com/en/a?x=/b", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        2: ("https://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
        3: ("https://m.example.com", "m.example.com", "", None, "allow"),
        4: ("https://notexample.com/en/#f", "notexample.com", "/en/", "com/", "allow"),
        5: ("ftp://a.net/fr/x#y", "a.net", "/fr/x", "net/fr/", "block"),
        6: (None, "", "", None, "allow"),
        7: ("a.net/fr/", "", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], None) for i, u in urls.items()], "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert found == {i: u[1:] for i, u in urls.items()}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_distrust_goes_back_over_links_and_trust_forward(spark):
    link = '<p><a class=x href="{}">there</a>'.format
    pages = [
        (1, "http://spam.net/fr/", ""),
        (2, "http://friend.org/", link("http://spam.net/fr/") + link("/here")),
        (3, "http://good.com/", link("//liked.org/a")),
        (4, "http://liked.org/", link("http://spam.net/fr/") + link("http://good.com/") * 3),
        (5, "http://alone.org/", None),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(table).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_scores_equal_a_plain_pagerank(spark):
    draw = np.random.default_rng(9)
    chain = [(f"h{i}", f"h{i + 1}") for i in range(13)]
    pairs = sorted({(f"n{a}", f"n{b}") for a, b in draw.integers(0, 12, (40, 2)) if a != b}) + chain
    outgoing = {a: sum(1 for x, _ in pairs if x == a) for a, _ in pairs}
    links = spark.createDataFrame([(a, b, 1 / outgoing[a]) for a, b in pairs], "source string, target string, share double")
    seeds = [("trust", "n0"), ("trust", "h0"), ("distrust", "h13"), ("distrust", "n1")]
    table = spark.createDataFrame(seeds + seeds[:1], "kind string, host string")
    found = {(r.kind, r.host): r.score for r in url_filter.spread(table, links, 1e-3).collect()}

    hosts = sorted({host for pair in pairs for host in pair})
    forward = np.zeros((len(hosts), len(hosts)))
    for a, b in pairs:
        forward[hosts.index(a), hosts.index(b)] = 1 / outgoing[a]
    back = forward.T / np.maximum(forward.sum(axis=0), 1e-12)[:, None]
    for kind, matrix in (("trust", forward), ("distrust", back)):
        start = np.array([(kind, host) in seeds for host in hosts], float)
        scores = np.linalg.solve(np.eye(len(hosts)) - url_filter.DAMPING * matrix.T, start) - start
        for host, score in zip(hosts, scores):
            assert abs(found.get((kind, host), 0) - score) < 0.02
    assert found["distrust", "h0"] > 0.1


def test_archives_round_trip(spark, scratch):
    shared = "é\r\n\r\nWARC/1.1\r\n" * 80
    html = {1: shared, 2: shared, 3: "short", 4: "short", 5: None, 6: "x" * 300_000, 7: shared}
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a.example/{i} \n", h) for i, h in html.items()], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    rows = warc.captures(warc.read_records(spark, f"{scratch}/archives")).collect()
    by_page = {int(row.metadata.fields.split()[1]): row for row in rows}
    assert sorted(by_page) == sorted(html)
    for page, row in by_page.items():
        again = page in (1, 2)
        assert row.response.type == ("revisit" if again else "response")
        assert row.response.refers_to == (by_page[7].id if again else None)
        assert bytes(row.response.payload) == (b"" if again else (html[page] or "").encode())
        assert row.response.digest == hashlib.sha1((html[page] or "").encode()).hexdigest()
        assert row.request.id


def test_members_of_a_compressed_archive(spark, scratch):
    record = b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    with open(f"{scratch}/a.warc.gz", "wb") as file:
        file.write(gzip.compress(record) + gzip.compress(record))
    with open(f"{scratch}/cut.warc", "wb") as file:
        file.write(record + record[:-6])
    found = warc.read_records(spark, scratch).collect()
    assert [bytes(r["block"]) for r in found] == [b"abc"] * 3


def test_every_row_is_archived_whatever_its_id(spark, scratch):
    shared, large = "a shared page " * 100, "WARC/1.0\r\n\r\nWARC/1.1\r\n" * 150_000
    rows = [(1, shared), (1, shared), (1, "other"), (None, shared), (None, None), (2, large), (3, large), (None, "x"), (4, "é" * 500), (5, "é" * 500), (4, "é" * 499)]
    path = f"{scratch}/pages"
    spark.createDataFrame([(i, None, h, 1) for i, h in rows], "page_id long, url string, html string, row int").write.parquet(path)
    found = warc.archived(spark.read.parquet(path), f"{scratch}/archives").collect()

    expected = []
    for place, (page, html) in enumerate(rows):
        content = (html or "").encode()
        same = [(i is not None, i or 0, k) for k, (i, h) in enumerate(rows) if h == html]
        again = len(content) >= 1000 and (page is not None, page or 0, place) != max(same)
        expected.append((page, len(content), hashlib.sha1(content).hexdigest(), "revisit" if again else "response", max(same)[1] if again else None))
    # Which of two rows with the same id and page holds the payload is open.
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert warc.archived(spark.read.parquet(path).limit(0), f"{scratch}/none").count() == 0


def test_recall_scores_and_ties(spark):
    random = np.random.default_rng(5)
    vectors = random.standard_normal((6000, 32)) * random.uniform(0.5, 2, (6000, 1))
    vectors[100:140] = vectors[99]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, []), (9003, [0.0] * 32), (9004, [float("nan")] * 32), (9005, [None] * 32), (9006, [1.0] * 3)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("size", F.lit("x"))
    found = nearest.nearest(table, table.where("vec_id % 60 = 0 or vec_id > 9000")).toPandas()
    hits = []
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(6000), -scores.round(9)))[:20]
        hits.append(len(set(best) & set(group.vec_id)) / 20)
        assert group.sort_values("rank").score.is_monotonic_decreasing and len(group) == 20
        assert np.allclose(group.score, scores[group.vec_id])
    assert len(hits) == 100 and np.mean(hits) >= 0.9


def recall(spark, vectors, every):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    hits = []
    for query, group in nearest.nearest(table, table.where(f"vec_id % {every} = 0")).toPandas().groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits.append(len(set(np.argsort(-scores)[:20]) & set(group.vec_id)) / 20)
    assert len(hits) == -(-len(vectors) // every)
    return np.mean(hits)


def test_recall_in_full_blocks_with_one_much_longer_vector(spark):
    vectors = np.random.default_rng(6).standard_normal((8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[5] *= 10
    assert recall(spark, vectors, 80) >= 0.9


def test_no_vectors_have_no_neighbours(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    assert nearest.nearest(none, none).count() == 0
