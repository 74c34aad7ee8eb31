"""Near-duplicate documents: an exact n-gram Jaccard join, reduced to groups.

A document's set holds its distinct word shingles. Two documents link when the
Jaccard similarity of their sets reaches a threshold, and linked documents form
groups. The join finds every link that a group needs, in four steps:

1. *Index lists.* Each set lists its rarest shingles, as many as two similar
   sets can't both lack. Similar sets so meet in at least one list, and both
   belong to the circle around that list's smallest set.
2. *Skipping by position.* Circles are cut by set size, and large ones into
   blocks. Only blocks whose sizes allow a link meet.
3. *Bitmaps.* One parity bit a shingle gives a lower bound on how many shingles
   two sets don't share. It leaves the few sets that may have a partner, and finer
   bitmaps of those leave fewer still.
4. *Derived answers.* For those the overlaps are counted. The overlaps of a set
   with all others follow from those of a similar, answered set by the lists of
   the shingles in which the two differ.

No pairs of equal sets are made, and each block returns only as many links as
connect its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherframe.llm.batches import bound_batches
from weatherframe.llm.components import connected_components
from weatherframe.llm.text_arrays import Texts, chunks, ngram_hashes, span_hashes, utf8, words
from weatherframe.session import materialize
from weatherframe.sources.tables import read_table

# Sets of a circle that are compared at once: two blocks of this many.
BLOCK_SETS = 200
# Lists of rare shingles go by the upper 48 bits of the hash, which shuffle smaller. Where two shingles
# share those, their lists are read as one: that adds candidates and loses none.
LIST_SHIFT = np.uint64(16)
# Bits a shingle in the bitmaps of candidates, whose whole sets take 64.
FINE_BITS = 4
# Candidate documents (16 bytes each) that are sent to every task at most.
BROADCAST_IDS = 1_000_000
# A shingle is common from this share of the documents on; at most so many times the mean set
# size are common, which bounds the list that every task gets.
COMMON_SHARE = 1 / 2000


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes: of all its words if it has fewer than ``size``."""
    for _, part in chunks(texts):
        spans = words(part)
        hashes = span_hashes(part, spans, fold_case=True)
        grams = ngram_hashes(hashes, size)
        bounds = spans.of.tolist()
        for low, high in zip(bounds, bounds[1:]):
            if high - low >= size:
                found = np.sort(grams[low : high - size + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif high > low:
                yield ngram_hashes(hashes[low:high], high - low)
            else:
                yield np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key that equal sets share."""
    return int((shingles * (shingles >> np.uint64(7) | np.uint64(1))).sum().astype(np.int64))


def parity_bits(shingles: np.ndarray, bits_each: int = 1) -> bytes:
    """Per remainder of the hashes whether an odd number of shingles has it; ``bits_each`` a shingle or more."""
    size = max(64, 1 << (len(shingles) * bits_each - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def prefix_size(size: int, percent: int) -> int:
    """How many shingles of a set can't all be absent from a similar one."""
    return size - -(-percent * size // 100) + 1


def common_shingles(texts: DataFrame, size: int) -> DataFrame:
    """Shingles that occur in many documents, by counts within batches where they recur.

    Only the order of the index lists follows from it, never the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(utf8(batch.column(0)), size) if len(s)]
            if sets:
                found, times = np.unique(np.concatenate(sets), return_counts=True)
                often = times >= 2
                yield pa.record_batch(
                    [pa.array(found[often].view(np.int64)), pa.array(times[often])], ["shingle", "n"]
                )

    counts = texts.mapInArrow(count, "shingle long, n long")
    return counts.groupBy("shingle").agg(F.sum("n").alias("n"))


def _index_sets(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: set key, set size, the rare and common shingles it is listed under, parity bits.

    Of the equal sets of a partition only the first has the last three, so that copies aren't shuffled.
    """
    known = docs.sparkSession.sparkContext.broadcast(common)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keys, sizes, rare, frequent, bits = [], [], [], [], []
            for shingles in shingle_sets(utf8(batch.column(1)), size):
                sizes.append(len(shingles))
                key = set_key(shingles) if len(shingles) else None
                keys.append(key)
                if key is None or key in seen:
                    rare.append(None), frequent.append(None), bits.append(None)
                    continue
                seen.add(key)
                at = np.searchsorted(known.value, shingles)
                late = known.value[np.minimum(at, len(known.value) - 1)] == shingles
                wanted = prefix_size(len(shingles), percent)
                rare.append((shingles[~late][:wanted] >> LIST_SHIFT).view(np.int64))
                frequent.append(shingles[late][: wanted - len(rare[-1])].view(np.int64))
                bits.append(parity_bits(shingles))
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(keys, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(rare, pa.list_(pa.int64())),
                    pa.array(frequent, pa.list_(pa.int64())),
                    pa.array(bits, pa.binary()),
                ],
                ["doc", "set", "size", "rare", "common", "bits"],
            )

    return docs.mapInArrow(
        index, "doc long, set long, size long, rare array<long>, common array<long>, bits binary"
    )


def _circles(indexed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(circle, band, set, size, home): the sets that share a list with its smallest, by band of set size.

    Sets of sizes that allow a link lie in the same band or in adjacent ones. Each set is in its
    own band, its home, and a guest in the next.

    Most rare shingles are in one set alone. Their lists are short, so they are shuffled once and
    read in place. Lists of common shingles are reduced before the shuffle and joined.
    """
    rare = indexed.select("set", F.explode("rare").alias("shingle"))
    same = Window.partitionBy("shingle")
    rare = rare.select("set", F.min("set").over(same).alias("circle"), F.max("set").over(same).alias("last"))
    common = indexed.select("set", F.explode("common").alias("shingle"))
    ends = common.groupBy("shingle").agg(F.min("set").alias("circle"), F.max("set").alias("last"))
    common = common.join(ends.where("circle < last"), "shingle").select("set", "circle", "last")
    members = rare.where("circle < last").union(common).select("circle", "set").distinct()
    band = F.floor(F.log("size") / F.log(F.lit(100 / percent)) + 1e-9)
    return members.join(sets.select("set", "size"), "set").select(
        "circle", "set", "size", F.posexplode(F.array(band, band + 1)).alias("away", "band")
    ).select("circle", "band", "set", "size", (F.col("away") == 0).alias("home"))


def _blocks(
    members: DataFrame, contents: DataFrame, shingle_bytes: float, roots: DataFrame | None = None
) -> DataFrame:
    """Members of each circle and band in lists of bounded length, so that any two share a list.

    Bands of guests alone are left out, as those met at home. Blocks are laid out before the
    members' ``contents`` (a binary column beside ``set``) come in. With ``roots`` (``node, root``),
    lists whose members are all connected already are left out too.
    """
    circle, block = ["circle", "band"], ["circle", "band", "a", "b"]
    sizes = (
        members.groupBy(circle)
        .agg(F.count("*").alias("n"), F.sum("size").alias("shingles"), F.max("home").alias("inhabited"))
        .where("n > 1 and inhabited")
        .select(
            *circle,
            F.ceil(
                F.greatest(F.col("n") / BLOCK_SETS, F.col("shingles") * shingle_bytes / (4 << 20))
            ).alias("blocks"),
        )
    )
    own = F.pmod(F.xxhash64("set"), F.col("blocks"))
    placed = (
        members.join(sizes, circle)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(*circle, F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "set", "size", "home")
    )
    if roots is not None:
        root = F.coalesce("root", "set")
        rooted = placed.join(roots.withColumnRenamed("node", "set"), "set", "left")
        ends = rooted.groupBy(*block).agg(F.min(root).alias("first"), F.max(root).alias("last"))
        placed = placed.join(ends.where("first < last"), block, "left_semi")
    return (
        placed.join(contents, "set")
        .groupBy(*block)
        .agg(F.collect_list(F.struct("set", "size", "home", *contents.drop("set").columns)).alias("members"))
        .where("size(members) > 1 and exists(members, m -> m.home)")
        .select(*circle, "members")
    )


def _differences_allowed(sizes: np.ndarray, other: int, percent: int) -> np.ndarray:
    """Shingles that two linked sets of these sizes may have apart."""
    both = sizes + other
    return both - 2 * -(-percent * both // (100 + percent))


def _possible(
    sizes: np.ndarray, home: np.ndarray, bits: list[np.ndarray], group: np.ndarray, percent: int
) -> np.ndarray:
    """Which sets have a partner in another group as far as sizes and parity bits tell; two guests are none."""
    width = min(len(b) for b in bits)
    folded = np.stack([np.bitwise_xor.reduce(b.reshape(-1, width), axis=0) for b in bits])
    folded = folded.view(np.uint64)
    alive = np.zeros(len(sizes), bool)
    for i in range(len(sizes) - 1):
        apart = np.bitwise_count(folded[i + 1 :] ^ folded[i]).sum(axis=1, dtype=np.int64)
        near = apart <= _differences_allowed(sizes[i + 1 :], sizes[i], percent)
        near &= (home[i + 1 :] | home[i]) & (group[i + 1 :] != group[i])
        alive[i] |= near.any()
        alive[i + 1 :] |= near
    return alive


def _candidates(blocks: DataFrame, percent: int) -> DataFrame:
    """Members of blocks (with ``bits`` and ``group``) that may have a link to another group."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = batch.column("members").offsets.to_numpy() - batch.column("members").offsets[0].as_py()
            keys, sizes, home, bits, group = batch.column("members").flatten().flatten()
            group = group.to_numpy()
            counts, at_home = sizes.to_numpy(), home.to_numpy(zero_copy_only=False)
            bits = [np.frombuffer(b, np.uint8) for b in bits.to_pylist()]
            alive = np.zeros(len(counts), bool)
            for low, high in zip(bounds, bounds[1:]):
                alive[low:high] = _possible(
                    counts[low:high], at_home[low:high], bits[low:high], group[low:high], percent
                )
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))[alive]
            places = [batch.column(name).take(row) for name in ("circle", "band")]
            members = [column.filter(pa.array(alive)) for column in (keys, sizes, home)]
            yield pa.record_batch([*places, *members], ["circle", "band", "set", "size", "home"])

    return blocks.mapInArrow(sift, "circle long, band long, set long, size long, home boolean").distinct()


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the sets, as many as connect those that links connect."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    found, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(tokens, kind="stable")
    listed = owner[order]
    start = np.searchsorted(tokens[order], np.arange(len(found) + 1))
    ends = np.cumsum(sizes)
    tokens = [tokens[e - n : e] for e, n in zip(ends, sizes)]

    def holders(wanted: np.ndarray) -> np.ndarray:
        """How many of these shingles each set holds, from their lists."""
        length = start[wanted + 1] - start[wanted]
        at = np.arange(length.sum()) + np.repeat(start[wanted] - np.cumsum(length) + length, length)
        return np.bincount(listed[at], minlength=count)

    group, links = np.arange(count), []
    answers: dict[int, np.ndarray] = {}
    nearest, most = np.full(count, -1), np.zeros(count, np.int64)
    for i in range(count):
        j = int(nearest[i])
        if 2 * most[i] > sizes[i]:
            overlap = (
                answers[j]
                - holders(np.setdiff1d(tokens[j], tokens[i], assume_unique=True))
                + holders(np.setdiff1d(tokens[i], tokens[j], assume_unique=True))
            )
        else:
            overlap = holders(tokens[i])
        answers[i] = overlap
        nearest[overlap > most] = i
        most = np.maximum(most, overlap)
        near = (100 + percent) * overlap >= percent * (sizes + sizes[i])
        for k in np.flatnonzero(near & (group != group[i])).tolist():
            if group[k] != group[i]:
                links.append((i, k))
                group[group == group[k]] = group[i]
    return links


def _links(blocks: DataFrame, percent: int) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for members in batch.column("members"):
                keys, _, _, shingles = members.values.flatten()
                sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in shingles]
                for i, k in spanning_links(sets, percent):
                    left.append(keys[i].as_py()), right.append(keys[k].as_py())
            yield pa.record_batch([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return blocks.mapInArrow(verify, "a long, b long")


def _whole_sets(docs: DataFrame, size: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in chunks(utf8(batch.column(1))):
                sets = list(shingle_sets(part, size))
                packed = pa.array([s.tobytes() for s in sets], pa.binary())
                bits = pa.array([parity_bits(s, FINE_BITS) for s in sets], pa.binary())
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(part)), packed, bits], ["set", "shingles", "bits"]
                )

    return docs.mapInArrow(pack, "set long, shingles binary, bits binary")


def _connected(members: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """``node, root`` for every set with a link.

    The fine bitmaps of ``whole`` (``set, shingles, bits``) leave few members without a link. Each set first
    meets only the smallest of its circles, which connects most groups. In the other circles, only
    members that may have a link to another group meet.
    """
    shingles, bits = whole.select("set", "shingles"), whole.select("set", "bits")
    alone = bits.withColumn("group", F.col("set"))
    members = materialize(_candidates(_blocks(members, alone, FINE_BITS / 4), percent), "close-sets")
    smallest = members.groupBy("set").agg(F.min("circle").alias("circle"))
    first = members.join(smallest, ["set", "circle"], "left_semi")
    roots = connected_components(_links(_blocks(first, shingles, 8), percent))
    roots = materialize(roots, "first-groups")
    grouped = bits.join(roots.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "bits", F.coalesce("root", "set").alias("group")
    )
    apart = materialize(_candidates(_blocks(members, grouped, FINE_BITS / 4, roots), percent), "sets-apart")
    more = _links(_blocks(apart, shingles, 8, roots), percent)
    return connected_components(more.union(roots.select("node", "root")))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Per document its set size and the smallest id that links reach from it.

    Returns ``doc_id, n_shingles, component_id``. A-Z count as a-z. A text without words or a
    null text has an empty set and stays alone; a shorter text than a shingle is one shingle.
    Other columns are ignored, and an empty table gives an empty result. Ids must be unique.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    counts = materialize(common_shingles(docs.select("text"), shingle_words), "common-shingles")
    least = max(3, int(COMMON_SHARE * docs.count()))
    common = counts.where(F.col("n") >= least).select("shingle").toPandas()["shingle"].to_numpy(np.int64)
    common = np.sort(np.append(common.view(np.uint64), np.uint64(0)))

    indexed = materialize(_index_sets(docs, shingle_words, percent, common), "shingle-index")
    holder = F.min(F.when(F.col("bits").isNotNull(), F.col("doc")))
    classes = indexed.where("set is not null").groupBy("set").agg(F.min("doc").alias("doc"), holder.alias("holder"))
    classes = materialize(classes, "equal-sets")
    sets = indexed.drop("rare", "common").join(classes.select(F.col("holder").alias("doc")), "doc", "left_semi")

    circles = materialize(_circles(indexed, sets, percent), "circles")
    alone = sets.select("set", "bits", F.col("set").alias("group"))
    alive = materialize(_candidates(_blocks(circles, alone, 1 / 4), percent), "candidates")
    wanted = materialize(classes.drop("holder").join(alive.select("set"), "set", "left_semi"), "candidate-documents")
    # Where the list of candidates is short, every task gets it and no text is shuffled.
    short = wanted.count() <= BROADCAST_IDS
    texts = docs.join(F.broadcast(wanted) if short else wanted, "doc").select("set", "text")
    whole = _whole_sets(texts, shingle_words)
    groups = _connected(alive, materialize(whole, "candidate-sets"), percent)
    root = F.coalesce("root", "set")
    rooted = classes.join(groups.withColumnRenamed("node", "set"), "set", "left").select("set", "doc", root.alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc").alias("component"))
    of_set = rooted.join(smallest, "root").select("set", "component")
    return indexed.join(of_set, "set", "left").select(
        F.col("doc").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc").alias("component_id"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
