"""Mixing sources to target weights, by proportionate-fair scheduling.

Every source is cut into blocks of equal size. In a cycle of slots, a source of
weight w gets its k-th block no earlier than slot floor(k / w) and no later than
ceil((k + 1) / w). Among the released blocks the earliest deadline goes first.
At every slot, each source then is less than one block away from its target.
"""

from __future__ import annotations

import json
import math
from heapq import heapify, heappop, heappush

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherframe.sources.tables import read_table

BLOCK_CHARS = 65_536
CYCLE_SLOTS = 1000
# Documents that one window sorts, on average, for a source with all rows.
GROUP_ROWS = 500
# Groups whose sizes one window adds up.
SPAN_GROUPS = 4096
# Target weights follow the sources' sizes to this power, which lifts small sources.
SIZE_POWER = 0.5


def cycle_shares(weights: dict[str | None, float], slots: int = CYCLE_SLOTS) -> dict[str | None, int]:
    """Slots of a cycle for each source: at least one, otherwise by weight, the largest rest first."""
    slots = max(slots, 10 * len(weights))
    total = sum(weights.values()) or 1.0
    exact = {name: weight / total * (slots - len(weights)) for name, weight in weights.items()}
    shares = {name: 1 + math.floor(share) for name, share in exact.items()}
    by_rest = sorted(exact, key=lambda name: (math.floor(exact[name]) - exact[name], name or ""))
    for name in by_rest[: slots - sum(shares.values())]:
        shares[name] += 1
    return shares


def cycle_order(shares: dict[str | None, int]) -> list[str | None]:
    """The source of every slot: the released block with the earliest deadline."""
    slots, names, order = sum(shares.values()), list(shares), []

    def block(place: int, number: int) -> tuple[int, int, int, int]:
        """Release, deadline and place of a source's block, and its number."""
        share = shares[names[place]]
        return number * slots // share, -(-(number + 1) * slots // share), place, number

    waiting, released = [block(place, 0) for place in range(len(names))], []
    heapify(waiting)
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            heappush(released, heappop(waiting)[1:])
        _, place, number = heappop(released)
        order.append(names[place])
        if number + 1 < shares[names[place]]:
            heappush(waiting, block(place, number + 1))
    return order


def size_weights(docs: DataFrame, size: Column, power: float = SIZE_POWER) -> dict[str | None, float]:
    """Target weights from the sources' total sizes; one row per source comes to the driver."""
    totals = docs.groupBy("source").agg(F.sum(size).alias("total")).collect()
    return {row.source: float(row.total or 0) ** power for row in totals}


def interleave(docs: DataFrame, weights: dict[str | None, float], size: Column) -> DataFrame:
    """``doc`` (the row as it was) with the ``slot`` of its block and ``rank`` within the source.

    Rows in the order of ``slot, rank`` are the mixture. All rows stay: when a source ends, its
    slots stay empty and the others go on in their proportions. A document belongs to the block
    in which it begins. Within a source, a hash of ``doc_id`` decides the order. A null source is a
    source of its own; one without a weight gets one slot of a cycle. ``size`` may be null.
    """
    named = {row.source for row in docs.select("source").distinct().collect()} if not weights else set()
    shares = cycle_shares(weights or dict.fromkeys(named, 1.0))
    turns, seen = [], dict.fromkeys(shares, 0)
    for slot, name in enumerate(cycle_order(shares)):
        turns.append({"name": name, "turn": seen[name], "turn_slot": slot, "share": shares[name]})
        seen[name] += 1
    rows = F.from_json(F.lit(json.dumps(turns)), "array<struct<name: string, turn: long, turn_slot: long, share: long>>")
    cycle = docs.sparkSession.range(1).select(F.inline(rows))
    slots = len(turns)

    groups = max(1, docs.count() // GROUP_ROWS)
    order = F.xxhash64("doc_id", F.lit("mix"))
    placed = docs.select(
        F.struct("*").alias("doc"),
        F.col("source").alias("name"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        order.alias("order"),
        F.floor((F.shiftright(order, 1) / 2.0**63 + 0.5) * groups).alias("group"),
        F.col("doc_id").alias("tie"),
    )
    totals = placed.groupBy("name", "group").agg(F.sum("size").alias("total"))
    totals = totals.withColumn("span", F.floor(F.col("group") / SPAN_GROUPS))
    before = (Window.unboundedPreceding, -1)
    spans = totals.groupBy("name", "span").agg(F.sum("total").alias("total"))
    spans = spans.select(
        "name", "span", F.sum("total").over(Window.partitionBy("name").orderBy("span").rowsBetween(*before)).alias("earlier")
    )
    in_span = Window.partitionBy("name", "span").orderBy("group").rowsBetween(*before)
    totals = totals.withColumn("ahead", F.coalesce(F.sum("total").over(in_span), F.lit(0)))
    totals = totals.join(spans, totals["name"].eqNullSafe(spans["name"]) & (totals["span"] == spans["span"])).select(
        totals["name"], "group", (F.col("ahead") + F.coalesce("earlier", F.lit(0))).alias("ahead")
    )
    within = Window.partitionBy("name", "group").orderBy("order", "tie").rowsBetween(Window.unboundedPreceding, -1)
    counted = placed.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = counted["name"].eqNullSafe(totals["name"]) & (counted["group"] == totals["group"])
    counted = counted.join(totals, same).select("doc", counted["name"], (F.col("before") + F.col("ahead")).alias("rank"))

    first = F.broadcast(cycle.groupBy("name").agg(F.first("share").alias("share")))
    counted = counted.join(first, counted["name"].eqNullSafe(first["name"]), "left").select(
        "doc", counted["name"], "rank", F.coalesce("share", F.lit(1)).alias("share"), F.floor(F.col("rank") / BLOCK_CHARS).alias("block")
    )
    met = counted["name"].eqNullSafe(cycle["name"]) & (F.pmod("block", counted["share"]) == cycle["turn"])
    slot = F.floor(F.col("block") / counted["share"]) * slots + F.coalesce("turn_slot", F.lit(slots - 1))
    return counted.join(F.broadcast(cycle), met, "left").select("doc", slot.alias("slot"), "rank")


def in_mixed_order(docs: DataFrame, size: Column, weights: dict[str | None, float] | None = None) -> DataFrame:
    """The rows of ``docs``, as they were, in the order of the mixture; weights follow sizes if not given.

    The order comes from sizes and sources alone, and rows find their place by a hash. So texts are
    shuffled twice, to meet their place and to be sorted. Equal rows share a place.
    """
    sized = docs.select(F.xxhash64("*").alias("doc_id"), "source", size.alias("size"))
    weights = weights or size_weights(sized, F.col("size"))
    rows = sized.groupBy("doc_id").agg(F.first("source").alias("source"), F.sum("size").alias("size"))
    places = interleave(rows, weights, F.col("size")).select(F.col("doc.doc_id").alias("key"), "slot", "rank")
    placed = docs.select(F.struct("*").alias("doc"), F.xxhash64("*").alias("key"))
    # The same join at every size of the table.
    return placed.join(places.hint("merge"), "key").orderBy("slot", "rank", "key").select("doc.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mixture that favours small sources."""
    sized = read_table(spark, tables_dir, "documents").select("doc_id", "source", F.length("text").alias("chars"))
    weights = size_weights(sized, F.col("chars"))
    return interleave(sized, weights, F.col("chars")).select("doc.doc_id", "doc.source", "slot", "rank", "doc.chars")
