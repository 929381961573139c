"""A Merkle tree over the rows of a table: one root digest, and for every row a proof that the root holds it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songlens.llm.tables import saved
from songlens.operators.catalog import global_positions

RUN_BITS = 4  # 16 nodes make one node of the next level
SMALLEST = -(1 << 63)


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or ``-`` where it is null."""
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in (c.cast("string") for c in columns)]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def _smaller(counts: DataFrame, group: list[str]) -> DataFrame:
    """Add ``before``: the sum of ``n`` over the group's smaller words.

    Sums run within blocks of 1024 words, and over the blocks in the same way,
    so no window holds more than 1024 rows, whatever the size of a group.
    """
    counts = counts.withColumn("block", F.shiftrightunsigned("word", 10))
    inside = Window.partitionBy(*group, "block").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    counts = saved(counts.withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0))), "ranks")
    blocks = saved(counts.groupBy(*group, F.col("block").alias("word")).agg(F.sum("n").alias("n")), "blocks")
    if blocks.groupBy(*group).count().where("count > 1").isEmpty():
        return counts.drop("block")
    above = _smaller(blocks, group).select(*group, F.col("word").alias("block"), F.col("before").alias("above"))
    return counts.join(above, [*group, "block"]).withColumn("before", F.col("before") + F.col("above")).drop("block", "above")


def ranks(rows: DataFrame, group: list[str], keys: list[str]) -> DataFrame:
    """Add ``place``: how many rows of the group come before a row in the order of ``keys``, without sorting them.

    The long values of the first key are bits of one bitmap a group, of which
    only words with bits are kept, each with the count of all bits before it. A
    row's place is that count and the number of bits below its own. Rows that
    share a value are ranked among each other by the next key; the last is unique.
    """
    key = F.col(keys[0]).bitwiseXOR(F.lit(SMALLEST))  # in the order of unsigned numbers
    word, bit = F.shiftrightunsigned(key, 6), key.bitwiseAND(F.lit(63)).cast("int")
    held = rows.groupBy(*group, word.alias("word"), bit.alias("bit")).agg(F.count("*").alias("n"))
    more = F.collect_list(F.when(F.col("n") > 1, F.struct("bit", (F.col("n") - 1).alias("n"))))
    words = held.groupBy(*group, "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.sum("n").alias("n"), more.alias("more"))
    found = rows.withColumns({"word": word, "bit": bit}).join(_smaller(words, group).drop("n"), [*group, "word"])

    def total(copies: Column) -> Column:
        return F.aggregate(copies, F.lit(0).cast("long"), lambda n, x: n + x["n"])

    below = F.bit_count(F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, bit)")))
    placed = found.select(*rows.columns, (F.col("before") + below + total(F.filter("more", lambda x: x["bit"] < F.col("bit")))).alias("place"),
                          total(F.filter("more", lambda x: x["bit"] == F.col("bit"))).alias("tied"))
    if len(keys) == 1:
        return placed.drop("tied")
    placed = saved(placed, "places")
    tied = placed.where("tied > 0").drop("tied")
    if tied.isEmpty():
        return placed.drop("tied")
    first = f"first_by_{keys[0]}"
    tied = ranks(tied.withColumnRenamed("place", first), [*group, keys[0]], keys[1:])
    return placed.where("tied = 0").drop("tied").unionByName(tied.withColumn("place", F.col(first) + F.col("place")).drop(first))


def _proofs(nodes: DataFrame, outer=None) -> DataFrame:
    """The ``row`` of each node (``tree``, ``place``, ``node``, ``row``), its ``proof``, and the ``tops`` that it leads to.

    Going up, the nodes of a run meet in one slot array, which makes the node
    above; going down, each array tells its slots what stands beside them.
    ``outer`` continues the proofs of the trees' tops.
    """
    levels = []
    while True:
        slots = F.array_sort(F.collect_list(F.struct(*[c for c in nodes.columns if c != "tree"])), lambda a, b: F.when(a["place"] < b["place"], -1).otherwise(1))
        runs = nodes.groupBy("tree", F.shiftright("place", RUN_BITS).alias("run")).agg(slots.alias("slots"))
        # A first run with one node is the whole tree: that node is its top.
        runs = runs.withColumn("alone", (F.col("run") == 0) & (F.size("slots") == 1))
        made = F.when(F.col("alone"), F.col("slots")[0]["node"]).otherwise(F.sha2(F.array_join("slots.node", ""), 256))
        levels.append(saved(runs.withColumn("made", made), "runs"))
        if levels[-1].where("run > 0").isEmpty():
            break
        nodes = levels[-1].select("tree", F.col("run").alias("place"), F.col("made").alias("node"))
    tops = levels[-1].select("tree", F.col("made").alias("top"))
    above = outer(tops) if outer else tops.select("tree", F.expr("CAST(array() AS array<struct<left:string,right:string>>)").alias("proof"), F.array("top").alias("tops"))
    above = above.withColumn("run", F.lit(0).cast("long"))
    for runs in reversed(levels):
        inside = runs.join(above, ["tree", "run"]).select("tree", "proof", "tops", "alone", "slots", F.posexplode("slots").alias("at", "slot"))
        beside = F.struct(F.array_join(F.slice("slots.node", F.lit(1), F.col("at")), "").alias("left"),
                          F.array_join(F.slice("slots.node", F.col("at") + 2, F.lit(1 << RUN_BITS)), "").alias("right"))
        above = inside.select("tree", F.col("slot.place").alias("run"), "tops", F.when(F.col("alone"), F.col("proof")).otherwise(F.concat(F.array(beside), "proof")).alias("proof"),
                              *(["slot.row"] if runs is levels[0] else []))
    return above.select("row", "proof", "tops")


def merkle_proofs(rows: DataFrame, leaf: str, key: str, group: str) -> DataFrame:
    """Add to each row its ``proof``, the ``subroot`` of its group and the ``root`` of the table.

    The digests in column ``leaf`` are the leaves. Within a group they stand in
    the order of the long ``key``; every 16 nodes, of the last run perhaps fewer,
    make one, until one is left. The groups' subroots, by name, make the root in
    the same way. A proof has, level by level, the digests to the ``left`` and
    ``right``; ``fold`` recomputes the root from it. Rows without a group come
    first, those without a key stand first in their group. Rows that share a key
    follow in the order of their leaves, and repeated rows are leaves of their
    own. Columns of ``rows`` named like the three new ones are replaced; an
    empty table gives no rows.
    """
    rows = rows.drop("proof", "subroot", "root")
    leaves = saved(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.coalesce(F.col(key), F.lit(SMALLEST)).cast("long").alias("key"),
        F.conv(F.substring(leaf, 1, 15), 16, 10).cast("long").alias("tie"), F.monotonically_increasing_id().alias("number"), F.col(leaf).alias("node"),
        F.struct(*rows.columns).alias("row")), "leaves")

    def joined(tops: DataFrame) -> DataFrame:
        placed = global_positions(tops, ["tree"], "place")
        return _proofs(placed.select(F.lit("").alias("tree"), "place", F.col("top").alias("node"), F.struct("tree", "top").alias("row"))) \
            .select("row.tree", "proof", F.concat(F.array("row.top"), "tops").alias("tops"))

    found = _proofs(ranks(leaves, ["tree"], ["key", "tie", "number"]).select("tree", "place", "node", "row"), joined)
    return found.select("row.*", "proof", F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"))
