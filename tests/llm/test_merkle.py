"""Merkle proofs against a plain Python tree, on made-up rows with gaps, ties, repeats and nulls."""

import hashlib
import random

from pyspark.sql import functions as F

from songlens.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The top of a list of digests, and each one's siblings by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            proofs[i].append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 16])))
            at[i] = place // 16
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for key, group, leaf in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf, key))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    made = {g: (sorted(groups[g]), *plain_tree([row[2] for row in sorted(groups[g])])) for g in names}
    root, above = plain_tree([made[g][1] for g in names])
    return sorted((str(row[3]), str(g), row[2], made[g][1], root, str(own + upper))
                  for g, upper in zip(names, above) for row, own in zip(made[g][0], made[g][2]))


def found(spark, rows):
    table = spark.createDataFrame(rows, "key long, group string, leaf string").withColumn("root", F.lit("replaced")).repartition(3)
    proven = merkle.merkle_proofs(table, "leaf", "key", "group").withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert all(row.folded == row.root for row in proven)
    return sorted((str(r.key), str(r.group), r.leaf, r.subroot, r.root, str([tuple(level) for level in r.proof])) for r in proven)


def test_proofs_match_a_plain_tree(spark):
    pick = random.Random(4)
    rows = [(i, "large", sha(f"a{i}")) for i in range(300)]
    rows += [(pick.randrange(-2 ** 63, 2 ** 63), "wide", sha(f"b{i}")) for i in range(40)]
    rows += [(7, "é", sha("alone")), (5, None, sha("no group")), (-3, None, sha("below zero"))]
    # Rows without a key, different rows with one key, and repeated rows that fill more than one run.
    rows += [(None, "odd", sha("x")), (None, "odd", sha("y")), (0, "odd", sha("z"))] + [(64, "odd", sha(f"tie{i % 3}")) for i in range(60)]
    assert found(spark, rows) == expected(rows)


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    assert found(spark, [(1, "g", sha("only"))]) == [("1", "g", sha("only"), sha("only"), sha("only"), "[]")]
    assert found(spark, []) == []


def test_row_digest_tells_null_empty_and_shifted_values_apart(spark):
    rows = spark.createDataFrame([(None, "ab"), ("", "ab"), ("a", "b"), ("é", None)], "a string, b string")
    got = [r[0] for r in rows.select(merkle.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [sha("-2:ab"), sha("0:2:ab"), sha("1:a1:b"), sha("2:é-")]
