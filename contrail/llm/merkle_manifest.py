"""Merkle manifest of a dataset: one root digest that vouches for every row, and a short proof for each.

Each group of rows (say, a source) is a tree whose leaves are row digests in
order; runs of 16 neighbours are hashed into one, level by level. The groups'
roots are the leaves of one more tree. The trees are kept as append logs:
builders take aligned stretches of 4,096 leaves and write every node when its
last leaf is in, so a node's place in the log follows from the sizes of the
subtrees before it. A proof is read out by those places, without pointers.
The roots of a stretch are the leaves of the next tier of builders.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.corpus import stored, table

FAN = 16
LEVELS = 3  # that one builder makes: it takes 16 ** 3 leaves
HEX = 64
ALL = ""  # name of the tree over the groups' roots

Path = tuple[tuple[str, str], ...]  # per level, the digests left and right of a node in its run


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and the value, or a dash if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def height_of(leaves: int, levels: int = LEVELS) -> int:
    """Levels that one builder makes in a tree of ``leaves`` leaves: until one node remains, at most ``levels``."""
    return next((h for h in range(levels) if FAN ** h >= leaves), levels)


def place(height: int, first: int, end: int) -> int:
    """Where the log holds the node over the leaves from ``first`` up to ``end``.

    Before it stand all nodes up to its height that end by then, and the
    higher ones that were complete before it began.
    """
    place, size = -1, 1
    for _ in range(height + 1):
        place, size = place - (-end // size), size * FAN
    while size <= first:
        place, size = place + first // size, size * FAN
    return place


def children(height: int, number: int, leaves: int) -> list[int]:
    """Places of the nodes below node ``number`` of a height."""
    size = FAN ** (height - 1)
    first = number * FAN * size
    return [place(height - 1, at, min(at + size, leaves)) for at in range(first, min(first + FAN * size, leaves), size)]


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes over ``leaves`` in the order in which they are complete; the root comes last."""
    log = []
    for end, leaf in enumerate(leaves, 1):
        log.append(leaf)
        for h in range(1, height + 1):
            if end % FAN ** h and end < len(leaves):
                break
            log.append(digest("".join(log[at] for at in children(h, (end - 1) // FAN ** h, len(leaves)))))
    return log


def paths(log: list[str], leaves: int, height: int, above: Path = ()) -> list[Path]:
    """Every leaf's siblings up to the top, where ``above`` leads on from the log's root."""
    level = [above]
    for h in range(height, 0, -1):
        runs = [[log[at] for at in children(h, number, leaves)] for number in range(len(level))]
        level = [(("".join(run[:i]), "".join(run[i + 1:])), *outer) for run, outer in zip(runs, level) for i in range(len(run))]
    return level


def fold(leaf: str, path: Path) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in path:
        leaf = digest(left + leaf + right)
    return leaf


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their number within their ``tree`` by ``order``, and ``leaves``, the tree's row count.

    Rows are sorted in ranges, so a tree that holds most of them is spread
    over many tasks; only the ranges' lengths are added up per tree.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(stored(rows, "leaves").repartitionByRange(tasks, "tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    ranged = ranged.withColumn("range", F.shiftrightunsigned("at", 33))
    starts = (ranged.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("length"))
              .selectExpr("tree", "range", "first", "sum(length) OVER (PARTITION BY tree ORDER BY range) - length AS before",
                          "sum(length) OVER (PARTITION BY tree) AS leaves"))
    return ranged.join(starts, ["tree", "range"]).select(*rows.columns, "leaves", (F.col("at") - F.col("first") + F.col("before")).alias("place"))


TIER = "tree string, stretch long, leaves long, log string, ids array<long>, changed array<string>"


def _built(leaves: DataFrame, levels: int) -> DataFrame:
    """One row per stretch of leaves: its log, and the ids and changed digests of its leaves."""
    def logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                row["log"] = "".join(append_log([leaf["digest"] for leaf in row["rows"]], height_of(row["leaves"], levels)))
                row["ids"], row["changed"] = ([leaf[name] for leaf in row["rows"]] for name in ("id", "changed"))
                del row["rows"]
                yield pa.RecordBatch.from_pylist([row], _arrow(TIER))

    stretches = (leaves.groupBy("tree", "leaves", F.floor(F.col("place") / FAN ** levels).alias("stretch"))
                 .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "id", "changed"))).alias("rows")))
    return stored(stretches.mapInArrow(logs, TIER), "merkle-log")


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()),
             "array<string>": pa.list_(pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def tiers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The logs of all trees over ``leaves`` (tree, place, leaves, digest, id, changed), lowest tier first."""
    built = [_built(leaves, levels)]
    while True:
        parts = built[-1].where(F.col("leaves") > FAN ** levels)
        if not parts.head(1):
            return built
        built.append(_built(parts.select(
            "tree", F.col("stretch").alias("place"), F.ceil(F.col("leaves") / FAN ** levels).alias("leaves"),
            F.substring("log", -HEX, HEX).alias("digest"), F.lit(None).cast("long").alias("id"),
            F.lit(None).cast("string").alias("changed")), levels))


def roots(built: list[DataFrame], levels: int) -> DataFrame:
    """(tree, digest): each tree's root, the last node of the one stretch in its last tier."""
    whole = [tier.where(F.col("leaves") <= FAN ** levels).select("tree", F.substring("log", -HEX, HEX).alias("digest")) for tier in built]
    return reduce(DataFrame.union, whole)


ABOVE = "tree string, stretch long, subroot string, left array<string>, right array<string>"


def _read(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[tuple[dict, list[Path]]]:
    """Rows of a tier, one at a time, each with the paths of its leaves."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            row["log"] = [row["log"][i:i + HEX] for i in range(0, len(row["log"]), HEX)]
            yield row, paths(row["log"], len(row["ids"]), height_of(row["leaves"], levels), tuple(zip(row["left"], row["right"])))


def _sides(path: Path) -> dict[str, list[str]]:
    return {"left": [left for left, _ in path], "right": [right for _, right in path]}


def _with_paths(built: list[DataFrame], outer: DataFrame, levels: int) -> DataFrame:
    """The lowest tier with the path from each stretch's root to the top, where ``outer`` leads on from each tree's root."""
    def descended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, found in _read(batches, levels):
            first = row["stretch"] * FAN ** levels
            yield pa.RecordBatch.from_pylist([{"tree": row["tree"], "stretch": first + i, "subroot": row["subroot"]} | _sides(path)
                                              for i, path in enumerate(found)], _arrow(ABOVE))

    higher = None
    for tier in reversed(built):
        rows = tier.where(F.col("leaves") <= FAN ** levels).join(outer.drop("stretch"), "tree")
        if higher is not None:
            rows = rows.unionByName(tier.where(F.col("leaves") > FAN ** levels).join(higher, ["tree", "stretch"]))
        higher = rows.mapInArrow(descended, ABOVE)
    return rows


PROOFS = "id long, leaf string, subroot string, proof string, folded string"


@dataclass(frozen=True)
class Manifest:
    """The stored logs of the groups' trees and of the tree over their roots; ``root`` is None for an empty table."""

    groups: list[DataFrame]
    top: list[DataFrame]
    root: str | None
    levels: int

    def proofs(self) -> DataFrame:
        """Per row: id, leaf, its group's root, the digest of its proof, and the root that follows from it.

        The proof is made of stored siblings only. The root is folded from the
        row's ``changed`` digest where it has one, so it differs from ``root``
        exactly if the row is no longer what the manifest recorded.
        """
        levels = self.levels

        def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, found in _read(batches, levels):
                yield pa.RecordBatch.from_pylist(
                    [{"tree": name, "stretch": 0, "subroot": row["log"][place(0, i, i + 1)]} | _sides(path)
                     for i, (name, path) in enumerate(zip(row["changed"], found))], _arrow(ABOVE))

        def proven(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, found in _read(batches, levels):
                leaves = [row["log"][place(0, i, i + 1)] for i in range(len(found))]
                yield pa.RecordBatch.from_pylist(
                    [{"id": key, "leaf": leaf, "subroot": row["subroot"],
                      "proof": digest("".join(left + right for left, right in path)), "folded": fold(now or leaf, path)}
                     for key, leaf, now, path in zip(row["ids"], leaves, row["changed"], found)], _arrow(PROOFS))

        start = self.groups[0].sparkSession.createDataFrame([(ALL, 0, "", [], [])], ABOVE)
        # The leaves of the tree over all are the groups' roots; their names stand where rows have changed digests.
        outer = _with_paths(self.top, start, levels).mapInArrow(named, ABOVE)
        return _with_paths(self.groups, outer, levels).mapInArrow(proven, PROOFS)


def manifest(rows: DataFrame, levels: int = LEVELS) -> Manifest:
    """Build the manifest of ``rows`` (group string, id long, digest string, changed string).

    Leaves stand by id within their group (null first), groups by name (null
    first); rows with equal ids stand by digest. ``changed`` is the digest of
    the row as found later, null where nobody looked. Other columns are
    ignored, repeated rows are separate leaves.
    """
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), "group"), F.lit("-")).alias("tree"), "id", "digest", "changed")
    groups = tiers(numbered(leaves, ["id", "digest", "changed"]), levels)
    names = roots(groups, levels).select(F.lit(ALL).alias("tree"), F.lit(None).cast("long").alias("id"), "digest", F.col("tree").alias("changed"))
    top = tiers(numbered(names, ["changed"]), levels)
    last = roots(top, levels).first()
    return Manifest(groups, top, last and last["digest"], levels)


def document_proofs(spark: SparkSession, tables_dir: str, levels: int = LEVELS) -> DataFrame:
    """Manifest of all documents by source, and a check of a fifth of them after their text lost its capitals.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root and
    verified, which is false where lower-casing changed the text. Nulls in any
    column are told apart from empty values.
    """
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "source", "lang", "n_chars", "text")
    of = lambda text: row_digest(*(F.col(name) for name in ("doc_id", "source", "lang", "n_chars")), text)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    looked_at = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    made = manifest(docs.select(F.col("source").alias("group"), F.col("doc_id").alias("id"), of(F.col("text")).alias("digest"),
                                F.when(looked_at, of(F.translate("text", capitals, capitals.lower()))).alias("changed")), levels)
    return made.proofs().select(
        F.col("id").alias("doc_id"), "leaf", "subroot", F.lit(made.root).alias("root"), F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.lit(made.root)).alias("verified"))
