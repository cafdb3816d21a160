"""Audit the fixity of replicated web archives with Merkle trees.

An archive file is a run of records at byte offsets. Records are hashed, the records that begin in
one range of offsets are hashed together into a leaf, and ``fanout`` neighbouring nodes at a time
into the node above, up to a root per archive. Two replicas are compared from their roots down, and
only below nodes that differ; records are looked at only in leaves that differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.tables import stored


@dataclass(frozen=True)
class TreeSettings:
    """A leaf covers ``leaf_bytes`` of an archive, so it has a bounded number of records."""

    leaf_bytes: int = 1 << 18
    fanout: int = 16


@dataclass(frozen=True)
class Replica:
    """``records``: archive, position, length and digest of each record; ``nodes``: archive, level,
    place and digest of each tree node."""

    records: DataFrame
    nodes: DataFrame


def hash_replica(records: DataFrame, archive: str, position: str, content: str, levels: int,
                 settings: TreeSettings = TreeSettings()) -> Replica:
    """Hash the records of a replica and build a tree of ``levels`` levels above its leaves.

    Null content counts as empty. Rows without an archive or position are left out, and repeated
    rows count once.
    """
    body = F.coalesce(F.col(content).cast("binary"), F.lit(b""))
    hashed = stored(records.where(F.col(archive).isNotNull() & F.col(position).isNotNull()).select(
        F.col(archive).cast("string").alias("archive"), F.col(position).cast("long").alias("position"),
        F.length(body).cast("long").alias("length"), F.sha2(body, 256).alias("digest")), "records")
    own = F.struct("position", "length", "digest")
    # A set drops repeats within each partition, before rows move.
    level = _node(hashed, 0, _leaf(settings), F.collect_set(own))
    nodes = level
    for i in range(1, levels + 1):
        level = _node(level, i, F.floor(F.col("place") / settings.fanout), F.collect_set(F.struct("place", "digest")))
        nodes = nodes.union(level)
    return Replica(hashed, stored(nodes, "nodes"))


def _leaf(settings: TreeSettings) -> Column:
    return F.floor(F.col("position") / settings.leaf_bytes)


def _node(below: DataFrame, level: int, place: Column, parts: Column) -> DataFrame:
    return (below.groupBy("archive", place.alias("place")).agg(F.sort_array(parts).alias("parts"))
            .select("archive", F.lit(level).alias("level"), "place",
                    F.sha2(F.to_json("parts"), 256).alias("digest")))


def tree_levels(records: DataFrame, position: str, settings: TreeSettings = TreeSettings()) -> int:
    """The levels needed above the leaves for the longest archive to have one root."""
    places = (records.agg(F.max(position)).first()[0] or 0) // settings.leaf_bytes + 1
    levels = 0
    while places > 1:
        places, levels = -(-places // settings.fanout), levels + 1
    return levels


def audit(first: Replica, second: Replica, levels: int, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """One row per record that the replicas don't share: ``archive``, ``position``, both lengths and
    digests, and ``status``: ``changed``, or ``missing`` from the first or the second replica.

    An archive that only one replica has is missing whole from the other. If a replica holds
    different records at one position, each pair of them that differs is listed.
    """
    suspect = None
    for level in range(levels, -1, -1):
        a, b = (side.nodes.where(F.col("level") == level).select("archive", "place", F.col("digest").alias(name))
                for side, name in ((first, "a"), (second, "b")))
        if suspect is not None:
            above = suspect.select("archive", F.col("place").alias("above"))
            a, b = (_below(x, above, F.floor(F.col("place") / settings.fanout)) for x in (a, b))
        suspect = a.join(b, ["archive", "place"], "full").where("not a <=> b").select("archive", "place")
    above = suspect.select("archive", F.col("place").alias("above"))
    a, b = (_below(side.records.distinct(), above, _leaf(settings)).select(
        "archive", "position", F.col("length").alias(f"length_{n}"), F.col("digest").alias(f"digest_{n}"))
        for side, n in ((first, "first"), (second, "second")))
    status = (F.when(F.col("digest_second").isNull(), "missing_second")
              .when(F.col("digest_first").isNull(), "missing_first").otherwise("changed"))
    return (a.join(b, ["archive", "position"], "full").where("not digest_first <=> digest_second")
            .withColumn("status", status))


def _below(rows: DataFrame, above: DataFrame, place: Column) -> DataFrame:
    return rows.withColumn("above", place).join(above, ["archive", "above"], "left_semi").drop("above")
