"""Weighted hash-based sharding over a hierarchy of regions, racks and shards.

Each level of the tree uses weighted rendezvous hashing. Every child gets an exponentially
distributed score, derived from a hash of the key and the child's name, with a rate equal to its
weight. The lowest score wins, so children are selected in proportion to their weights. Scores are
independent of siblings: reweighting never moves a key between two siblings with unchanged weights.
(Weil et al., "CRUSH: Controlled, Scalable, Decentralized Placement of Replicated Data".)

Only built-in DataFrame functions are used.
"""

import json
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm.corpus import deterministic_uniform
from cohortrisk.operators.ordering import with_position
from cohortrisk.sources import outputs
from cohortrisk.workspace import materialize

_LEVEL_TYPE = "array<array<struct<name: string, weight: double, node: int>>>"


class Shard(NamedTuple):
    """A leaf of the shard tree, identified by the path ``(region, rack, number)``."""

    region: int
    rack: int
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy. Each node's weight is the sum of its shards' weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        if not self.shards or min(shard.weight for shard in self.shards) <= 0:
            raise ValueError("A tree needs shards, all of positive weight")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must be unique")

    @classmethod
    def regular(
        cls, n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
    ) -> Self:
        """Build a tree of equally weighted shards, numbered from 0, filling racks in order."""
        locations = (
            divmod(number // shards_per_rack, racks_per_region)
            for number in range(n_shards)
        )
        return cls(
            tuple(Shard(*location, number) for number, location in enumerate(locations))
        )

    def with_shard(self, shard: Shard) -> Self:
        """Return a copy with ``shard`` added, replacing any shard with the same number."""
        return type(self)(
            (*(old for old in self.shards if old.number != shard.number), shard)
        )

    def grown(self, weight: float = 1.0) -> Self:
        """Return a copy with one more shard. Only keys assigned to the new shard move.

        The shard goes in a new region, so existing subtree weights are unchanged. Adding it to an
        existing rack would also move some keys to other shards in that region.
        """
        region = max(shard.region for shard in self.shards) + 1
        number = max(shard.number for shard in self.shards) + 1
        return self.with_shard(Shard(region, 0, number, weight))

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Null is treated as a regular key."""

        def score_child(child: Column) -> Column:
            score = -F.ln(deterministic_uniform(key, child["name"])) / child["weight"]
            return F.struct(score.alias("time"), child["node"].alias("node"))

        node = F.lit(0)
        for depth in (1, 2, 3):
            children = F.from_json(F.lit(json.dumps(self._level(depth))), _LEVEL_TYPE)[
                node
            ]
            node = F.array_min(F.transform(children, score_child))["node"]
        return node

    def _level(self, depth: int) -> list[list[dict]]:
        """Return the nodes at ``depth``, grouped by parent.

        ``node`` is an index into the next level, or the shard number for a leaf.
        """
        weights = Counter()
        for shard in sorted(self.shards):
            weights[shard[:depth]] += shard.weight
        by_parent = {}
        for index, (path, weight) in enumerate(weights.items()):
            node = path[-1] if depth == 3 else index
            child = {"name": "/".join(map(str, path)), "weight": weight, "node": node}
            by_parent.setdefault(path[:-1], []).append(child)
        return list(by_parent.values())


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a zero-based row number within the shard, ordered by key.

    The shard depends only on the key and the tree, so long, null or duplicate texts have no
    effect. Rows with equal keys, including null keys, get the same shard and distinct slots.
    Existing ``shard`` and ``slot`` columns are replaced and all others are preserved. Empty input
    gives empty output. Slots are computed over sorted ranges, so no task holds an entire shard.
    """
    sharded_df = df.select(
        tree.shard_of(F.col(key)).alias("shard"),
        F.col(key).alias("key"),
        F.monotonically_increasing_id().alias("serial"),
        F.struct("*").dropFields("shard", "slot").alias("row"),
    )
    sort_cols = [F.col("key").asc_nulls_last(), "serial"]
    numbered_df = with_position(materialize(sharded_df), sort_cols, by=["shard"])
    return numbered_df.select("row.*", "shard", F.col("position").alias("slot"))


def write_shards(
    df: DataFrame,
    output_dir: str,
    tree: ShardTree,
    key: str = "doc_id",
    slots: bool = True,
) -> outputs.Version:
    """Overwrite an output with ``df``, partitioned by shard, and store the tree as metadata.

    See ``assign_shards`` for shard assignment and edge cases. Empty input writes an empty output.
    With ``slots=False``, rows are not numbered and no shuffle is needed.
    """
    if slots:
        sharded_df = assign_shards(df, tree, key)
    else:
        sharded_df = df.withColumn("shard", tree.shard_of(F.col(key)))
    metadata = {"schema": sharded_df.schema.jsonValue(), "shards": tree.shards}
    writer = sharded_df.write.partitionBy("shard")
    return outputs.publish(df.sparkSession, output_dir, writer.parquet, **metadata)
