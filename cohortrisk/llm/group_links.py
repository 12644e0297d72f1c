"""Cluster the members of groups by a pairwise predicate without materializing all pairs.

Each task processes a *tile* of bounded weight and emits only its spanning forest, skipping pairs
that are already connected. A small group is a single tile. A large group is hashed into blocks:

1. Each small block is compared with the first. This takes linear work and connects a large
   cluster of near-duplicates.
2. The group's heaviest component becomes its *core*. Non-core blocks are compared with each other
   and with the core blocks, so every pair that could still affect the result is tested.

The second pass is also linear as long as the non-core members fit in one full block. Otherwise the
group is *loose*, and the caller can supply a cheaper strategy. Comparisons are never capped.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm import tasks
from cohortrisk.llm.components import connected_components
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.session import get_shuffle_partitions
from cohortrisk.workspace import materialize

# Takes a member's index and candidate indices within a tile, and returns which candidates match.
PairPredicate = Callable[[int, np.ndarray], np.ndarray]
TestMaker = Callable[[Sequence[bytes]], PairPredicate]

_TILE_KEY = ["group", "tile"]
_LINKS_PER_BATCH = 2**16
_SMALL_BLOCKS_PER_FULL = 64
_MIN_BLOCK_MEMBERS = 8


def spanning_links(
    labels: np.ndarray, matches: PairPredicate
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of links between labels that connects all matching members."""
    for member in range(len(labels) - 1):
        candidates = member + 1 + np.flatnonzero(labels[member + 1 :] != labels[member])
        if not len(candidates):
            return
        member_label = int(labels[member])
        for label in set(labels[candidates[matches(member, candidates)]].tolist()):
            labels[labels == label] = member_label
            yield member_label, label


def _link_tiles(make_test: TestMaker, batches: tasks.Batches) -> tasks.Batches:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            id_columns = (
                batch[name].to_numpy().tolist() for name in (*_TILE_KEY, "label")
            )
            yield from zip(*id_columns, tasks.iter_values(batch["payload"]))

    def iter_links() -> Iterator[tuple[int, int]]:
        for _, members in itertools.groupby(iter_rows(), itemgetter(0, 1)):
            *_, labels, payloads = zip(*members)
            if labels[0] != labels[-1]:
                yield from spanning_links(np.array(labels), make_test(payloads))

    for link_batch in itertools.batched(iter_links(), _LINKS_PER_BATCH):
        yield pa.record_batch(list(zip(*link_batch)), ["node", "other"])


def find_group_cores(members: DataFrame) -> Lookup:
    """Find the ``core`` (heaviest label) of each group that has more than one label.

    ``total`` is the weight of the whole group and ``rest`` is the weight outside its core.
    """
    label_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    cores = label_weights.groupBy("group").agg(
        F.expr("max_by(label, struct(weight, label)) AS core"),
        F.expr("sum(weight) AS total"),
        F.expr("sum(weight) - max(weight) AS rest"),
    )
    return Lookup.of(cores.where("rest > 0"), ["group"], "total")


@dataclass(frozen=True)
class Linker:
    """Evaluates a pairwise predicate in tiles of up to about two blocks of ``block_weight``."""

    make_test: TestMaker
    block_weight: int

    def connect(
        self,
        members: DataFrame,
        known_links: DataFrame | None = None,
        link_loose: Callable[[DataFrame, Lookup], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the ``component`` of each ``node`` that matches another node in the same group.

        ``members`` has one row per ``group`` and ``node``, with the predicate's input ``payload``,
        its ``weight``, and the ``group_weight`` and ``group_size``. ``known_links`` are included
        without being tested. If given, ``link_loose`` replaces ``link_rest`` for loose groups.
        """
        members = materialize(members).withColumn("label", F.col("node"))
        n_full_blocks = F.col("group_weight") / self.block_weight
        max_small_blocks = F.col("group_size") / _MIN_BLOCK_MEMBERS
        n_blocks = F.ceil(
            F.greatest(
                n_full_blocks,
                F.least(n_full_blocks * _SMALL_BLOCKS_PER_FULL, max_small_blocks),
            )
        )
        block = F.pmod(F.hash("node"), n_blocks)
        first_pass_tiles = F.when(block > 0, F.array(block)).otherwise(
            F.sequence(F.lit(1), F.greatest(n_blocks - 1, F.lit(1)))
        )
        links = self._links(members, first_pass_tiles)
        components = connected_components(
            links.union(known_links) if known_links else links
        )
        unresolved = members.where(n_blocks > 2)
        if unresolved.isEmpty():
            return components

        labelled = unresolved.join(
            hint_shuffle_join(components), "node", "left"
        ).selectExpr(
            "group", "node", "coalesce(component, node) AS label", "weight", "payload"
        )
        cores = find_group_cores(labelled)
        is_loose = F.col("rest") > self.block_weight
        links = components.where("node != component").toDF("node", "other")
        for (loose,) in cores.table.select(is_loose).distinct().collect():
            find_links = link_loose if loose and link_loose else self.link_rest
            links = links.union(find_links(labelled, cores.where(is_loose == loose)))
        return connected_components(links) if cores.total else components

    def link_rest(self, members: DataFrame, cores: Lookup) -> DataFrame:
        """Link the labels of matching members in the groups returned by ``find_group_cores``.

        Blocks are full-sized unless smaller ones are needed to give every task a tile.
        """
        total_cost = (
            cores.table.agg(F.expr("sum(double(rest) * total)")).first()[0] or 0
        )
        balanced_size = math.sqrt(
            total_cost / get_shuffle_partitions(members.sparkSession)
        )
        block_size = min(
            max(balanced_size, self.block_weight / _SMALL_BLOCKS_PER_FULL),
            self.block_weight,
        )
        n_rest, n_core = (
            F.ceil(F.expr(weight) / block_size) for weight in ("rest", "total - rest")
        )
        in_core = F.expr("label = core")
        node_hash = F.hash("node")
        block = F.when(in_core, n_rest + F.pmod(node_hash, n_core)).otherwise(
            F.pmod(node_hash, n_rest)
        )
        n_paired_blocks = F.when(in_core, n_rest).otherwise(n_rest + n_core)

        def get_tile_id(paired_block: Column) -> Column:
            low = F.least("block", paired_block)
            high = F.greatest("block", paired_block)
            return (
                low * (n_rest + n_core) - F.shiftright((low + 1) * (low + 2), 1) + high
            )

        paired_blocks = F.array_remove(
            F.sequence(F.lit(0), n_paired_blocks - 1), F.col("block")
        )
        blocks = cores.attach(members).withColumn("block", block)
        return self._links(blocks, F.transform(paired_blocks, get_tile_id))

    def _links(self, members: DataFrame, tiles: Column) -> DataFrame:
        """Find the spanning links of each tile.

        A group's tiles are numbered consecutively and assigned to partitions round-robin.
        """
        n_partitions = get_shuffle_partitions(members.sparkSession)
        tile_members = members.select(
            "group", F.explode(tiles).alias("tile"), "label", "payload"
        )
        partition_id = F.pmod(F.hash("group") + F.col("tile"), n_partitions).cast("int")
        sorted_members = tile_members.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions(*_TILE_KEY, "label")
        link_batches = partial(_link_tiles, self.make_test)
        return tasks.map_batches(sorted_members, link_batches, "node long, other long")
