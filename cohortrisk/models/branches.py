"""A random forest for large datasets, trained and stored as a table of subtrees (*branches*).

MLlib scans all rows for every few thousand nodes, and every task sends a histogram for every node.
Unpruned trees grow with the row count, so the total work is quadratic. Instead:

1. Rows are binned, aggregated into *cells* (distinct rows with counts) and hash-partitioned into
   blocks. As in MLlib, each tree uses a Poisson bootstrap, so a cell of ``n`` rows needs only one
   draw with mean ``n``.
2. The *trunks*, which are the nodes too large for one task, are split level by level using
   histograms aggregated over all blocks.
3. The remaining cells are shuffled by tree and node, and each task grows its branches locally.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortrisk.models.examples import WEIGHT_COLUMN
from cohortrisk.models.trees import (
    Cells,
    TreeParams,
    find_leaves,
    is_impure,
    concat_nodes,
    select_cells_in_leaves,
)
from cohortrisk.session import create_small_table
from cohortrisk.sources import filesystem
from cohortrisk.workspace import checkpoint, checkpoint_with_total, materialize

# Matches the sample size that MLlib uses to compute bin edges.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_BLOCKS_PER_BRANCH = 4
_BRANCHES_PER_TASK = 8
_BOOTSTRAP, _TRUNK, _BRANCH = range(3)
_BRANCH_INPUT_SCHEMA = "tree int, root int, depth int, codes binary, weights binary"
_BRANCH_SCHEMA = "tree int, root int, n_nodes long, gains array<double>, nodes binary"


class _Trunk(NamedTuple):
    """A tree's top levels, its ``large`` leaves still to split, and each branch root's depth."""

    nodes: np.ndarray
    gains: np.ndarray
    large: np.ndarray
    roots: dict[int, int]


def _bin_features(
    features: pa.Array, edges: list[list[float]], dtype: np.dtype
) -> np.ndarray:
    columns = features.flatten().to_numpy().reshape(-1, len(edges)).T
    return np.column_stack(list(map(np.searchsorted, edges, columns))).astype(dtype)


def _row_keys(codes: np.ndarray) -> np.ndarray:
    return codes.view(f"V{codes.shape[1] * codes.itemsize}").ravel()


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> list[float]:
    """Return midpoints between distinct values, reduced to equal-frequency edges if too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints.tolist()
    edges = []
    for midpoint, rank in zip(
        midpoints, (counts.cumsum() - counts / 2)[1:], strict=True
    ):
        if rank > (len(edges) + 1) * len(values) / n_bins:
            edges.append(float(midpoint))
    return edges


@dataclass(frozen=True)
class BranchedForestTrainer:
    """Fits a ``BranchedForest``. Each branch is grown from at most ``max_cells`` cells."""

    growth: TreeParams
    n_trees: int
    max_cells: int
    max_nodes: int
    seed: int

    def fit(self, examples: DataFrame, n_rows: int) -> "BranchedForest":
        """Train each tree on its own bootstrap sample of all the examples."""
        df = examples.withColumn("features", vector_to_array(F.col("features")))
        sample = examples.sample(
            fraction=min(1.0, _BIN_EDGE_SAMPLE_ROWS / n_rows), seed=self.seed
        )
        columns = np.array([row.features.toArray() for row in sample.collect()]).T
        edges = [_compute_bin_edges(values, self.growth.n_bins) for values in columns]
        blocks, n_cells = self._blocks(df, edges)
        branches = self._branches(blocks, n_cells, self._trunks(blocks.rdd, n_cells))
        return BranchedForest(materialize(branches), edges, self.growth, self.max_nodes)

    def _random(self, *seed_keys: int) -> np.random.Generator:
        return np.random.default_rng([*seed_keys, self.seed % 2**64])

    def _blocks(self, df: DataFrame, edges: list[list[float]]) -> tuple[DataFrame, int]:
        """Return blocks of cells, partitioned and sorted by value alone, and the cell count."""
        dtype = self.growth.code_type

        def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels = batch["label"].to_numpy().astype(dtype)
                keys = _row_keys(
                    np.column_stack(
                        [_bin_features(batch["features"], edges, dtype), labels]
                    )
                )
                codes = pa.array(keys.tolist(), pa.binary())
                yield pa.record_batch(
                    {"code": codes, "n": batch[WEIGHT_COLUMN].cast(pa.int64())}
                )

        def pack_block(cells: pa.Table) -> pa.Table:
            cells = cells.sort_by("code")
            codes = b"".join(cells["code"].to_numpy())
            counts = cells["n"].to_numpy().tobytes()
            return pa.table(
                {"block": cells["block"][:1], "codes": [codes], "counts": [counts]}
            )

        by_code = df.mapInArrow(encode_rows, "code binary, n long").groupBy("code")
        cells, n_cells = checkpoint_with_total(by_code.agg(F.sum("n").alias("n")))
        n_blocks = math.ceil(n_cells * _BLOCKS_PER_BRANCH / self.max_cells)
        bucketed = cells.withColumn(
            "block", F.pmod(F.xxhash64("code"), n_blocks).cast("int")
        )
        by_block = bucketed.repartitionById(n_blocks, "block").groupBy("block")
        blocks = by_block.applyInArrow(
            pack_block, "block int, codes binary, counts binary"
        )
        return checkpoint(blocks), n_cells

    def _cells(self, codes: bytes, weights: np.ndarray) -> Cells:
        table = np.frombuffer(codes, self.growth.code_type).reshape(len(weights), -1)
        in_bag = np.flatnonzero(weights > 0)
        table = table.take(in_bag, axis=0)
        return Cells(
            table[:, :-1].copy(),
            table[:, -1].copy(),
            weights.take(in_bag).astype(float),
        )

    def _drawn(
        self, block: Row, tree: int, nodes: np.ndarray, leaves: np.ndarray
    ) -> tuple[Cells, np.ndarray]:
        """Return a block's bootstrapped cells in ``leaves``. Every pass draws the same sample."""
        rng = self._random(_BOOTSTRAP, tree, block.block)
        cells = self._cells(
            block.codes, rng.poisson(np.frombuffer(block.counts, np.int64))
        )
        return select_cells_in_leaves(
            cells, find_leaves(nodes, cells.bins), leaves, len(nodes)
        )

    def _trunks(self, blocks: RDD, n_cells: int) -> dict[int, _Trunk]:
        """Split all trees until every unfinished leaf fits in a single task."""
        initial = np.zeros(1, self.growth.node_type), np.zeros(self.growth.n_features)
        if n_cells <= self.max_cells or not self.growth.max_depth:
            return dict.fromkeys(
                range(self.n_trees), _Trunk(*initial, np.arange(0), {0: 0})
            )
        trunks, depth = (
            dict.fromkeys(range(self.n_trees), _Trunk(*initial, np.arange(1), {})),
            0,
        )
        while active := {
            tree: trunk for tree, trunk in trunks.items() if len(trunk.large)
        }:
            trunks, depth = trunks | self._deepened(blocks, active, depth), depth + 1
        return trunks

    def _deepened(
        self, blocks: RDD, trunks: dict[int, _Trunk], depth: int
    ) -> dict[int, _Trunk]:
        """Split the large leaves of the trunks in one pass over the blocks."""
        params = self.growth
        trunks_bc = blocks.context.broadcast(trunks)

        def sample_features(tree: int) -> np.ndarray:
            n_leaves = len(trunks_bc.value[tree].large)
            return params.candidates(n_leaves, self._random(_TRUNK, tree, depth))

        def build_histograms(block: Row) -> Iterator[tuple[int, np.ndarray]]:
            for tree, trunk in trunks_bc.value.items():
                cells, leaf_idx = self._drawn(block, tree, trunk.nodes, trunk.large)
                variants = cells, cells._replace(weights=None)
                yield tree, np.stack(
                    [
                        params.histograms(c, leaf_idx, sample_features(tree))
                        for c in variants
                    ]
                )

        def split(tree_histograms: tuple[int, np.ndarray]) -> tuple[int, _Trunk]:
            tree, (weights, n_cells) = tree_histograms
            trunk = trunks_bc.value[tree]
            candidates = sample_features(tree)
            nodes, gains = params.split(trunk.nodes, trunk.large, candidates, weights)
            large = []
            roots = dict(trunk.roots)
            impure = is_impure(nodes)
            for node, features, sizes in zip(
                nodes[trunk.large], candidates, sum(n_cells), strict=True
            ):
                sides = np.split(
                    sizes[features == node["feature"]][0], [int(node["cut"]) + 1]
                )
                for child, side in enumerate(
                    sides if node["child"] else [], int(node["child"])
                ):
                    if not impure[child] or depth + 1 == params.max_depth:
                        continue
                    if side.sum() > self.max_cells:
                        large.append(child)
                    else:
                        roots[child] = depth + 1
            return tree, _Trunk(
                nodes, trunk.gains + gains, np.array(large, np.intp), roots
            )

        n_tasks = min(
            len(trunks), math.ceil(blocks.getNumPartitions() / _BLOCKS_PER_BRANCH)
        )
        updated = (
            blocks.flatMap(build_histograms)
            .reduceByKey(np.add, n_tasks)
            .map(split)
            .collectAsMap()
        )
        trunks_bc.destroy()
        return updated

    def _branches(
        self, blocks: DataFrame, n_cells: int, trunks: dict[int, _Trunk]
    ) -> DataFrame:
        """Grow the branches and return one row for each, plus one per trunk with ``root`` -1."""
        spark = blocks.sparkSession

        def route_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["tree", "root", "depth", "codes", "weights"]
            types = [pa.int32()] * 3 + [pa.binary()] * 2
            for block in (Row(**row) for batch in batches for row in batch.to_pylist()):
                for tree, trunk in trunks.items():
                    if inputs := list(self._shares(block, tree, trunk)):
                        columns = list(map(pa.array, zip(*inputs, strict=True), types))
                        yield pa.record_batch(columns, names)

        def grow_branch(inputs: pa.Table) -> pa.Table:
            tree, root, depth = (
                inputs[name][0].as_py() for name in ("tree", "root", "depth")
            )
            codes, weights = (
                b"".join(inputs[name].to_pylist()) for name in ("codes", "weights")
            )
            cells = self._cells(codes, np.frombuffer(weights, np.int64))
            nodes, gains = self.growth.finish(
                cells, depth, self._random(_BRANCH, tree, root)
            )
            branch = {
                "n_nodes": [len(nodes)],
                "gains": [gains],
                "nodes": [nodes.tobytes()],
            }
            return pa.table(
                {"tree": inputs["tree"][:1], "root": inputs["root"][:1], **branch}
            )

        n_full_branches = math.ceil(n_cells * self.n_trees / self.max_cells)
        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = max(
            math.ceil(n_full_branches / _BRANCHES_PER_TASK),
            min(n_full_branches, n_cores),
        )
        shuffled = blocks.mapInArrow(route_cells, _BRANCH_INPUT_SCHEMA).repartition(
            n_tasks, "tree", "root"
        )
        branches = shuffled.groupBy("tree", "root").applyInArrow(
            grow_branch, _BRANCH_SCHEMA
        )
        trunk_rows = (
            (tree, -1, len(trunk.nodes), trunk.gains.tolist(), trunk.nodes.tobytes())
            for tree, trunk in trunks.items()
        )
        return branches.unionByName(
            create_small_table(spark, trunk_rows, _BRANCH_SCHEMA)
        )

    def _shares(self, block: Row, tree: int, trunk: _Trunk) -> Iterator[tuple]:
        """Yield a block's bootstrapped cells for one tree, grouped by branch."""
        cells, leaf_idx = self._drawn(
            block, tree, trunk.nodes, np.array([*trunk.roots], np.intp)
        )
        order = leaf_idx.astype(np.min_scalar_type(len(trunk.roots))).argsort(
            kind="stable"
        )
        groups = np.split(
            order, np.bincount(leaf_idx, minlength=len(trunk.roots)).cumsum()
        )
        for (root, depth), indices in zip(
            trunk.roots.items(), groups[:-1], strict=True
        ):
            if len(indices):
                subset = cells.take(indices)
                codes = np.column_stack([subset.bins, subset.labels])
                yield tree, root, depth, codes.tobytes(), subset.weights.astype(
                    np.int64
                ).tobytes()


@dataclass(frozen=True)
class BranchedForest:
    """A forest stored as a table of branches and scored in groups of about ``max_nodes`` nodes."""

    branches: DataFrame
    edges: list[list[float]]
    growth: TreeParams
    max_nodes: int

    @classmethod
    def load(cls, path: str) -> Self:
        spark = SparkSession.active()
        edges, params, max_nodes = json.loads(
            filesystem.read_text(spark, f"{path}/forest.json")
        )
        branches = spark.read.schema(_BRANCH_SCHEMA).parquet(f"{path}/branches")
        return cls(branches, edges, TreeParams(*params), max_nodes)

    def save(self, path: str) -> None:
        self.branches.write.parquet(f"{path}/branches")
        metadata = json.dumps([self.edges, self.growth, self.max_nodes])
        filesystem.write_text(
            self.branches.sparkSession, f"{path}/forest.json", metadata
        )

    def importances(self) -> np.ndarray:
        """Return each feature's normalised impurity decrease, weighting all trees equally."""
        gains = self.branches.select(
            "tree", F.posexplode("gains").alias("feature", "gain")
        )
        sums = sorted(gains.groupBy("tree", "feature").sum("gain").collect())
        by_tree = np.reshape(
            [gain for _, _, gain in sums], (-1, self.growth.n_features)
        )
        totals = sum(tree_gains / (tree_gains.sum() or 1) for tree_gains in by_tree)
        return totals / (totals.sum() or 1)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with each class's fraction of the votes across all trees."""
        df = df.withColumn("_votes", F.lit([0.0] * self.growth.n_classes))
        for group in self._groups():
            df = self._with_votes(df, group)
        total = F.aggregate("_votes", F.lit(0.0), lambda acc, votes: acc + votes)
        probabilities = F.transform("_votes", lambda votes: votes / total)
        return df.withColumn("probability", array_to_vector(probabilities)).drop(
            "_votes"
        )

    def _groups(self) -> list[list[int]]:
        groups, remaining_capacity = [], 0
        for tree, n_nodes in sorted(
            self.branches.groupBy("tree").sum("n_nodes").collect()
        ):
            if n_nodes > remaining_capacity:
                groups.append([])
                remaining_capacity = self.max_nodes
            groups[-1].append(tree)
            remaining_capacity -= n_nodes
        return groups

    def _trees(self, tree_ids: list[int]) -> Iterator[np.ndarray]:
        """Yield the given trees, each reassembled from its trunk and branches."""
        branches = self.branches.where(F.col("tree").isin(tree_ids)).select(
            "tree", "root", "nodes"
        )
        for _, rows in groupby(sorted(branches.collect()), lambda row: row.tree):
            subtrees = {
                row.root: np.frombuffer(row.nodes, self.growth.node_type)
                for row in rows
            }
            tree = concat_nodes(list(subtrees.values()))
            offset = len(subtrees.pop(-1))
            for root, subtree in subtrees.items():
                tree["child"][offset + np.flatnonzero(subtree["child"])] += offset
                tree[root] = tree[offset]
                offset += len(subtree)
            yield tree

    def _with_votes(self, df: DataFrame, tree_ids: list[int]) -> DataFrame:
        trees_bc = df.sparkSession.sparkContext.broadcast(list(self._trees(tree_ids)))
        edges, params = self.edges, self.growth

        @F.arrow_udf("array<double>")
        def add_votes(features: pa.Array, prior_votes: pa.Array) -> pa.Array:
            bins = _bin_features(features, edges, params.code_type)
            _, indices, inverse = np.unique(
                _row_keys(bins), return_index=True, return_inverse=True
            )
            distinct = bins[indices]
            votes = (
                prior_votes.flatten().to_numpy().reshape(-1, params.n_classes)[indices]
            )
            for tree in trees_bc.value:
                votes += tree["shares"][find_leaves(tree, distinct)]
            vote_lists = pa.FixedSizeListArray.from_arrays(
                votes[inverse].ravel(), params.n_classes
            )
            return vote_lists.cast(pa.list_(pa.float64()))

        feature_array = vector_to_array(F.col("features"))
        scored = checkpoint(df.withColumn("_votes", add_votes(feature_array, "_votes")))
        trees_bc.destroy()
        return scored
