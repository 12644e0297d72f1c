"""Nearest neighbours by Euclidean distance, from one vantage-point tree per shard.

Shards are cut by the top levels of one more such tree (``shard_router``), so near vectors share
one. A query searches its home region first, and then travels only to the regions that its k-th
distance there leaves in question. Queries with the same vector are searched once, and each task
passes on only its nearest few. The index is never broadcast or collected; only the router is, and
it has a fixed bound.

Tables of vectors have a ``vec_id`` and an ``embedding``. Rows take no part if the id is null, or
if the vector is null, empty, zero, or has a null or non-finite component. Rows that share an id
count once, with the vector that sorts first. Only vectors of one length are compared. Other
columns are ignored, and an empty table gives an empty result.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm import corpus, tasks
from cohortrisk.llm.shard_router import ShardRouter
from cohortrisk.llm.vantage_tree import KnnSearch, VantageTree
from cohortrisk.operators.keyed import top_per_key
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.sources.tables import require_columns
from cohortrisk.workspace import checkpoint, checkpoint_with_total

RELAXATION = 1.5
SHARD_ROWS = 65_536
# The router has from 4 to 1,024 regions, and is fitted on about so many vectors for each.
ROUTER_DEPTHS = (2, 10)
SAMPLE_PER_REGION = 64

_BLOCK_QUERIES = 512
_TREE_KEY = ["shard", "n_dimensions"]
_TREE_SCHEMA = "shard int, n_dimensions int, ids array<long>, vector array<double>, shells array<double>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    require_columns(vectors, "embeddings", ["vec_id", "embedding"])
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        .where("vec_id IS NOT NULL AND exists(vector, x -> x != 0)")
        .where("forall(vector, x -> abs(x) < double('Infinity'))")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("n_dimensions", F.size("vector"))
    )


def _assign_regions(rows: DataFrame, router: Broadcast) -> DataFrame:
    """Add each vector's own ``region``, and its distances on the ``way`` there."""

    def route(batches: tasks.Batches) -> tasks.Batches:
        for batch in batches:
            regions, ways = router.value.route(
                batch["vec_id"].to_numpy(), batch["vector"]
            )
            yield batch.append_column("region", regions).append_column(
                "way", pa.array(list(ways))
            )

    return tasks.map_batches(
        rows, route, f"{rows.schema.toDDL()}, region int, way array<double>"
    )


def _build_tree(rows: pa.Table) -> pa.Table:
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    tree = VantageTree.build(rows["vec_id"].to_numpy(), vectors)
    arrays = {
        "ids": tree.ids,
        "vector": tree.vectors.ravel(),
        "shells": tree.shells.ravel(),
    }
    key = {name: rows[name][:1] for name in _TREE_KEY}
    return pa.table(key | {name: [values] for name, values in arrays.items()})


def _search(k: int, relaxation: float, batches: tasks.Batches) -> tasks.Batches:
    """Search rows in which each tree is followed by the queries meant for it."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            keys = zip(*(batch[name].to_pylist() for name in _TREE_KEY))
            fields = ("ids", "shells", "vector", "vec_id", "limit")
            yield from zip(keys, *(batch[name] for name in fields))

    for _, own in itertools.groupby(rows(), itemgetter(0)):
        _, *arrays, _, _ = next(own)
        if not arrays[0].is_valid:
            continue
        ids, shells, vectors = (array.values.to_numpy() for array in arrays)
        tree = VantageTree(ids, vectors.reshape(len(ids), -1), shells.reshape(-1, 2))
        for block in itertools.batched(own, _BLOCK_QUERIES):
            values = (
                (v.values.to_numpy(), at.as_py(), far.as_py())
                for *_, v, at, far in block
            )
            queries, query_ids, limits = map(np.array, zip(*values))
            search = KnnSearch(tree, queries, k, relaxation, limits)
            found = np.isfinite(search.distances)
            columns = {
                "query_id": np.repeat(query_ids, found.sum(axis=1)),
                "vec_id": search.neighbours[found],
                "score": search.distances[found],
            }
            yield pa.record_batch(columns)


def _shard_range(firsts: np.ndarray) -> tuple[Column, Column]:
    """The first shard of a row's ``region``, and the first of the next."""
    return F.lit(firsts)[F.col("region")], F.lit(firsts)[F.col("region") + 1]


@dataclass(frozen=True, eq=False)
class VantageIndex:
    """Every usable vector of a table, as one row of ``trees`` per shard and length of vector.

    A region that is too large for one shard has several, from its entry of ``first_shards`` on.
    """

    trees: DataFrame
    router: Broadcast
    shells: np.ndarray
    first_shards: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> Self:
        """Index all rows, in shards of about ``shard_rows`` or fewer."""
        rows, n_rows = checkpoint_with_total(_select_valid_vectors(vectors))
        depth = int(
            np.clip(math.ceil(math.log2(max(n_rows, 1) / shard_rows)), *ROUTER_DEPTHS)
        )
        n_sampled = SAMPLE_PER_REGION << depth
        sample = rows.where(
            corpus.deterministic_uniform("vec_id") * n_rows < n_sampled
        ).toArrow()
        fitted = ShardRouter.fit(
            sample["vec_id"].to_numpy(), sample["vector"].combine_chunks(), depth
        )
        router = vectors.sparkSession.sparkContext.broadcast(fitted)
        routed = _assign_regions(rows, router)

        shells = np.zeros((2**depth, depth, 2))
        n_shards = np.zeros(2**depth + 1, np.int32)
        extremes = (
            F.expr(f"array(min(way[{at}]), max(way[{at}]))") for at in range(depth)
        )
        for region, size, *own in (
            routed.groupBy("region").agg(F.count("*"), *extremes).collect()
        ):
            shells[region], n_shards[region + 1] = own, math.ceil(size / shard_rows)
        first_shards = n_shards.cumsum(dtype=np.int32)
        first, end = _shard_range(first_shards)
        placed = routed.withColumn(
            "shard", first + F.pmod(F.hash("vec_id"), end - first)
        )
        trees = (
            placed.drop("way")
            .groupBy(_TREE_KEY)
            .applyInArrow(_build_tree, _TREE_SCHEMA)
        )
        return cls(checkpoint(trees), router, shells, first_shards)

    def search(
        self, queries: DataFrame, k: int, relaxation: float = RELAXATION
    ) -> DataFrame:
        """The ``k`` nearest found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact distance in double precision, and ties go to the smaller id. A query
        never finds the row with its own id, and gets all others if there are fewer than ``k``.
        A ``relaxation`` of one is exact; more prunes harder, and no distance at any rank is then
        more than that many times the true one.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("k and relaxation must be at least 1")
        queries = checkpoint(_select_valid_vectors(queries))
        twins = queries.groupBy("vector", "n_dimensions")
        distinct = twins.agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("n_twins")
        )
        asked = checkpoint(_assign_regions(distinct, self.router).drop("way"))
        # One more is looked for, since a query may find itself.
        found = self._nearest(asked.drop("n_twins"), k + 1, relaxation).groupBy(
            "query_id"
        )
        lists = found.agg(
            F.expr("sort_array(collect_list(struct(score, vec_id))) AS nearest")
        )
        answers = asked.join(hint_shuffle_join(lists), F.expr("vec_id = query_id"))
        answers = Lookup.of(
            answers.select("vector", "n_twins", "nearest"), ["vector"], "n_twins"
        )
        others = f"slice(filter(nearest, near -> near.vec_id != vec_id), 1, {k})"
        return (
            answers.attach(queries)
            .selectExpr("vec_id AS query_id", f"posexplode({others}) AS (place, near)")
            .selectExpr("query_id", "place + 1 AS rank", "near.vec_id", "near.score")
        )

    def _nearest(self, asked: DataFrame, k: int, relaxation: float) -> DataFrame:
        def best(found: DataFrame) -> DataFrame:
            return top_per_key(found, ["query_id"], ["score", "vec_id"], k, "rank")

        unlimited = asked.withColumn("limit", F.lit(math.inf))
        at_home = checkpoint(best(self.visit(unlimited, k, relaxation)))
        limits = at_home.where(F.col("rank") == k).selectExpr(
            "query_id vec_id", "score AS limit"
        )
        limited = asked.join(hint_shuffle_join(limits), "vec_id", "left").fillna(
            {"limit": math.inf}
        )
        abroad = self.visit(self._further_regions(limited, relaxation), k, relaxation)
        return best(at_home.drop("rank").union(abroad))

    def visit(self, queries: DataFrame, k: int, relaxation: float) -> DataFrame:
        """What queries find, within their ``limit``, in each shard of their ``region``."""
        first, end = _shard_range(self.first_shards)
        shards = F.when(first < end, F.sequence(first, end - 1))
        visits = queries.withColumn("shard", F.explode(shards))
        meetings = (
            self.trees.unionByName(visits, allowMissingColumns=True)
            .repartitionById(max(1, int(self.first_shards[-1])), "shard")
            .sortWithinPartitions(*_TREE_KEY, F.isnull("shells"))
        )
        return tasks.map_batches(
            meetings, partial(_search, k, relaxation), _RESULT_SCHEMA
        )

    def _further_regions(self, queries: DataFrame, relaxation: float) -> DataFrame:
        """Each query once per ``region``, other than its own, that its ``limit`` may reach."""
        router, shells = self.router, self.shells

        def reached(batches: tasks.Batches) -> tasks.Batches:
            for batch in batches:
                for block in pa.table(batch).to_batches(_BLOCK_QUERIES):
                    bounds = router.value.bounds(block["vector"], shells)
                    hopeful = bounds * relaxation <= block["limit"].to_numpy()[:, None]
                    hopeful[np.arange(len(block)), block["region"]] = False
                    rows, regions = np.nonzero(hopeful)
                    at = block.schema.get_field_index("region")
                    yield block.take(rows).set_column(
                        at, "region", pa.array(regions, pa.int32())
                    )

        return tasks.map_batches(queries, reached, queries.schema.toDDL())
