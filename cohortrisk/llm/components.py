"""Distributed connected components for graphs too large for a single task.

Links are hashed evenly into partitions of bounded size, and each partition is contracted with
union-find. A node that appears in several partitions links its roots in them, producing a smaller
graph with the same components, which is processed recursively. Links are hashed on both endpoints,
so high-degree nodes do not cause skew: after contraction, a node has one row per partition.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm import tasks
from cohortrisk.llm.minhash import mix64
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.workspace import checkpoint, checkpoint_with_total

LINKS_PER_TASK = 2**18


def _make_contraction(level: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that contracts one partition with union-find.

    Level 0 uses the smallest node as the root, which resolves star graphs. Each later level uses
    a new pseudorandom node order, so that even long chains shrink geometrically.
    """

    def contract(links: pa.Table) -> pa.Table:
        endpoints = np.concatenate([links["node"], links["other"]])
        sort_keys = mix64(endpoints.view(np.uint64) + level) if level else endpoints
        _, first_indices, ranks = np.unique(
            sort_keys, return_index=True, return_inverse=True
        )
        roots = np.arange(len(first_indices))
        pairs = ranks.reshape(2, -1)
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            pairs = roots[pairs]
        return pa.table(
            {"node": endpoints[first_indices], "root": endpoints[first_indices][roots]}
        )

    return contract


def _label_components(
    links: DataFrame, n_links: int, links_per_task: int, level: int
) -> DataFrame:
    partition_id = F.pmod(
        F.xxhash64("node", "other"), max(1, math.ceil(n_links / links_per_task))
    )
    partitions = links.withColumn("part", partition_id).groupBy("part")
    contracted = partitions.applyInArrow(
        _make_contraction(level), "node long, root long"
    )
    if n_links <= links_per_task:
        return contracted.withColumnRenamed("root", "component")
    nodes, n_root_links = checkpoint_with_total(
        contracted.groupBy("node").agg(
            F.expr("min(root) root"), F.expr("collect_set(root) roots")
        ),
        F.size("roots") - 1,
    )
    if not n_root_links:
        return nodes.selectExpr("node", "root AS component")
    root_links = nodes.selectExpr("root AS node", "explode(roots) AS other").where(
        "node != other"
    )
    root_components = _label_components(
        root_links.distinct(), n_root_links, links_per_task, level + 1
    )
    root_counts = nodes.groupBy("root").count()
    root_components = root_counts.join(
        hint_shuffle_join(root_components.withColumnRenamed("node", "root")), "root"
    )
    labelled = Lookup.of(root_components, ["root"], "count").attach(nodes, "left")
    return labelled.selectExpr("node", "coalesce(component, root) AS component")


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list ``(node, other)`` with its ``component``.

    A component is identified by one of its nodes.
    """
    tasks.prepare_workers(links.sparkSession)
    return checkpoint(
        _label_components(*checkpoint_with_total(links), links_per_task, level=0)
    )
