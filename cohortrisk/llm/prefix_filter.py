"""Prefix filtering to split large groups of documents that are similar but not near-duplicates.

Pages from one site share a template, so they collide in LSH bands and pass the sketch test. Sort
all shingles rarest first, and take the first one that two linked documents share. Their entire
overlap lies at or after it, so nearly all shingles of both documents must still remain. Template
shingles are frequent and sort too late to qualify. Documents are therefore compared only when they
share a prefix shingle, and no link is missed.
(Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection".)
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.llm import tasks
from cohortrisk.llm.group_links import Linker, find_group_cores
from cohortrisk.llm.minhash import SimilarityConfig
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.session import create_small_table
from cohortrisk.workspace import materialize


def _with_shingles(
    similarity: SimilarityConfig, batches: tasks.Batches
) -> tasks.Batches:
    for batch in batches:
        shingle_sets = [
            similarity.unpack(payload)[1]
            for payload in tasks.iter_values(batch["payload"])
        ]
        shingles = pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
        )
        yield batch.select(["group", "node"]).append_column("shingles", shingles)


def _remaining_meets_threshold(threshold: Fraction, size_sql: str) -> Column:
    return F.expr(
        f"bigint(to_come) * {threshold.denominator} >= ({size_sql}) * {threshold.numerator}"
    )


def _prefix_shingles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each member's shared shingles where ``to_come / size`` meets the threshold."""
    schema = "group long, node long, shingles array<long>"
    shingle_sets = tasks.map_batches(
        members, partial(_with_shingles, similarity), schema
    )
    exploded = shingle_sets.withColumn("shingle", F.explode("shingles"))
    occurrences = exploded.selectExpr("node", "xxhash64(group, shingle) AS shingle")
    counts = Lookup.of(
        occurrences.groupBy("shingle").count().where("count > 1"), ["shingle"], "count"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    shared = counts.attach(occurrences).withColumn(
        "to_come", F.row_number().over(frequency_window)
    )
    size_sql = f"(octet_length(payload) - {similarity.sketch_bits // 8}) DIV 8 AS size"
    sizes = members.selectExpr("group", "node", "label", "weight", size_sql)
    with_sizes = shared.drop("count").join(hint_shuffle_join(sizes), "node")
    return with_sizes.where(
        _remaining_meets_threshold(similarity.exact_threshold, "size")
    )


def _candidate_subgroups(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return, for each ``shingle``, the members that could be linked to another member.

    The smaller of two linked sets has enough remaining shingles even to match a set of its own
    size. For each shingle, the smallest such set gives a lower bound on the overlap others need.
    """
    overlap = similarity.exact_threshold / (1 + similarity.exact_threshold)
    min_size = F.min(
        F.when(_remaining_meets_threshold(overlap, "2 * size"), F.col("size"))
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        min_size.alias("least"), F.count("*").alias("n")
    )
    candidates = Lookup.of(
        shingle_stats.where("n > 1 AND least IS NOT NULL"), ["shingle"], "n"
    )
    return candidates.attach(prefixes).where(
        _remaining_meets_threshold(overlap, "size + least")
    )


def link_by_prefixes(
    similarity: SimilarityConfig, linker: Linker, members: DataFrame, cores: Lookup
) -> DataFrame:
    """Link the same components as ``linker.link_rest``, using subgroups where that is cheaper."""
    members = materialize(cores.attach(members).select(*members.columns))
    subgroups = _candidate_subgroups(
        materialize(_prefix_shingles(members, similarity)), similarity
    )
    subgroup_stats = subgroups.groupBy("group", "shingle").agg(
        F.expr("sum(weight) AS own"),
        F.expr("bit_xor(xxhash64(node)) AS nodes"),
        F.expr("min(label) < max(label) AS is_open"),
    )
    # Deduplicate subgroups that have the same members.
    by_members = subgroup_stats.where("is_open").groupBy("group", "own", "nodes")
    distinct = Lookup.of(
        by_members.agg(F.min("shingle").alias("shingle")), ["group", "shingle"], "own"
    )
    if not distinct.total:
        return create_small_table(members.sparkSession, [], "node long, other long")

    costs = cores.attach(distinct.table).groupBy("group", "total", "rest")
    costs = costs.agg(
        F.expr(f"sum(own * greatest(least(own, rest), {linker.block_weight}D)) cost")
    )
    unsplit = Lookup.of(costs.where("cost > double(total) * rest"), ["group"], "total")
    assignments = unsplit.exclude(distinct.attach(subgroups)).selectExpr(
        "shingle AS group", "node"
    )
    regrouped = assignments.join(hint_shuffle_join(members.drop("group")), "node")
    regrouped = regrouped.unionByName(unsplit.attach(members).select(*members.columns))
    return linker.link_rest(regrouped, find_group_cores(regrouped))
