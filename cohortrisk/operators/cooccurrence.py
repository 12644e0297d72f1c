"""Exact co-occurrence counts of items and partners within baskets.

Each report is a basket, with its drugs as items and its reactions as partners. Generating all pairs
is cheap for typical baskets but infeasible for large ones. An item's widest large baskets (those
with the most partners) are therefore never expanded, only probed for candidate pairs.

``items`` holds distinct pairs of ``basket`` and ``item``, and ``partners`` distinct pairs of
``basket`` and ``partner``. Both are scanned more than once. ``members`` and ``links`` are their
respective rows in large baskets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.operators.keyed import top_per_key, union_all
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.session import get_shuffle_partitions
from cohortrisk.workspace import checkpoint, materialize

# A basket with more pairs than this is too large to be expanded by one task.
PAIRS_PER_TASK = 250_000

_PAIR_KEYS = ["item", "partner"]


def find_top_partners(
    items: DataFrame, partners: DataFrame, n: int, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Return the ``n`` most frequent partners of each ``item``, with ``n_baskets`` and ``rank``.

    Ties are broken by ascending partner. Items with the same set of large baskets form an
    equivalence class, identified by ``twin``, and those baskets are counted once per class. A
    partner is then a candidate for an item only if it is in the class's top ``n`` or also
    co-occurs with the item in a small basket.
    """
    large_baskets = _find_large_baskets(items, partners, pairs_per_task)
    if not large_baskets.total:
        return _top_n_per_item(
            _count_pairs(items.join(hint_shuffle_join(partners), "basket")), n
        )
    members = large_baskets.attach(items)
    links = large_baskets.attach(partners)
    item_classes = _group_equivalent_items(members)
    small_counts = _count_pairs(
        _join_small_baskets(large_baskets, items, partners)
    ).join(hint_shuffle_join(item_classes), "item", "left")
    small_counts = checkpoint(small_counts)
    probe_keys = (
        small_counts.where("twin IS NOT NULL").groupBy("twin", "partner").count()
    )

    representatives = item_classes.where("item = twin")
    widest, expanded_pairs = _split_widest_baskets(
        members.join(hint_shuffle_join(representatives), "item", "left_semi"), links, 1
    )
    seed_pairs = union_all(
        [
            probe_keys.selectExpr("twin AS item", "partner"),
            _pair_with_first_partners(widest, links, n),
        ]
    )
    candidates = _total(
        _count_pairs(expanded_pairs), seed_pairs.withColumn("n_baskets", F.lit(0))
    )
    large_counts = checkpoint(
        _add_widest_basket_counts(candidates, widest, links).where("n_baskets > 0")
    )

    top_list_agg = F.collect_list(F.struct("partner", "n_baskets")).alias("top")
    top_by_representative = (
        _top_n_per_item(large_counts, n).groupBy("item").agg(top_list_agg)
    )
    top_by_class = representatives.join(
        hint_shuffle_join(top_by_representative), "item"
    ).drop("item")
    top_large_counts = (
        Lookup.of(top_by_class, ["twin"], "n_twins")
        .attach(item_classes)
        .selectExpr("item", "inline(top)")
    )
    probe_counts = probe_keys.join(
        hint_shuffle_join(large_counts.toDF("twin", "partner", "n_large")),
        ["twin", "partner"],
    )
    joined_counts = Lookup.of(probe_counts, ["twin", "partner"], "count").attach(
        small_counts, "left"
    )
    total_counts = joined_counts.selectExpr(
        *_PAIR_KEYS, "n_baskets + coalesce(n_large, 0) AS n_baskets"
    )
    return _top_n_per_item(
        top_large_counts.union(total_counts)
        .groupBy(*_PAIR_KEYS)
        .agg(F.expr("max(n_baskets) n_baskets")),
        n,
    )


def find_frequent_pairs(
    items: DataFrame,
    partners: DataFrame,
    min_baskets: int,
    pairs_per_task: int = PAIRS_PER_TASK,
    only: str = "true",
    **count_conditions: Column,
) -> DataFrame:
    """Return each ``item`` and ``partner`` pair whose ``n_baskets`` is at least ``min_baskets``.

    A frequent pair must also occur outside any ``min_baskets - 1`` of the item's baskets, so that
    many can be left unexpanded. Partners below the minimum support are pruned as well. Each of the
    ``count_conditions`` is a predicate on ``basket`` and adds a count of the shared baskets that
    satisfy it. Pairs that fail the SQL predicate ``only`` are dropped as they are generated.
    """
    large_baskets = _find_large_baskets(items, partners, pairs_per_task)
    is_frequent = F.col("n_baskets") >= min_baskets
    if not large_baskets.total:
        return _count_pairs(
            items.join(hint_shuffle_join(partners), "basket").where(only),
            **count_conditions,
        ).where(is_frequent)
    frequent_partners = (
        partners.groupBy("partner").count().where(F.col("count") >= min_baskets)
    )
    links = Lookup.of(frequent_partners, ["partner"], "count").attach(
        large_baskets.attach(partners)
    )
    links = checkpoint(links.drop("count"))
    widest, expanded_pairs = _split_widest_baskets(
        large_baskets.attach(items), links, min_baskets - 1
    )
    candidates = union_all(
        [_join_small_baskets(large_baskets, items, partners), expanded_pairs]
    ).where(only)
    return _add_widest_basket_counts(
        _count_pairs(candidates, **count_conditions), widest, links, **count_conditions
    ).where(is_frequent)


def _count_pairs(pairs: DataFrame, **count_conditions: Column) -> DataFrame:
    conditional_counts = (
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    )
    return pairs.groupBy(*_PAIR_KEYS).agg(
        F.count("*").alias("n_baskets"), *conditional_counts
    )


def _total(counts: DataFrame, extra_counts: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in counts.columns if name not in _PAIR_KEYS
    )
    return counts.unionByName(extra_counts).groupBy(*_PAIR_KEYS).agg(*sums)


def _top_n_per_item(counts: DataFrame, n: int) -> DataFrame:
    return top_per_key(counts, ["item"], [F.desc("n_baskets"), "partner"], n, "rank")


def _find_large_baskets(
    items: DataFrame, partners: DataFrame, pairs_per_task: int
) -> Lookup:
    """Return the baskets too large for one task, with the ``n_blocks`` to split each into."""
    basket_sizes = (
        union_all([items, partners])
        .groupBy("basket")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(item) AS n_items"),
            F.expr("count(partner) AS n_partners"),
        )
    )
    n_tasks = F.ceil(F.expr("(n_items + 1D) * (n_partners + 1D)") / pairs_per_task)
    large_baskets = basket_sizes.where(n_tasks > 1).withColumn("n_blocks", n_tasks)
    return Lookup.of(large_baskets, ["basket"], "n_rows")


def _join_small_baskets(
    large_baskets: Lookup, items: DataFrame, partners: DataFrame
) -> DataFrame:
    return large_baskets.exclude(items).join(
        hint_shuffle_join(large_baskets.exclude(partners)), "basket"
    )


def _group_equivalent_items(members: DataFrame) -> DataFrame:
    """Group items by basket set, adding the group's minimum item ``twin`` and size ``n_twins``."""
    signature = F.expr(
        "struct(bit_xor(xxhash64(1, basket)), bit_xor(xxhash64(2, basket)))"
    )
    item_signatures = members.groupBy("item").agg(signature.alias("baskets"))
    groups = item_signatures.groupBy("baskets").agg(
        F.expr("min(item) twin"), F.expr("count(*) n_twins")
    )
    return checkpoint(
        Lookup.of(groups, ["baskets"], "n_twins")
        .attach(item_signatures)
        .drop("baskets")
    )


def _split_widest_baskets(
    members: DataFrame, links: DataFrame, n: int
) -> tuple[DataFrame, DataFrame]:
    """Return each item's ``n`` widest baskets and the pairs from its remaining baskets."""
    widest = top_per_key(members, ["item"], [F.desc("n_partners"), "basket"], n, "rank")
    widest = checkpoint(widest.select("item", "basket"))
    remaining = members.join(hint_shuffle_join(widest), ["item", "basket"], "left_anti")
    return widest, pairs_in_blocks(remaining, links)


def _add_widest_basket_counts(
    counts: DataFrame, widest: DataFrame, links: DataFrame, **count_conditions
) -> DataFrame:
    """Add each pair's co-occurrences in the item's widest baskets to its counts."""
    # A checkpoint can retain a constraint on a dropped column, which breaks a later union.
    counts = materialize(counts)
    matches = counts.join(hint_shuffle_join(widest), "item").join(
        hint_shuffle_join(links), ["basket", "partner"], "semi"
    )
    return _total(counts, _count_pairs(matches, **count_conditions))


def pairs_in_blocks(members: DataFrame, links: DataFrame) -> DataFrame:
    """Generate the pairs of large baskets with a salted join, one block of items per task."""
    items = members.withColumn("block", F.expr("pmod(xxhash64(item), n_blocks)"))
    used_blocks = items.groupBy("basket", "n_partners").agg(
        F.collect_set("block").alias("blocks")
    )
    partners = (
        Lookup.of(used_blocks, ["basket"], "n_partners")
        .attach(links.select("basket", "partner"))
        .selectExpr("basket", "partner", "explode(blocks) AS block")
    )
    # The inputs are far smaller than the output, so AQE must not coalesce their partitions.
    join_keys = ["basket", "block"]
    partitioned_items = items.repartition(
        get_shuffle_partitions(members.sparkSession), *join_keys
    )
    return partitioned_items.join(hint_shuffle_join(partners), join_keys).select(
        "basket", *_PAIR_KEYS
    )


def _pair_with_first_partners(widest: DataFrame, links: DataFrame, n: int) -> DataFrame:
    """Pair each item with the first ``n`` partners of its widest basket, in sort order."""
    first_partners = (
        top_per_key(links, ["basket"], ["partner"], n, "rank")
        .groupBy("basket", "n_items")
        .agg(F.collect_list("partner").alias("partners"))
    )
    joined = Lookup.of(first_partners, ["basket"], "n_items").attach(widest)
    return joined.selectExpr("item", "explode(partners) AS partner")
