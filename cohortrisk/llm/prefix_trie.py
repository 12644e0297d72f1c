"""Build a trie of conversations to find shared prefixes and the savings from caching them.

1. Identical conversations are deduplicated into one *sequence*, with their count as its weight and
   their ids as its end list. Duplicates add no cost after this step.
2. An anti-join drops the sequences that are a proper prefix of another. The rest are the leaves.
3. The prefixes of all sequences, aggregated by weight, are the nodes.

No step traverses the trie. A node is *owned* by the member with the smallest id, which also owns
the rest of its own path. Given the depth at which its ownership starts, a sequence's contribution
to each ancestor's children, leaves and savings can be computed locally, so each metric is a sum.

A prefix is identified by a 128-bit key: the sum of its turns' SHA-256 digests, each hashed with its
depth. Unlike a hash chain, the sum can be computed in slices, so even a very long conversation can
be split across tasks. (Bellare and Micciancio, "A New Paradigm for Collision-free Hashing".)
"""

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm import tasks
from cohortrisk.llm.conversations import Conversations, running_totals
from cohortrisk.operators.keyed import union_all
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import HOT_KEY_ROWS, hint_shuffle_join
from cohortrisk.workspace import checkpoint

IDS_PER_CHUNK = 2**16

_WORD = r"[^\x20\x09-\x0D]+"
_N_LIMBS = 4
_NODE_COLUMNS = ["node", "parent", "depth", "role", "n_words"]
_SEQUENCE_COLUMNS = ["conv_id", "weight", "length", "total_words"]
_MIN_AGG_COLUMNS = ["conv_id", "parent_conv_id", "first_end"]
_SUM_AGG_COLUMNS = ["n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"]
_DIGESTS_PER_BATCH = 10_000


def _node_key(limbs: Iterator[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", *limbs)))


def _root_columns() -> list[Column]:
    key = _node_key(F.lit(0) for _ in range(_N_LIMBS))
    zeros = (F.expr(f"0L AS {name}") for name in ("depth", "n_words", "words_so_far"))
    return [key.alias("node"), *zeros]


def _turns_to_nodes(conversations: DataFrame, long_from: int) -> DataFrame:
    """Map each turn to its node (``_NODE_COLUMNS``) and running word count (``words_so_far``)."""
    turn_hash = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    source = Conversations.summarized(
        conversations,
        long_from,
        said=F.unhex(F.substring(turn_hash, 1, 8 * _N_LIMBS)),
        n_words=F.regexp_count("text", F.lit(_WORD)).cast("long"),
    )
    turns = source.turns.withColumn(
        "digest", F.expr("sha2(said || binary(string(depth)), 256)")
    )
    limbs = {
        f"limb{i}": F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(_N_LIMBS)
    }
    sum_columns = {f"{limb}_sum": F.col(limb) for limb in limbs} | {
        "words_so_far": F.col("n_words")
    }
    keys = {
        "node": _node_key(F.col(f"{limb}_sum") for limb in limbs),
        "parent": _node_key(F.col(f"{limb}_sum") - F.col(limb) for limb in limbs),
    }
    summed = running_totals(
        turns.withColumns(limbs), source.long, ["depth"], **sum_columns
    )
    return summed.withColumns(keys).select("conv_id", *_NODE_COLUMNS, "words_so_far")


def _collect_end_ids(
    turn_nodes: DataFrame, members: DataFrame | None, ids_per_chunk: int
) -> DataFrame:
    if members is not None:
        member_ids = members.selectExpr("bigint(conv_id) AS conv_id").dropna()
        turn_nodes = union_all(
            [turn_nodes, member_ids.select("conv_id", *_root_columns())]
        )
    end_nodes = turn_nodes.groupBy("conv_id").agg(
        F.expr("max(struct(depth, words_so_far, node)) AS last")
    )
    chunk = F.expr(f"conv_id DIV {ids_per_chunk} AS chunk")
    ids = F.expr("sort_array(collect_list(conv_id)) AS conv_ids")
    return end_nodes.groupBy("last.node", "last.depth", "last.words_so_far", chunk).agg(
        ids
    )


def _distinct_sequences(ends: DataFrame) -> Lookup:
    """Return the ``_SEQUENCE_COLUMNS`` and ``end`` node of each distinct conversation."""
    renames = {"node": "end", "depth": "length", "words_so_far": "total_words"}
    deduplicated = (
        ends.withColumnsRenamed(renames)
        .groupBy(*renames.values())
        .agg(
            F.expr("min(conv_ids[0]) AS conv_id"),
            F.expr("sum(size(conv_ids)) AS weight"),
        )
    )
    return Lookup.of(deduplicated, ["conv_id"], "length")


def _expand_prefixes(sequences: Lookup, turn_nodes: DataFrame) -> DataFrame:
    """Return one row per sequence and prefix, including the root."""
    return union_all(
        [sequences.attach(turn_nodes), sequences.table.select("*", *_root_columns())]
    )


def _with_shared_prefix_counts(sequences: Lookup, turn_nodes: DataFrame) -> Lookup:
    """Add prefix-sharing statistics to each sequence.

    ``n_shared`` counts the prefixes shared with another sequence, and ``n_foreign`` those owned by
    another. ``host`` owns the last foreign prefix, and ``own_words`` counts the words after it.
    """
    paths = checkpoint(
        _expand_prefixes(sequences, turn_nodes).select(
            *_SEQUENCE_COLUMNS, "node", "words_so_far"
        )
    )
    prefixes = paths.groupBy("node").agg(
        F.expr("min(conv_id) owner"), F.expr("count(*) n_paths")
    )
    shared = Lookup.of(prefixes.where("n_paths > 1"), ["node"], "n_paths")
    # Sequences are distinct, so a shared end node means that another sequence extends past it.
    leaves = shared.exclude(
        sequences.table.selectExpr(*_SEQUENCE_COLUMNS, "end AS node", "1 AS leaf")
    )
    foreign_filter = "FILTER (WHERE owner != conv_id)"
    sequence_stats = (
        union_all([shared.attach(paths), leaves])
        .groupBy(*_SEQUENCE_COLUMNS)
        .agg(
            F.expr("count(leaf) AS n_leaves"),
            F.expr("count(owner) AS n_shared"),
            F.expr(f"count(owner) {foreign_filter} AS n_foreign"),
            F.expr(f"max(owner) {foreign_filter} AS host"),
            F.expr(
                f"total_words - coalesce(max(words_so_far) {foreign_filter}, 0) AS own_words"
            ),
        )
    )
    return Lookup.of(sequence_stats, ["conv_id"], "length")


def _aggregate_nodes(sequence_stats: Lookup, turn_nodes: DataFrame) -> DataFrame:
    """Aggregate sequence contributions per node. Unshared nodes skip the shuffle."""
    words_left = "(total_words - words_so_far + n_words)"
    contributions = _expand_prefixes(sequence_stats, turn_nodes).selectExpr(
        *_NODE_COLUMNS,
        "conv_id",
        "IF(depth > n_foreign, conv_id, IF(depth = n_foreign, host, NULL)) AS parent_conv_id",
        "IF(depth = length, conv_id, NULL) AS first_end",
        "weight AS n_convs",
        "IF(depth = length, weight, 0) AS n_ends",
        "bigint(depth + 1 BETWEEN n_foreign AND length) AS n_children",
        "n_leaves",
        f"weight * {words_left} - least({words_left}, own_words) AS saved_tokens",
        "depth < n_shared AS is_shared",
    )
    aggs = [
        *(F.min(c).alias(c) for c in _MIN_AGG_COLUMNS),
        *(F.sum(c).alias(c) for c in _SUM_AGG_COLUMNS),
    ]
    shared = contributions.where("is_shared").groupBy(*_NODE_COLUMNS).agg(*aggs)
    return shared.unionByName(contributions.where("NOT is_shared").drop("is_shared"))


def _hash_end_ids(batches: tasks.Batches) -> tasks.Batches:
    def iter_chunks() -> Iterator[tuple[bytes, bytes]]:
        for batch in batches:
            yield from zip(
                tasks.iter_values(batch["node"]), tasks.iter_values(batch["ids"])
            )

    def iter_digests() -> Iterator[tuple[bytes, str]]:
        for node, chunks in itertools.groupby(iter_chunks(), itemgetter(0)):
            digest = hashlib.sha256(next(chunks)[1])
            for _, ids in chunks:
                digest.update(b"," + ids)
            yield node, digest.hexdigest()

    for rows in itertools.batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), ["node", "ends_sha256"])


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix, whose *members* are the conversations that have it.

    ``nodes`` holds the ``node`` and ``parent`` keys; the ``depth``; the ``role`` and ``n_words`` of
    the last turn; the smallest member ``conv_id``, which can be used to look up that turn, and
    ``parent_conv_id``; ``n_convs`` and ``n_children``; the count (``n_ends``) and smallest id
    (``first_end``) of the members that end at the node; and, for the subtree, ``n_leaves`` and
    ``saved_tokens``, the words saved by processing each shared turn only once.

    ``ends`` lists the members that end at each ``node``, with one row of sorted ``conv_ids`` per
    ``chunk`` of the id range, so that row size stays bounded however many duplicates there are.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls,
        conversations: DataFrame,
        members: DataFrame | None = None,
        ids_per_chunk: int = IDS_PER_CHUNK,
        long_from: int = HOT_KEY_ROWS,
    ) -> Self:
        """Build the trie. Conversations that appear only in ``members`` end at the root.

        Turns are compared by role and full text, with null treated as empty. Tied and duplicate
        rows all count as turns, in the order defined by ``conversations``. Rows with a null
        ``conv_id`` are dropped and other columns are ignored. Empty input gives no nodes, not even
        a root. ``ids_per_chunk`` and ``long_from`` only bound memory use.
        """
        turn_nodes = checkpoint(_turns_to_nodes(conversations, long_from))
        ends = checkpoint(_collect_end_ids(turn_nodes, members, ids_per_chunk))
        nodes = checkpoint(
            _aggregate_nodes(
                _with_shared_prefix_counts(_distinct_sequences(ends), turn_nodes),
                turn_nodes,
            )
        )
        return cls(nodes, ends.select("node", "chunk", "conv_ids"))

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, the digest of each comma-separated end list.

        Only lists with multiple members are read from ``ends``. SHA-256 cannot be computed in
        parallel, so each list is streamed through a single task, one chunk at a time.
        """
        multi_end_nodes = self.nodes.where("n_ends > 1")
        sorted_chunks = (
            self.ends.join(hint_shuffle_join(multi_end_nodes), "node", "left_semi")
            .selectExpr("node", "chunk", "array_join(conv_ids, ',') AS ids")
            .repartition("node")
            .sortWithinPartitions("node", "chunk")
        )
        digests = tasks.map_batches(
            sorted_chunks, _hash_end_ids, "node binary, ends_sha256 string"
        )
        first_end_digest = F.expr("sha2(coalesce(string(first_end), ''), 256)")
        other_nodes = self.nodes.where("n_ends <= 1").withColumn(
            "ends_sha256", first_end_digest
        )
        return other_nodes.unionByName(
            multi_end_nodes.join(hint_shuffle_join(digests), "node")
        )
