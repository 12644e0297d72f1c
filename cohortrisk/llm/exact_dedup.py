"""Exact deduplication using a tree merge of sorted digest runs.

The input partitions start as runs with one entry per digest. Each round merges ``fan_in``
adjacent runs into one, range-partitioned by digest across the tasks that held them. A task
therefore exchanges entries with only ``fan_in`` tasks, and the root of the tree has the same
parallelism as the leaves. Every merge keeps one entry per digest, so a task never sees more than
``fan_in`` entries for a text, no matter how many duplicates it has. Texts are never shuffled.

Only built-in DataFrame functions are used.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm import corpus
from cohortrisk.operators.lookup import Lookup
from cohortrisk.session import get_shuffle_partitions
from cohortrisk.workspace import materialize

FAN_IN = 8
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Include the length and an independent hash in the key to guard against digest collisions.
_DIGEST_KEY = ["digest", "n_bytes", "check"]


def _compute_digests(docs: DataFrame, ignore_pattern: str) -> DataFrame:
    """Return one narrow digest row per document. Among duplicates, the lowest ``claim`` is kept."""
    normalized_text = F.regexp_replace(
        corpus.text_or_empty(), ignore_pattern, ""
    ).alias("normal")
    sort_key = F.struct(
        (-F.length("text")).alias("brevity"),
        *corpus.IDENTITY_COLUMNS,
        F.monotonically_increasing_id().alias("serial"),
        "doc_id",
    )
    return corpus.select_texts(
        docs, normalized_text, *corpus.identity_columns()
    ).select(
        F.unhex(F.sha2("normal", 256)).alias("digest"),
        F.octet_length("normal").alias("n_bytes"),
        F.xxhash64("normal").alias("check"),
        sort_key.alias("claim"),
        F.spark_partition_id().alias("partition"),
    )


def merge_runs(runs: DataFrame, n_runs: int, fan_in: int) -> DataFrame:
    """Merge runs 0 to ``n_runs - 1``, returning each digest's ``winner`` and ``group_size``."""
    digest_prefix = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    n_leaves, tasks_per_run = n_runs, 1
    while n_runs > 1:
        n_runs = math.ceil(n_runs / fan_in)
        tasks_per_run = min(tasks_per_run * fan_in, n_leaves)
        merged_run = F.floor(F.col("run") / fan_in)
        partition_id = merged_run * tasks_per_run + F.shiftright(
            digest_prefix * tasks_per_run, 32
        )
        group_keys = ["task", "run", *_DIGEST_KEY]
        runs = (
            runs.withColumns({"run": merged_run, "task": partition_id.cast("int")})
            .repartitionById(n_runs * tasks_per_run, "task")
            .sortWithinPartitions(*group_keys)
            .groupBy(*group_keys)
            .agg(
                F.min("winner").alias("winner"), F.sum("group_size").alias("group_size")
            )
        )
    return runs.select(*_DIGEST_KEY, "winner", "group_size")


def _flag_duplicates(docs: DataFrame, ignore_pattern: str, fan_in: int) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    n_runs = get_shuffle_partitions(docs.sparkSession)
    digests = materialize(_compute_digests(docs, ignore_pattern))
    runs = digests.groupBy(
        (F.col("partition") % n_runs).alias("run"), *_DIGEST_KEY
    ).agg(F.min("claim").alias("winner"), F.count("*").alias("group_size"))
    duplicate_groups = merge_runs(runs, n_runs, fan_in).where("group_size > 1")
    joined = Lookup.of(duplicate_groups, _DIGEST_KEY, "group_size").attach(
        digests, "left"
    )
    canonical = F.coalesce("winner", "claim")
    return joined.select(
        "claim.doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical["serial"] == F.col("claim.serial")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        *(f"claim.{name}" for name in corpus.IDENTITY_COLUMNS),
    )


def find_exact_duplicates(
    docs: DataFrame, ignore_pattern: str = WHITE_SPACE, fan_in: int = FAN_IN
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after removing matches of ``ignore_pattern``, so
    null, empty and blank texts form one group. The text with the most code points is kept, with
    ties broken by smallest id, nulls last. Duplicate rows each count towards ``group_size``, and
    exactly one row per group is ``kept``. Other columns are ignored, and empty input gives an
    empty result.
    """
    return _flag_duplicates(docs, ignore_pattern, fan_in).drop(*corpus.IDENTITY_COLUMNS)


def drop_exact_duplicates(
    docs: DataFrame, ignore_pattern: str = WHITE_SPACE, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks ``kept``, with all their columns."""
    return corpus.filter_kept_documents(
        docs, _flag_duplicates(docs, ignore_pattern, fan_in)
    )
