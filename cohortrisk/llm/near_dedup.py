"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

1. Documents with the same shingle set collapse into one node, so exact duplicates add no more work.
2. Nodes that share an LSH band are candidates. Their 64-byte odd sketches are compared within each
   bucket, and nodes that pass are connected into *candidate components*.
3. Texts are fetched only for nodes with a neighbour, once each. Within each candidate component,
   links are verified on the full shingle sets to produce the final connected components.

Steps 2 and 3 both run in tiles of bounded size without materialising pairs; see ``group_links``.
Neither compares all pairs in a large group of documents that share a template. Step 2 passes
buckets larger than one block through untested. Step 3 splits them with an exact ``prefix_filter``,
and compares sketches before full sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cohortrisk.llm import corpus, tasks
from cohortrisk.llm.group_links import Linker
from cohortrisk.llm.minhash import SetTest, SimilarityConfig, SketchTest
from cohortrisk.llm.prefix_filter import link_by_prefixes
from cohortrisk.operators.bloom import BloomFilter
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import hint_shuffle_join, repartition_small_scan
from cohortrisk.workspace import materialize

BLOCK_DOCS = 2048

# Per-document overhead, measured in shingles, used when sizing a block of texts.
_SHINGLES_PER_DOC = 256
_DOCS_PER_BATCH = 1024
_MEMBER_COLUMNS = ["group", "group_weight", "group_size", "node", "weight"]
_SIGNATURE_SCHEMA = (
    "doc_id long, id_order long, text_hash long,"
    " n_shingles long, digest binary, bands array<long>, sketch binary"
)


def _compute_signatures(
    similarity: SimilarityConfig, batches: tasks.Batches
) -> tasks.Batches:
    def hash_text(text: bytes) -> tuple[int, bytes, np.ndarray]:
        shingles = similarity.shingles(text)
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            similarity.samples(shingles),
        )

    for batch in batches:
        for start in range(0, len(batch), _DOCS_PER_BATCH):
            rows = batch.slice(start, _DOCS_PER_BATCH)
            sizes, digests, samples = zip(
                *map(hash_text, tasks.iter_values(rows["text"]))
            )
            bands, sketches = similarity.bands_and_sketches(np.array(samples))
            columns = {
                name: rows[name] for name in ("doc_id", *corpus.IDENTITY_COLUMNS)
            }
            columns |= {"n_shingles": sizes, "digest": digests, "bands": list(bands)}
            yield pa.record_batch(
                columns | {"sketch": [sketch.tobytes() for sketch in sketches]}
            )


def _distinct_shingle_sets(signed: DataFrame) -> DataFrame:
    """Deduplicate to one ``node`` per non-empty shingle set, represented by its first document."""
    first_doc = F.min(
        F.struct(*corpus.IDENTITY_COLUMNS, "doc_id", "n_shingles", "bands", "sketch")
    )
    return (
        signed.where("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc.alias("first"), F.count("*").alias("n_rows"))
        .select(
            F.monotonically_increasing_id().alias("node"), "digest", "n_rows", "first.*"
        )
    )


def _find_candidate_components(
    nodes: DataFrame, similarity: SimilarityConfig, block_docs: int
) -> DataFrame:
    bands = nodes.select("node", F.explode("bands").alias("group"))
    buckets = bands.groupBy("group").agg(
        F.expr("count(*) AS group_size"),
        F.expr("bit_xor(xxhash64(node)) AS members"),
        F.expr("min(node) AS other"),
    )
    # Near duplicates share most of their bands, so deduplicate buckets with identical members.
    by_members = buckets.where("group_size > 1").groupBy(
        "group_size", "members", "other"
    )
    bucket_lookup = Lookup.of(
        by_members.agg(F.min("group").alias("group")), ["group"], "group_size"
    )
    if bloom := BloomFilter.of(
        bucket_lookup.table, ["group"], bucket_lookup.total // 2
    ):
        bands, _ = bloom.split(bands)
    is_oversized = F.col("group_size") > block_docs
    untested_links = None
    if bucket_lookup.commonest > block_docs:
        untested_links = (
            bucket_lookup.where(is_oversized).attach(bands).select("node", "other")
        )
    members = (
        bucket_lookup.where(~is_oversized)
        .attach(bands)
        .selectExpr("node", "group", "group_size", "group_size AS group_weight")
        .join(
            hint_shuffle_join(
                nodes.selectExpr("node", "sketch AS payload", "1 AS weight")
            ),
            "node",
        )
    )
    return Linker(partial(SketchTest, similarity), block_docs).connect(
        members, untested_links
    )


def _with_payloads(
    similarity: SimilarityConfig, batches: tasks.Batches
) -> tasks.Batches:
    for batch in batches:
        rows = zip(tasks.iter_values(batch["sketch"]), tasks.iter_values(batch["text"]))
        payloads = [
            sketch + similarity.shingles(text).tobytes() for sketch, text in rows
        ]
        yield batch.select(_MEMBER_COLUMNS).append_column(
            "payload", pa.array(payloads, pa.binary())
        )


def _verify_candidates(
    candidate_nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_docs: int,
) -> DataFrame:
    weight_expr = f"n_shingles + {_SHINGLES_PER_DOC} AS weight"
    candidates = candidate_nodes.selectExpr(
        "component AS group",
        "node",
        weight_expr,
        "sketch",
        "n_rows",
        *corpus.IDENTITY_COLUMNS,
    )
    groups = candidates.groupBy("group").agg(
        F.sum("weight").alias("group_weight"), F.count("*").alias("group_size")
    )
    candidates = Lookup.of(groups, ["group"], "group_size").attach(candidates)
    candidates = Lookup.of(candidates, corpus.IDENTITY_COLUMNS, "n_rows")
    prefiltered_texts, _ = corpus.split_by_bloom_filter(
        texts, candidates.table, candidates.total
    )
    candidate_texts = candidates.attach(prefiltered_texts).dropDuplicates(
        corpus.IDENTITY_COLUMNS
    )
    schema = ", ".join(
        [*(f"{name} long" for name in _MEMBER_COLUMNS), "payload binary"]
    )
    members = tasks.map_batches(
        candidate_texts, partial(_with_payloads, similarity), schema
    )
    linker = Linker(partial(SetTest, similarity), block_docs * _SHINGLES_PER_DOC)
    return linker.connect(
        members, link_loose=partial(link_by_prefixes, similarity, linker)
    )


def _flag_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, block_docs: int
) -> DataFrame:
    texts = corpus.select_texts(docs, *corpus.identity_columns())
    signatures = materialize(
        tasks.map_batches(
            repartition_small_scan(texts),
            partial(_compute_signatures, similarity),
            _SIGNATURE_SCHEMA,
        )
    )
    nodes = materialize(_distinct_shingle_sets(signatures))
    candidate_nodes = nodes.join(
        hint_shuffle_join(_find_candidate_components(nodes, similarity, block_docs)),
        "node",
    )
    components = _verify_candidates(candidate_nodes, texts, similarity, block_docs)

    duplicates = (
        nodes.join(hint_shuffle_join(components), "node", "left")
        .where("component IS NOT NULL OR n_rows > 1")
        .withColumn("component", F.coalesce("component", "node"))
    )
    doc_key = F.struct(*corpus.IDENTITY_COLUMNS, "doc_id")
    canonical_docs = duplicates.groupBy("component").agg(
        F.min(doc_key).alias("head"), F.expr("count(*) size")
    )
    with_canonical = Lookup.of(canonical_docs, ["component"], "size").attach(duplicates)
    by_digest = Lookup.of(
        with_canonical.select("digest", "n_rows", "head"), ["digest"], "n_rows"
    )
    canonical_key = F.coalesce("head", doc_key)
    return by_digest.attach(signatures, "left").select(
        "doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == doc_key).alias("kept"),
        *corpus.IDENTITY_COLUMNS,
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Documents are grouped into connected components of near duplicates. In each component, the
    document with the smallest id (nulls last) is kept and provides the ``component_id``. Null,
    empty and blank texts have no shingles and never match; long texts are not truncated. Duplicate
    rows count as one document and get the same result. Other columns are ignored, and empty input
    gives an empty result. ``block_docs`` bounds per-task memory and does not affect the result.
    """
    return _flag_duplicates(docs, similarity, block_docs).drop(*corpus.IDENTITY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, preserving all input columns."""
    return corpus.filter_kept_documents(
        docs, _flag_duplicates(docs, similarity, block_docs)
    )
