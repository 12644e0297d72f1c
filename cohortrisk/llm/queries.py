"""Queries that run each operator on a full table with its production parameters.

Each query takes a session and the directory containing ``documents.parquet`` and
``embeddings.parquet``; conversation queries take a DataFrame instead. Large outputs, such as token
ids, are reported as checksums. The SQL constants are independent DuckDB reference implementations
that the tests compare against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.llm import bpe, corpus, packing
from cohortrisk.llm.chat import format_conversations, extract_loss_texts
from cohortrisk.llm.chat_template import INSTRUCT
from cohortrisk.llm.collocations import find_collocations, rank_collocations
from cohortrisk.llm.exact_dedup import find_exact_duplicates
from cohortrisk.llm.language import LanguageModel, identify_languages
from cohortrisk.llm.licenses import scan_licenses
from cohortrisk.llm.minhash import SimilarityConfig
from cohortrisk.llm.near_dedup import find_near_duplicates
from cohortrisk.llm.neighbours import VantageIndex
from cohortrisk.llm.prefix_trie import PrefixTrie
from cohortrisk.llm.sharding import ShardTree, assign_shards, write_shards
from cohortrisk.llm.substring_dedup import WEB_TEXT, find_repeated_passages
from cohortrisk.llm.token_store import TokenStore
from cohortrisk.llm.tokenizing import ID_TYPE
from cohortrisk.session import default_setting
from cohortrisk.sources.outputs import read_table
from cohortrisk.sources.tables import load_table
from cohortrisk.workspace import new_folder_path

N_SHARDS = 24
N_NEIGHBOURS = 10
N_PHRASES = 2000

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM digests
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT * FROM (
        SELECT doc_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS shingle
        FROM worded WHERE len(words) > 1
    )
    UNION ALL
    SELECT doc_id, words[1] FROM worded WHERE len(words) = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), runs AS (
    SELECT lang, [unnest(words), unnest(words[2:]), unnest(words[3:]), unnest(words[4:])] AS run
    FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, run[:size] AS words, count(*) AS f
    FROM runs, range(1, 5) sizes(size) WHERE run[size] IS NOT NULL GROUP BY ALL HAVING f >= 30
), subsumed AS (
    SELECT own.lang, own.words
    FROM counts longer, range(1, 4) firsts(first), range(2, 5) lasts(last), counts own
    WHERE own.lang = longer.lang AND own.words = longer.words[first:last]
      AND len(own.words) < len(longer.words) AND 100 * longer.f >= 80 * own.f
), cuts AS (
    SELECT lang, words, f AS a, k, words[:k] AS first_part, words[k + 1:] AS rest
    FROM counts ANTI JOIN subsumed USING (lang, words), range(1, 4) places(k) WHERE k < len(words)
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, one.f AS l, other.f AS r,
           (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts one ON one.lang = cuts.lang AND one.words = first_part
    JOIN counts other ON other.lang = cuts.lang AND other.words = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM runs GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def _n_tokens() -> Column:
    return F.expr(f"octet_length(ids) DIV {ID_TYPE.itemsize} AS n_tokens")


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return the position of each document piece when packed into 1024-token sequences."""
    pieces = packing.split_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    return packing.assign_pieces(pieces.drop("ids"))


def store_sequences(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write documents as packed sequences in 24 shards, then read back one summary row per piece.

    Use ``sources.outputs.read_table`` to load the sequences themselves.
    """
    spark = docs.sparkSession
    id_bytes = ID_TYPE.itemsize
    # Half of each id's bytes are zero, which Parquet's default codec compresses poorly.
    with default_setting(spark, "spark.sql.parquet.compression.codec", "zstd"):
        sequences = packing.pack_documents(docs)
        write_shards(
            sequences,
            output_dir,
            ShardTree.regular(N_SHARDS),
            "sequence_id",
            slots=False,
        )
    pieces = read_table(spark, output_dir).selectExpr("*", "inline(pieces)")
    checksum = F.expr(
        f"crc32(substr(ids, int(offset) * {id_bytes} + 1, int(length) * {id_bytes}))"
    )
    location_cols = ("sequence_id", "offset", "shard")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum.alias("ids_crc32"),
        *location_cols,
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``sequence_layout`` of all documents."""
    return sequence_layout(_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus from each document, and report their positions."""
    return find_repeated_passages(_documents(spark, data_dir), WEB_TEXT)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.round_trip(_documents(spark, data_dir)).select(
        "doc_id",
        _n_tokens(),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 on word bigrams."""
    return find_near_duplicates(
        _documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read back one summary row per document."""
    folder = output_dir or new_folder_path(spark, "token_files")
    stored = TokenStore.write(_documents(spark, data_dir), folder).read()
    return stored.select(
        "doc_id", "start", _n_tokens(), F.crc32("ids").alias("ids_crc32")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the count and positions of base phrase matches."""
    scanned = scan_licenses(_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.expr("filter(detections, d -> d.base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_documents(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return VantageIndex.build(embeddings).search(
        embeddings.where("vec_id % 100 = 0"), N_NEIGHBOURS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _documents(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predicted = identify_languages(docs, LanguageModel.train(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards, and report its shard after adding one more."""
    tree = ShardTree.regular(N_SHARDS)
    records = corpus.select_texts(_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "octet_length(text) + 8L AS size",
        "crc32(text) AS text_crc32",
        "'key' AS law",
    )
    grown_shard = tree.grown().shard_of(F.col("doc_id"))
    return assign_shards(records, tree).withColumn("grown_shard", grown_shard)


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations per language."""
    return rank_collocations(find_collocations(_documents(spark, data_dir)), N_PHRASES)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Render conversations, then compute counts and digests by parsing only the rendered text.

    SHA-256 needs its whole input in one task, so each conversation's parts are grouped in one row.
    """
    turns = INSTRUCT.parse(F.col("text"))
    turn_texts = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = F.concat_ws("", extract_loss_texts(INSTRUCT))
    parsed_part = F.struct(
        "part", turn_texts.alias("turns"), loss_text.alias("learned")
    )
    return (
        format_conversations(conversations, INSTRUCT)
        .select("conv_id", parsed_part.alias("part"), F.length("text").alias("n_chars"))
        .groupBy("conv_id")
        .agg(
            F.expr("sort_array(collect_list(part)) parts"),
            F.expr("sum(n_chars) formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "bigint(size(flatten(parts.turns))) AS n_turns",
            "sha2(concat_ws('', flatten(parts.turns)), 256) AS turns_sha256",
            "bigint(length(concat_ws('', parts.learned))) AS loss_chars",
            "sha2(concat_ws('', parts.learned), 256) AS loss_sha256",
            "formatted_chars",
        )
    )


def shared_prefixes(
    conversations: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``PrefixTrie`` node, keyed by its smallest ``conv_id`` and depth."""
    nodes = PrefixTrie.build(conversations, members).with_end_digests()
    metric_cols = ("n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return nodes.select("conv_id", "depth", "parent_conv_id", *metric_cols)
