"""The documents table and the input contract shared by its operators.

* A null text is treated as an empty string. Texts are never truncated.
* Ids should be unique, but this is not required. Documents are ordered by id, nulls last, with
  ties broken by text hash. Rows with the same id and text are *duplicate rows*: reports return
  a row for each, and filters keep at most one.
* Empty input gives an empty result.
* Extra columns never interfere with an operator, regardless of their names. Reports ignore them,
  and filters pass them through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.operators.bloom import BloomFilter
from cohortrisk.operators.keyed import top_per_key
from cohortrisk.operators.lookup import Lookup
from cohortrisk.sources.tables import require_columns

MAX_ID = 2**63 - 1
IDENTITY_COLUMNS = ["id_order", "text_hash"]
UNDETERMINED = "und"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def identity_columns() -> list[Column]:
    """Return expressions for ``IDENTITY_COLUMNS``, which identify and order documents."""
    id_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return [id_order.alias("id_order"), F.xxhash64(text_or_empty()).alias("text_hash")]


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and any ``extra_columns``."""
    require_columns(docs, "documents", ["doc_id", "text"])
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def nest_with_identity(docs: DataFrame) -> DataFrame:
    """Select the identity columns and nest the input in a ``row`` struct to avoid name clashes."""
    return docs.select(*identity_columns(), F.struct("*").alias("row"))


def split_by_bloom_filter(
    rows: DataFrame, identities: DataFrame, n_identities: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``identities``.

    ``n_identities`` is an upper bound on the number of identities. A size-bounded Bloom filter
    does the split, so only the possible matches need to be shuffled for a join.
    """
    bloom = BloomFilter.of(identities, IDENTITY_COLUMNS, n_identities)
    return bloom.split(rows) if bloom else (rows, rows.where("false"))


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``keep_flags``, which must have every row's identity.

    Among duplicate rows, the one whose other columns sort first is kept. Texts that are certain
    to be kept are not shuffled.
    """
    per_document = keep_flags.groupBy(*IDENTITY_COLUMNS).agg(
        F.count("*").alias("n_rows"), F.bool_or("kept").alias("kept")
    )
    dropped_or_duplicated = Lookup.of(
        per_document.where("n_rows > 1 OR NOT kept"), IDENTITY_COLUMNS, "n_rows"
    )
    candidates, unmatched = split_by_bloom_filter(
        nest_with_identity(docs),
        dropped_or_duplicated.table,
        dropped_or_duplicated.total,
    )
    unique_docs = unmatched.unionByName(
        dropped_or_duplicated.exclude(candidates)
    ).select("row.*")
    kept_duplicates = dropped_or_duplicated.where(F.col("kept"))
    if kept_duplicates.table.isEmpty():
        return unique_docs
    deduplicated = top_per_key(
        kept_duplicates.attach(candidates),
        IDENTITY_COLUMNS,
        [F.to_json("row")],
        1,
        "copy",
    )
    return unique_docs.union(deduplicated.select("row.*"))


def deterministic_uniform(*keys: str | Column) -> Column:
    """Hash ``keys`` to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52
