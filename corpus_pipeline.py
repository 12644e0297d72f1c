"""Pipeline that converts raw documents into packed, sharded training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns, regardless of name, and all return no rows for empty
input. See ``cohortrisk.llm.corpus`` for how ties and null IDs are ordered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.llm.exact_dedup import drop_exact_duplicates
from cohortrisk.llm.language import LanguageModel, filter_by_language_score
from cohortrisk.llm.near_dedup import drop_near_duplicates
from cohortrisk.llm.queries import store_sequences
from cohortrisk.llm.substring_dedup import WEB_TEXT, remove_repeated_passages
from cohortrisk.sources.tables import load_table
from cohortrisk.workspace import materialize, new_folder_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the languages found in the labelled documents.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` only excludes a
    row from training.
    """
    return filter_by_language_score(docs, LanguageModel.train(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by text, ignoring whitespace differences and treating null as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate cluster (five-word shingles, 0.8 similarity).

    Texts without words never match and are all kept, including duplicate rows.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and recompute ``n_chars`` if present.

    Documents whose text is entirely removed are dropped. Null and empty input texts are kept.
    """
    deduped_df = remove_repeated_passages(docs, WEB_TEXT)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows' tokens as packed sequences, then read back and return segment positions.

    Null or empty text is encoded as just the end-of-text token. If ``output_dir`` is omitted, the
    sequences are written to a new folder under the checkpoint folder.
    """
    return store_sequences(docs, output_dir or new_folder_path(spark, "sequences"))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the checkpoint folder.

    Overwrites the output at ``output_dir`` with the packed sequences and returns their layout.
    """
    docs = load_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(final_stage(spark, docs, sf_dir, output_dir))
