"""Fuzzy matching of free text against a vocabulary, both of any size, without a cross join.

``texts_df`` has distinct ``text`` values and ``vocabulary_df`` has distinct ``match`` values.
Results contain the columns of both, and the inputs are read more than once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.operators.keyed import first_per_key
from cohortrisk.operators.skew import find_hot_keys, join_details, hint_shuffle_join


def _word_count(column: str) -> Column:
    return F.size(F.split(column, " "))


def match_longest_prefix(texts_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Match each text to the longest term that equals it or is a prefix followed by a space."""
    max_words = vocabulary_df.agg(F.max(_word_count("match"))).first()[0] or 1
    n_words = F.explode(
        F.sequence(F.lit(1), F.least(_word_count("text"), F.lit(max_words)))
    )
    exploded_df = texts_df.withColumn("_n_words", n_words)
    prefixes_df = exploded_df.selectExpr(
        *texts_df.columns, "substring_index(text, ' ', _n_words) AS match"
    )
    hot_keys_df = find_hot_keys(prefixes_df, ["match"])
    matches_df = join_details(
        vocabulary_df, prefixes_df, ["match"], hot_keys_df, row_id="text"
    )
    return first_per_key(matches_df, ["text"], -F.length("match"))


def match_one_edit_apart(texts_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Return all text and term pairs at Levenshtein distance 1, measured in code points.

    Candidates are joined on blocking keys. A term is keyed whole and with each character replaced
    by a wildcard. A text is keyed with a character replaced by a wildcard, a wildcard inserted, or
    a character deleted. Only true matches share a key, and the number of terms per key is bounded
    by the alphabet size.
    """

    def with_blocking_keys(df: DataFrame, column: str, keys_sql: str) -> DataFrame:
        split_df = df.withColumn(
            "at", F.expr(f"explode(sequence(0, length({column})))")
        ).selectExpr(
            "*",
            f"left({column}, at) AS before",
            f"substr({column}, at + 1) AS onwards",
            f"substr({column}, at + 2) AS after",
        )
        return split_df.selectExpr(*df.columns, f"explode(array({keys_sql})) AS _key")

    max_length = vocabulary_df.agg(F.max(F.length("match"))).first()[0] or 0
    text_keys_df = with_blocking_keys(
        texts_df.where(F.length("text") <= max_length + 1),
        "text",
        "xxhash64(before, after), xxhash64(before, onwards), xxhash64(before || after)",
    )
    term_keys_df = with_blocking_keys(
        vocabulary_df,
        "match",
        "IF(onwards = '', xxhash64(before), xxhash64(before, after))",
    )
    candidates_df = text_keys_df.join(hint_shuffle_join(term_keys_df), "_key").drop(
        "_key"
    )
    return candidates_df.where(F.levenshtein("text", "match", 1) == 1).distinct()
