"""A dictionary mapping free-text drug name tokens to known active ingredients.

Typos, salts and strengths split one drug's mentions across many tokens, which lowers its score.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.operators.spelling import match_longest_prefix, match_one_edit_apart
from cohortrisk.plans.drugs import normalized_names
from cohortrisk.plans.mentions import explode_mentions
from cohortrisk.session import run_in_parallel
from cohortrisk.sources.tables import require_columns
from cohortrisk.workspace import checkpoint

# Shorter tokens are one edit away from too many unrelated names.
MIN_TYPO_LENGTH = 5


def _count_tokens(drug: DataFrame, column: str) -> DataFrame:
    """Count each non-empty token in a column, normalising each distinct value only once."""
    name_counts = drug.groupBy(F.col(column).alias("drugname")).count()
    tokens = explode_mentions(
        normalized_names(name_counts, ["count"]), ["count"]
    ).where("token != ''")
    return checkpoint(tokens.groupBy("token").agg(F.sum("count").alias("count")))


def build_ingredient_dictionary(
    drug: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Map each ``drugname`` token to its best match among all ingredients in ``prod_ai``.

    ``match_kind`` is the first rule that yields a candidate: ``exact``; ``leading``, the longest
    ingredient that prefixes the token and is followed by a space; ``typo``, any ingredient at edit
    distance 1; otherwise ``unmatched``. Ties are broken by highest frequency, then by sort order.
    ``ingredient_share`` is the combined share of all mentions for an ingredient's tokens.
    """
    require_columns(drug, "report_drug", ["drugname", "prod_ai"])
    tokens, ingredients = run_in_parallel(
        drug.sparkSession,
        lambda: _count_tokens(drug, "drugname").toDF("text", "n_mentions"),
        lambda: _count_tokens(drug, "prod_ai").toDF("match", "n_uses"),
    )
    prefix_matches = match_longest_prefix(
        tokens.select("text"), ingredients.select("match")
    )
    with_prefixes = checkpoint(
        tokens.join(hint_shuffle_join(prefix_matches), "text", "left")
    )
    typo_candidates = with_prefixes.where(
        F.isnull("match") & (F.length("text") >= min_typo_length)
    )
    typo_matches = (
        match_one_edit_apart(typo_candidates.select("text"), ingredients)
        .groupBy("text")
        .agg(
            F.expr("count(*) AS n_near"),
            F.expr("min(struct(-n_uses, match)).match AS nearest"),
        )
    )
    match_kind_sql = """CASE WHEN match = text THEN 'exact' WHEN match IS NOT NULL THEN 'leading'
                   WHEN nearest IS NOT NULL THEN 'typo' ELSE 'unmatched' END"""
    entries = checkpoint(
        with_prefixes.join(hint_shuffle_join(typo_matches), "text", "left").selectExpr(
            "text AS token",
            "n_mentions",
            f"{match_kind_sql} AS match_kind",
            "coalesce(n_near, IF(match IS NULL, 0, 1)) AS n_candidates",
            "coalesce(match, nearest) AS ingredient",
        )
    )
    total_mentions = entries.agg(F.sum("n_mentions")).first()[0]
    share = (F.sum("n_mentions") / total_mentions).alias("ingredient_share")
    shares = entries.groupBy("ingredient").agg(share, F.count("*").alias("n_tokens"))
    matched = Lookup.of(shares.dropna(), ["ingredient"], "n_tokens").attach(entries)
    unmatched = entries.where("ingredient IS NULL")
    return unmatched.unionByName(matched.drop("n_tokens"), allowMissingColumns=True)
