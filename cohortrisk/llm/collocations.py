"""Collocation extraction: find phrases in each language whose parts rarely occur separately.

All counts come from one table of merged ``stripes``. Stripe extensions are the candidates, stripe
totals give the counts of a candidate's parts, and stripe maxima show whether a longer phrase
subsumes a candidate. Checking one-word extensions on either side is sufficient, because a phrase
is at least as frequent as any phrase that contains it.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm import corpus
from cohortrisk.llm.stripes import MAX_FILTER_BYTES, count_stripes, frequent_phrases
from cohortrisk.operators.keyed import top_per_key
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.session import get_shuffle_partitions
from cohortrisk.sources.tables import require_columns
from cohortrisk.workspace import checkpoint

SCORE_UNIT = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]
_MERGE_FAN_IN = 32


@dataclass(frozen=True)
class PhraseRule:
    """Thresholds for candidates: 2 to ``max_words`` words and at least ``min_count`` occurrences.

    A candidate is dropped if a longer candidate containing it has at least ``subsuming_percent``
    percent of its count.
    """

    max_words: int = 4
    min_count: int = 30
    subsuming_percent: int = 80

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("A candidate needs at least two words and one occurrence")


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal to avoid 64-bit overflow in multiplication."""
    return count.cast("decimal(20, 0)")


def dice_score(phrase_count: Column, left_count: Column, right_count: Column) -> Column:
    """Compute the Dice coefficient of a phrase's two parts as an integer number of millionths."""
    return F.call_function(
        "div",
        _widen_count(phrase_count) * (2 * SCORE_UNIT),
        _widen_count(left_count) + _widen_count(right_count),
    )


def _drop_subsumed_phrases(stripes: DataFrame, rule: PhraseRule) -> DataFrame:
    multiword_stripes = stripes.where("prefix != '' AND size(extensions) > 0")
    candidates = frequent_phrases(multiword_stripes)
    right_extensions = multiword_stripes.selectExpr(
        "lang", "prefix", "array_max(map_values(extensions))"
    )
    left_extensions = candidates.withColumn(
        "phrase", F.expr("substr(phrase, instr(phrase, ' ') + 1)")
    )
    extensions = left_extensions.union(right_extensions).where("contains(phrase, ' ')")
    max_extension_counts = extensions.groupBy(*_PHRASE_KEY).agg(
        F.max("count").alias("longer")
    )
    is_subsumed = (
        _widen_count(F.col("longer")) * 100
        >= _widen_count(F.col("count")) * rule.subsuming_percent
    )
    joined = candidates.join(
        hint_shuffle_join(max_extension_counts), _PHRASE_KEY, "left"
    )
    return joined.where(F.isnull("longer") | ~is_subsumed).selectExpr(
        *_PHRASE_KEY, "count AS a"
    )


def _scored(candidates: DataFrame, totals: Lookup) -> DataFrame:
    """Add ``score``, ``l`` and ``r`` for each candidate's lowest-scoring split, plus ``n``."""
    n_words = F.size(F.split("phrase", " "))
    # Side k selects the first k words of a phrase, side -k the last k, and side 0 the empty prefix.
    sides = candidates.withColumn(
        "side", F.explode(F.sequence(1 - n_words, n_words - 1))
    )
    subphrases = sides.withColumn(
        "prefix", F.expr("substring_index(phrase, ' ', side)")
    )
    totals_by_side = F.expr(
        "map_from_entries(collect_list(struct(side, total))) AS totals"
    )

    def score_split(k: Column) -> Column:
        left_count = F.col("totals")[k]
        right_count = F.col("totals")[k - n_words]
        score = dice_score(F.col("a"), left_count, right_count)
        return F.struct(
            score.alias("score"),
            k.alias("k"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    return (
        totals.attach(subphrases)
        .groupBy(*_PHRASE_KEY, "a")
        .agg(totals_by_side)
        .withColumn(
            "cut",
            F.array_min(F.transform(F.sequence(F.lit(1), n_words - 1), score_split)),
        )
        .selectExpr(*_PHRASE_KEY, "a", "cut.l", "cut.r", "totals[0] AS n", "cut.score")
    )


def find_collocations(
    docs: DataFrame,
    rule: PhraseRule = PhraseRule(),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` per retained candidate.

    Texts are lowercased (A to Z only) and split into segments at ``.,;:!?`` and line breaks. A
    phrase is a word n-gram within a segment, and overlapping occurrences all count. ``a`` is the
    phrase count and ``n`` is the total word count for its language. The two-way split with the
    lowest ``dice_score`` is used, with ties going to the earliest; ``l`` and ``r`` are the counts
    of its left and right parts.

    A null ``lang`` is treated as ``und``. Null and empty texts contribute no words, long texts are
    not truncated, and duplicate rows are each counted. Other columns, including ids, are ignored.
    Empty input gives an empty result. ``max_filter_bytes`` limits memory use without affecting
    the result.
    """
    require_columns(docs, "documents", ["lang", "text"])
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(corpus.UNDETERMINED))
    texts = docs.select(lang.alias("lang"), corpus.text_or_empty().alias("text"))
    stripes = count_stripes(texts, rule.max_words, rule.min_count, max_filter_bytes)
    totals = stripes.groupBy("lang", "prefix").agg(F.sum("total").alias("total"))
    candidates = checkpoint(_drop_subsumed_phrases(stripes, rule))
    return _scored(candidates, Lookup.of(totals, ["lang", "prefix"], "total"))


def rank_collocations(collocations: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` collocations per language with their ``rank``.

    Rows are ordered by descending score, descending count, then phrase in byte order. Partial
    top-``n`` lists are merged by tree aggregation, so no task has to hold all of a language's
    candidates.
    """
    value_columns = [name for name in collocations.columns if name != "lang"]
    entry = F.struct(
        -F.col("score"), -F.col("a"), "phrase", F.struct(*value_columns).alias("row")
    )
    n_buckets = get_shuffle_partitions(collocations.sparkSession)
    bucket_id = F.pmod(F.xxhash64("phrase"), n_buckets)
    bucketed = collocations.select(
        "lang", bucket_id.alias("list"), F.array(entry).alias("entries")
    )
    top_entries = top_per_key(bucketed, ["lang", "list"], ["entries"], n, "rank")
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("entries"))), 1, n).alias(
        "entries"
    )
    while True:
        n_buckets = math.ceil(n_buckets / _MERGE_FAN_IN)
        top_entries = top_entries.groupBy(
            "lang", (F.col("list") % n_buckets).alias("list")
        ).agg(merged)
        if n_buckets == 1:
            ranked = top_entries.select(
                "lang", F.posexplode("entries").alias("place", "entry")
            )
            return ranked.selectExpr("lang", "place + 1L AS rank", "entry.row.*")
