"""Builders for small test corpora. All text is synthetic."""

import random
import struct
from collections.abc import Iterable, Sequence
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.session import create_small_table

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row kept id_order text_hash digest n_rows copy node group weight first size cuts edit rank"
    " prediction score language ids length position part key serial labels vector"
    " depth turns drafts parent chunk prefix phrase count total shard run a n"
).split()
# Fragments that tokenizers often mishandle; the last two are recent or unassigned code points.
TRICKY_PIECES = [
    *"aslt'1².!é漢😀\n\t\xa0 \x85\x1c\0́",
    *(
        " ",
        "  ",
        "'re",
        "'ll",
        " the",
        "<|endoftext|>",
        "<|end",
        "\U00011380",
        "\U000323b0",
    ),
]
SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing".split(),
    "de": "sch ein ung keit ver ä ü ß lich pf en".split(),
    "el": "κα λο με ση το πα ρι ου".split(),
}


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_small_table(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)


def make_conversations_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (conv_id, turn, role, text) rows."""
    schema = "conv_id long, turn long, role string, text string"
    return create_small_table(spark, rows, schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def words(rng: random.Random, n_words: int, language: str = "en") -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_sentences: int, language: str = "en") -> str:
    """Generate random text made of eight-word sentences."""
    sentences = (" ".join(words(rng, 8, language)) for _ in range(n_sentences))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def edge_case_documents() -> list[tuple]:
    """Return document rows that cover edge cases.

    Includes null, empty, blank and very long texts; null, negative and duplicate IDs; and
    duplicate rows.
    """
    rng = random.Random(1)
    rows = [(i, generate_text(rng, rng.randrange(1, 40))) for i in range(10, 50)]
    rows += [(i, "".join(rng.choices(TRICKY_PIECES, k=i - 45))) for i in range(50, 80)]
    rows += [
        (0, None),
        (1, ""),
        (2, " \n\t"),
        (3, generate_text(rng, 3000)),
        (4, "ab" * 20_000),
    ]
    return [
        *rows,
        (None, "No id."),
        (-5, "Below zero."),
        (11, "Shares its id."),
        *[rows[0]] * 2,
    ]


def edge_case_conversations() -> list[tuple]:
    """Return conversation rows that cover edge cases.

    Includes nulls in every column, empty and very long texts, tied turn numbers, duplicate rows
    and a conversation with many turns.
    """
    long_text = generate_text(random.Random(2), 20_000) + "</s>"
    rows = [
        (1, None, "system", "First."),
        (1, -3, None, "No role."),
        (1, 9, "assistant", None),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "assistant", "c"),
        (-4, 0, "", ""),
    ]
    rows += [
        *[(3, 0, "assistant", "Said twice.")] * 2,
        (None, 0, "user", "No conversation."),
    ]
    rows += [
        (conv_id, 0, "assistant", long_text + "!" * (conv_id == 7))
        for conv_id in (5, 6, 7)
    ]
    return [
        *rows,
        (8, None, None, None),
        *((9, i, "assistant", f"{i}") for i in range(300)),
    ]


def group_ordered_turns(rows: Iterable[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Return each conversation's (role, text) pairs in turn order."""
    turns_by_conv = {}
    normalized = (
        (c, -inf if turn is None else turn, r or "", t or "") for c, turn, r, t in rows
    )
    for conv_id, _, role, text in sorted(
        row for row in normalized if row[0] is not None
    ):
        turns_by_conv.setdefault(conv_id, []).append((role, text))
    return turns_by_conv


def unpack_ids(packed: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", packed)]


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
