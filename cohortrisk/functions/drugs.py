"""Column expressions for drug names, drug lists and outcome codes."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A drug counts as high-risk above this share of all drug mentions.
HIGH_RISK_SHARE = 0.010592
# Outcome codes that mark a report as an adverse event: hospitalisation and "other serious".
EVENT_CODES = ("HO", "OT")
LIST_SEPARATOR = ", "

# Java's word character class excludes fractions such as U+00BD and includes combining marks. Adding a
# letter above U+FFFF makes Java's lookbehind step by code point instead of by UTF-16 code unit.
_WORD = r"\p{L}\p{N}_" + "\U00010000"
_SPACE = r"\p{IsWhite_Space}"
_DRUG_SEPARATOR_PATTERN = (
    rf"[/\\]|and(?<![{_WORD}]and)(?![{_WORD}])|&(?<=[{_WORD}]&)(?=[{_WORD}])"
)
_PUNCTUATION = rf"[^{_WORD}{_SPACE},]+"
# Fast path: most names are alphanumeric words separated by single spaces or slashes.
_PLAIN_WORDS = r"\A(?:(?!and\b)[a-z0-9]++[ /\\]?)++\z"


def _replace_with_separator(text: Column, character: str) -> Column:
    return F.replace(text, F.lit(character), F.lit(LIST_SEPARATOR))


def normalize_drug_name(name: Column) -> Column:
    """Normalise a free-text name, converting a combination product to a comma-separated list.

    The name is lowercased. Slashes, the word "and" and an ampersand inside a word become
    commas, other punctuation is removed and whitespace is collapsed. So ``A AND B`` gives
    ``a , b`` and ``A&B`` gives ``a, b``, but ``A & B`` is the single drug ``a b``.
    """
    lowered = F.lower(name)
    delimited = F.regexp_replace(
        F.regexp_replace(lowered, _DRUG_SEPARATOR_PATTERN, ","), _PUNCTUATION, ""
    )
    normalized = F.regexp_replace(
        _replace_with_separator(delimited, ","), f"{_SPACE}+", " "
    )
    fast_path = _replace_with_separator(_replace_with_separator(lowered, "/"), "\\")
    return F.trim(F.when(lowered.rlike(_PLAIN_WORDS), fast_path).otherwise(normalized))


def normalize_drug_list(raw_names: Column) -> Column:
    """Normalise and deduplicate an array of names, then join them into a string in order."""
    names = F.transform(raw_names, normalize_drug_name)
    return F.array_join(F.array_distinct(names), LIST_SEPARATOR)


def token_count(drugs: Column) -> Column:
    """Count the comma-separated tokens in a drug list. An empty string counts as one token."""
    return F.array_size(F.split(drugs, ",")).cast("long")


def high_risk_flag(share: Column, threshold: float = HIGH_RISK_SHARE) -> Column:
    """Return 1 if the share is strictly above the threshold, else 0."""
    return F.when(share > threshold, 1).otherwise(0).cast("long")


def has_event(outcomes: Column, codes: tuple[str, ...] = EVENT_CODES) -> Column:
    """Return whether ``outcomes`` contains any event code (case-sensitive); false for null."""
    return F.coalesce(
        reduce(or_, (outcomes.contains(code) for code in codes)), F.lit(False)
    )
