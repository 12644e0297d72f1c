"""A blocked Bloom filter implemented with built-in Spark functions only.

The filter is a DataFrame with one row per 512-bit block. A key's hash selects a block and a few
bits in it, so building takes one aggregation and probing one broadcast join, for any key width.
(Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters".)

Its size is capped by ``MAX_BYTES_SETTING``. The default of 64 MB holds 44 million keys with a false
positive rate below 1%. Larger key sets get fewer bits per key, down to two at 268 million keys,
where the filter still rejects 60% of non-matching rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.session import parse_bytes
from cohortrisk.workspace import checkpoint

MAX_BYTES_SETTING = "spark.cohortrisk.bloomFilter.maxBytes"

_DEFAULT_MAX_BYTES = "64MB"
_BITS_PER_KEY = 12
_BLOCK_BITS = 512
_WORD_COLUMNS = [f"_bloom_word{i}" for i in range(_BLOCK_BITS // 64)]
# Maps minimum bits per key to the probe count that minimizes the false positive rate.
_PROBES = {9: 8, 4: 4, 2: 2}


def _with_hash_columns(df: DataFrame, keys: Sequence[str], n_blocks: int) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    return df.withColumns(
        {
            "_bloom_block": F.pmod(key_hash, n_blocks),
            "_bloom_bits": F.xxhash64(key_hash),
        }
    )


def _bit_masks_sql(n_probes: int) -> dict[str, str]:
    """Return SQL for the bit, if any, that a key sets in each word. Probes use disjoint words."""
    bits_per_probe = _BLOCK_BITS // n_probes
    masks = {}
    for i, word in enumerate(_WORD_COLUMNS):
        probe, word_offset = divmod(i, bits_per_probe // 64)
        bit_index = f"int(shiftright(_bloom_bits, {probe * 64 // n_probes}) & {bits_per_probe - 1})"
        masks[word] = (
            f"IF({bit_index} DIV 64 = {word_offset}, shiftleft(1L, {bit_index} % 64), 0L)"
        )
    return masks


@dataclass(frozen=True)
class BloomFilter:
    """An approximate key set with false positives but no false negatives. Null is a valid key."""

    blocks: DataFrame
    keys: list[str]
    n_blocks: int
    n_probes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], n_keys: int) -> Self | None:
        """Build a filter for up to ``n_keys`` keys, or return ``None`` if it would be saturated."""
        max_bytes = parse_bytes(
            df.sparkSession.conf.get(MAX_BYTES_SETTING, _DEFAULT_MAX_BYTES)
        )
        n_keys = max(n_keys, 1)
        n_blocks = math.ceil(min(n_keys * _BITS_PER_KEY, max_bytes * 8) / _BLOCK_BITS)
        probe_counts = [
            n for bits, n in _PROBES.items() if bits * n_keys <= n_blocks * _BLOCK_BITS
        ]
        if not probe_counts:
            return None
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in _bit_masks_sql(probe_counts[0]).items()
        )
        blocks = (
            _with_hash_columns(df.select(*keys), keys, n_blocks)
            .groupBy("_bloom_block")
            .agg(*word_aggs)
        )
        return cls(checkpoint(blocks), list(keys), n_blocks, probe_counts[0])

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        bit_checks = (
            f"(~{word} & {mask}) = 0"
            for word, mask in _bit_masks_sql(self.n_probes).items()
        )
        might_contain = F.expr(f"({' AND '.join(bit_checks)}) IS TRUE")
        hashed = _with_hash_columns(df, self.keys, self.n_blocks)
        joined = hashed.join(F.broadcast(self.blocks), "_bloom_block", "left")
        temp_cols = ("_bloom_bits", *self.blocks.columns)
        return joined.where(might_contain).drop(*temp_cols), joined.where(
            ~might_contain
        ).drop(*temp_cols)
