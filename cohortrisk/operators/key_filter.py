"""Pre-filter a large table by the keys of a smaller one to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.operators.bloom import BloomFilter
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.session import get_broadcast_threshold

_BYTES_PER_KEY = 8


class KeyFilter:
    """A semi-join filter on the keys of ``batch``, which is scanned more than once.

    The key hashes are broadcast if they fit the session's broadcast threshold; otherwise a
    ``BloomFilter`` is used. Choosing requires counting the batch, unless ``n_rows`` gives its row
    count or an upper bound.
    """

    def __init__(
        self, batch: DataFrame, keys: Sequence[str], n_rows: int | None = None
    ):
        self.keys = list(keys)
        self.wanted = batch.select(*keys)
        n_rows = batch.count() if n_rows is None else n_rows
        self._fits = _BYTES_PER_KEY * n_rows <= get_broadcast_threshold(
            batch.sparkSession
        )
        self._bloom = None if self._fits else BloomFilter.of(batch, keys, n_rows)

    def thin(self, df: DataFrame) -> DataFrame:
        """Return a superset of the matching rows (null keys included) without shuffling ``df``."""
        if not self._fits:
            return self._bloom.split(df)[0] if self._bloom else df
        hashes = F.broadcast(
            self.wanted.select(F.xxhash64(*self.keys).alias("_wanted"))
        )
        return df.join(hashes, F.xxhash64(*self.keys) == F.col("_wanted"), "left_semi")

    def select(self, df: DataFrame) -> DataFrame:
        """Like ``thin`` for non-null keys, but drop Bloom false positives with a shuffle join."""
        if self._fits:
            return self.thin(df)
        return self.thin(df).join(
            hint_shuffle_join(self.wanted.distinct()), self.keys, "left_semi"
        )
