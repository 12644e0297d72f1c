"""A many-to-one join for high-cardinality, heavily skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from cohortrisk.functions.values import quoted
from cohortrisk.operators.skew import join_details, max_hot_keys, hint_shuffle_join
from cohortrisk.session import get_broadcast_threshold
from cohortrisk.workspace import checkpoint


def _estimated_bytes_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return f"16L + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    return f"16L + 4L * coalesce(octet_length(to_json({name})), 0)"


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, and the statistics used to choose a join strategy.

    ``frequency`` names the column holding the number of rows that reference each key; ``total``,
    ``rarest`` and ``commonest`` are that column's sum, minimum and maximum.

    A table within the session's broadcast threshold is broadcast in full. Otherwise only the hot
    keys, at most ``max_hot_keys``, are broadcast. The remaining rows use a shuffle join, in which
    no key is frequent enough to overload a task.
    """

    table: DataFrame
    keys: list[str]
    frequency: str
    total: int
    rarest: int
    commonest: int
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str], frequency: str) -> Self:
        """Checkpoint the table and collect its statistics."""
        table = checkpoint(table)
        row_bytes = " + ".join(_estimated_bytes_sql(field) for field in table.schema)
        freq_col = quoted(frequency)
        [stats] = table.selectExpr(
            f"sum({freq_col})",
            f"min({freq_col})",
            f"max({freq_col})",
            f"sum({row_bytes})",
        ).collect()
        return cls(table, list(keys), frequency, *(stat or 0 for stat in stats))

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table with an inner or left join."""
        first, *rest = self._parts()
        if not rest:
            return df.join(first, self.keys, how)
        shuffle_joined = df.join(first, self.keys, "left_anti").join(
            *rest, self.keys, how
        )
        return df.join(first, self.keys).unionByName(shuffle_joined)

    def attach_once(self, df: DataFrame, row_id: str) -> DataFrame:
        """Inner join a DataFrame that is too expensive to scan twice, which ``attach`` may do.

        Hot keys are salted by the ``row_id`` column instead.
        """
        hot_part, *rest = self._parts()
        if not rest:
            return self.attach(df)
        n_salts = F.ceil(F.col(self.frequency) / self._frequent_from()).alias(
            "_n_slices"
        )
        hot_keys = hot_part.select(*self.keys, n_salts)
        return join_details(self.table, df, self.keys, hot_keys, row_id=row_id)

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the lookup table (anti join)."""
        for part in self._parts():
            df = df.join(part, self.keys, "left_anti")
        return df

    def where(self, condition: Column) -> Self:
        """Filter the lookup table, keeping the existing statistics as conservative bounds."""
        return replace(self, table=self.table.where(condition))

    def with_share(self, output_col: str, by: Sequence[str] = ()) -> Self:
        """Add each key's frequency as a share of the total, or of its ``by`` group's total."""
        frequency = F.col(self.frequency)
        if not by:
            return replace(
                self, table=self.table.withColumn(output_col, frequency / self.total)
            )
        totals = self.table.groupBy(*by).agg(
            F.sum(frequency).alias("_total"), F.count("*").alias("_n_keys")
        )
        table = Lookup.of(totals, by, "_n_keys").attach(self.table)
        table = table.withColumn(output_col, frequency / F.col("_total")).drop(
            "_total", "_n_keys"
        )
        return replace(self, table=table)

    def _frequent_from(self) -> float:
        return self.total / max_hot_keys(self.table.sparkSession)

    def _parts(self) -> list[DataFrame]:
        """Return the table's broadcast part followed by its shuffle part. Either may be absent."""
        hot_threshold = self._frequent_from()
        if (
            self.n_bytes <= get_broadcast_threshold(self.table.sparkSession)
            or self.rarest >= hot_threshold
        ):
            return [F.broadcast(self.table)]
        if self.commonest < hot_threshold:
            return [hint_shuffle_join(self.table)]
        is_hot = F.col(self.frequency) >= hot_threshold
        return [
            F.broadcast(self.table.where(is_hot)),
            hint_shuffle_join(self.table.where(~is_hot)),
        ]
