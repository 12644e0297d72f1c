"""Versioned tables with exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortrisk.errors import InputError
from cohortrisk.operators.key_filter import KeyFilter
from cohortrisk.operators.keyed import first_per_key
from cohortrisk.session import create_small_table
from cohortrisk.sources import buckets, outputs
from cohortrisk.workspace import checkpoint_with_total

COMPACTION_THRESHOLD = 8

Batch = str | int


class BatchTable(ABC):
    """Parquet batches under one folder, identified by ascending quarter or micro-batch ID.

    Each version lists all parts of the table as of that version, so only the latest has to be
    opened. Parts are compacted once more than ``compact_after`` accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._compact_after = compact_after
        self._newest = outputs.find_current_version(spark, folder)
        self._additions: dict[Batch, outputs.Version] = {}
        self._read_through = 0

    @property
    def batches(self) -> list[Batch]:
        """The IDs of the committed batches, in order."""
        return list(self.additions())

    def additions(self) -> dict[Batch, outputs.Version]:
        """Map each batch, in order, to the version that added it.

        Only the first call reads the full history.
        """
        if self._newest and self._newest.number > self._read_through:
            history = outputs.history(self._spark, self._folder)
            unread = list(
                takewhile(lambda version: version.number > self._read_through, history)
            )
            batch_versions = (
                version for version in reversed(unread) if not version.facts["n_merges"]
            )
            self._additions |= {
                version.facts["batch"]: version for version in batch_versions
            }
            self._read_through = unread[0].number
        return dict(self._additions)

    def holds(self, batch: Batch) -> bool:
        return self._newest is not None and batch <= self._newest.facts["batch"]

    def add(self, batch: Batch, rows: DataFrame, **facts) -> None:
        """Commit a batch and its metadata, unless it or a later batch is already committed."""
        if not self.holds(batch):
            self._store(rows.select(*self._columns), batch=batch, n_merges=0, **facts)
            while self._compact(batch):
                continue

    @abstractmethod
    def _store(self, rows: DataFrame, **facts) -> None:
        """Write the rows as a new version."""

    @abstractmethod
    def _compact(self, batch: Batch) -> bool:
        """Run one compaction pass and return whether any parts were compacted."""


class AppendOnlyTable(BatchTable):
    """An append-only table that is read with full scans.

    Compaction is tiered: parts are merged with others that have been compacted the same number
    of times, which limits write amplification.
    """

    def read(
        self, columns: Sequence[str] = (), through: Batch | None = None
    ) -> DataFrame:
        """Read all or selected columns, at the latest version or as of the batch ``through``."""
        version = self._newest if through is None else self.additions()[through]
        return self._scan(_get_compaction_tiers(version)).select(
            *columns or self._columns
        )

    def _scan(self, parts: list) -> DataFrame:
        if not parts:
            return create_small_table(self._spark, [], self._schema)
        paths = (
            outputs.version_path(self._folder, version_number)
            for version_number, _ in parts
        )
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _store(self, rows: DataFrame, **facts) -> None:
        facts.setdefault("earlier", _get_compaction_tiers(self._newest))
        self._newest = outputs.write_table(rows, self._folder, **facts)

    def _compact(self, batch: Batch) -> bool:
        parts = _get_compaction_tiers(self._newest)
        tier = self._newest.facts["n_merges"]
        candidates = [part for part in parts if part[1] <= tier]
        if len(candidates) <= self._compact_after:
            return False
        self._store(
            self._scan(candidates),
            earlier=parts[: -len(candidates)],
            batch=batch,
            n_merges=tier + 1,
        )
        return True


def _get_compaction_tiers(version: outputs.Version | None) -> list:
    """Return ``[version number, compaction count]`` for each table part as of ``version``."""
    if version is None:
        return []
    return [*version.facts["earlier"], [version.number, version.facts["n_merges"]]]


class BucketedTable(BatchTable):
    """A table bucketed by ``keys`` for efficient lookups (see ``buckets``).

    If the keys are ``unique``, batches are upserts: a batch holds only the changed rows, and
    reads return the latest row per key. Otherwise rows are appended. Each batch is counted to
    choose its bucket depth, unless ``n_rows`` is passed with its row count or a bound on it.

    Each bucket is compacted independently and split if it exceeds the target size. A batch's I/O
    therefore scales with the batch size, and only logarithmically with the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        unique: bool = True,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, folder, schema, compact_after)
        self._keys = list(keys)
        self._unique = unique
        if self._newest and self._newest.facts.get("bucketed_by") != self._keys:
            raise InputError(
                f"{folder} is not bucketed by {', '.join(keys)}; start a new folder"
            )

    def read(
        self,
        columns: Sequence[str] = (),
        through: Batch | None = None,
        near: KeyFilter | None = None,
    ) -> DataFrame:
        """Read all or selected columns, at the latest version or as of the batch ``through``.

        With the key filter ``near``, only buckets that can contain its keys are read. Rows for
        other keys may still be returned, and may be stale.
        """
        columns = list(columns or self._columns)
        parts = buckets.list_parts(
            self._newest if through is None else self.additions()[through]
        )
        df = self._scan(parts, near)
        if self._unique and len({(part.version, part.depth) for part in parts}) > 1:
            projected_df = df.select(
                *dict.fromkeys([*self._keys, *columns, "_version"])
            )
            df = first_per_key(projected_df, self._keys, -F.col("_version"))
        return df.select(*columns)

    def changes(
        self, since: Batch | None = None, through: Batch | None = None
    ) -> DataFrame:
        """Return the change log for all batches, or from ``since`` to ``through`` inclusive."""
        return self._scan(self._added(since, through)).select(*self._columns)

    def snapshots(
        self, batches: Sequence[Batch], batch_column: str, near: KeyFilter | None = None
    ) -> DataFrame:
        """Return a snapshot of an upsert table as of each batch, identified by ``batch_column``.

        All snapshots are computed in a single pass. See ``read`` for ``near``.
        """
        versions = self.additions()
        parts = {
            *buckets.list_parts(versions[min(batches)]),
            *self._added(min(batches), max(batches)),
        }
        version_map = F.map_from_arrays(
            F.lit(list(batches)), F.lit([versions[b].number for b in batches])
        )
        next_version = F.lead("_version").over(
            Window.partitionBy(*self._keys).orderBy("_version")
        )
        return (
            self._scan(sorted(parts), near)
            .withColumn("_replaced", next_version)
            .select("*", F.explode(version_map).alias(batch_column, "_moment"))
            .where("_version <= _moment AND (_replaced IS NULL OR _replaced > _moment)")
            .select(batch_column, *self._columns)
        )

    def _added(
        self, since: Batch | None, through: Batch | None
    ) -> list[buckets.BucketPart]:
        return [
            part
            for batch, version in self.additions().items()
            if (since is None or since <= batch)
            and (through is None or batch <= through)
            for part in buckets.list_parts(version)
            if part.version == version.number
        ]

    def _scan(
        self, parts: list[buckets.BucketPart], near: KeyFilter | None = None
    ) -> DataFrame:
        schema = f"{self._schema}, _version int, _depth int"
        return buckets.scan(self._spark, self._folder, schema, parts, near)

    def _store(self, rows: DataFrame, n_rows: int | None = None, **facts) -> None:
        if n_rows is None:
            rows, n_rows = checkpoint_with_total(rows)
        metadata_columns = {
            "_version": F.lit(outputs.next_version_number(self._spark, self._folder)),
            "_depth": F.lit(buckets.choose_bucket_depth(self._spark, n_rows)),
        }
        existing_parts = buckets.list_parts(self._newest)
        is_balanced = self._unique or buckets.is_evenly_distributed(
            rows, n_rows, self._keys
        )
        self._publish(
            rows.withColumns(metadata_columns),
            n_rows,
            existing_parts,
            even=is_balanced,
            **facts,
        )

    def _compact(self, batch: Batch) -> bool:
        parts = buckets.list_parts(self._newest)
        part_counts = Counter(part.bucket for part in parts)
        depths = {
            p.bucket: p.depth
            for p in parts
            if part_counts[p.bucket] > self._compact_after
        }
        if not depths:
            return False
        df = self._scan([part for part in parts if part.bucket in depths])
        bucket_expr = buckets.bucket_id(self._keys)
        count_expr = (
            F.approx_count_distinct(F.xxhash64(*self._keys))
            if self._unique
            else F.count("*")
        )
        row_counts = dict(df.groupBy(bucket_expr).agg(count_expr).collect())
        if self._unique:
            df = first_per_key(df, [*self._keys, "_depth"], -F.col("_version"))
        new_depths = (
            (bucket, buckets.choose_bucket_depth(self._spark, n, depths[bucket]))
            for bucket, n in row_counts.items()
        )
        new_depths = F.broadcast(
            create_small_table(self._spark, new_depths, "_bucket long, _depth int")
        )
        compacted_df = (
            df.select("*", bucket_expr)
            .drop("_depth")
            .join(new_depths, "_bucket")
            .drop("_bucket")
        )
        unchanged_parts = [part for part in parts if part.bucket not in depths]
        self._publish(
            compacted_df,
            sum(row_counts.values()),
            unchanged_parts,
            batch=batch,
            n_merges=1,
        )
        return True

    def _publish(
        self, rows: DataFrame, n_rows: int, earlier: list[buckets.BucketPart], **facts
    ) -> None:
        self._newest = buckets.publish_bucketed_version(
            rows, n_rows, self._folder, self._keys, earlier, **facts
        )
