"""Versioned outputs with atomic overwrites.

An output is a folder of numbered versions (``v000001``, ``v000002``, ...). The current version
is the latest one with a commit marker. Each write supersedes the previous version without
modifying it, so readers always see a consistent snapshot, an interrupted write has no effect,
and the library never has to delete anything from a user-supplied folder.
Concurrent writes to the same folder are not supported.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortrisk.errors import InputError
from cohortrisk.sources import filesystem

_COMMIT_MARKER = "_complete.json"


@dataclass(frozen=True)
class Version:
    """A committed version of an output. ``facts`` holds the metadata recorded at write time."""

    folder: str
    number: int
    facts: dict

    @property
    def path(self) -> str:
        return version_path(self.folder, self.number)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.facts["schema"])


def version_path(folder: str, number: int) -> str:
    return f"{folder}/v{number:06d}"


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    names = filesystem.list_folder(spark, folder)
    return sorted(int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{6,}", name))


def next_version_number(spark: SparkSession, folder: str) -> int:
    """Return the next version number for an output."""
    return max(_list_version_numbers(spark, folder), default=0) + 1


def publish(
    spark: SparkSession, folder: str, write: Callable[[str], dict | None], **facts
) -> Version:
    """Call ``write`` with the path of a new version, then commit that version.

    Any metadata that ``write`` returns is merged into ``facts``.
    """
    version = Version(folder, next_version_number(spark, folder), facts)
    facts.update(write(version.path) or {})
    filesystem.write_text(spark, f"{version.path}/{_COMMIT_MARKER}", json.dumps(facts))
    return version


def history(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the committed versions of an output, newest first."""
    for number in reversed(_list_version_numbers(spark, folder)):
        marker_path = f"{version_path(folder, number)}/{_COMMIT_MARKER}"
        if filesystem.exists(spark, marker_path):
            yield Version(
                folder, number, json.loads(filesystem.read_text(spark, marker_path))
            )


def find_current_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    return next(history(spark, folder), None)


def get_current_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest committed version, or raise ``InputError`` if there is none."""
    version = find_current_version(spark, folder)
    if version is None:
        raise InputError(
            f"No complete output at {folder}; run the job that writes it first"
        )
    return version


def write_table(rows: DataFrame, folder: str, **facts) -> Version:
    """Write ``rows`` as Parquet to a new version of the output."""
    schema = rows.schema.jsonValue()
    return publish(
        rows.sparkSession, folder, rows.write.parquet, schema=schema, **facts
    )


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of an output written by ``write_table``."""
    version = get_current_version(spark, folder)
    return spark.read.schema(version.schema).parquet(version.path)


def replace_partitions(
    rows: DataFrame, folder: str, partition_col: str, values: Sequence[str]
) -> None:
    """Overwrite the partitions listed in ``values``, leaving all others unchanged.

    A listed partition with no matching rows becomes empty.
    """
    spark = rows.sparkSession
    writer = rows.where(F.col(partition_col).isin(list(values))).write.partitionBy(
        partition_col
    )
    metadata = {
        "schema": rows.schema.jsonValue(),
        "column": partition_col,
        "values": list(values),
    }
    publish(spark, folder, writer.parquet, **metadata)


def read_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Read a partitioned output, taking each partition from the latest version that wrote it."""
    schema = get_current_version(spark, folder).schema
    dfs, seen_values = [], set()
    for version in history(spark, folder):
        active_values = sorted(set(version.facts["values"]) - seen_values)
        if active_values or not dfs:
            version_df = spark.read.schema(schema).parquet(version.path)
            dfs.append(
                version_df.where(F.col(version.facts["column"]).isin(active_values))
            )
        seen_values.update(active_values)
    return reduce(DataFrame.unionByName, dfs).select(*schema.names)
