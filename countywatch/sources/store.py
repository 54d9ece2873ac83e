"""Parquet folders used as tables, replaced by switching versions.

A table is a folder of version folders. Spark marks a version complete with
its ``_SUCCESS`` file after the last part file, and the latest complete
version is the table. Replacing a table writes the next version beside the
current one, so a write that stops midway changes nothing and running reads
keep their files. Old versions stay until someone removes them.

A table may be dealt into shards. A version then replaces only the shards that
its name lists, as bits of a hexadecimal number, and adds to the others; one
that lists none only adds. So a change costs as much as the shards that it
touches, and no file is ever added to a complete version: the number of the
latest version tells exactly which rows the table had at that time.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


@dataclass(frozen=True)
class Version:
    """A version of a table: its folder's name and the shards that it replaces, None for all."""

    number: int
    name: str
    replaces: frozenset[int] | None


def _versions(spark: SparkSession, folder: str, inside: str = "") -> list[Version]:
    """All versions below ``folder`` that hold the file ``inside``, oldest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/version=*{inside}")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    out = []
    for status in found or []:
        name = str(status.getPath()).removesuffix(inside).rpartition("/version=")[2]
        number, *shards = name.removeprefix("v").split("-")
        bits = int(shards[0], 16) if shards else None
        replaces = None if bits is None else frozenset(i for i in range(bits.bit_length()) if bits >> i & 1)
        out.append(Version(int(number), name, replaces))
    return sorted(out, key=lambda v: v.number)


def complete_versions(spark: SparkSession, folder: str, up_to: int | None = None) -> list[Version]:
    """The table's complete versions, oldest first, none above the number ``up_to``."""
    return [v for v in _versions(spark, folder, "/_SUCCESS") if up_to is None or v.number <= up_to]


def current_version(spark: SparkSession, folder: str, up_to: int | None = None) -> str | None:
    """Path of the table's latest complete version, None if there is none."""
    complete = complete_versions(spark, folder, up_to)
    return f"{folder}/version={complete[-1].name}" if complete else None


def next_version(spark: SparkSession, folder: str, replaces: Iterable[int] | None = None) -> str:
    """Path for the next version; numbers of unfinished ones are not used again."""
    number = max((v.number for v in _versions(spark, folder)), default=0) + 1
    shards = "" if replaces is None else f"-{sum(1 << i for i in set(replaces)):x}"
    return f"{folder}/version=v{number:06d}{shards}"


def live_shards(spark: SparkSession, folder: str, shards: Iterable[int], up_to: int | None = None) -> set[tuple[str, int]]:
    """(version name, shard) of all places that together hold the rows of ``shards``.

    A shard's rows lie in the latest version that replaced it and in all after that.
    """
    found, wanted = set(), set(shards)
    for version in reversed(complete_versions(spark, folder, up_to)):
        if not wanted:
            break
        found |= {(version.name, shard) for shard in wanted}
        wanted = set() if version.replaces is None else wanted - version.replaces
    return found


def places_condition(places: Iterable[tuple[str, int]]) -> str:
    """SQL condition on the folder columns ``version`` and ``shard`` that keeps the given places."""
    shards: dict[str, list[int]] = {}
    for version, shard in sorted(places):
        shards.setdefault(version, []).append(shard)
    versions: dict[tuple[int, ...], list[str]] = {}
    for version, held in shards.items():
        versions.setdefault(tuple(held), []).append(version)
    return " OR ".join(f"(version IN ({', '.join(map(repr, names))}) AND shard IN ({', '.join(map(str, held))}))"
                       for held, names in versions.items()) or "false"
