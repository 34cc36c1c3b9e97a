"""A keyed Parquet table that merges named loads incrementally, each exactly once."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfwave import files
from halfwave.sinks.publish import publish

_LOAD_NAME = r"[\w.-]+"
_PART_NAME = rf"(\d+)-(\d+)-({_LOAD_NAME})"


class _Part(NamedTuple):
    """A directory holding loads ``first`` through ``last``, where ``load`` names the last one."""

    first: int
    last: int
    load: str


class MergedTable:
    """A table holding the result of applying ``combine`` to all loads merged so far.

    ``combine`` reduces rows of ``schema`` to one per key, and must be associative and commutative,
    like sum or max. ``resolve`` is an optional, cheaper way to compute the same rows on read; it
    receives one DataFrame per current part, newest first.

    Each load publishes one immutable part, so an interruption leaves the previous version readable.
    Rewriting the whole table would cost far more than a load, so a new part only compacts older
    parts that hold no more loads than it does: after six loads, the table has parts 1-4 and 5-6.
    After n loads, a row has been rewritten about log2(n) times, and about as many parts are in use.

    Concurrent writers are not supported. An instance sees a snapshot of the table taken at
    construction, plus its own merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        resolve: Callable[[list[DataFrame]], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = combine
        self._resolve = resolve
        self._parts: dict[int, _Part] = {}
        for name in files.list_names(spark, path):
            match = re.fullmatch(_PART_NAME, name)
            part = match and _Part(int(match[1]), int(match[2]), match[3])
            if not part or part.last in self._parts:
                raise RuntimeError(f"{path}/{name} was put there by another writer")
            self._parts[part.last] = part

    @property
    def version(self) -> int:
        """The number of loads and compactions so far."""
        return max(self._parts, default=0)

    def has(self, load_name: str) -> bool:
        """Return whether a load with this name has been merged."""
        return any(part.load == load_name for part in self._parts.values())

    def merge(self, load_name: str, df: DataFrame, compact: bool = False) -> None:
        """Merge ``df`` into the table, unless ``load_name`` has already been merged.

        With ``compact``, the whole table is rewritten into the new part.
        """
        if not re.fullmatch(_LOAD_NAME, load_name):
            raise ValueError(
                f"a load's name may hold letters, digits, '_', '.' and '-': {load_name!r}"
            )
        if self.has(load_name):
            return
        new_part = _Part(self.version + 1, self.version + 1, load_name)
        for old_part in self._current_parts():
            if (
                not compact
                and old_part.last - old_part.first > new_part.last - new_part.first
            ):
                break
            new_part = new_part._replace(first=old_part.first)
            df = df.unionByName(self._scan([old_part]))
        merged = self._combine(df)
        if merged.dtypes != self._scan([]).dtypes:
            raise ValueError(
                f"load {load_name} has the columns {merged.dtypes}, not {self._schema}"
            )
        publish(merged, self._folder(new_part))
        self._parts[new_part.last] = new_part

    def compact(self) -> None:
        """Rewrite the table as a single part if it has more than one."""
        if len(self._current_parts()) > 1:
            self.merge(f"compaction{self.version}", self._scan([]), compact=True)

    def read(self) -> DataFrame:
        """Return the current rows, one per key. Multiple parts are merged on read."""
        parts = self._current_parts()
        if self._resolve and len(parts) > 1:
            return self._resolve([self._scan([part]) for part in parts])
        df = self._scan(parts)
        return self._combine(df) if len(parts) > 1 else df

    def superseded(self) -> list[str]:
        """Return the directories that only older versions reference.

        A retention job may delete their contents. It must keep the directories themselves, because
        their names record which loads have been merged.
        """
        superseded_parts = set(self._parts.values()).difference(self._current_parts())
        return sorted(map(self._folder, superseded_parts))

    def _current_parts(self) -> list[_Part]:
        """Return the parts that together cover each load exactly once, newest first."""
        parts, last = [], self.version
        while last:
            parts.append(self._parts[last])
            last = parts[-1].first - 1
        return parts

    def _folder(self, part: _Part) -> str:
        return f"{self._path}/{part.first:08d}-{part.last:08d}-{part.load}"

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*map(self._folder, parts))
