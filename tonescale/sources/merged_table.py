"""A merge-on-read Parquet table with idempotent writes whose cost is proportional to the change size."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tonescale.execution import create_local_df
from tonescale.sources import files

_PARTS_PER_COMPACTION = 10


class Part(NamedTuple):
    """Changes with sequence numbers in [`first`, `end`). `change` is the change ID, or empty if compacted."""

    first: int
    end: int
    change: str

    @classmethod
    def parse(cls, name: str) -> "Part":
        first, end, change_id = name.removeprefix("part-").split("-", 2)
        return cls(int(first), int(end), change_id)

    @property
    def name(self) -> str:
        return f"part-{self.first}-{self.end}-{self.change}"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A single-writer table that appends changes and merges them at read time.

    `combine` merges rows and must give the same result on partially merged input. Each change is written
    as a separate part and then committed with a marker file, so a partial write is invisible to readers
    and safe to retry. Similarly sized parts are compacted ten or more at a time, so write amplification
    is logarithmic. Parts superseded by compaction are retained for in-flight readers.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the table as of the latest commit, or an empty DataFrame if there are no commits."""
        return self._merged(_get_active_parts(self._parts()))

    def add(self, change_id: str, df: DataFrame) -> bool:
        """Merge `df` into the table, or return False if `change_id` has already been committed."""
        parts = self._parts()
        if any(part.change == change_id for part in parts):
            return False
        sequence_number = max((part.end for part in parts), default=0)
        new_part = Part(sequence_number, sequence_number + 1, change_id)
        self._commit(new_part, self.combine(df))
        self._compact([*_get_active_parts(parts), new_part])
        return True

    def obsolete_folders(self) -> list[str]:
        """List directories superseded by compaction, which can be deleted once in-flight reads finish."""
        parts = self._parts()
        return [
            self._folder(part)
            for part in sorted(set(parts) - set(_get_active_parts(parts)))
        ]

    def _compact(self, active_parts: list[Part]) -> None:
        """Compact parts starting at the oldest one that is at most twice the total size of all newer parts."""
        if len(active_parts) < _PARTS_PER_COMPACTION:
            return
        sizes = [
            files.total_bytes(self.spark, self._folder(part)) for part in active_parts
        ]
        for start in range(len(active_parts) - _PARTS_PER_COMPACTION + 1):
            if sizes[start] <= 2 * sum(sizes[start + 1 :]):
                self._commit(
                    Part(active_parts[start].first, active_parts[-1].end, ""),
                    self._merged(active_parts[start:]),
                )
                return

    def _commit(self, part: Part, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._folder(part))
        files.touch(self.spark, f"{self.path}/_committed/{part.name}")

    def _merged(self, parts: list[Part]) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*map(self._folder, parts))
        return self.combine(df) if len(parts) > 1 else df

    def _parts(self) -> list[Part]:
        return list(
            map(
                Part.parse,
                files.list_names_with_prefix(
                    self.spark, f"{self.path}/_committed", "part-"
                ),
            )
        )

    def _folder(self, part: Part) -> str:
        return f"{self.path}/{part.name}"


def _get_active_parts(parts: list[Part]) -> list[Part]:
    """Return the parts that have not been superseded by compaction, oldest first."""
    active_parts: list[Part] = []
    for part in sorted(parts, key=lambda part: (part.first, -part.end)):
        if not active_parts or part.first == active_parts[-1].end:
            active_parts.append(part)
    return active_parts
