"""Versioned directories with a write-then-publish commit protocol.

Every write goes to a new numbered directory and becomes visible only once it has a commit marker in
`_published`. A failed write therefore changes nothing, readers never see a partial load, and a table
can be overwritten by a query that reads from it. Nothing is deleted: superseded loads are left to the
storage retention policy. A load that would supersede, or be superseded by, a concurrent load is rejected.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from cvelake.errors import ConflictError
from cvelake.functions.sql import columns
from cvelake.sources import files

_MARKER_DIR = "_published"


@dataclass(frozen=True)
class Load:
    """A single write. Its mode is `append`, `replace` (full overwrite) or `revise` (merge by key)."""

    number: int
    mode: str
    attempt: str
    tag: str

    @property
    def name(self) -> str:
        return f"{self.number:06d}_{self.mode}_{self.attempt}_{self.tag}"

    @classmethod
    def from_name(cls, name: str) -> "Load":
        number, mode, attempt, tag = name.split("_", 3)
        return cls(int(number), mode, attempt, tag)


@dataclass(frozen=True)
class VersionedDirectory:
    """The loads of one table, view or export. If `until` is set, loads with a higher number are ignored."""

    spark: SparkSession
    path: str
    until: int | None = None

    def create(self) -> None:
        files.make_dirs(self.spark, f"{self.path}/{_MARKER_DIR}")

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{_MARKER_DIR}")

    def published(self) -> list[Load]:
        """Return all published loads, oldest first.

        A replacement or revision sorts before appends with the same number, because it does not include their rows.
        """
        loads = map(
            Load.from_name, files.list_dir(self.spark, f"{self.path}/{_MARKER_DIR}")
        )
        visible_loads = (
            load for load in loads if self.until is None or load.number <= self.until
        )
        return sorted(
            visible_loads,
            key=lambda load: (load.number, load.mode == "append", load.attempt),
        )

    def last_number(self) -> int:
        return max((load.number for load in self.published()), default=0)

    def current(self) -> list[Load]:
        """Return the latest replacement or revision and all subsequent appends."""
        loads = self.published()
        start = max(
            (index for index, load in enumerate(loads) if load.mode != "append"),
            default=0,
        )
        return loads[start:]

    def current_paths(self) -> list[str]:
        """Return the paths of the current loads, or `path` itself for an externally written file or directory."""
        return (
            [self.path_of(load) for load in self.current()]
            if self.exists()
            else [self.path]
        )

    def next_load(self, mode: str, tag: str = "load") -> Load:
        return Load(self.last_number() + 1, mode, uuid.uuid4().hex[:8], tag)

    def path_of(self, load: Load) -> str:
        return f"{self.path}/{load.name}"

    def parts_of(self, revision: Load) -> dict[str, str | None]:
        """Read a revision's manifest, which maps each part name to its relative path, or to None if it is empty."""
        return json.loads(files.read_text(self.spark, f"{self.path_of(revision)}.json"))

    def list_parts(self, revision: Load, manifest: Mapping[str, str | None]) -> None:
        files.write_text(
            self.spark, f"{self.path_of(revision)}.json", json.dumps(manifest, indent=0)
        )

    def publish(self, load: Load) -> None:
        for other in self.published():
            supersedes_other = load.mode != "append" and other.number >= load.number
            if (
                supersedes_other
                or other.mode != "append"
                and other.number > load.number
            ):
                raise ConflictError(
                    f"{self.path} got the load {other.name} while {load.name} was being written"
                )
        files.touch(self.spark, f"{self.path}/{_MARKER_DIR}/{load.name}")


def write_and_count(
    df: DataFrame, path: str, file_format: str = "parquet", **options
) -> int:
    """Write `df` to a new directory and return the row count observed during the write."""
    observation = Observation()
    df.observe(observation, *columns(rows="count(*)")).write.save(
        path, file_format, **options
    )
    return observation.get["rows"]
