"""Publish relations as plain Parquet directories, with a DDL script that gives them stable names in any Spark SQL tool."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cvelake.functions.sql import literal
from cvelake.operators.parallel import side_by_side
from cvelake.sources import files
from cvelake.sources.loads import VersionedDirectory, write_and_count

CATALOG_SCRIPT_NAME = "catalog.sql"


@dataclass(frozen=True)
class Catalog:
    """A versioned catalog. Each publish adds a version under `<location>/editions` and points `catalog.sql` at it.

    Data is never moved, so a table always resolves to one complete version, however it is accessed.
    """

    spark: SparkSession
    location: str

    def locations(self) -> dict[str, str]:
        """Return the directory of each relation in the latest version."""
        return {
            name: f"{self._editions.path}/{relative_path}"
            for name, relative_path in self._parts().items()
        }

    def has(self, name: str) -> bool:
        return name in self._parts()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.locations()[name])

    def replace(
        self, relations: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, int]:
        """Atomically replace `relations` and return their row counts. Other relations are unchanged.

        If any write fails, nothing is published.
        """
        version = self._editions.next_load("revise")

        def write_relation(name: str) -> int:
            return write_and_count(
                relations[name](), f"{self._editions.path_of(version)}/{name}"
            )

        row_counts = side_by_side(
            self.spark, *(partial(write_relation, name) for name in relations)
        )
        self._editions.list_parts(
            version,
            self._parts() | {name: f"{version.name}/{name}" for name in relations},
        )
        self._editions.publish(version)
        self.update_script()
        return dict(zip(relations, row_counts))

    def statements(self) -> list[str]:
        """Return DDL that registers each relation as a table, or points an existing table at the latest version."""
        paths = {
            name: literal(files.qualify_path(self.spark, path))
            for name, path in sorted(self.locations().items())
        }
        templates = (
            "CREATE TABLE IF NOT EXISTS {} USING parquet LOCATION {}",
            "ALTER TABLE {} SET LOCATION {}",
        )
        return [
            template.format(name, path)
            for name, path in paths.items()
            for template in templates
        ]

    def update_script(self) -> None:
        """Update `catalog.sql` to the latest version, archiving the previous script under `editions`."""
        path = f"{self.location}/{CATALOG_SCRIPT_NAME}"
        script = "".join(f"{statement};\n" for statement in self.statements())
        if files.exists(self.spark, path):
            if files.read_text(self.spark, path) == script:
                return
            files.rename(
                self.spark,
                path,
                f"{self._editions.path}/superseded-{uuid.uuid4().hex}.sql",
            )
        files.write_text(self.spark, path, script)

    @property
    def _editions(self) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{self.location}/editions")

    def _parts(self) -> dict[str, str]:
        versions = self._editions.current()
        return self._editions.parts_of(versions[-1]) if versions else {}
