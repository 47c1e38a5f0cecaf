"""A read-only snapshot directory that stores each table as a `<name>.parquet` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cvelake.schemas import STRING, TableSpec, to_ddl
from cvelake.sources import files


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    def path_of(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table with its declared schema, which avoids schema inference from the Parquet footers."""
        return self.spark.read.schema(to_ddl(spec.required)).parquet(self.path_of(spec))

    def read_staged(self, spec: TableSpec) -> DataFrame:
        """Read a gold table's staged rows from `staged_gold`, which holds a full star schema awaiting validation."""
        staged_df = self.read(
            TableSpec("landing", "staged_gold", dict(table_name=STRING) | spec.required)
        )
        return staged_df.filter(f"table_name = 'staged_{spec.name}'").drop("table_name")

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream with its declared schema, oldest file first."""
        reader = self.spark.readStream.schema(to_ddl(spec.required))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{spec.name}}}.parquet")

    def stored_columns(self, spec: TableSpec) -> list[str] | None:
        """Return the columns actually present in the files, or None if the table is missing."""
        path = self.path_of(spec)
        return (
            self.spark.read.parquet(path).columns
            if files.exists(self.spark, path)
            else None
        )
