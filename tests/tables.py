"""Helpers for building small test tables from dicts. Columns omitted from a row are null."""

import json
import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cvelake.schemas import TableSpec

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,1)": pa.decimal128(3, 1),
}


def create_df(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(spec, rows))


def write_rows(snapshot_dir: Path, spec: TableSpec, rows: list[dict]) -> None:
    """Append a Parquet file to a snapshot table, with a later modification time than its existing files."""
    table_dir = snapshot_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number:03d}.parquet"
    pq.write_table(_to_arrow_table(spec, rows), path)
    mtime = datetime(2025, 1, 1).timestamp() + part_number
    os.utime(path, (mtime, mtime))


def read_rows(snapshot_dir: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(f"{snapshot_dir}/{spec.name}.parquet").to_pylist()


def evaluate_expression(
    spark: SparkSession, expression: str, texts: list[str | None]
) -> list:
    """Evaluate a SQL expression over a `text` column and return one result per value in `texts`."""
    return [
        row[0] for row in create_text_df(spark, texts).selectExpr(expression).collect()
    ]


def create_text_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))


def make_rating(
    source: str = "lab@a.example",
    version: str = "CVSS 3.1",
    vector: str = "AV:N",
    **overrides: str,
) -> dict:
    return (
        dict(
            score="7.5",
            version=version,
            severity="HIGH",
            vector=vector,
            source_identifier=source,
        )
        | overrides
    )


def record(
    cve_id: str | None,
    *products: tuple[str, str],
    ratings: list[dict] | None = None,
    **overrides,
) -> dict:
    """Build a synthetic record that passes cleaning unless `overrides` makes it invalid."""
    return (
        dict(
            cve_id=cve_id,
            title=f"Flaw {cve_id}",
            published_date="May 1, 2024",
            last_modified="2024-06-01",
            affected_products=json.dumps(
                [dict(vendor=vendor, product=product) for vendor, product in products]
            ),
            cvss_scores=json.dumps([make_rating()] if ratings is None else ratings),
            loaded_at=datetime(2024, 7, 1),
        )
        | overrides
    )


def make_silver_row(cve_id: str, *products: tuple[str, str], **overrides) -> dict:
    """Build a synthetic silver row."""
    dates = dict(
        published_date=datetime(2024, 5, 1), last_modified=datetime(2024, 6, 1)
    )
    return record(cve_id, *products, **dates | overrides)


def add_record_metadata(*records: dict) -> list[dict]:
    return [
        row | dict(record_id=record_id, scraped_at=datetime(2024, 7, 1))
        for record_id, row in enumerate(records, 1)
    ]


def _to_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in spec.required.items()}),
    )
