from pathlib import Path

import pytest

from cvelake.errors import ConflictError, SchemaError
from cvelake.jobs.inventory import build_table_inventory
from cvelake.schemas import BRONZE, DIM_SOURCE, DIM_VENDOR, FACTS, SILVER, VENDOR_TOTALS
from cvelake.sources.snapshot import Snapshot
from cvelake.sources.warehouse import Table, Warehouse
from tests.compare import assert_same_rows, collect_sorted_values
from tests.tables import write_rows


def sources(spark, *ids):
    return spark.createDataFrame(
        [(source_id,) for source_id in ids], "source_id bigint"
    )


def test_write_is_visible_only_after_publish(spark, warehouse):
    table = warehouse[DIM_SOURCE]
    table.append(sources(spark, 1))
    pending_write = table.write(sources(spark, 2, 3), "replace")
    assert (pending_write.count, collect_sorted_values(table.read(), "source_id")) == (
        2,
        [1],
    )
    pending_write.publish()
    table.append(sources(spark, 4))
    assert collect_sorted_values(table.read(), "source_id") == [2, 3, 4]


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, warehouse):
    table = warehouse[DIM_SOURCE]
    original_df = table.replace(sources(spark, 1, 2)).rows
    table.replace(original_df.filter("source_id > 1"))
    assert (
        collect_sorted_values(original_df, "source_id"),
        collect_sorted_values(table.read(), "source_id"),
    ) == ([1, 2], [2])


def test_tagged_append_is_idempotent_after_compaction(spark, warehouse):
    table = warehouse[DIM_SOURCE]
    table.append(sources(spark, 1), tag="batch_1")
    table.compact()
    replayed_write = table.append(sources(spark, 8, 9), tag="batch_1")
    assert (replayed_write.count, collect_sorted_values(table.read(), "source_id")) == (
        1,
        [1],
    )


def test_compaction_fails_on_concurrent_append_without_data_loss(
    spark, warehouse, monkeypatch
):
    table = warehouse[DIM_SOURCE]
    original_read = Table.read
    table.append(sources(spark, 1))

    def read_then_append(self):
        df = original_read(self)
        table.append(sources(spark, 2), tag="batch_2")
        return df

    with monkeypatch.context() as patch, pytest.raises(ConflictError):
        patch.setattr(Table, "read", read_then_append)
        table.compact()
    pending_write = table.write(sources(spark, 3), "append")
    table.compact()
    pending_write.publish()
    assert collect_sorted_values(table.read(), "source_id") == [1, 2, 3]


def test_revise_writes_only_given_rows_and_supersedes_only_earlier_rows(
    spark, warehouse
):
    def create_cves_df(*titles):
        return spark.createDataFrame(
            [(title[0], title) for title in titles], "cve_id string, title string"
        )

    table = warehouse[SILVER]
    table.replace(create_cves_df("a1", "b1", "c1"))
    assert (
        table.revise(create_cves_df("a2"), ids=create_cves_df("a", "b")).publish().count
        == 1
    )
    table.append(create_cves_df("b2", "d1"))
    table.revise(create_cves_df("d2")).publish()
    assert (
        collect_sorted_values(table.read(), "title")
        == collect_sorted_values(table.compact().rows, "title")
        == ["a2", "b2", "c1", "d2"]
    )


def test_upsert_keeps_latest_version_per_key(spark, warehouse):
    table = warehouse[VENDOR_TOTALS]
    for tag, rows in [
        ("first", [("a", 1), ("b", 1)]),
        ("second", [("b", 2), ("c", 2)]),
        ("first", [("a", 9)]),
    ]:
        table.upsert(
            spark.createDataFrame(rows, "vendor_key string, total_cves bigint"), tag
        )
    lookup_keys_df = spark.createDataFrame(
        [("b",), ("b",), ("z",)], "vendor_key string"
    )
    assert collect_sorted_values(
        table.lookup(lookup_keys_df, "total_cves"), "vendor_key", "total_cves"
    ) == [("b", 2)]
    table.compact()
    assert collect_sorted_values(table.read(), "vendor_key", "total_cves") == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]


def test_warehouse_copy_does_not_modify_base_snapshot(spark, tmp_path):
    base_dir = tmp_path / "base"
    write_rows(base_dir, DIM_SOURCE, [dict(source_id=1)])
    original_files = {path: path.read_bytes() for path in base_dir.rglob("part-*")}
    table = Warehouse(spark, str(tmp_path / "copy"), str(base_dir))[DIM_SOURCE]
    table.append(sources(spark, 2))
    assert collect_sorted_values(table.read(), "source_id") == [1, 2]
    table.replace(sources(spark, 3))
    assert collect_sorted_values(table.read(), "source_id") == [3]
    assert {
        path: path.read_bytes() for path in filter(Path.is_file, base_dir.rglob("*"))
    } == original_files


def test_warehouse_copy_splits_facts_by_cvss_family(spark, small_snapshot, tmp_path):
    warehouse_copy = Warehouse(spark, str(tmp_path), small_snapshot)
    assert_same_rows(
        warehouse_copy.read(FACTS), Snapshot(spark, small_snapshot).read(FACTS)
    )


@pytest.mark.parametrize(
    "store",
    [Snapshot, lambda spark, base_dir: Warehouse(spark, f"{base_dir}/copy", base_dir)],
)
def test_schema_error_lists_missing_tables_and_columns(spark, tmp_path, store):
    sources(spark, 1).write.parquet(str(tmp_path / "dim_cvss_source.parquet"))
    error_pattern = "dim_cvss_source lacks the columns source_name, created_at.*dim_vendor is missing"
    with pytest.raises(SchemaError, match=error_pattern):
        build_table_inventory(store(spark, str(tmp_path)), [DIM_SOURCE, DIM_VENDOR])


def test_only_created_tables_exist(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path)).create([BRONZE])
    warehouse.check(BRONZE)
    with pytest.raises(SchemaError, match="silver table cve_cleaned is missing"):
        warehouse.check(BRONZE, SILVER)
