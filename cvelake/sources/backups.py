"""CSV backups of scraped records."""

from pyspark.sql import DataFrame, SparkSession

from cvelake.functions.sql import columns, case_when, alias_expressions
from cvelake.operators.skew import salted_join
from cvelake.operators.staging import stage_table
from cvelake.schemas import LIST_FIELDS, RECORD_FIELDS, STRING, to_ddl
from cvelake.sources.csv_blocks import split_into_blocks, split_records
from cvelake.sources.csv_files import read_csv, write_csv
from cvelake.sources.loads import VersionedDirectory

_RECORD_DDL = to_ddl(dict.fromkeys(RECORD_FIELDS, STRING))


def write_backup(records: DataFrame, location: str) -> None:
    """Write all records to a CSV backup. Nulls in JSON columns are written as `[]`."""
    filled = (
        records.selectExpr(*RECORD_FIELDS).fillna("[]", list(LIST_FIELDS)).fillna("")
    )
    write_csv(filled, location, quote_all=True)


def read_backup(spark: SparkSession, location: str) -> DataFrame:
    """Read a backup written by `write_backup`. Use `recover_records` for external files."""
    return read_csv(spark, location, _RECORD_DDL, lineSep="\n").fillna("")


def is_managed_backup(spark: SparkSession, location: str) -> bool:
    return VersionedDirectory(spark, location).exists()


def read_backup_in_order(spark: SparkSession, location: str) -> DataFrame:
    """Read a backup, adding `file_name` and a `position` that increases within each file."""
    metadata_exprs = (
        "input_file_name() AS file_name",
        "monotonically_increasing_id() AS position",
    )
    return read_backup(spark, location).selectExpr("*", *metadata_exprs)


def read_landing_backup_blocks(data_files: DataFrame) -> DataFrame:
    """Split the backup files in the landing directory into CSV blocks."""
    return split_into_blocks(
        data_files.filter(
            "startswith(file_name, 'backup-') AND endswith(file_name, '.csv')"
        )
    )


def recover_records(blocks: DataFrame) -> DataFrame:
    """Parse records from the CSV blocks of possibly legacy or malformed backups, adding `file_name` and `position`.

    Each file has its own header, where `source` is accepted as an alias of `source_identifier` and
    the last occurrence of a duplicate column name is used. Blank lines are skipped and short records
    are padded with nulls. A record with more fields than the header has `problem` set to `bad_line`,
    and a file that isn't valid UTF-8 produces a single row with `unreadable_file`.
    """
    records = stage_table(split_records(blocks))
    headers = records.groupBy("file_name").agg(
        *columns(header_at="min(position)", names="min_by(fields, position)")
    )
    renamed_expr = (
        "transform(names, name -> if(name = 'source', 'source_identifier', name))"
    )
    header_expr = f"if(array_contains(names, 'source_identifier'), names, {renamed_expr}) AS header"
    with_header = salted_join(
        records,
        stage_table(headers.selectExpr("* EXCEPT (names)", header_expr)),
        "file_name",
        "position",
    )
    data_rows = with_header.filter("position > header_at OR fields IS NULL")
    problem_expr = case_when(
        dict(unreadable_file="fields IS NULL", bad_line="size(fields) > size(header)")
    )
    with_reversed_keys = data_rows.selectExpr(
        "*",
        *alias_expressions(
            problem=problem_expr, keys="reverse(slice(header, 1, array_size(fields)))"
        ),
    )
    field_exprs = {
        name: f"element_at(fields, -int(nullif(array_position(keys, '{name}'), 0)))"
        for name in RECORD_FIELDS
    }
    return with_reversed_keys.selectExpr(
        "file_name", "position", "problem", *alias_expressions(**field_exprs)
    ).fillna("[]", list(LIST_FIELDS))
