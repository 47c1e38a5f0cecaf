"""CSV reading and writing that round-trips strings losslessly."""

from pyspark.sql import DataFrame, SparkSession

from cvelake.sources.loads import VersionedDirectory, write_and_count

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
# Unless `charToEscapeQuoteEscaping` is set, the reader defaults it to NUL and drops that character.
_CSV_OPTIONS = dict(
    header=True,
    escape='"',
    charToEscapeQuoteEscaping='"',
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)

# Multiline CSV files aren't splittable across tasks, so keep them small.
ROWS_PER_FILE = 100_000


def write_csv(df: DataFrame, location: str, quote_all: bool = False) -> int:
    """Write UTF-8 CSV with a header, replacing the current version at `location`, and return the row count."""
    directory = VersionedDirectory(df.sparkSession, location)
    load = directory.next_load("replace")
    options = _CSV_OPTIONS | dict(quoteAll=quote_all, maxRecordsPerFile=ROWS_PER_FILE)
    row_count = write_and_count(df, directory.path_of(load), "csv", **options)
    directory.publish(load)
    return row_count


def read_csv(
    spark: SparkSession, location: str, schema: str | None = None, **options: str
) -> DataFrame:
    """Read CSV with a header as string columns, from `write_csv` output or any other file or directory."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, **options)
    return reader.csv(
        VersionedDirectory(spark, location).current_paths(), schema=schema
    )
