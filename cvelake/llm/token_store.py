"""Store a corpus in Parquet as one contiguous sequence of token ids with random access.

`tokens/` has one row per document, with its ids in an array column, sharded by ascending `doc_id`.
`shards/` has one row per shard, with its global token offset. Small pages and the Parquet page index
let lookups by document or token position skip most of a row group, and column pruning avoids
reading `token_ids` unless it is selected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from cvelake.llm.arrays import flatten_lists, iter_slices_by_bytes
from cvelake.llm.corpus import select_id_and_text, use_write_conf
from cvelake.llm.encoding import BATCH_BYTES, BatchEncoder, make_encoder_loader
from cvelake.operators.sizing import shuffle_partitions
from cvelake.session import with_settings

_LOCATION_SCHEMA = "doc_id long, shard int, first_in_shard long, end_in_shard long"
_TOKENS_SCHEMA = f"{_LOCATION_SCHEMA}, token_ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long, shard_documents long"
_ENCODING_OPTIONS = {
    "dictionary": {
        "parquet.enable.dictionary": "true",
        "parquet.dictionary.page.size": str(4 << 20),
    },
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings for the token ids.

    `encoding` is `dictionary` or `delta`, and `shards` defaults to the session's shuffle partition count.
    `flat_lists` writes the ids as a single repeated field, Parquet's legacy two-level list format. This is
    cheaper to write than the three-level format, which wraps every id in a group.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    shards: int | None = None
    flat_lists: bool = True

    def options(self) -> dict[str, str]:
        if self.encoding not in _ENCODING_OPTIONS:
            raise ValueError(
                f"the encoding must be one of {sorted(_ENCODING_OPTIONS)}, not {self.encoding!r}"
            )
        return _ENCODING_OPTIONS[self.encoding] | {
            "compression": "zstd",
            # Higher compression levels gain little on bit-packed ids, and no reader uses the size statistics.
            "parquet.compression.codec.zstd.level": "1",
            "parquet.size.statistics.enabled": "false",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            # Each row is a whole document, so page sizes must be checked far more often than by default.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
            # Page skipping works on row ranges, so the narrow filter columns also need few rows per page.
            "parquet.page.row.count.limit": "128",
        }


@dataclass(frozen=True)
class TokenStore:
    """A Parquet token store in the directory `path`."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int = 0,
        layout: StorageLayout = StorageLayout(),
    ) -> "TokenStore":
        """Tokenize each document and write its ids followed by `end_id`. Fails if the store already exists.

        Null and empty texts are stored as just `end_id`. Null document ids sort first, and rows with
        the same id are ordered by text hash.
        """
        keyed_df = select_id_and_text(documents).withColumn(
            "text_hash", F.xxhash64("text")
        )
        partitioned_df = keyed_df.repartitionByRange(
            layout.shards or shuffle_partitions(documents), "doc_id", "text_hash"
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "doc_id", "text_hash"
        ).withColumn("shard", F.spark_partition_id())
        encode = partial(
            _encode_shard,
            encoder=make_encoder_loader(self.spark, tokenizer_path),
            end_id=end_id,
        )
        schema = StructType.fromDDL(_LOCATION_SCHEMA).add(
            "token_ids", ArrayType(IntegerType(), containsNull=False)
        )
        list_format_conf = {
            "spark.sql.parquet.writeLegacyFormat": str(layout.flat_lists).lower()
        }
        with use_write_conf(self.spark), with_settings(self.spark, list_format_conf):
            sorted_df.mapInArrow(encode, schema).write.options(
                **layout.options()
            ).parquet(f"{self.path}/tokens")
        self._write_shards()
        return self

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `token_ids`. Filters on `doc_id` are pushed down to the page index."""
        return self._placed(self._tokens())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the same columns as `documents`, sliced to the global token range `[start, end)`."""
        overlapping_shards_df = self.shards().filter(
            f"shard_start < {end} AND shard_start + shard_tokens > {start}"
        )
        shard_bounds_df = overlapping_shards_df.selectExpr(
            "min(struct(shard, shard_start))", "max(struct(shard, shard_start))"
        )
        first_shard, last_shard = shard_bounds_df.first()
        if first_shard is None or end <= start:
            return self.documents().filter("false")
        tokens_df = self._tokens().filter(
            f"(shard > {first_shard.shard} OR shard = {first_shard.shard} AND end_in_shard > {start - first_shard.shard_start}) AND "
            f"(shard < {last_shard.shard} OR shard = {last_shard.shard} AND first_in_shard < {end - last_shard.shard_start})"
        )
        slice_start = f"greatest({start} - start, 0)"
        slice_end = f"least({end} - start, n_tokens)"
        return self._placed(tokens_df).selectExpr(
            "doc_id",
            f"start + {slice_start} AS start",
            f"{slice_end} - {slice_start} AS n_tokens",
            f"slice(token_ids, int({slice_start}) + 1, int({slice_end} - {slice_start})) AS token_ids",
        )

    def shards(self) -> DataFrame:
        """Return each shard's global start offset, token count and document count."""
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.path}/shards")

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        """Convert shard-relative offsets to global token positions.

        The broadcast table has one row per file, so it is smaller than the file listing Spark already holds.
        """
        return tokens_df.join(F.broadcast(self.shards()), "shard").selectExpr(
            "doc_id",
            "shard_start + first_in_shard AS start",
            "end_in_shard - first_in_shard AS n_tokens",
            "token_ids",
        )

    def _write_shards(self) -> None:
        """Write the shard index. It is written last, so its absence indicates an incomplete store.

        The unpartitioned window processes only one row per file.
        """
        shard_sizes_df = (
            self._tokens()
            .groupBy("shard")
            .agg(F.max("end_in_shard").alias("tokens"), F.count("*").alias("rows"))
        )
        start_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
        shard_index_df = shard_sizes_df.select("shard", start_offset, "tokens", "rows")
        shard_index_df.toDF(
            "shard", "shard_start", "shard_tokens", "shard_documents"
        ).write.parquet(f"{self.path}/shards")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], BatchEncoder], end_id: int
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["text"], BATCH_BYTES):
            token_ids = encoder().ids(batch["text"][row_slice], end_id)
            offsets = tokens_written + flatten_lists(token_ids)[1]
            tokens_written = offsets[-1]
            key_columns = {name: batch[name][row_slice] for name in ("doc_id", "shard")}
            yield pa.record_batch(
                key_columns
                | {
                    "first_in_shard": offsets[:-1],
                    "end_in_shard": offsets[1:],
                    "token_ids": token_ids,
                }
            )
