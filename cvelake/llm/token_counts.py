"""Count tokens per document to budget a training run and find documents that exceed the context length."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.llm.corpus import select_id_and_text
from cvelake.llm.encoding import BATCH_BYTES, make_encoder_loader


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    limit: int = 2048,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `over_limit` for every row, including duplicates and null ids.

    No shuffle is needed, and the Python workers return only token counts. Texts are encoded in batches
    of about `batch_bytes`; longer texts are split across batches at guaranteed token boundaries.
    Null and empty texts have zero bytes and zero tokens.
    """
    load_encoder = make_encoder_loader(
        documents.sparkSession, tokenizer_path, batch_bytes
    )

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(load_encoder().lengths(texts))

    counts_df = select_id_and_text(documents).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count("text").alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
