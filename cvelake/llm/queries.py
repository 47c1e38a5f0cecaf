"""Queries that run each corpus operator with production settings, as functions of `(spark, data_dir)`.

Large operator outputs are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.defaults import utc_now
from cvelake.llm import bpe, packing, suffix_dedup, toxicity, vector_search, warc
from cvelake.llm.alignment import TokenAligner
from cvelake.llm.collocations import get_top_collocations
from cvelake.llm.encoding import replace_ids_with_checksums, get_tokenizer_path
from cvelake.llm.jaccard_join import jaccard_join
from cvelake.llm.main_text import extract_main_text
from cvelake.llm.quality import assess_quality, fit_compression_bands
from cvelake.llm.token_counts import count_tokens
from cvelake.llm.token_store import TokenStore
from cvelake.operators.staging import new_scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Parquet token shards, then read back each document's location and checksum."""
    store = TokenStore(spark, new_scratch_dir(spark))
    store.write(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return replace_ids_with_checksums(store.documents())


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash both the token ids and the decoded text."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    return bpe.encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path, with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier chain on the labelled documents, then score every document."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(documents, fit_toxicity_chain(documents, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding."""
    vectors = vector_search.quantize(read_table(spark, data_dir, "embeddings"))
    return vector_search.top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's checksum and position."""
    chunks = packing.split_into_chunks(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    )
    return packing.pack_chunks(replace_ids_with_checksums(chunks))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the sequence length."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess every document's quality using compression bands fitted to the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return assess_quality(documents, fit_compression_bands(documents))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC transactions, then restore them from the assembled captures."""
    archive_dir = new_scratch_dir(spark)
    warc.write_pages(read_table(spark, data_dir, "pages"), archive_dir, utc_now())
    return warc.restore_pages(
        warc.assemble_captures(warc.read_records(spark, archive_dir)), with_html=False
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each document with all repeated 400-byte substrings removed, and return its deduplicated `text`.

    `text` keeps the first occurrence of each long passage and drops later ones.
    """
    lengths = suffix_dedup.MIN_LENGTH, suffix_dedup.PASSAGE_BYTES
    return suffix_dedup.audit_and_deduplicate(
        read_table(spark, data_dir, "documents"), *lengths
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_bytes - octet_length(text) AS n_later_bytes",
        "text",
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers on every document, weight links by corpus-wide counts, and hash the alignment groups."""

    def hash_groups(groups: Column) -> Column:
        return (
            F.when(groups == "", "")
            .otherwise(F.sha2(groups, 256))
            .alias("groups_sha256")
        )

    documents = read_table(spark, data_dir, "documents")
    aligner = TokenAligner(
        spark, get_tokenizer_path(BYTE_TOKENIZER), get_tokenizer_path(PIECE_TOKENIZER)
    )
    return aligner.align(
        documents, aligner.count_links(documents), show_groups=hash_groups
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language."""
    return get_top_collocations(
        read_table(spark, data_dir, "documents"), per_language=2000
    )


def fit_toxicity_chain(documents: DataFrame, data_dir: str) -> toxicity.ClassifierChain:
    """Fit a classifier chain on the `labels` table that predicts spam first, then toxicity."""
    labels = read_table(documents.sparkSession, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS spam", "toxic"
    )
    return toxicity.fit_chain(documents, labels, ["spam", "toxic"])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
