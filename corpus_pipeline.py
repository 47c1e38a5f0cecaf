"""Clean raw documents and pack them into training sequences: `python corpus_pipeline.py TABLES OUTPUT`.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of input tables.
Every stage but the last preserves the schema of `docs`. Null text is treated as empty, and an empty
input produces an empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cvelake.llm import jaccard_join, packing, quality, suffix_dedup, toxicity
from cvelake.llm.corpus import materialize_with_cleanup
from cvelake.llm.encoding import get_tokenizer_path
from cvelake.llm.queries import WORD_TOKENIZER, read_table, fit_toxicity_chain
from cvelake.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the labelled `documents` table.

    A row is kept if there are no labels or its text has no words.
    """
    return toxicity.drop_toxic(
        docs, fit_toxicity_chain(read_table(spark, sf_dir, "documents"), sf_dir)
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive, incompressible and symbol-heavy documents, including null and empty ones."""
    return quality.drop_low_quality(docs, quality.fit_compression_bands(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one. Rows with a null id or no words are all kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each long passage and recompute `n_chars`.

    Documents left empty are dropped. Null ids sort first. Duplicate rows count as one document,
    so they are not deduplicated against each other.
    """
    return suffix_dedup.drop_repeats(
        docs, suffix_dedup.PASSAGE_BYTES, length_column="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence.

    Duplicate rows and null ids are packed like any other row. Empty text yields one chunk containing
    only the end-of-sequence token.
    """
    return packing.pack_chunks(
        packing.split_into_chunks(
            docs, get_tokenizer_path(WORD_TOKENIZER), checksums=True
        )
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared directory for the next stage.

    Only stage outputs are retained; a stage's intermediate tables are deleted when it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    options = parser.parse_args(argv)
    packing.assemble_sequences(run(build_session(), options.tables)).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
