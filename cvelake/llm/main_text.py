"""Main-content extraction from raw web pages using tag-path ratios, in a single pass with no shuffle.

`html_blocks` splits a page into blocks and `tag_paths` scores them. Blocks that reach a threshold are content.
The operators read `page_id`, `url` and `html` and ignore all other columns. Rows are processed independently,
including duplicates and rows with a null id or url. Empty input produces empty output. Each page must fit
in a single task's memory.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.llm.arrays import to_list_array, lengths_to_offsets, iter_slices_by_bytes
from cvelake.llm.corpus import sanitize_text
from cvelake.llm.html_blocks import parse_blocks
from cvelake.llm.tag_paths import score_blocks

# Minimum score for a tag path to count as content, as a fraction of the page's highest score.
CONTENT_SCORE_THRESHOLD = 0.5

_BATCH_BYTES = 2 << 20


def extract_main_text(
    pages: DataFrame, threshold: float = CONTENT_SCORE_THRESHOLD
) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` (one content block per line) and its length, `n_chars`.

    Character references are decoded and whitespace within a block is collapsed to a single space. `br` ends
    a block. The text is empty if the HTML is null or contains only boilerplate such as menus and ads.
    """
    content_blocks = F.filter("blocks", lambda block: block["score"] >= threshold)
    texts_df = _parse_and_score_pages(pages).select(
        "page_id", "url", F.array_join(content_blocks["text"], "\n").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def get_scored_blocks(pages: DataFrame) -> DataFrame:
    """Return every block with its zero-based `position`, `tag_path`, `text` and `score`, for debugging extraction."""
    blocks_df = _parse_and_score_pages(pages).selectExpr(
        "page_id", "url", "posexplode(blocks) AS (position, block)"
    )
    return blocks_df.select("page_id", "url", "position", "block.*")


def _parse_and_score_pages(pages: DataFrame) -> DataFrame:
    html_df = pages.select(
        F.col("page_id").cast("long"), "url", sanitize_text("html").alias("html")
    )
    schema = "page_id long, url string, blocks array<struct<tag_path string, text string, score double>>"
    return html_df.mapInArrow(_score_page_batches, schema)


def _score_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["html"], _BATCH_BYTES):
            tag_paths = []
            texts = []
            scores = []
            block_counts = []
            for html in batch["html"][row_slice].to_pylist():
                elements, blocks = parse_blocks(
                    html.removeprefix("\N{BYTE ORDER MARK}")
                )
                paths, block_scores = score_blocks(elements, blocks)
                path_strings = {path: path.spelt() for path in set(paths)}
                tag_paths += map(path_strings.get, paths)
                texts += (block.text for block in blocks)
                scores += block_scores
                block_counts.append(len(blocks))
            fields = (
                pa.array(tag_paths, pa.string()),
                pa.array(texts, pa.string()),
                pa.array(scores, pa.float64()),
            )
            blocks_array = to_list_array(
                pa.StructArray.from_arrays(fields, ["tag_path", "text", "score"]),
                lengths_to_offsets(block_counts),
            )
            yield batch[row_slice].select(["page_id", "url"]).append_column(
                "blocks", blocks_array
            )
