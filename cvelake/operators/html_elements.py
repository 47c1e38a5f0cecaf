"""Parse HTML into arrays of elements and text nodes, in document order, for querying with SQL expressions.

Python only matches start tags with end tags and decodes entities; every extraction rule is a
Spark expression over the result (see `functions.markup`).
"""

import re
from collections.abc import Iterator
from html import unescape
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cvelake.functions.text import WHITESPACE_CHARS

_PAGES_PER_BATCH = 500

# Maps element struct fields to HTML attribute names.
_ATTRIBUTES = {"id": "id", "href": "href", "value": "value", "masked": "data-cfemail"}
_TAG_FIELDS = ("tag", "classes", *_ATTRIBUTES)
_SPAN_FIELDS = ("position", "last_position", "first_text", "last_text")

# HTML void elements, which cannot have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags and text nodes are captured; comments, scripts, styles and declarations produce empty tokens.
_ANY_TAG = (
    r"""<(?:/|(?!script\b|style\b))[a-z](?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>?"""
)
_ANY_TEXT = r"(?:[^<]++|<(?![!?]|/?[a-z]))++"
_IGNORED_MARKUP = r"<!--.*?(?:-->|\Z)|<script.*?(?:</script\s*>|\Z)|<style.*?(?:</style\s*>|\Z)|<[^>]*+>?"
_TOKEN = re.compile(rf"(?ais)\s*+(?:({_ANY_TAG}|{_ANY_TEXT})|{_IGNORED_MARKUP}|\Z)")

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")


def with_elements(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with `elements` and `texts` (the trimmed text nodes).

    Each element has a `tag`, space-padded `classes` and selected attributes. Its descendants are the
    elements after its `position` up to `last_position`, and the text nodes from `first_text` to `last_text`.
    """
    fields = [f"{name} string" for name in _TAG_FIELDS] + [
        f"{name} int" for name in _SPAN_FIELDS
    ]
    new_cols = [
        f"cast(NULL AS array<struct<{', '.join(fields)}>>) AS elements",
        "cast(NULL AS array<string>) AS texts",
    ]
    return pages.mapInArrow(
        _parse_html_batches, pages.selectExpr("*", *new_cols).drop("html").schema
    )


def _parse_html_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_PAGES_PER_BATCH):
            elements, texts = _build_elements(
                [_TOKEN.findall(page) for page in chunk["html"].to_pylist()]
            )
            yield chunk.append_column("elements", elements).append_column(
                "texts", texts
            ).drop_columns("html")


def _build_elements(page_tokens: list[list[str]]) -> tuple[pa.Array, pa.Array]:
    """Build the element and text arrays. Pages share most of their markup, so each distinct token is parsed once."""
    tokens = pa.array(page_tokens, pa.list_(pa.string())).flatten().dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    page_offsets = np.cumsum([0, *map(len, page_tokens)])
    tags, texts, start_tags, end_tags = zip(
        *map(_parse_token, tokens.dictionary.to_pylist())
    )
    tags, texts = pa.array(
        tags, pa.struct(dict.fromkeys(_TAG_FIELDS, pa.string()))
    ), pa.array(texts, pa.string())
    is_element, is_text = (
        np.asarray(values.is_valid())[token_ids] for values in (tags, texts)
    )
    element_offsets, text_offsets = (
        np.cumsum(np.append(0, mask), dtype=np.int32) for mask in (is_element, is_text)
    )

    starts = np.flatnonzero(is_element)
    ends = _find_content_ends(
        np.array(start_tags, object)[token_ids].tolist(),
        np.array(end_tags, object)[token_ids].tolist(),
        page_offsets,
    )[starts]
    page_starts = np.repeat(page_offsets[:-1], np.diff(element_offsets[page_offsets]))
    spans = [
        position - offsets[page_starts]
        for offsets in (element_offsets, text_offsets)
        for position in (offsets[starts] + 1, offsets[ends])
    ]
    elements = pa.StructArray.from_arrays(
        [*tags.take(token_ids[starts]).flatten(), *spans], _TAG_FIELDS + _SPAN_FIELDS
    )
    return (
        pa.ListArray.from_arrays(element_offsets[page_offsets], elements),
        pa.ListArray.from_arrays(
            text_offsets[page_offsets], texts.take(token_ids[is_text])
        ),
    )


def _find_content_ends(
    start_tags: list[str | None], end_tags: list[str | None], page_offsets: np.ndarray
) -> np.ndarray:
    """Return each token's content end index. End tags also close nested open tags; unmatched ones are ignored."""
    ends = list(range(1, len(start_tags) + 1))
    for page_start, page_end in pairwise(page_offsets.tolist()):
        tag_stack, index_stack = [], []
        for i in range(page_start, page_end):
            if start_tags[i]:
                tag_stack.append(start_tags[i])
                index_stack.append(i)
                ends[i] = page_end
            elif end_tags[i] and end_tags[i] in tag_stack:
                while tag_stack.pop() != end_tags[i]:
                    ends[index_stack.pop()] = i
                ends[index_stack.pop()] = i
    return np.array(ends)


def _parse_token(token: str) -> tuple[tuple | None, str | None, str | None, str | None]:
    """Parse a token into (element, text, opened tag, closed tag), with None for parts that don't apply."""
    tag_match = _TAG.match(token)
    if not tag_match:
        return None, unescape(token).strip(WHITESPACE_CHARS) or None, None, None
    tag = tag_match[2].lower()
    if tag_match[1]:
        return None, None, None, tag
    attrs = {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(token, tag_match.end())
    }
    element = (
        tag,
        f" {' '.join(attrs.get('class', '').split())} ",
        *map(attrs.get, _ATTRIBUTES.values()),
    )
    return (
        element,
        None,
        (None if tag in _VOID_TAGS or token.endswith("/>") else tag),
        None,
    )
