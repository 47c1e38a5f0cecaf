"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Column names that the operators also use internally, for testing name collisions.
CLASHING_COLUMNS = [
    *(
        "start",
        "length",
        "row",
        "spans",
        "cut",
        "cell",
        "labels",
        "text_hash",
        "text_key",
        "shard",
        "token_ids",
    ),
    *(
        "kept",
        "toxic",
        "score",
        "n_tokens",
        "class_id",
        "offset",
        "rank",
        "digest",
        "page",
        "vector",
        "id",
    ),
]


def generate_text(seed, num_words):
    """Generate synthetic words with a skewed frequency distribution, split into sentences and lines."""
    rng = random.Random(seed)
    syllables = [
        "th",
        "an",
        "er",
        "on",
        "re",
        "ing",
        "sh",
        "ou",
        "ble",
        "ti",
        "ea",
        "nd",
        "ly",
        "ö",
        "ción",
        "st",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 3, 4])))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\n",
    "x",
    "It's  two spaces,\ttabs\r\nand   trailing ones  ",
    "no  break  em　 wide\u0085 next  \n line \x1c \x00 nul",
    "before<|endoftext|>after <|endoftext|> <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "Wow! Yes !  ! ! \n! they'll 've 12345 67.89",
    "ΣΟΦΟΣ İstanbul é ́a 漢字かな 👩‍👩‍👧 \U0001e6c0\U00011de0",
    "a" * 5000,
    "ha " * 900 + "=" * 77 + " " * 33 + "...." * 9,
    generate_text(1, 9000),
]
# Includes a duplicate row, an ID shared by two texts, a null ID and a negative ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, generate_text(2, 90)),
    (50, generate_text(2, 90)),
    (51, generate_text(3, 80)),
    (51, generate_text(4, 80)),
]
EDGE_CASE_ROWS += [(None, generate_text(5, 70)), (-7, generate_text(6, 70))]


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def documents(spark, rows):
    """Create a DataFrame from `(doc_id, text)` rows, with `CLASHING_COLUMNS` added."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def read_snapshot_rows(snapshot, table_name, *columns):
    rows = pq.read_table(
        f"{snapshot}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def to_multiset(rows):
    """Return the rows as a multiset, converting lists to tuples so they are hashable."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def crc32(token_ids):
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
