import hashlib
import json
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cvelake.llm import bpe, queries
from cvelake.llm.encoding import (
    BatchEncoder,
    WordEncodingCache,
    to_id_list_array,
    make_encoder_loader,
    get_tokenizer_path,
)
from cvelake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from cvelake.llm.token_counts import count_tokens
from cvelake.llm.token_store import StorageLayout, TokenStore
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    to_multiset,
    crc32,
    documents,
    generate_text,
    read_snapshot_rows,
)

FRAGMENTS = [
    *" \n\t!a.' 　́Σ1é",
    "  ",
    "'s",
    "aa",
    "the",
    "! ",
    ",",
    "'re.",
    "<|endoftext|>",
    "<|",
    "漢",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
        "".join
    ),
    max_size=6,
)


@pytest.fixture(scope="module")
def tiny_batch_encoders(spark, byte_ids, word_ids):
    """Return `(encoder, reference encode function)` pairs with batches small enough to split texts."""
    return [
        (
            make_encoder_loader(
                spark, get_tokenizer_path(BYTE_TOKENIZER), batch_bytes=9
            )(),
            byte_ids,
        ),
        (
            make_encoder_loader(
                spark, get_tokenizer_path(WORD_TOKENIZER), batch_bytes=9
            )(),
            word_ids,
        ),
        (
            bpe.BpeCodec(
                Path(get_tokenizer_path(BYTE_TOKENIZER)).read_bytes(), batch_bytes=40
            ).encoder,
            byte_ids,
        ),
    ]


@settings(max_examples=150, deadline=None)
@given(TEXTS)
@example(["! a", "!", " b"])
def test_splitting_texts_preserves_token_ids(tiny_batch_encoders, texts):
    for encoder, reference_encode in tiny_batch_encoders:
        expected = [reference_encode(text) for text in texts]
        assert encoder.ids(pa.array(texts, pa.string())).to_pylist() == expected
        assert encoder.lengths(pa.array(texts, pa.string())).tolist() == [
            len(ids) for ids in expected
        ]


@pytest.mark.parametrize("text", ["слово за словом " * 500, "漢字のみの行\n" * 500])
def test_long_non_latin_texts_are_split_into_small_batches(byte_ids, text):
    batches = []

    def encode(words):
        batches.append(words)
        return to_id_list_array(map(byte_ids, words.to_pylist()))

    assert BatchEncoder(encode, True, batch_bytes=100).ids(
        pa.array([text])
    ).to_pylist() == [byte_ids(text)]
    assert len(batches) >= len(text.encode()) // 130


def test_bypassing_pre_tokenizer_preserves_token_ids_across_scripts(spark, byte_ids):
    texts = [f"a{char}b {char}{char} x{char}" for char in map(chr, range(0x530))]
    encoder = make_encoder_loader(spark, get_tokenizer_path(BYTE_TOKENIZER))()
    assert encoder.ids(pa.array(texts)).to_pylist() == list(map(byte_ids, texts))


def test_added_token_is_matched_inside_word(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    path = str(tmp_path / "added.json")
    tokenizer.add_tokens(["zzq"])
    tokenizer.save(path)
    ids = make_encoder_loader(spark, path)().ids(pa.array(["a fizzquiz"])).to_pylist()
    assert (
        ids == [tokenizer.encode("a fizzquiz").ids]
        and tokenizer.token_to_id("zzq") in ids[0]
    )


def test_full_cache_evicts_entries_for_new_words():
    encoded_words = []

    def encode(words):
        encoded_words.extend(words.to_pylist())
        return to_id_list_array([len(word)] for word in words.to_pylist())

    cache = WordEncodingCache(encode, most_ids=2)
    for word in ["a", "bb", "a", "ccc", "ccc", "ccc", "a"]:
        assert cache(pa.array([word])).to_pylist() == [[len(word)]]
    assert encoded_words == ["a", "bb", "ccc", "ccc"]


def test_token_counts_on_edge_cases(spark, word_ids):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS),
        get_tokenizer_path(WORD_TOKENIZER),
        batch_bytes=2000,
    )
    expected_counts = [
        (doc_id, len((text or "").encode()), len(word_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(counts_df.collect()) == to_multiset(
        (*row, row[2] > 2048) for row in expected_counts
    )


def test_token_counts_on_snapshot(spark, small_snapshot, word_ids):
    rows = read_snapshot_rows(small_snapshot, "documents", "doc_id", "text")
    counts_df = queries.token_counts(spark, small_snapshot).select("doc_id", "n_tokens")
    assert dict(counts_df.collect()) == {
        doc_id: len(word_ids(text)) for doc_id, text in rows
    }


def test_token_counts_with_sentencepiece(spark):
    path = get_tokenizer_path("piece_bpe_32k.model")
    reference_tokenizer = SentencePieceProcessor(model_file=path)
    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS), path).select(
        "doc_id", "n_tokens"
    )
    assert to_multiset(counts_df.collect()) == to_multiset(
        (doc_id, len(reference_tokenizer.encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_texts_are_not_split_unless_tokenizer_is_known_to_be_split_safe(
    spark, tmp_path
):
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    reference_tokenizer = Tokenizer.from_file(str(path))
    actual = make_encoder_loader(spark, str(path), batch_bytes=50)().ids(
        pa.array(texts)
    )
    assert actual.to_pylist() == [
        reference_tokenizer.encode(text).ids for text in texts
    ]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, word_ids):
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'6162FF206364') AS text")
    assert count_tokens(
        invalid_utf8_df, get_tokenizer_path(WORD_TOKENIZER)
    ).first().n_tokens == len(word_ids("ab� cd"))


def test_bpe_matches_reference_and_round_trips_on_edge_cases(spark, byte_ids):
    encoded_df = bpe.encode_documents(
        documents(spark, EDGE_CASE_ROWS),
        get_tokenizer_path(BYTE_TOKENIZER),
        with_decoded=True,
    )
    assert to_multiset(encoded_df.collect()) == to_multiset(
        (doc_id, byte_ids(text), text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_bpe_digests_on_snapshot(spark, small_snapshot, byte_ids):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert to_multiset(
        queries.bpe_round_trip(spark, small_snapshot).collect()
    ) == to_multiset(
        (
            doc_id,
            len(byte_ids(text)),
            sha256(",".join(map(str, byte_ids(text)))),
            sha256(text),
        )
        for doc_id, text in read_snapshot_rows(
            small_snapshot, "documents", "doc_id", "text"
        )
    )


def test_bpe_decode_matches_reference_on_malformed_id_lists(spark, byte_ids):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    id_lists = [
        byte_ids("漢字 👩")[:-1],
        byte_ids("漢字")[1:],
        [50256, 99999, 64],
        [],
        None,
        [64, None, -1],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    filtered_id_lists = (
        [token for token in ids or [] if token is not None and token >= 0]
        for ids in id_lists
    )
    expected = Tokenizer.from_file(path).decode_batch(
        list(filtered_id_lists), skip_special_tokens=False
    )
    assert [
        row[0] for row in df.select(bpe.decode_token_ids(spark, path, "ids")).collect()
    ] == expected


def test_bpe_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.BpeCodec(Path(get_tokenizer_path(WORD_TOKENIZER)).read_bytes())


def test_store_orders_snapshot_documents_by_id(spark, small_snapshot, byte_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_snapshot_rows(small_snapshot, "documents", "doc_id", "text")
    ):
        ids = [*byte_ids(text), 0]
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert to_multiset(
        queries.stored_token_ids(spark, small_snapshot).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "encoding, in_file",
    [("dictionary", "PLAIN_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_layout_and_range_reads_on_edge_cases(
    spark, tmp_path, byte_ids, encoding, in_file
):
    rows = [*EDGE_CASE_ROWS, *((100 + i, generate_text(i, 300)) for i in range(150))]
    layout = StorageLayout(
        encoding, row_group_bytes=32 << 10, page_bytes=4 << 10, shards=3
    )
    store = TokenStore(spark, str(tmp_path)).write(
        documents(spark, rows), get_tokenizer_path(BYTE_TOKENIZER), 0, layout
    )

    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert to_multiset(
        (row.doc_id, row.token_ids) for row in stored_rows
    ) == to_multiset((doc_id, [*byte_ids(text), 0]) for doc_id, text in rows)
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *(row.start + row.n_tokens for row in stored_rows[:-1]),
    ]

    token_stream = [token for row in stored_rows for token in row.token_ids]
    for start, end in [
        (5, 6),
        (20_000, len(token_stream) - 9),
        (len(token_stream) - 3, len(token_stream) + 9),
        (7, 7),
    ]:
        range_rows = sorted(
            store.token_range(start, end).collect(), key=lambda row: row.start
        )
        assert [token for row in range_rows for token in row.token_ids] == token_stream[
            start:end
        ]

    footers = [
        pq.ParquetFile(path).metadata
        for path in (tmp_path / "tokens").glob("*.parquet")
    ]
    token_ids_column = footers[0].row_group(0).column(4)
    assert len(footers) == 3 and all(footer.num_row_groups > 1 for footer in footers)
    assert (
        in_file in token_ids_column.encodings
        and token_ids_column.has_offset_index
        and footers[0].row_group(0).column(0).has_column_index
    )


@pytest.mark.parametrize("flat_lists", [True, False])
def test_pyarrow_and_duckdb_read_both_list_formats(
    spark, tmp_path, byte_ids, flat_lists
):
    texts = [generate_text(1, 50), ""]
    layout = StorageLayout(shards=1, flat_lists=flat_lists)
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, list(enumerate(texts))),
        get_tokenizer_path(BYTE_TOKENIZER),
        0,
        layout,
    )
    duckdb_table = duckdb.sql(f"FROM '{tmp_path}/tokens/*.parquet'").to_arrow_table()
    for table in (pq.read_table(tmp_path / "tokens"), duckdb_table):
        assert table["token_ids"].to_pylist() == [
            [*byte_ids(text), 0] for text in texts
        ]


def test_store_write_fails_if_path_exists(spark, tmp_path):
    (tmp_path / "tokens").mkdir()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        TokenStore(spark, str(tmp_path)).write(
            documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER)
        )


def test_empty_tables(spark, tmp_path):
    empty_df = documents(spark, [])
    path = get_tokenizer_path(BYTE_TOKENIZER)
    store = TokenStore(spark, str(tmp_path)).write(empty_df, path)
    results = [
        count_tokens(empty_df, path),
        bpe.encode_documents(empty_df, path),
        store.documents(),
        store.token_range(0, 9),
    ]
    assert [result.collect() for result in results] == [[]] * 4
