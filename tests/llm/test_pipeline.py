import corpus_pipeline
from cvelake.llm.corpus import materialize, materialize_with_cleanup
from cvelake.sources import files
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    crc32,
    documents,
    generate_text,
)

# A made-up word used as a placeholder for toxic content in these tests.
TOXIC_SUFFIX = " grumblewick" * 4


def write_tables(docs_df, path):
    labels = [(doc_id, 1, int(doc_id >= 160)) for doc_id in range(100, 180)]
    labels_df = docs_df.sparkSession.createDataFrame(
        labels, "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    docs_df.write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_removes_only_its_target_content(spark, tmp_path, word_ids):
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(100, 160)}
    toxic = {
        doc_id: generate_text(doc_id, 100) + TOXIC_SUFFIX for doc_id in range(160, 185)
    }
    duplicates = {200: clean[100], 201: clean[101] + " and more"}
    partial_duplicates = {300: f"{generate_text(300, 150)}#{clean[102][:600]}#"}
    rows = [*EDGE_CASE_ROWS, *(clean | toxic | duplicates | partial_duplicates).items()]
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dir = write_tables(docs_df, tmp_path)

    dropped_by_stage = []
    columns = docs_df.columns
    remaining_ids = {doc_id for doc_id, _ in rows}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        assert docs_df.columns == columns
        dropped_by_stage = [*dropped_by_stage, remaining_ids - rows_by_id.keys()]
        remaining_ids = set(rows_by_id)
    assert dropped_by_stage[0] == toxic.keys() and dropped_by_stage[2:] == [
        duplicates.keys(),
        set(),
    ]
    assert {0, 1, 2, 3, 4, 10, 11} <= dropped_by_stage[1] <= set(range(12))
    assert (rows_by_id[300].text, rows_by_id[300].n_chars) == (
        generate_text(300, 150) + "##",
        len(generate_text(300, 150)) + 2,
    )
    assert all(rows_by_id[doc_id].text == text for doc_id, text in clean.items())

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir).collect()
    assert {row.doc_id for row in chunks} == remaining_ids
    assert all(row.ids_crc32 == crc32(row.token_ids) for row in chunks)
    assert [row.token_ids for row in chunks if row.doc_id == 300] == [
        [*word_ids(rows_by_id[300].text), 0]
    ]
    assert to_multiset(corpus_pipeline.run(spark, input_dir).collect()) == to_multiset(
        chunks
    )


def test_result_is_readable_after_intermediate_files_are_deleted(spark):
    intermediate_files = []

    def build_doubled_df():
        numbers_df = materialize(spark.range(3))
        intermediate_files.extend(numbers_df.inputFiles())
        return numbers_df.selectExpr("2 * id AS id")

    result_df = materialize_with_cleanup(spark, build_doubled_df)
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )
    assert sorted(row.id for row in result_df.collect()) == [0, 2, 4]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main(
        [write_tables(documents(spark, []), tmp_path), str(tmp_path / "sequences")]
    )
    assert (
        spark.read.parquet(str(tmp_path / "sequences"))
        .select("sequence_id", "token_ids")
        .collect()
        == []
    )
