import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from driftline.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import frame, collect_sorted_rows

QUESTION = generate_text(500, 25)


@pytest.fixture
def tables(spark, tmp_path):
    frame(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, tables):
    # The email address is synthetic.
    rows = [(doc_id, generate_text(doc_id, 300), "en") for doc_id in range(60)] + [
        (0, generate_text(0, 300), "en"),
        (None, generate_text(60, 300), "en"),
        (100, " ".join(f"{word}$$$" for word in generate_text(100).split()), "en"),
        (101, generate_text(1, 300).replace(" ", "\n"), "en"),
        (102, f"{generate_text(102, 300)} {QUESTION}", "en"),
        (103, f"{generate_text(103, 600)} ha@example.org", "en"),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_DOCUMENTS[:5]).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    expected_dtypes, dropped_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, tables))
        assert output_df.dtypes == expected_dtypes
        dropped_ids.append(
            [
                row[0]
                for row in collect_sorted_rows(
                    docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
                )
            ]
        )
        docs_df = output_df
    assert dropped_ids == [[100, 900, 901, 902, 903, 904], [0, 101], [102], []]
    redacted_text = f"{generate_text(103, 600)} [EMAIL]"
    assert collect_sorted_rows(docs_df.filter("doc_id = 103")["text", "n_chars"]) == [
        (redacted_text, len(redacted_text))
    ]

    packed_df = corpus_pipeline.pack(spark, docs_df, tables)
    assert collect_sorted_rows(
        packed_df.filter("piece = 0").select("doc_id")
    ) == collect_sorted_rows(docs_df.select("doc_id"))


def test_empty_input_produces_no_sequences(spark, tables):
    documents(spark, []).write.parquet(f"{tables}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, tables)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
