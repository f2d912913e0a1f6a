"""Tests for each corpus pipeline stage using injected cases. The texts and email address are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tollbook.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(500, 30)


def write_benchmark(spark, data_dir):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(
    spark, tmp_path, plain_ids
):
    write_benchmark(spark, tmp_path)
    rows = [
        (doc_id, generate_text(doc_id, 120, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 10)
    ]
    injected = {
        30: "1234",
        31: rows[0][1],
        32: rows[2][1] + " kalo",
        33: f"{generate_text(33, 99)} {BENCHMARK_ITEM}",
        35: generate_text(35, 5000),
    }
    injected[34] = generate_text(34, 60) + " jo@example.org"
    rows += [
        (doc_id, text, None)
        for doc_id, text in [*injected.items(), *make_edge_case_rows()]
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA).coalesce(2)
    )

    dropped = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == before.dtypes
        dropped.append(
            Counter(row.doc_id for row in before.collect())
            - Counter(row.doc_id for row in docs.collect())
        )
    assert dropped == [
        Counter([30, 901, 902, 903, None]),
        Counter([31, 32, 905]),
        Counter([33]),
        Counter(),
    ]
    changed = [
        row for row in docs.collect() if (row.doc_id, row.text, row.lang) not in rows
    ]
    assert [(row.text, row.n_chars) for row in changed] == [
        (generate_text(34, 60) + " <EMAIL>", len(generate_text(34, 60)) + 8)
    ]

    pieces = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert sum(len(row.ids) for row in pieces) == 4 * sum(
        len(plain_ids(row.text)) for row in docs.collect()
    )
    assert max(row.offset + row.length for row in pieces) == 4096


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
