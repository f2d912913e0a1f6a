"""Tests for benchmark decontamination using synthetic questions injected into documents."""

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tollbook.llm.decontamination import drop_contaminated, flag_contamination
from tollbook.llm.queries import benchmark_contamination, read_table

QUESTION = "{} walks {} {} to meet {} at the market. If {} then walks {} {} back, how far did {} walk in all?"
ORIGINAL = QUESTION.format("Mara", 3, "miles", "Jon", "Mara", 2, "miles", "Mara")
SHORT_QUESTION = "Which river flows through Weißstadt today?"

# Each case is (text, expected contaminated flag, expected reparameterised flag).
CASES = [
    (ORIGINAL, True, False),
    (ORIGINAL.upper().replace(" ", " \n"), True, False),
    (generate_text(1, 400_000) + " " + ORIGINAL.lower(), True, False),
    (ORIGINAL.replace("market", "old town square"), True, False),
    (
        QUESTION.format(
            "Ilse", "1,250.5", "km", "Omar", "Ilse", "twenty-five", "km", "Ilse"
        ),
        True,
        True,
    ),
    (
        QUESTION.format("Ilse", 3, "miles", "Omar", "Tove", 2, "miles", "Rudi"),
        False,
        None,
    ),
    (
        QUESTION.format("Ilse", 3, "miles", "Ilse", "Ilse", 2, "miles", "Ilse"),
        False,
        None,
    ),
    (
        QUESTION.format("Ilse", 3, "miles", "Omar", "Ilse", 2, "hours", "Ilse"),
        False,
        None,
    ),
    (f"Quiz: {SHORT_QUESTION.upper()} Nobody knew.", True, False),
    ("They went to meet Jon at the market. If only it had not rained.", False, None),
    ("Yes, 4 or 5.", False, None),
]


def benchmark(spark):
    rows = [
        (7, ORIGINAL),
        (7, ORIGINAL),
        (9, ORIGINAL),
        (None, SHORT_QUESTION),
        (1, "Yes, 1 or 2."),
        (2, None),
        (3, ""),
    ]
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


@pytest.mark.parametrize("session", ["spark", "cluster_like_spark"])
def test_flags_copies_and_consistently_reparameterised_items(request, session):
    spark = request.getfixturevalue(session)
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
    )
    rows = flag_contamination(docs, benchmark(spark)).orderBy("doc_id").collect()
    assert [(row.contaminated, row.reparameterised) for row in rows] == [
        case[1:] for case in CASES
    ]
    assert (rows[0].n_items, rows[0].item_id, rows[0].coverage, rows[-1].n_items) == (
        2,
        7,
        1.0,
        0,
    )


def test_sample_corpus_flags_match_substring_search(spark, sample_dir, sample_texts):
    items = [
        row.text.upper() for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    expected = {
        doc_id: any(item in text.upper() for item in items)
        for doc_id, text in sample_texts.items()
    }
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, sample_dir).collect()
    } == expected
    assert any(expected.values())


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(spark, [*make_edge_case_rows(), (906, ORIGINAL), (None, ORIGINAL)])
    assert drop_contaminated(docs, benchmark(spark)).collect() == docs.collect()[:-2]


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL)]), benchmark(spark).limit(0)
        ).count()
        == 1
    )
    assert flag_contamination(documents(spark, []), benchmark(spark)).collect() == []
