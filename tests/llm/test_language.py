"""Tests for language identification, including accuracy on held-out documents."""

import pytest

from tests.llm.corpus import SYLLABLES, documents, generate_text
from tollbook.llm.language import (
    fit_dictionaries,
    identify_languages,
    filter_identified_languages,
)
from tollbook.llm.queries import document_languages, read_table


def make_labelled_docs(spark, languages=SYLLABLES):
    rows = [
        (lang, generate_text(seed, 80, lang))
        for lang in languages
        for seed in range(30)
    ]
    return spark.createDataFrame(
        [*rows, (None, "no label"), ("zz", None), ("zz", "123")],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(
        make_labelled_docs(spark), texts_per_language=20, dictionary_bytes=4096
    )


def predict_languages(spark, dictionaries, texts):
    rows = (
        identify_languages(documents(spark, list(enumerate(texts))), dictionaries)
        .orderBy("doc_id")
        .collect()
    )
    assert all(0 <= row.score <= 1 and row.shard == "mine" for row in rows)
    return [(row.lang_pred, row.rejected) for row in rows]


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    rows = (
        document_languages(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(is_correct) > 100 and sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)


def test_dictionaries_are_bounded_and_ignore_row_order_and_duplicates(
    spark, dictionaries
):
    assert set(dictionaries) == set(SYLLABLES) and all(
        len(content) <= 4096 for content in dictionaries.values()
    )
    duplicated_docs = (
        make_labelled_docs(spark).union(make_labelled_docs(spark)).repartition(3)
    )
    assert (
        fit_dictionaries(duplicated_docs, texts_per_language=20, dictionary_bytes=4096)
        == dictionaries
    )
    with pytest.raises(ValueError, match="more than 2 values"):
        fit_dictionaries(make_labelled_docs(spark), max_languages=2)


def test_prediction_uses_full_text_and_is_case_insensitive(spark, dictionaries):
    mixed_text = generate_text(50, 2000, "aa") + " " + generate_text(51, 200_000, "cc")
    texts = [
        generate_text(52, 12, "bb").upper(),
        mixed_text,
        generate_text(53, 6, "aa"),
        generate_text(53, 6, "aa"),
    ]
    assert predict_languages(spark, dictionaries, texts) == [
        ("bb", False),
        ("cc", False),
        ("aa", False),
        ("aa", False),
    ]


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(
    spark, dictionaries
):
    predictions = predict_languages(
        spark, dictionaries, [None, "", "12 + 3!", "́", "これは日本語です"]
    )
    assert predictions == [*[("und", True)] * 4, (next(iter(dictionaries)), True)]


def test_single_language_model_rejects_other_languages_and_empty_model_rejects_all(
    spark,
):
    texts = [generate_text(60, 40, "aa"), generate_text(61, 40, "cc")]
    assert predict_languages(
        spark, fit_dictionaries(make_labelled_docs(spark, ["aa"])), texts
    ) == [("aa", False), ("aa", True)]
    assert (
        predict_languages(spark, fit_dictionaries(make_labelled_docs(spark, [])), texts)
        == [("und", True)] * 2
    )


def test_filter_returns_identified_rows_unchanged(spark, dictionaries):
    docs = documents(spark, [(None, generate_text(70, 30)), (2, None), (3, "42")])
    assert (
        filter_identified_languages(docs, dictionaries).collect()
        == docs.filter("doc_id IS NULL").collect()
    )
    assert identify_languages(documents(spark, []), dictionaries).collect() == []
