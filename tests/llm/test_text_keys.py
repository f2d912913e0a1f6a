"""Tests for fetching texts by key, below and above the broadcast threshold."""

import pytest

from tests.llm.plans import count_string_shuffles
from tollbook.llm.text_keys import fetch_texts, text_key
from tollbook.session import materialize


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "wanted", "unwanted", *["copied"] * 500]
    return materialize(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    )


@pytest.fixture(scope="module")
def wanted(docs):
    return materialize(docs.filter("doc_id != 3").select(text_key()))


@pytest.mark.parametrize("session", ["spark", "as_on_a_cluster"])
def test_requested_texts_are_deduplicated_and_hashed_once(
    request, capsys, docs, wanted, session
):
    request.getfixturevalue(session)
    fetched_df = fetch_texts(docs, wanted)
    fetched_df.explain()
    assert capsys.readouterr().out.count("sha2(") == 1
    assert sorted(row.text for row in fetched_df.collect()) == ["", "copied", "wanted"]


def test_fetch_and_downstream_join_share_one_shuffle(docs, wanted, as_on_a_cluster):
    assert (
        count_string_shuffles(fetch_texts(docs, wanted).join(wanted, "text_key")) == 1
    )
