"""Tests for effective-dated URL blocklists and allowlists, using hand-computed cases."""

from datetime import date

import pytest

from tests.llm.corpus import with_conflicting_columns
from tollbook.llm.url_lists import evaluate_captures, build_validity_intervals

CHANGES = [
    ("bad.example", "block", 5),
    ("BAD.example.", "block", 7),
    ("bad.example", "remove", 10),
    ("bad.example", "block", 20),
    ("https://help.bad.example/", "allow", 1),
    ("help.bad.example/forum/spam", "block", 1),
    ("tie.example", "remove", 3),
    ("tie.example", "block", 3),
    ("tie.example", "block", 3),
    ("never.example", "remove", 3),
    ("192.0.2.1", "block", 1),
    ("2.2", "block", 1),
    (None, "block", 1),
    ("", "block", 1),
    ("odd.example", None, 1),
    ("odd.example", "ban", 1),
    ("odd.example", "block", None),
]

# Each case is (URL, fetch day, expected blocked flag, expected matching entry).
CASES = [
    ("http://bad.example/", 4, False, None),
    ("http://bad.example/", 5, True, "bad.example"),
    ("http://bad.example/", 5, True, "bad.example"),
    ("http://bad.example/", 10, False, None),
    ("HTTPS://me@A.B.Bad.Example.:8080/x?y#z", 25, True, "bad.example"),
    ("bad.example?q", 9, True, "bad.example"),
    ("http://" + "a." * 5000 + "bad.example" + "/b" * 5000, 9, True, "bad.example"),
    ("http://notbad.example/", 9, False, None),
    ("http://bad.example@good.example/bad.example", 9, False, None),
    ("http://help.bad.example/forum", 9, False, "help.bad.example"),
    (
        "http://help.bad.example/forum//spam/1?page=2",
        9,
        True,
        "help.bad.example/forum/spam",
    ),
    ("http://help.bad.example/forum/spammers", 9, False, "help.bad.example"),
    ("http://tie.example", 3, True, "tie.example"),
    ("http://never.example", 9, False, None),
    ("http://192.0.2.1/", 9, True, "192.0.2.1"),
    ("http://192.0.2.2/", 9, False, None),
    ("http://odd.example", 9, False, None),
    ("http://bad.example/", None, False, None),
    ("not a url", 9, False, None),
    ("", 9, False, None),
    (None, 9, False, None),
]


def day(day_of_month):
    return day_of_month and date(2024, 1, day_of_month)


def make_changes_df(spark, rows=CHANGES):
    dated_rows = [
        (entry, action, day(day_of_month)) for entry, action, day_of_month in rows
    ]
    return spark.createDataFrame(
        dated_rows, "entry string, action string, effective_at date"
    )


def make_captures_df(spark, cases=CASES):
    rows = [(url, day(day_of_month)) for url, day_of_month, *_ in cases]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "url string, fetched_at date")
    )


def test_changes_become_half_open_intervals(spark):
    intervals = (
        build_validity_intervals(make_changes_df(spark))
        .filter("entry = 'bad.example'")
        .orderBy("valid_from")
        .collect()
    )
    assert [(row.valid_from, row.valid_to) for row in intervals] == [
        (day(5), day(10)),
        (day(20), None),
    ]


@pytest.mark.parametrize("session", ["spark", "cluster_like_spark"])
def test_captures_are_evaluated_as_of_fetch_date(request, session):
    spark = request.getfixturevalue(session)
    rows = evaluate_captures(make_captures_df(spark), make_changes_df(spark)).collect()
    actual = [
        (row.url, row.fetched_at and row.fetched_at.day, row.blocked, row.entry)
        for row in rows
    ]
    assert sorted(actual, key=str) == sorted(CASES, key=str) and {
        row["_salt"] for row in rows
    } == {"mine"}


def test_empty_list_blocks_nothing_and_empty_captures_return_no_rows(spark):
    rows = evaluate_captures(
        make_captures_df(spark), make_changes_df(spark, [])
    ).collect()
    assert [row.blocked for row in rows] == [False] * len(CASES)
    assert (
        evaluate_captures(make_captures_df(spark, []), make_changes_df(spark)).collect()
        == []
    )
