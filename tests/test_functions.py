from datetime import date

import pytest
from pyspark.sql.functions import col

from leadline.functions import git_headers, ref_names, times
from leadline.functions.measures import truncated_mean
from tests.helpers import parse_ts, make_df, collect_sorted


def evaluate_expression(spark, data_type, inputs, expression) -> dict:
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(df.select("x", expression).collect())


def test_warehouse_time_rounds_up_from_just_under_half_a_minute(spark):
    expected = {
        parse_ts("2023-12-31 23:59:29.998"): parse_ts("2023-12-31 23:59"),
        parse_ts("2023-12-31 23:59:29.999"): parse_ts("2024-01-01 00:00"),
        parse_ts("1969-12-31 23:58:45"): parse_ts("1969-12-31 23:59"),
        parse_ts("2024-03-10 01:59:59"): parse_ts("2024-03-10 02:00"),
        None: None,
    }
    assert (
        evaluate_expression(
            spark, "timestamp_ntz", expected, times.to_warehouse_time("x")
        )
        == expected
    )


def test_warehouse_time_uses_reporting_time_zone(spark):
    expected = {
        parse_ts("2024-03-31 00:59:00"): parse_ts("2024-03-31 01:59"),
        parse_ts("2024-03-31 01:00:00"): parse_ts("2024-03-31 03:00"),
    }
    assert (
        evaluate_expression(
            spark,
            "timestamp_ntz",
            expected,
            times.to_warehouse_time("x", "Europe/Berlin"),
        )
        == expected
    )


def test_lead_time_counts_calendar_days(spark):
    expected = {
        parse_ts("2024-01-02 00:01"): 1,
        parse_ts("2024-01-01 00:00"): 0,
        parse_ts("2023-12-31 23:59"): -1,
    }
    start = times.timestamp_ntz_lit(parse_ts("2024-01-01 23:59"))
    assert (
        evaluate_expression(
            spark, "timestamp_ntz", expected, times.calendar_days_between(start, "x")
        )
        == expected
    )


def test_means_are_truncated_toward_zero(spark):
    df = make_df(
        spark,
        "k string, x long",
        [("minus", -1), ("minus", -2), ("plus", 1), ("plus", 2), ("none", None)],
    )
    assert collect_sorted(df.groupBy("k").agg(truncated_mean(col("x")))) == [
        ("minus", -1),
        ("none", None),
        ("plus", 1),
    ]


@pytest.mark.parametrize(
    ("as_of", "first", "last"),
    [
        (date(2024, 3, 1), date(2023, 3, 1), date(2024, 3, 1)),
        (date(2024, 2, 29), date(2023, 2, 1), date(2024, 3, 1)),
        (date(2024, 12, 31), date(2023, 12, 1), date(2025, 1, 1)),
    ],
)
def test_trailing_year_bounds(as_of, first, last):
    assert times.trailing_year_bounds(as_of) == (first, last)


def test_ref_kind_classifies_ref_names(spark):
    releases = ["app@1.2.3", "@scope/ui@10.0", "@1", "app@.1", "a@20240101"]
    other_tags = ["v1.2.3", "app@1.2-rc1", "app@v1", "app@", "a@١", "a@1\n"]
    expected = {f"refs/tags/{name}": "release" for name in releases}
    expected |= {f"refs/tags/{name}": "tag" for name in other_tags}
    expected |= {
        "refs/heads/app@1.0": "branch",
        "refs/Heads/x": "other",
        "refs/remotes/refs/tags/a@1": "other",
    }
    assert (
        evaluate_expression(spark, "string", expected, ref_names.ref_kind("x"))
        == expected
    )


def test_release_pattern_must_match_full_tag_name(spark):
    expected = {
        "refs/tags/v1": True,
        "refs/tags/final": True,
        "refs/tags/v1-rc": False,
        "refs/heads/v1": False,
    }
    assert (
        evaluate_expression(
            spark, "string", expected, ref_names.is_release("x", r".*/v\d+|.*final")
        )
        == expected
    )


def test_versions_sort_numerically(spark):
    expected = [
        ".",
        "0",
        "1",
        "1.0",
        "1.02",
        "1.2.0",
        "1..3",
        "1.9",
        "1.10",
        "1.100",
        "10",
        "9" * 25,
        "1" + "0" * 25,
    ]
    versions_df = make_df(
        spark, "x string", [(version,) for version in reversed(expected)]
    )
    assert [
        row.x
        for row in versions_df.orderBy(ref_names.version_sort_key(col("x"))).collect()
    ] == expected


def test_author_time_is_parsed_only_from_header_lines(spark):
    # Synthetic commit objects, some intentionally malformed.
    author = "author Pat <pat@example.invalid>"
    expected = {
        f"tree t\n{author} 86400 -0330\n\nmessage": parse_ts("1970-01-02"),
        f"tree t\n{author} 86400\n": parse_ts("1970-01-02"),
        f"tree t\n\n{author} 86400 +0000\n": None,
        f"tree t\ngpgsig x\n {author} 86400 +0000\n": None,
        f"tree t\n{author} soon +0000\n": None,
        f"tree t\n{author} {'9' * 30} +0000\n": None,
        "": None,
    }
    author_time = git_headers.parse_signature_time(
        git_headers.extract_header("x"), "author"
    )
    assert evaluate_expression(spark, "string", expected, author_time) == expected
