"""Queries on tables so small that their answers were worked out by hand: ties, nulls and repeats."""

import json
from collections.abc import Callable
from datetime import date, datetime, timedelta
from math import log2, sqrt

import pytest

from shelfrank.plans.catalog import all_queries
from tests.helpers import assert_same_rows
from tests.odd_tables import write_tables

SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1)


@pytest.fixture
def check(spark, tmp_path) -> Callable:
    def run(name: str, tables: dict, expected: list[tuple]) -> None:
        assert_same_rows(
            all_queries()[name](spark, write_tables(tmp_path, tables)),
            expected,
            tolerance=1e-7,
        )

    return run


def reviews(*rows: str) -> dict:
    """From ``user product [score [time]]``; the score is 5 and the time 1 unless given."""
    fields = [(*row.split(), *["5", "1"][len(row.split()) - 2 :]) for row in rows]
    return {"raw_reviews": [(i, *row, None, None) for i, row in enumerate(fields)]}


def vectors(side: str, **by_id: tuple | None) -> dict:
    """Labels in the given order; vectors are padded with zeros, and None is a label without one."""
    factors = [
        (i, [*map(float, v), *[0.0] * (10 - len(v))])
        for i, v in enumerate(by_id.values())
        if v
    ]
    return {f"{side}_labels": list(enumerate(by_id)), f"{side}_factors": factors}


def store(**lists: str | None) -> dict:
    """A product is a letter, and ``_`` a null entry."""
    entries = {
        user: text if text is None else [c if c != "_" else None for c in text]
        for user, text in lists.items()
    }
    return {"stored_recommendations": list(entries.items())}


def requests(*rows: tuple) -> dict:
    return {
        "lookup_requests": [
            (i, EPOCH + timedelta(seconds=second), user) for i, second, user in rows
        ]
    }


def make_message_tables(*rows: tuple) -> dict:
    """From ``sent second, user, product, score, time``."""
    payloads = [
        json.dumps(
            dict(zip(("user_id", "product_id", "score", "time"), row[1:]))
        ).encode()
        for row in rows
    ]
    return {
        "topic_messages": [
            (i, EPOCH + timedelta(seconds=rows[i][0]), each)
            for i, each in enumerate(payloads)
        ]
    }


def test_rating_matrix(check):
    given = reviews("9 q 1", "10 p 2.5", "z q 3", "z q 3", "z p 6")
    check("rating_matrix", given, [(2, 0, 1.0), (1, 1, 2.5), (0, 0, 3.0), (0, 0, 3.0)])


def test_serve_recommendation_lookups(check):
    asked = requests(
        (1, 0, "u"),
        (1, 0, "u"),
        (2, 0, "U"),
        (3, 0, None),
        (4, 0, "empty"),
        (5, 0, "null"),
    )
    missed = [
        (2, "U", False, None, None),
        (3, None, False, None, None),
        (5, "null", False, None, None),
    ]
    found = [(1, "u", True, 4, "b,a,b"), (4, "empty", True, 0, "")]
    check(
        "serve_recommendation_lookups",
        asked | store(u="b_ab", empty="", null=None),
        found + missed,
    )


def test_split_leave_last_out(check):
    given = reviews(
        "u c 1 9",
        "u b 2 9",
        "u a 3 5",
        "u a 4 2",
        "u d 5 soon",
        "v a 1 1",
        "v b 1 2",
        "v b 2 2",
    )
    of_u = [
        ("u", "b", 2.0, 9, "test"),
        ("u", "c", 1.0, 9, "validation"),
        ("u", "a", 3.0, 5, "train"),
    ]
    check(
        "split_leave_last_out",
        given,
        [*of_u, ("v", "a", 1.0, 1, "train"), ("v", "b", 2.0, 2, "train")],
    )


def test_cold_start_report(check):
    # The hash of each pair puts it in the split that it is listed under.
    train = ("f n", "b u")
    validation = ("a s",)
    test = ("f u", "f u", "h u", "f q")
    of_test = [
        ("test", "scored", 2, 0.5),
        ("test", "cold_user", 1, 0.25),
        ("test", "cold_product", 1, 0.25),
    ]
    check(
        "cold_start_report",
        reviews(*train, *validation, *test),
        [*of_test, ("validation", "cold_both", 1, 1.0)],
    )


def test_product_rating_profile(check):
    given = reviews("u p 1", "u p 1", "v p 4", "w p 4", "u q 3.5")
    check(
        "product_rating_profile",
        given,
        [("p", 4, 3, 2.5, 2.5, 1.5, 0.5), ("q", 1, 1, 3.5, 3.5, 0.0, 0.0)],
    )


def test_user_rating_profile(check):
    given = reviews(
        "u p 1 7",
        "u p 2 3",
        "u q 5 soon",
        "u alone 4 5",
        "v p 4 soon",
        "v q 1 soon",
        "w own 3 2",
    )
    expected = [
        ("u", 4, 3, 3.0, 3.0, 3, 7),
        ("v", 2, 2, 2.5, 3.25, None, None),
        ("w", 1, 1, 3.0, None, 2, 2),
    ]
    check("user_rating_profile", given, expected)


def test_monthly_review_trend(check):
    feb = 31 * SECONDS_PER_DAY
    given = reviews(
        f"u p 1 {feb}",
        f"v p 2 {feb}",
        f"v q 3 {feb + SECONDS_PER_DAY}",
        f"u p 5 {feb - 1}",
        "w r 1 soon",
    )
    expected = [
        (date(1970, 1, 1), 1, 5.0, 1, 1, 1, 1),
        (date(1970, 2, 1), 3, 2.0, 2, 1, 1, 2),
    ]
    check("monthly_review_trend", given, expected)


def test_error_by_user_activity(check):
    given = (
        reviews("u p 5", "u p 1", "u new 3", "v p 3")
        | vectors("user", u=(2,), v=None)
        | vectors("product", p=(1,))
    )
    check(
        "error_by_user_activity",
        given,
        [(2, 1, 3, 2, sqrt(5), 2.0), (1, 1, 1, 0, None, None)],
    )


def test_top_users_per_product(check):
    users = vectors("user", f=(0,), e=(0, 9), d=(1,), b=(2,), C=(2,), a=(3,), A=None)
    expected = [
        ("p", rank, *entry)
        for rank, entry in enumerate(zip("aCbde", (6.0, 4.0, 4.0, 2.0, 0.0)), 1)
    ]
    check("top_users_per_product", users | vectors("product", p=(2,), q=None), expected)


def test_similar_products(check):
    given = vectors("product", c=(3, 4), b=(2,), a=(1,), zero=(0,), bare=None)
    twins = [
        ("a", 1, "b", 1.0),
        ("a", 2, "c", 0.6),
        ("b", 1, "a", 1.0),
        ("b", 2, "c", 0.6),
    ]
    check("similar_products", given, [*twins, ("c", 1, "a", 0.6), ("c", 2, "b", 0.6)])


def test_lookups_with_popular_fallback(check):
    asked = requests((1, 0, "u"), (2, 0, "u"), (3, 0, "v"), (4, 0, ""), (5, 0, None))
    rated = reviews("v z", "w z", "x z", "w y", "x y", "w q", "w q", "w q", "w p")
    stored = [("u", rank, product, "stored") for rank, product in enumerate("bacde", 1)]
    popular = [("v", rank, product, "popular") for rank, product in enumerate("ypq", 1)]
    check(
        "lookups_with_popular_fallback",
        asked | rated | store(u="b_bacdef", v="__"),
        stored + popular,
    )


def test_daily_lookup_hit_rate(check):
    first_day = (
        (1, 0, "u"),
        (1, 0, "u"),
        (2, 5, "v"),
        (3, 6, "v"),
        (4, 7, None),
        (5, SECONDS_PER_DAY - 0.5, "bare"),
    )
    given = (
        requests(*first_day, (6, SECONDS_PER_DAY, ""))
        | store(u="", v=None)
        | vectors("user", u=(1,), v=(1,), bare=None)
    )
    check(
        "daily_lookup_hit_rate",
        given,
        [(date(1970, 1, 1), 5, 1, 0.2, 2, 2), (date(1970, 1, 2), 1, 0, 0.0, 0, 1)],
    )


def test_explain_recommendations(check):
    known = vectors("product", p=(1,), c=(3, 4), b=(6, 8), disliked=(1,), z=(0,))
    given = (
        known
        | store(u="p_pzx", v="p")
        | reviews("u p 5", "u c 5", "u b 1", "u b 4", "u disliked 3.9", "v z 5")
    )
    unexplained = [
        ("u", "z", None, None),
        ("u", "x", None, None),
        ("v", "p", None, None),
    ]
    check("explain_recommendations", given, [("u", "p", "b", 0.6), *unexplained])


def test_recommendation_churn(check):
    tied = vectors("product", **dict.fromkeys("fedcba", (1,))) | vectors(
        "user", u=(1,), new=(1,)
    )
    expected = [("u", 1, 4, 2), ("new", 0, 5, 0), ("gone", 0, 0, 2), ("null", 0, 0, 0)]
    check(
        "recommendation_churn", tied | store(u="aa_fxb", gone="ab", null=None), expected
    )


def test_ranking_quality(check):
    likes = [(0, "u", product, 4, 1) for product in "aabc"] + [
        (0, user, "a", 5, 1) for user in ("empty", "null")
    ]
    given = make_message_tables(*likes, (0, "u", "x", 3, 1)) | store(
        u="x_aabc", empty="", null=None, idle="a"
    )
    gain = (1 / log2(4) + 1 / log2(6)) / (1 + 1 / log2(3) + 1 / log2(4))
    check("ranking_quality", given, [(2, 1 / 2, 2 / 5 / 2, 2 / 3 / 2, gain / 2)])


def test_list_diversity(check):
    given = vectors("product", a=(1,), b=(0, 2), c=(3, 4), z=(0,)) | store(
        u="abca_zx", single="aaz"
    )
    check("list_diversity", given, [("u", 3, 1 - (0 + 0.6 + 0.8) / 3)])


def test_product_exposure(check):
    given = store(u="aba", v="_a", w=None) | reviews("u a", "u a", "u c", "v c", "w c")
    expected = [
        ("a", 2, 1, 1, 2 / 3, 0.25),
        ("b", 1, 0, 0, 1 / 3, 0.0),
        ("c", 0, 0, 3, 0.0, 0.75),
    ]
    check("product_exposure", given, expected)


def test_validate_recommendation_store(check):
    labels = vectors("user", sound=None, u=None) | vectors(
        "product", **dict.fromkeys("abcde")
    )
    of_u = {
        "wrong_length": 1,
        "null_entry": 2,
        "repeated_entry": 3,
        "unlabelled_product": 2,
    }
    expected = [
        *(("u", *problem) for problem in of_u.items()),
        ("v", "unlabelled_user", 1),
        ("v", "null_list", 1),
    ]
    check(
        "validate_recommendation_store",
        labels | store(sound="abcde", u="aaa__xx", v=None),
        expected,
    )


def test_event_delay_report(check):
    delays = (-1, 0, 0, 5, 7, 9, 3600, 3601, 4000, 5000)
    given = make_message_tables(
        *((9000.9, "u", "p", 5, 9000 - delay) for delay in delays),
        (SECONDS_PER_DAY, "u", "p", 6, 0),
    )
    check("event_delay_report", given, [(date(1970, 1, 1), 10, 1, 3, 7, 4000, 5000)])


def test_neighbor_recommendations(check):
    given = reviews(
        *(f"{user} {product}" for user in "xy" for product in "dcba"),
        "u a",
        "u a",
        "u b",
        "v a",
    )
    of_u = [("u", 1, "c", 1 / 2 + 2 / 3), ("u", 2, "d", 1 / 2 + 2 / 3)]
    check(
        "neighbor_recommendations",
        given,
        [*of_u, ("v", 1, "b", 3 / 4), ("v", 2, "c", 1 / 2), ("v", 3, "d", 1 / 2)],
    )
