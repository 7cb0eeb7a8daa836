"""Tests for cleaning, limiting, indexing and splitting reviews."""

import math
from collections import Counter

import pytest
from pyspark.ml.feature import StringIndexer

from shelfrank.jobs.maintenance import (
    extend_dictionaries,
    label_table,
    quarantine_reviews,
)
from shelfrank.operators import indexing, reviews
from shelfrank.operators.splits import split_ratings
from shelfrank.plans import reviews as queries
from shelfrank.plans.inputs import ratings, raw_reviews, load_saved_model
from shelfrank.sources.versions import read_replaced_table
from shelfrank.workspace import session_settings
from tests.helpers import (
    PAIRS_SCHEMA,
    assert_same_rows,
    get_physical_plan,
    make_reviews,
    collect_sorted_rows,
    table,
)

VALID_SCORES = {
    "1": 1.0,
    "5": 5.0,
    "4.9": 4.9,
    " 4": 4.0,
    "3e0": 3.0,
    "+2.": 2.0,
    "5.00000001": 5.0,
}
NON_NUMERIC_SCORES = [
    "NaN",
    "Infinity",
    "five",
    "4,5",
    "4f",
    "4d",
    "0x4p0",
    " ",
    ".",
    "4 4",
    "4e",
]
OUT_OF_RANGE_SCORES = ["0", "6", "5.5", "0.999", "-1", "1e999"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_scores_are_accepted_or_rejected_with_reason(spark, ansi):
    scores = [*VALID_SCORES, *NON_NUMERIC_SCORES, *OUT_OF_RANGE_SCORES]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = make_reviews(
            spark, [(score, "p", score, "any time") for score in scores]
        )
        assert_same_rows(
            reviews.clean_reviews(raw_df).select("user_id", "score"),
            VALID_SCORES.items(),
            1e-6,
        )
        assert dict(
            reviews.rejected_reviews(raw_df).select("score", "reason").collect()
        ) == (
            dict.fromkeys(NON_NUMERIC_SCORES, "score_not_number")
            | dict.fromkeys(OUT_OF_RANGE_SCORES, "score_out_of_range")
        )


def test_cleaning_accepts_numeric_columns(spark):
    schema = "user_id string, product_id string, score int, review_time bigint"
    raw_df = table(
        spark, schema, [("u", "p", 5, 1), ("u", "p", 9, 1), ("u", "p", 5, None)]
    )
    assert collect_sorted_rows(reviews.clean_reviews(raw_df)) == [("u", "p", 5.0, 1)]


def test_cleaning_prunes_text_columns_and_pushes_down_filters(spark, shop_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(queries.dataset_stats(spark, shop_dir))
    assert "review_text" not in plan and "summary" not in plan
    assert "Not(EqualTo(user_id,))" in plan


def test_quarantine_preserves_all_columns_and_is_idempotent(spark, odd_dir, tmp_path):
    raw_df = raw_reviews(spark, odd_dir)
    for _ in range(2):
        quarantine_reviews(raw_df, str(tmp_path))
    quarantined_df = read_replaced_table(spark, str(tmp_path))
    assert_same_rows(
        quarantined_df.drop("reason"),
        raw_df.join(ratings(spark, odd_dir), "review_id", "left_anti"),
    )


@pytest.mark.parametrize(
    "n, kept", [(2, [1, 2]), (9, [1, 2, 3]), (0, [1, 2, 3]), (-1, [1, 2, 3])]
)
def test_limit_counts_clean_rows_only(spark, n, kept):
    cleaned_df = reviews.clean_reviews(
        make_reviews(spark, [("u", "p", s, "1") for s in "0555"])
    )
    assert (
        sorted(row.review_id for row in reviews.limit_reviews(cleaned_df, n).collect())
        == kept
    )


def test_index_orders_ids_by_frequency_then_lexicographically(spark):
    pairs_df = table(
        spark,
        PAIRS_SCHEMA,
        [(user, "p") for user in ["b", "b", "c", "a", "10", "9", None]],
    )
    index_df = indexing.build_id_index(pairs_df, "user").select("user_id", "user_index")
    assert dict(index_df.collect()) == {"b": 0, "10": 1, "9": 2, "a": 3, "c": 4}


def test_multi_partition_index_matches_string_indexer(spark, shop_dir):
    ratings_df = ratings(spark, shop_dir)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        index_df = indexing.build_id_index(ratings_df, "user")
    assert len(index_df.inputFiles()) > 1
    labels = StringIndexer(inputCol="user_id", outputCol="label").fit(ratings_df).labels
    assert_same_rows(index_df.select("user_index", "user_id"), enumerate(labels))


def test_encoding_skips_unindexed_ids(spark):
    indexes = indexing.build_id_indexes(table(spark, PAIRS_SCHEMA, [("u", "p")]))
    pairs_df = table(
        spark,
        PAIRS_SCHEMA,
        [("u", "p"), ("u", "p"), ("U", "p"), ("u", "q"), (None, "p")],
    )
    assert (
        collect_sorted_rows(
            indexing.encode_ids(pairs_df, *indexes).select(
                "user_index", "product_index"
            )
        )
        == [(0, 0)] * 2
    )


def test_extend_dictionaries_is_idempotent(spark, odd_dir, tmp_path):
    model = load_saved_model(spark, odd_dir)
    ratings_df = ratings(spark, odd_dir)
    output_dir = str(tmp_path)
    first_run = extend_dictionaries(
        model.user_labels, model.product_labels, ratings_df, output_dir
    )
    extended_labels = [
        label_table(spark, output_dir, side).read() for side in indexing.SIDES
    ]
    second_run = extend_dictionaries(*extended_labels, ratings_df, output_dir)
    assert first_run.where("is_new").count() > 0
    assert_same_rows(second_run, first_run.selectExpr("side", "id", "idx", "false"))


@pytest.mark.parametrize("method", ["hash", "random"])
def test_split_does_not_depend_on_partitioning(spark, odd_dir, method):
    ratings_df = ratings(spark, odd_dir)
    assert_same_rows(
        split_ratings(ratings_df, method=method),
        split_ratings(ratings_df.repartition(7), method=method),
    )


def test_random_split_matches_weights_overall_per_score_and_for_top_product(
    spark, shop_dir
):
    ratings_df = ratings(spark, shop_dir)
    rows = (
        queries.split_ratings_random(spark, shop_dir)
        .join(ratings_df.select("review_id", "score"), "review_id")
        .collect()
    )
    assert len(rows) == ratings_df.count()
    top_product = Counter(row.product_id for row in rows).most_common(1)[0][0]
    groups = [rows, [row for row in rows if row.product_id == top_product]]
    groups += [[row for row in rows if row.score == score] for score in range(1, 6)]
    for group in groups:
        counts = Counter(row.split for row in group)
        n = len(group)
        for split, weight in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
            assert abs(counts[split] - n * weight) <= 1 + 5 * math.sqrt(
                n * weight * (1 - weight)
            )


@pytest.mark.parametrize("method, different", [("hash", 1), ("random", 3)])
def test_only_random_split_separates_duplicates(spark, method, different):
    duplicates_df = make_reviews(spark, [("u", "p", "5", "1")] * 200)
    assert (
        split_ratings(duplicates_df, method=method).select("split").distinct().count()
        == different
    )


@pytest.mark.parametrize(
    "arguments", [{"method": "time"}, {"weights": (1, -1, 1)}, {"weights": (0, 0, 0)}]
)
def test_split_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        split_ratings(make_reviews(spark, []), **arguments)


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
def test_approx_monthly_reach_is_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ratings_df = reviews.with_event_time(ratings(spark, data_dir))
    rows = ratings_df.selectExpr(
        "trunc(date_from_unix_date(int(event_time DIV 86400)), 'month') AS month", "*"
    ).collect()
    months = queries.approx_monthly_reach(spark, data_dir).collect()
    assert {month.month_start for month in months} == {row.month for row in rows}
    for month in months:
        month_rows = [row for row in rows if row.month == month.month_start]
        cumulative_users = {
            row.user_id for row in rows if row.month <= month.month_start
        }
        exact_counts = (
            len({r.user_id for r in month_rows}),
            len({r.product_id for r in month_rows}),
            len(cumulative_users),
        )
        assert month.ratings == len(month_rows)
        assert (month.users, month.products, month.total_users) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
def test_monthly_sketches_merge_into_yearly_estimates(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ratings_df = reviews.with_event_time(ratings(spark, data_dir))
    rows = ratings_df.selectExpr(
        "year(date_from_unix_date(int(event_time DIV 86400))) AS year", "*"
    ).collect()
    years = queries.approx_yearly_reach(spark, data_dir).collect()
    assert sorted(year.year for year in years) == sorted({row.year for row in rows})
    for year in years:
        year_rows = [row for row in rows if row.year == year.year]
        exact_counts = (
            len({row.user_id for row in year_rows}),
            len({row.product_id for row in year_rows}),
        )
        assert year.ratings == len(year_rows)
        assert (year.users, year.products) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )
