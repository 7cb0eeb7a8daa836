"""Tests for importing and exporting MLlib ALS models and matching MLlib's recommendations."""

from pyspark.ml.feature import StringIndexer
from pyspark.ml.recommendation import ALS, ALSModel

from shelfrank.model.mllib import (
    decode_recommendations,
    export_als_model,
    import_als_model,
)
from shelfrank.model.recommend import recommend_top_n
from shelfrank.operators.indexing import build_id_indexes
from shelfrank.sources.tables import SCHEMAS
from tests.helpers import (
    RATINGS_SCHEMA,
    assert_same_rows,
    make_model,
    make_low_rank_ratings,
    collect_sorted_rows,
    table,
)


def test_imported_model_matches_mllib_recommendations(spark, tmp_path):
    ratings_df = table(spark, RATINGS_SCHEMA, make_low_rank_ratings())
    indexer = StringIndexer(
        inputCols=["user_id", "product_id"], outputCols=["user", "item"]
    )
    als = ALS(
        rank=3, maxIter=3, nonnegative=True, ratingCol="score", seed=1
    ).setNumBlocks(1)
    als_model = als.fit(indexer.fit(ratings_df).transform(ratings_df))
    als_model.save(str(tmp_path / "als"))

    users, products = build_id_indexes(ratings_df)
    model = import_als_model(str(tmp_path / "als"), users, products)
    expected_df = decode_recommendations(
        als_model.recommendForAllUsers(5), users, products
    )
    assert_same_rows(
        recommend_top_n(model.users(), model.products()), expected_df, tolerance=1e-5
    )


def test_mllib_loads_exported_model(spark, tmp_path):
    export_als_model(
        make_model(spark, {"u": [1, 2], "unfitted": None}, {"p": [3, 4]}),
        str(tmp_path / "als"),
    )
    pairs_df = table(spark, "user_index int, product_index int", [(0, 0), (1, 0)])
    assert collect_sorted_rows(
        ALSModel.load(str(tmp_path / "als")).transform(pairs_df)
    ) == [(0, 0, 11.0)]


def test_decoding_preserves_ranks_and_skips_unlabeled_indices(spark, at_any_size):
    rows = [(0, [(2, 5.0), (9, 4.0), (1, 3.0)]), (1, []), (2, None), (9, [(1, 1.0)])]
    raw_df = table(
        spark, "user int, recommendations array<struct<item int, rating float>>", rows
    )
    users, products = (
        table(spark, SCHEMAS[name], enumerate("abc"))
        for name in ("user_labels", "product_labels")
    )
    assert collect_sorted_rows(decode_recommendations(raw_df, users, products)) == [
        ("a", 1, "c", 5.0),
        ("a", 3, "b", 3.0),
    ]
