"""MLlib interoperability: import and export ALS models and decode index-based recommendations."""

import json

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame

from shelfrank.model.factors import FactorModel
from shelfrank.operators.skew import join_lookup
from shelfrank.sources import files


def import_als_model(path: str, users: DataFrame, products: DataFrame) -> FactorModel:
    """Load a saved ``ALSModel`` and attach the id-to-index mappings it was trained with.

    MLlib does not save these mappings. If the ids were indexed with ``StringIndexer``, running
    ``build_id_indexes`` on the same ratings reproduces the indices.
    """
    als_model = ALSModel.load(path)
    user_factors = als_model.userFactors.withColumnRenamed("id", "user_index")
    product_factors = als_model.itemFactors.withColumnRenamed("id", "product_index")
    return FactorModel.labelled(
        als_model.rank, users, products, user_factors, product_factors
    )


def export_als_model(model: FactorModel, path: str) -> None:
    """Write the factors to a new directory as an ``ALSModel`` that scores ``user_index, product_index``."""
    spark = model.user_factors.sparkSession
    for prefix, side, factors in (
        ("user", "user", model.user_factors),
        ("item", "product", model.product_factors),
    ):
        factors.selectExpr(f"int({side}_index) AS id", "features").write.parquet(
            f"{path}/{prefix}Factors"
        )
    metadata = {
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": "shelfrank",
        "paramMap": {
            "userCol": "user_index",
            "itemCol": "product_index",
            "coldStartStrategy": "drop",
        },
        "defaultParamMap": {},
        "rank": model.rank,
    }
    files.write_text(spark, f"{path}/metadata/part-00000", json.dumps(metadata))


def decode_recommendations(
    recommendations: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Explode the output of ``recommendForAllUsers`` into ``user_id, rank, product_id, prediction`` rows.

    Rows with an unmapped index are dropped; the remaining rows keep their original ranks.
    """
    entries_expr = (
        "CAST(entries AS array<struct<product_index bigint, prediction float>>)"
    )
    ranked = (
        recommendations.toDF("user_index", "entries")
        .join(users, "user_index")
        .selectExpr("user_id", f"posexplode({entries_expr}) AS (place, entry)")
        .selectExpr("user_id", "place + 1 AS rank", "entry.*")
    )
    return join_lookup(ranked, products, "product_index").select(
        "user_id", "rank", "product_id", "prediction"
    )
