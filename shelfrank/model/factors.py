"""Matrix factorisation model and scoring functions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfrank.functions.vectors import dot
from shelfrank.operators.skew import join_lookup

RANK = 10


@dataclass(frozen=True)
class FactorModel:
    """User and product factors, with the labels that map their indices to ids.

    An id is *known* if it has a label and a factor vector at that label's index. A prediction is the
    dot product of a user vector and a product vector; it is not clipped to the score range.
    """

    rank: int
    user_labels: DataFrame
    user_factors: DataFrame
    product_labels: DataFrame
    product_factors: DataFrame

    @classmethod
    def labelled(
        cls,
        rank: int,
        users: DataFrame,
        products: DataFrame,
        user_factors: DataFrame,
        product_factors: DataFrame,
    ) -> "FactorModel":
        """Build a model from the factors and the id-to-index mappings ``users`` and ``products``."""
        user_labels = users.select("user_index", "user_id")
        product_labels = products.select("product_index", "product_id")
        return cls(rank, user_labels, user_factors, product_labels, product_factors)

    def users(self) -> DataFrame:
        """Return the known users as ``user_index, user_id, features``."""
        return self.user_labels.join(self.user_factors, "user_index")

    def products(self) -> DataFrame:
        """Return the known products as ``product_index, product_id, features``."""
        return self.product_labels.join(self.product_factors, "product_index")


def score_pairs(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add the model's ``user_index``, ``product_index`` and ``prediction`` to ``user_id, product_id`` pairs.

    All rows are preserved. An unknown id gets a null index and a null prediction.
    """
    scored = pairs.drop("user_index", "product_index")
    for side, factors in (("product", model.products()), ("user", model.users())):
        vectors = factors.withColumnRenamed("features", f"{side}_vector")
        scored = join_lookup(scored, vectors, f"{side}_id", "left")
    prediction = dot("user_vector", "product_vector", model.rank)
    return scored.withColumn("prediction", prediction).drop(
        "user_vector", "product_vector"
    )


def score_indexed(indexed: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``prediction`` to rows keyed by the model's own indices, dropping rows that lack either vector."""
    other_cols = [
        name for name in indexed.columns if name not in ("user_index", "product_index")
    ]
    # Join users first: that join shuffles, so run it before the rows are widened with vectors.
    for side, factors in (
        ("user", model.user_factors),
        ("product", model.product_factors),
    ):
        indexed = join_lookup(
            indexed,
            factors.withColumnRenamed("features", f"{side}_vector"),
            f"{side}_index",
        )
    indexed = indexed.select(
        "user_index", "product_index", *other_cols, "user_vector", "product_vector"
    )
    prediction = dot("user_vector", "product_vector", model.rank)
    return indexed.withColumn("prediction", prediction).drop(
        "user_vector", "product_vector"
    )


def drop_cold_start(scored: DataFrame) -> DataFrame:
    """Keep the scored rows whose user and product are both known."""
    return scored.where("user_index IS NOT NULL AND product_index IS NOT NULL")
