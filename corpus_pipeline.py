"""Five-stage pipeline that turns raw documents into an ordered training mix.

Each stage is written as Parquet to the directory in ``spark.checkpoint.dir`` and read back by the next.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.curriculum import plan_mix, build_training_stream
from shelfrank.llm.decontamination import drop_contaminated
from shelfrank.llm.line_dedup import drop_repeated_lines
from shelfrank.llm.near_dedup import drop_near_duplicates
from shelfrank.llm.quality_rules import drop_low_quality, fit_quality_rules
from shelfrank.llm.queries import sharpening_schedule
from shelfrank.llm.tables import read_corpus_table
from shelfrank.workspace import materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(
        docs, fit_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines (keeping the first), drop documents with no words left, and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (similarity threshold 0.8 on five-word shingles).

    Documents without words are not clustered.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage; those with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with ``epoch`` and ``position``, in training order.

    Documents without words are excluded.
    """
    return build_training_stream(docs, plan_mix(docs, sharpening_schedule(docs)))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table and return the result in training order."""

    def run_stages(n: int) -> DataFrame:
        # Recursing lets each stage's input be deleted as soon as its output is written.
        docs = (
            materialize_with_cleanup(spark, lambda: run_stages(n - 1))
            if n > 1
            else read_corpus_table(spark, sf_dir, "documents")
        )
        _, stage = STAGES[n - 1]
        return stage(spark, docs, sf_dir)

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it in training order."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the training mix")
    args = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
