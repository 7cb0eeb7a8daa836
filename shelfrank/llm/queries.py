"""Corpus queries with production settings, each exposed as a function of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.co_training import classify, co_train
from shelfrank.llm.context_tree import bits_per_byte, fit_context_tree
from shelfrank.llm.curriculum import TRAINING_ORDER, plan_mix, explode_plan
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.html_text import extract_main_text
from shelfrank.llm.language_model import fit_word_unigrams, score_texts
from shelfrank.llm.line_dedup import dedup_lines
from shelfrank.llm.minhash import SimilarityParams
from shelfrank.llm.near_dedup import find_near_duplicate_groups
from shelfrank.llm.pii import find_pii, fit_pii_model
from shelfrank.llm.pii_candidates import STRICT_GENERATORS
from shelfrank.llm.pii_examples import generate_annotated_examples
from shelfrank.llm.quality_rules import fit_quality_rules, score_quality
from shelfrank.llm.tables import read_corpus_table
from shelfrank.llm.views import extract_view_features
from shelfrank.operators.ordering import add_row_index
from shelfrank.workspace import materialize_with_cleanup, materialize

# Source weights at the start and end of training. They average 1, 2 and 3 and diverge as training progresses.
SHARPENING_WEIGHTS = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a context tree model and a word unigram model.

    One seventh of the documents is held out from training.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.expr("coalesce(crc32(string(doc_id)) % 7 = 2, false)")

    def fit_and_score() -> DataFrame:
        unigram_model = fit_word_unigrams(docs, ~is_held_out)
        return score_texts(
            docs, {"words": unigram_model, "tree": fit_context_tree(docs, ~is_held_out)}
        ).select(
            "doc_id",
            is_held_out.alias("held_out"),
            F.col("words_units").alias("n_tokens"),
            F.col("words_known").alias("n_known"),
            F.lit(unigram_model.training_units).cast("long").alias("train_tokens"),
            F.col("words_log10").alias("base_score"),
            F.col("tree_log10").alias("score"),
            bits_per_byte(F.col("tree_log10"), F.col("tree_units")).alias(
                "bits_per_byte"
            ),
        )

    return materialize_with_cleanup(spark, fit_and_score)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability (per view and combined) and toxicity probability."""
    views = extract_view_features(read_corpus_table(spark, data_dir, "documents"))
    labels = read_corpus_table(spark, data_dir, "labels")
    return classify(
        views,
        {target: co_train(views, labels, target) for target in ("quality", "toxic")},
    ).selectExpr(
        "doc_id",
        "quality.combined AS score",
        "quality.combined >= 0.5 AS kept",
        "quality.content AS content_score",
        "quality.metadata AS metadata_score",
        "toxic.combined AS toxic_score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set is a near-duplicate of an earlier line's in the corpus."""
    deduplicated = dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) AS n_removed", "removed_lines"
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INTEGER AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
tokens AS (
    SELECT doc_id, line_no, place, len(words) AS size, unnest(words) AS word
    FROM (
        SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
               list_distinct(regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+')) AS words
        FROM lines
    )
),
matched AS (
    SELECT DISTINCT a.doc_id, a.line_no, true AS removed
    FROM tokens a JOIN tokens b ON a.word = b.word AND b.place < a.place
    WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.doc_id, a.line_no, a.size, b.place, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
)
SELECT doc_id,
       if(text IS NULL, NULL,
          coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL), '')) AS text,
       count(removed) AS n_removed, coalesce(list(line_no ORDER BY line_no) FILTER (removed), []) AS removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN matched USING (doc_id, line_no) GROUP BY doc_id, documents.text
"""


def sharpening_schedule(docs: DataFrame) -> DataFrame:
    """Return ``source, weights``, assigning ``SHARPENING_WEIGHTS`` to the sources round-robin.

    Sources are sorted by code point, with nulls last.
    """
    sources = add_row_index(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "turn"
    )
    choices = F.array(*(F.lit(list(weights)) for weights in SHARPENING_WEIGHTS))
    return sources.select(
        "source",
        choices[(F.col("turn") % len(SHARPENING_WEIGHTS)).cast("int")].alias("weights"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the curriculum takes from each document and the training steps that use it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = materialize(
        plan_mix(docs, sharpening_schedule(docs)).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    doc_usage = (
        add_row_index(explode_plan(plan), TRAINING_ORDER, "step")
        .groupBy("row_id")
        .agg(
            F.expr("sum(size) AS taken"),
            F.expr("sort_array(collect_list(step)) AS steps"),
        )
    )
    return plan.join(doc_usage, "row_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
        "coalesce(steps, array()) AS steps",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, and list the matched items and their positions."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(docs, benchmark)
    return contamination.selectExpr(
        "doc_id", "contaminated", "bigint(size(matches)) AS n_items", "matches"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of well-formed PII spans, all spans, and the redacted text."""
    pii_df = find_pii(
        read_corpus_table(spark, data_dir, "documents"),
        fit_pii_model(generate_annotated_examples(spark)),
    )
    base_spans = F.filter("pii", lambda span: span["is_base"])
    return pii_df.select(
        "doc_id",
        *(_count_spans(base_spans, generator.kind) for generator in STRICT_GENERATORS),
        F.sha2(_serialize_spans(base_spans), 256).alias("base_sha256"),
        _serialize_spans(F.col("pii")).alias("spans"),
        "redacted",
    )


def _count_spans(spans: Column, kind: str) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span["kind"] == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def _serialize_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 on three-word shingles."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilarityParams(3, 0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        [words[i:i + 2] FOR i IN generate_series(1, greatest(len(words) - 2, sign(len(words))))]) AS own
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
),
shingles AS (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, a.size, b.doc_id, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, any_value(len(own)) AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(
        docs, fit_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    ).drop("text")
