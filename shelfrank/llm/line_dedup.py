"""Remove exact and near duplicates of earlier lines, using only Spark SQL functions."""

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    prefilter_by_bitmap,
    join_findings,
)
from shelfrank.llm.expressions import WORD_PATTERN, let
from shelfrank.llm.set_join import JaccardJoin
from shelfrank.operators.ordering import add_row_index, top_per_group
from shelfrank.workspace import (
    cached,
    materialize_with_cleanup,
    materialize,
    session_settings,
)

THRESHOLD = 0.8

# Number of hash bits used to bucket word counts, which bounds the frequency rank table sent to tasks.
# Token order affects only the join's performance, never its result.
RARITY_BITS = 20

# Log2 capacity of Spark's codegen aggregation hash map. Additional keys fall back to a slower map.
_FAST_MAP_BITS = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"

_LINE_KEY = (*DOCUMENT_KEY, "line_no")
_OTHER_WHITESPACE = "\t\v\f\r"
_TOKENS_SQL = "array_remove(array_distinct(transform(split(line, ' '), word -> xxhash64(word))), xxhash64(''))"


def dedup_lines(
    docs: DataFrame, threshold: float = THRESHOLD, rarity_bits: int = RARITY_BITS
) -> DataFrame:
    """Remove lines that match an earlier line from ``text`` and list their line numbers in ``removed_lines``.

    Lines are compared by Jaccard similarity of their lowercased word sets. They are ordered by ``doc_id``,
    then by zero-based line number; an earlier line counts even if it is itself removed. Lines without
    words and null texts are preserved. Null ids sort last, and texts that share an id are ordered by
    hash. Rows with the same id and text are treated as one document and get the same result.
    """
    return join_findings(
        docs, _find_unique_lines(docs, threshold, rarity_bits), _build_dedup_result
    )


def drop_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Like :func:`dedup_lines`, but omit ``removed_lines`` and drop documents with no remaining words."""
    unique_lines = _find_unique_lines(docs, threshold, RARITY_BITS)
    return join_findings(
        docs,
        unique_lines,
        lambda finding: F.struct(_build_dedup_result(finding)["text"].alias("text")),
        "inner",
    )


def _build_dedup_result(finding: Column) -> Column:
    """Build a struct of the deduplicated ``text`` and its ``removed_lines``."""
    empty = F.array().cast("array<int>")

    def deduplicate(lines: Column) -> Column:
        line_numbers = F.sequence(F.lit(0), F.array_size(lines) - 1)
        candidates = F.array_except(line_numbers, F.coalesce(finding["kept"], empty))

        def drop_lines(removed: Column) -> Column:
            retained_lines = F.transform(
                F.array_except(line_numbers, removed), lambda i: F.get(lines, i)
            )
            text = F.when(
                F.array_size(removed) > 0, F.array_join(retained_lines, "\n")
            ).otherwise(F.col("text"))
            return F.struct(text.alias("text"), removed.alias("removed_lines"))

        return let(
            F.coalesce(
                F.filter(candidates, lambda i: F.get(lines, i).rlike(WORD_PATTERN)),
                empty,
            ),
            drop_lines,
        )

    return let(F.split("text", "\n"), deduplicate)


def _find_unique_lines(
    docs: DataFrame, threshold: float, rarity_bits: int
) -> DataFrame:
    """Return the document key and ``kept``, the line numbers of non-blank lines that match no earlier line."""
    jaccard_join = JaccardJoin(Fraction(threshold).limit_denominator(10_000))
    keyed_docs = docs.select(*document_key(), "text")

    def build() -> DataFrame:
        summaries = _summarize_distinct_lines(keyed_docs, jaccard_join, rarity_bits)
        line_keys = summaries.selectExpr(*_LINE_KEY, "id AS line_hash")
        screened = materialize(jaccard_join.screen(summaries)).withColumnRenamed(
            "id", "line_hash"
        )
        candidates = add_row_index(
            line_keys.join(screened, "line_hash", "left_semi"), _LINE_KEY, "id"
        )
        screened = materialize(
            screened.join(candidates.select("line_hash", "id"), "line_hash").drop(
                "line_hash"
            )
        )
        matched = materialize(
            jaccard_join.later_matches(
                screened,
                materialize(_build_token_sets(keyed_docs, candidates), plain=True),
            )
        )
        duplicates = candidates.join(matched, "id", "left_semi").selectExpr(
            *DOCUMENT_KEY, "line_no AS gone"
        )
        combined = (
            line_keys.select(*_LINE_KEY)
            .unionByName(duplicates, allowMissingColumns=True)
            .repartition(*DOCUMENT_KEY)
        )
        unique_line_numbers = F.array_except(
            F.collect_list("line_no"), F.collect_list("gone")
        )
        return (
            combined.groupBy(*DOCUMENT_KEY)
            .agg(unique_line_numbers.alias("kept"))
            .where("size(kept) > 0")
        )

    return materialize_with_cleanup(docs.sparkSession, build)


def _normalise_text(text_expr: str) -> Column:
    """Lowercase text and replace whitespace other than newlines with spaces, for a fast single-character split."""
    raw = F.expr(text_expr)
    # Spark searches binary values faster than strings.
    needs_replace = F.greatest(
        *(
            F.contains(raw.cast("binary"), F.lit(char.encode()))
            for char in _OTHER_WHITESPACE
        )
    )
    return F.lower(
        F.when(
            needs_replace, F.regexp_replace(raw, f"[{_OTHER_WHITESPACE}]", " ")
        ).otherwise(raw)
    )


def _hash_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return each line's key and hash, its distinct ``words`` as 32-bit hashes, and their count ``n_words``."""
    lines = keyed_docs.select(
        *DOCUMENT_KEY,
        F.posexplode(F.split(_normalise_text("text"), "\n")).alias("line_no", "line"),
    )
    token_sets = lines.selectExpr(
        *_LINE_KEY, "xxhash64(line) AS line_hash", f"{_TOKENS_SQL} AS tokens"
    )
    words_expr = "transform(tokens, token -> int(shiftright(token, 32))) AS words"
    # Referencing ``tokens`` twice keeps it in its own codegen projection; inside ``transform`` it would be interpreted.
    return token_sets.selectExpr(
        *_LINE_KEY, "line_hash", words_expr, "size(tokens) AS n_words"
    )


def _summarize_distinct_lines(
    keyed_docs: DataFrame, jaccard_join: JaccardJoin, bits: int
) -> DataFrame:
    """Return the key and summary of each distinct line's first occurrence; exact duplicates skip the join.

    Words are ranked by the line frequency of their bucket, then by hash. Lines are identified by their
    hash and word bitmap, so no text is shuffled.
    """
    ranks_expr = (
        f"transform(words, word -> coalesce(get(masks, {_bucket_sql(bits)}) ^ word, 0))"
    )
    # Caching copies whole arrays, whereas Parquet would encode and decode every word. The cache is as
    # large as the corpus, so store it on disk rather than on the heap.
    with cached(_hash_lines(keyed_docs), StorageLevel.DISK_ONLY) as all_lines:
        lines = all_lines.where("n_words > 0")
        with_masks = lines.withColumn("masks", _rank_masks(lines, bits).scalar())
        summaries = with_masks.selectExpr(
            *_LINE_KEY, "line_hash AS id", *jaccard_join.summary("words", ranks_expr)
        )
        return materialize(
            top_per_group(summaries, "id, size, bits", ", ".join(_LINE_KEY), 1).drop(
                "rank"
            ),
            plain=True,
        )


def _bucket_sql(bits: int) -> str:
    return f"shiftrightunsigned(word, {32 - bits})"


def _rank_masks(lines: DataFrame, bits: int) -> DataFrame:
    """Build one array of per-bucket XOR masks that map a word hash's leading bits to its bucket's frequency rank."""
    spark, buckets = lines.sparkSession, 1 << bits
    word_buckets = lines.selectExpr("explode_outer(words) AS word").selectExpr(
        f"coalesce({_bucket_sql(bits)}, 0) AS bucket"
    )
    counts = (
        word_buckets.union(spark.range(buckets).selectExpr("int(id)"))
        .groupBy("bucket")
        .count()
    )
    sorted_counts = counts.selectExpr(
        f"sort_array(collect_list(count * {buckets} + bucket)) AS by_count"
    )
    by_bucket = f"sort_array(transform(by_count, (entry, rank) -> coalesce(entry % {buckets} * {buckets} + rank, 0)))"
    signed_rank = f"int(entry % {buckets}) - {buckets // 2}"
    masks = f"transform({by_bucket}, (entry, bucket) -> shiftleft(({signed_rank}) ^ bucket, {32 - bits})) AS masks"
    with session_settings(
        spark, {_FAST_MAP_BITS: str(max(bits, int(spark.conf.get(_FAST_MAP_BITS))))}
    ):
        return materialize(sorted_counts.selectExpr(masks), plain=True)


def _build_token_sets(keyed_docs: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Return ``id, tokens`` for the lines identified by ``line_keys``."""
    keys_by_doc = materialize(
        line_keys.groupBy(*DOCUMENT_KEY).agg(
            F.expr("collect_list(struct(id, line_no)) AS wanted")
        )
    )

    def select_lines(lines: Column) -> Column:
        # Select the lines before exploding, so that each output row does not carry a copy of the full text.
        return F.transform(
            "wanted",
            lambda line_key: line_key.withField(
                "line", F.get(lines, line_key["line_no"])
            ),
        )

    return (
        prefilter_by_bitmap(keyed_docs, keys_by_doc)
        .join(keys_by_doc, list(DOCUMENT_KEY))
        .dropDuplicates(list(DOCUMENT_KEY))
        .select(F.inline(let(F.split("text", "\n"), select_lines)))
        .select("id", _normalise_text("line").alias("line"))
        .selectExpr("id", f"{_TOKENS_SQL} AS tokens")
    )
