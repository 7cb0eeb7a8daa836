"""Near-duplicate document clustering using an inverted index join on MinHash signature coordinates.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further cost.
2. Build posting lists keyed by coordinate and value. A node's shortest posting lists form its prefix.
3. Group nodes that share prefix keys into candidate components; no edge crosses between components.
4. Split each component into bounded blocks and replicate its most central node to every block. Each task
   counts the collisions within a block and verifies candidate pairs against the full shingle sets.
5. For nodes not yet connected to the central node, probe the other blocks that share a prefix key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.documents import DOCUMENT_KEY, document_key, select_unique_documents
from shelfrank.llm.minhash import SimilarityParams, link_block
from shelfrank.llm.texts import to_list_array, mix64, chunk_bounds
from shelfrank.operators.graph import find_component_roots
from shelfrank.operators.skew import join_lookup
from shelfrank.workspace import (
    materialize_with_cleanup,
    materialize,
    materialize_with_metrics,
)

# Approximate number of shingles and signature keys a task holds in memory at once.
BLOCK_WEIGHT = 500_000

_FINGERPRINT_COLUMNS = ("sum0", "sum1")
_BLOCK_KEY = ("root", "part")


def find_near_duplicate_groups(
    docs: DataFrame,
    params: SimilarityParams = SimilarityParams(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, is_first`` and the document key for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if the row has that id.
    ASCII letters are lowercased. A text shorter than the shingle size forms a single shingle; a text with no
    words never matches. Rows with null or duplicate ids are matched like any other, and null ids sort last.
    ``is_first`` marks one document key per group, even when ids are duplicated.
    """

    def build_groups() -> DataFrame:
        signatures = materialize(_compute_signatures(docs, params))
        non_empty = signatures.where("n_shingles > 0")
        nodes = materialize(
            non_empty.groupBy(*_FINGERPRINT_COLUMNS).agg(F.min("row_id").alias("node"))
        )
        roots = materialize_with_cleanup(
            docs.sparkSession,
            lambda: find_component_roots(
                _build_edges(docs, signatures, nodes, params, block_weight)
            ),
        )
        groups = nodes.join(roots, "node", "left").selectExpr(
            *_FINGERPRINT_COLUMNS, "coalesce(root, node) AS group"
        )
        members = materialize(
            join_lookup(non_empty.drop("signature"), groups, _FINGERPRINT_COLUMNS)
        )
        key_sql = f"struct({', '.join(DOCUMENT_KEY)})"
        representatives = members.groupBy("group").agg(
            F.expr("min(doc_id) AS component_id"), F.expr(f"min({key_sql}) AS first")
        )
        doc_columns = ["doc_id", "n_shingles"]
        clustered = join_lookup(members, representatives, "group").selectExpr(
            *doc_columns,
            "component_id",
            "doc_id <=> component_id AS kept",
            f"{key_sql} = first AS is_first",
            *DOCUMENT_KEY,
        )
        return clustered.union(
            signatures.where("n_shingles = 0").selectExpr(
                *doc_columns, "doc_id", "true", "true", *DOCUMENT_KEY
            )
        )

    return materialize_with_cleanup(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, params: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving the input schema."""
    return select_unique_documents(
        docs, find_near_duplicate_groups(docs, params).where("is_first")
    )


def _compute_signatures(docs: DataFrame, params: SimilarityParams) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set fingerprint and MinHash signature."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunk_bounds(batch["text"]):
                shingle_sets = params.sets(batch["text"][start:stop])
                lengths = (shingle_sets.counts > 0) * params.coordinates
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name][start:stop]
                            for name in ("doc_id", *DOCUMENT_KEY)
                        },
                        "n_shingles": shingle_sets.counts,
                        "sum0": shingle_sets.sums(shingle_sets.keys).view(np.int64),
                        "sum1": shingle_sets.sums(mix64(shingle_sets.keys)).view(
                            np.int64
                        ),
                        "signature": to_list_array(
                            params.signatures(shingle_sets).ravel(), lengths
                        ),
                    }
                )

    long_fields = ", ".join(
        f"{name} long"
        for name in ("doc_id", *DOCUMENT_KEY, "n_shingles", *_FINGERPRINT_COLUMNS)
    )
    texts = docs.select(F.col("doc_id").cast("long"), *document_key(), "text")
    signatures = texts.mapInArrow(hash_batches, f"{long_fields}, signature array<long>")
    return signatures.withColumn("row_id", F.monotonically_increasing_id())


def _build_edges(
    docs: DataFrame,
    signatures: DataFrame,
    nodes: DataFrame,
    params: SimilarityParams,
    block_weight: int,
) -> DataFrame:
    """Return enough ``a, b`` edges to preserve the connected components of the verified matches."""
    candidates = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_candidate_nodes(signatures, nodes, params)
    )
    prefix = F.explode(
        F.expr(f"slice(keys, 1, size(keys) - {params.needed_matches - 1})")
    ).alias("key")
    assigned = _assign_blocks(
        candidates, candidates.select("node", prefix), block_weight
    )
    assigned, metrics = materialize_with_metrics(
        docs.select(*document_key(), "text")
        .join(assigned, list(DOCUMENT_KEY))
        .dropDuplicates(list(DOCUMENT_KEY)),
        parts="coalesce(max(parts), 1)",
    )
    target_parts = F.explode(
        F.expr("if(node = centre, sequence(0, parts - 1), array(part))")
    )
    block_rows = assigned.withColumn("part", target_parts).selectExpr(
        "*", "node AS label", "false AS is_visitor"
    )
    labels = materialize(_link_blocks(block_rows, _BLOCK_KEY, params))
    if metrics["parts"] > 1:
        multi_block_nodes = assigned.where("parts > 1 AND node <> centre").join(
            labels, "node"
        )
        probes = _build_cross_block_probes(
            materialize(multi_block_nodes), prefix, block_weight
        )
        labels = labels.union(_link_blocks(probes, (*_BLOCK_KEY, "sitting"), params))
    return labels.toDF("a", "b")


def _find_candidate_nodes(
    signatures: DataFrame, nodes: DataFrame, params: SimilarityParams
) -> DataFrame:
    """Return nodes that share enough coordinates to have a match, with keys sorted by posting list length."""
    node_signatures = materialize(
        signatures.withColumnRenamed("row_id", "node").join(nodes, "node", "left_semi")
    )
    postings = node_signatures.select("node", F.explode("signature").alias("key"))
    posting_counts = materialize(
        postings.groupBy("key").agg(F.expr("count(*) AS length")).where("length > 1")
    )
    return (
        join_lookup(postings, posting_counts, "key")
        .groupBy("node")
        .agg(
            F.expr("sort_array(collect_list(struct(length, key))).key AS keys"),
            F.expr("sum(length) AS centrality"),
        )
        .where(f"size(keys) >= {params.needed_matches}")
        .join(
            node_signatures.selectExpr(
                "node", *DOCUMENT_KEY, f"n_shingles + {params.coordinates} AS weight"
            ),
            "node",
        )
    )


def _assign_blocks(
    candidates: DataFrame, prefix_postings: DataFrame, block_weight: int
) -> DataFrame:
    """Add the candidate component's ``root``, ``centre`` and block count ``parts``, and each node's block ``part``."""
    min_nodes = prefix_postings.groupBy("key").agg(F.min("node").alias("b"))
    edges = join_lookup(prefix_postings, min_nodes, "key").selectExpr("node AS a", "b")
    with_roots = materialize(candidates.join(find_component_roots(edges), "node"))
    components = with_roots.groupBy("root").agg(
        F.expr("max(struct(centrality, node)).node AS centre"),
        F.expr(f"ceil(sum(weight) / {block_weight}) AS parts"),
    )
    return join_lookup(with_roots, components, "root").withColumn(
        "part", F.expr("pmod(xxhash64(node), parts)")
    )


def _build_cross_block_probes(
    nodes: DataFrame, prefix: Column, block_weight: int
) -> DataFrame:
    """Route nodes not linked to the centre to other blocks in bounded batches, replicating each block per batch."""
    unlinked = nodes.where("label <> centre")
    parts_by_key = (
        nodes.select("part", prefix)
        .groupBy("key")
        .agg(F.collect_set("part").alias("parts"))
    )
    probe_keys = join_lookup(
        unlinked.select("node", F.col("part").alias("home"), prefix),
        parts_by_key,
        "key",
    )
    target_parts = probe_keys.groupBy("node", "home").agg(
        F.expr("array_distinct(flatten(collect_list(parts))) AS targets")
    )
    probes = unlinked.drop("part").join(target_parts, "node")
    probes = materialize(probes).withColumn(
        "part", F.expr("explode(array_remove(targets, home))")
    )
    batch_counts = probes.groupBy(*_BLOCK_KEY).agg(
        F.expr(f"ceil(sum(weight) / {block_weight}) AS sittings")
    )
    probe_rows = join_lookup(probes, batch_counts, _BLOCK_KEY).selectExpr(
        *nodes.columns,
        "pmod(xxhash64(node, part), sittings) AS sitting",
        "true AS is_visitor",
    )
    target_rows = join_lookup(nodes, batch_counts, _BLOCK_KEY)
    return probe_rows.union(
        target_rows.selectExpr(
            *nodes.columns, "explode(sequence(0, sittings - 1))", "false"
        )
    )


def _link_blocks(
    df: DataFrame, block_key: tuple[str, ...], params: SimilarityParams
) -> DataFrame:
    projected = df.select(
        *block_key, "node", "label", "is_visitor", "centrality", "keys", "text"
    )
    return projected.groupBy(*block_key).applyInArrow(
        lambda block: link_block(block, params), "node long, label long"
    )
