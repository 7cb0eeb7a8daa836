"""End-to-end tests of the five pipeline stages on a synthetic corpus with one injected case per stage."""

import random

import corpus_pipeline
from shelfrank.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    junk,
    prose,
    with_clashing_columns,
    write_corpus,
)


def test_each_stage_removes_its_injected_case_and_keeps_clean_documents(
    spark, tmp_path
):
    rng = random.Random(0)
    clean_texts = [prose(rng, 200) for _ in range(30)]
    benchmark_text = prose(rng, 40)
    rewrapped = "\n".join(
        " ".join(clean_texts[1].split()[i : i + 20]) for i in range(0, 200, 20)
    )
    injected = {
        40: f"{clean_texts[0]}\n{clean_texts[2]}",
        41: rewrapped,
        42: f"{prose(rng, 90)} {benchmark_text}",
    }
    low_quality = {i: junk(rng, 200) for i in range(50, 65)} | dict(
        enumerate(EDGE_CASE_TEXTS, 70)
    )
    texts = (
        dict(enumerate(clean_texts))
        | {29: f"{clean_texts[29]}\n{clean_texts[3]}"}
        | injected
        | low_quality
    )
    documents = [
        (i, text, None, (None, "web")[i % 2], None) for i, text in texts.items()
    ]
    labels = [(i, int(i < 30), 0) for i in [*range(30), *range(50, 65)]]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=documents + documents[:1],
        labels=labels,
        benchmark=[(0, benchmark_text)],
    )

    docs = with_clashing_columns(
        read_corpus_table(spark, data_dir, "documents"), "kept", "id", "rank"
    )
    remaining_ids, columns = set(texts), docs.columns
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (low_quality, [40], [41], [42])
    ):
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs, remaining_ids = spark.read.parquet(
            f"{tmp_path}/{name}"
        ), remaining_ids - set(dropped_ids)
        assert (
            docs.columns == columns
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )
    assert_same_rows(
        docs.select("doc_id", "text", "n_chars"),
        [(i, text, len(text)) for i, text in enumerate(clean_texts)],
    )

    mix = corpus_pipeline.run(spark, data_dir).collect()
    assert [row.position for row in mix] == sorted(row.position for row in mix)
    assert [sum(row.source == source for row in mix) for source in ("web", None)] == [
        10,
        20,
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents=[], labels=[], benchmark=[])
        ).collect()
        == []
    )
