import random

import numpy as np
import pytest

from shelfrank.llm.curriculum import plan_mix, allocate_budget, build_training_stream
from shelfrank.llm.queries import sharpening_schedule
from tests.helpers import assert_same_rows, get_physical_plan, table
from tests.llm.corpus import make_docs, with_clashing_columns


def test_allocate_budget_redistributes_excess_within_caps():
    assert allocate_budget(
        100, np.array([1.0, 2, 7, 0]), np.array([90, 40, 10, 50])
    ).tolist() == [50, 40, 10, 0]
    assert allocate_budget(100, np.array([1.0, 1]), np.array([10, 0])).tolist() == [
        10,
        0,
    ]


def test_training_stream_follows_schedule_at_every_position(spark, at_any_size):
    rng = random.Random(0)
    rows = [
        (i, "w " * rng.randint(1, 20), rng.choice(["web"] * 6 + ["code", None, None]))
        for i in range(4000)
    ]
    schedule = {"web": (6, 3, 0), "code": (0, 0, 6), None: (2, 5, 2)}
    docs = make_docs(spark, rows)
    stream_df = build_training_stream(docs, plan_mix(docs, schedule))
    assert "rangepartitioning(position" in get_physical_plan(stream_df)
    stream = stream_df.collect()
    sizes = np.array([len(row.text) // 2 for row in stream])
    total_size = sum(len(text) // 2 for _, text, _ in rows)
    assert (
        np.abs(np.cumsum(sizes) - sizes / 2 - [row.position for row in stream]).max()
        <= 20
    )

    progress = np.linspace(0, 1, 100_001)
    for source, weights in schedule.items():
        expected_cumsum = (
            np.cumsum(np.interp(progress, [0, 0.5, 1], weights))
            * total_size
            / 8
            / len(progress)
        )
        actual_cumsum = np.cumsum(sizes * [row.source == source for row in stream])
        assert (
            np.abs(
                actual_cumsum
                - np.interp(np.cumsum(sizes) / total_size, progress, expected_cumsum)
            ).max()
            <= 30
        )
        epochs = [row.epoch for row in stream if row.source == source]
        assert epochs == sorted(epochs)


def test_plan_depends_on_seed_but_not_on_partitioning(spark, request):
    docs = make_docs(spark, [(i, "w " * (1 + i % 7), f"s{i % 3}") for i in range(9000)])
    schedule = {"s0": (1,), "s1": (2,), "s2": (9, 3)}
    baseline = plan_mix(docs, schedule).collect()
    assert sorted(plan_mix(docs, schedule, seed=1).collect()) != sorted(baseline)
    request.getfixturevalue("as_if_large")
    assert_same_rows(plan_mix(docs.repartition(7), schedule), baseline)


def make_schedule_table(spark, schedule):
    rows = [
        (source, [float(weight) for weight in weights])
        for source, weights in schedule.items()
    ]
    return table(spark, "source string, weights array<double>", rows)


@pytest.mark.parametrize("budget", [None, 10**6])
def test_table_and_dict_schedules_produce_same_plan(spark, as_if_large, budget):
    sources = ["big"] * 40 + ["medium"] * 5 + [None, "unnamed", "unwanted"]
    docs = make_docs(
        spark, [(i, "w " * (1 + i % 7), sources[i % len(sources)]) for i in range(480)]
    )
    schedule = {
        "big": (1,),
        "medium": (3, 2, 1),
        None: (0, 9, 9),
        "unwanted": (0,),
        "absent": (4,),
    }
    expected = plan_mix(docs, schedule, budget).orderBy("doc_id").collect()
    actual = (
        plan_mix(docs, make_schedule_table(spark, schedule), budget)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row.positions for row in actual] == [
        pytest.approx(row.positions) for row in expected
    ]


@pytest.mark.parametrize("weights", [(1, 2), (), (-1,)])
def test_rejects_schedule_table_with_mismatched_lengths_or_negative_weights(
    spark, weights
):
    with pytest.raises(ValueError, match="as many"):
        plan_mix(
            make_docs(spark, []),
            make_schedule_table(spark, {"a": weights, "b": (1, 2, 3)}),
        )


@pytest.mark.parametrize("count", [0, 100_002])
def test_supports_distinct_source_per_document(spark, count):
    docs = spark.range(count).selectExpr(
        "id AS doc_id", "'a b c d' AS text", "format_string('s%06d', id) AS source"
    )
    plan = plan_mix(docs, sharpening_schedule(docs)).selectExpr(
        "doc_id % 3 AS turn", "target"
    )
    expected = [
        (remainder, 2.0 * (remainder + 1), count // 3)
        for remainder in range(3)
        if count
    ]
    assert_same_rows(plan.groupBy("turn", "target").count(), expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, None, "x"),
        (3, " ", "void"),
        (4, "d", "unnamed"),
    ]
    docs = with_clashing_columns(
        make_docs(spark, [*rows, (5, "w " * 299_994, "big")]),
        "size",
        "position",
        "doc",
        "draw",
    )
    plan = plan_mix(
        docs, {"x": (1,), None: (1,), "void": (5,), "big": (1,), "absent": (1,)}
    )
    assert_same_rows(
        plan.selectExpr("doc_id", "size", "source_size", "target", "size(positions)"),
        [
            *[(1, 2, 4, 12.0, 3)] * 2,
            (None, 1, 1, 3.0, 3),
            (2, 0, 4, 12.0, 0),
            (3, 0, 0, 0.0, 0),
            (4, 1, None, 0.0, 0),
            (5, 299_994, 299_994, 299_985.0, 1),
        ],
    )
    stream = build_training_stream(docs, plan).select("doc_id", "epoch", "size")
    assert_same_rows(
        stream,
        [
            (5, 0, "mine"),
            *((i, epoch, "mine") for i in (1, 1, None) for epoch in range(3)),
        ],
    )


def test_empty_table_returns_no_rows_and_mismatched_schedule_lengths_raise(spark):
    docs = make_docs(spark, [])
    assert build_training_stream(docs, plan_mix(docs, {})).collect() == []
    with pytest.raises(ValueError, match="as many"):
        plan_mix(docs, {"a": (1, 2), "b": (1, 2, 3)})
