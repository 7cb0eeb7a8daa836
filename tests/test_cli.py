"""End-to-end CLI tests, from CSV input to recommendation lookups. All reviews are synthetic."""

import json
from collections.abc import Callable
from datetime import datetime

import pytest

from shelfrank import cli
from shelfrank.sources.event_log import read_events_by_day
from shelfrank.sources.store import write_recommendations
from shelfrank.sources.tables import SCHEMAS
from shelfrank.sources.versions import read_replaced_table
from shelfrank.streaming import aggregates, conversions, live_model
from tests.helpers import (
    STORE_SCHEMA,
    make_low_rank_ratings,
    collect_sorted_rows,
    table,
)

RATING_ROWS = make_low_rank_ratings()
FAST_TRAINING_ARGS = "--rank 2 --max-iter 2 --top-n 3"


@pytest.fixture
def run(spark, tmp_path, capsys) -> Callable:
    """Provide a CLI runner that returns parsed JSON output; ``@`` expands to the directory with ``reviews.csv``."""
    lines = [
        f"{i},{product},{user},{score},{i + 1}\n"
        for i, (user, product, score) in enumerate(RATING_ROWS)
    ]
    (tmp_path / "reviews.csv").write_text(
        "Id,ProductId,UserId,Score,Time\n" + "".join(lines)
    )

    def run_command(line: str, expected_exit_code: int = 0):
        assert (
            cli.main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])
            == expected_exit_code
        )
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_train_lookup_export_and_monitor_model_error(spark, run, tmp_path):
    metrics = run(
        f"train --csv @reviews.csv --model @model --store @store --metrics @m.json --limit 500 {FAST_TRAINING_ARGS}"
    )
    assert metrics == json.loads((tmp_path / "m.json").read_text())
    assert (metrics["rows"], metrics["rank"], metrics["model_saved"]) == (500, 2, True)

    response = run("lookup --store @store --user u0")
    assert len(response["recommendations"]) == 3
    run("export --store @store --out @lists.json --max-users 1")
    assert run("lookup --store @lists.json --user u0") == response
    assert not run("lookup --store @lists.json --user u1", cli.NOT_FOUND)["found"]

    run("publish --csv @reviews.csv --topic @topic --limit 7")
    run(
        "stream model-error --model @model --topic @topic --out @error --checkpoint @checkpoint --once"
    )
    assert collect_sorted_rows(
        live_model.read_model_error(spark, f"{tmp_path}/error").select("events")
    ) == [(7,)]


def test_publish_ingest_list_and_compact(spark, run, tmp_path):
    assert run("recent-events --log @log") == {"events": []}
    run("publish --csv @reviews.csv --topic @topic --limit 5")
    run("ingest --topic @topic --log @log --checkpoint @checkpoint --once")
    expected = [
        {"user_id": u, "product_id": p, "score": int(s), "time": t}
        for t, (u, p, s) in enumerate(RATING_ROWS[:2], 1)
    ]
    assert run("recent-events --log @log --limit 2") == {"events": expected}

    run("compact-log --log @log --out @days")
    assert read_events_by_day(spark, f"{tmp_path}/days").count() == 5
    run(
        "stream latest-ratings --topic @topic --topic-option maxFilesPerTrigger=1 --out @last --checkpoint @c --once"
    )
    assert (
        aggregates.latest_ratings_table(spark, f"{tmp_path}/last").read().count() == 5
    )


def test_second_refresh_appends_to_topic_and_log(run):
    summaries = [
        run(
            f"refresh --csv @reviews.csv --out @shop --publish-limit 100 {FAST_TRAINING_ARGS}"
        )
        for _ in range(2)
    ]
    assert [
        (summary["published"], summary["logged"], summary["stored_entries"])
        for summary in summaries
    ] == [
        (100, 100, 180),
        (200, 200, 180),
    ]


def test_tune_promote_and_recommend(run):
    trials = run(
        "tune --csv @reviews.csv --model @model --ranks 2 --reg-params 0.01 5"
    )["trials"]
    assert [trial["reg_param"] for trial in trials if trial["chosen"]] == [0.01]
    assert not run(
        "promote --csv @reviews.csv --model @model --rank 2 --max-iter 2 --reg-param 5"
    )["promoted"]
    run("recommend --model @model --store @store --top-n 2")
    assert len(run("lookup --store @store --user u7")["recommendations"]) == 2


def test_retrain_recommend_and_backfill_use_logged_events(run):
    run("publish --csv @reviews.csv --topic @topic --limit 5")
    run("ingest --topic @topic --log @log --checkpoint @checkpoint --once")
    metrics = run(
        "retrain --csv @reviews.csv --log @log --ratings @ratings --model @model --rank 2 --max-iter 2"
    )
    assert {split["split"] for split in metrics["errors"]} == {"validation", "test"}
    run("recommend --model @model --store @store --log @log")
    assert run("lookup --store @store --user u0")["found"]
    run("lookup --store @store --user u1", cli.NOT_FOUND)
    assert run("backfill --csv @reviews.csv --log @log --topic @topic") == {
        "published": len(RATING_ROWS) - 5
    }


def test_quarantine_counts_rows_by_reason_and_preserves_all_columns(
    spark, run, tmp_path
):
    (tmp_path / "dirty.csv").write_text(
        "UserId,ProductId,Score,Time,Text\nu,p,5,1,ok\nu,p,9,1,wow\n,p,5,1\n,,,\n"
    )
    assert run("quarantine --csv @dirty.csv --out @rejected") == {
        "missing_user": 2,
        "score_out_of_range": 1,
    }
    quarantined_df = read_replaced_table(spark, f"{tmp_path}/rejected").where(
        "score = '9'"
    )
    assert collect_sorted_rows(quarantined_df.select("review_id.*", "Text")) == [
        ("dirty.csv", 2, "wow")
    ]


@pytest.mark.parametrize(
    "job, store",
    [
        ("train --model @m --store @s --metrics @m.json", "s"),
        ("refresh --out @o", "o/recommendations"),
    ],
)
def test_training_exports_json_when_requested(run, tmp_path, job, store):
    run(
        f"{job} --csv @reviews.csv --json @lists.json --max-users 2 {FAST_TRAINING_ARGS}"
    )
    expected = {
        user: run(f"lookup --store @{store} --user {user}")["recommendations"]
        for user in ("u0", "u1")
    }
    assert json.loads((tmp_path / "lists.json").read_text()) == expected


def test_conversions_of_published_reviews(spark, run, tmp_path):
    user, product, _ = RATING_ROWS[0]
    write_recommendations(
        table(spark, STORE_SCHEMA, [(user, ["other", product])]), f"{tmp_path}/store"
    )
    table(
        spark, SCHEMAS["lookup_requests"], [(9, datetime(1970, 1, 1), user)]
    ).write.parquet(f"{tmp_path}/asked")
    run("publish --csv @reviews.csv --topic @topic")
    run(
        "conversions --topic @topic --requests @asked --store @store --out @out --checkpoint @c --once"
    )
    conversions_df = conversions.conversions_table(spark, f"{tmp_path}/out").read()
    assert collect_sorted_rows(conversions_df.drop("msg_offset")) == [
        (9, user, product, 2)
    ]


def test_query_writes_result_as_parquet(spark, run, odd_dir, tmp_path):
    run(f"query dataset_stats --tables {odd_dir} --out @stats")
    assert spark.read.parquet(f"{tmp_path}/stats").first().rows > 0


@pytest.mark.parametrize(
    "line",
    [
        "refresh --csv @absent.csv --out @shop",
        "publish --csv @reviews.csv --topic @topic --limit -1",
        "recent-events --log @log --limit 101",
        "ingest --topic @absent --log @log --checkpoint @checkpoint",
    ],
)
def test_bad_input_is_reported_and_writes_nothing(run, tmp_path, line):
    run(line, cli.BAD_INPUT)
    assert [path.name for path in tmp_path.iterdir()] == ["reviews.csv"]
