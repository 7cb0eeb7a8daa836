"""Tests for versioned tables, the recommendation store, model persistence and the workspace directory."""

import json
import re
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfrank import workspace
from shelfrank.jobs.maintenance import refresh_active_users
from shelfrank.model.factors import score_pairs
from shelfrank.operators.lookups import recommendations_for_user
from shelfrank.plans.inputs import (
    ratings,
    load_saved_model,
    read_serving_store,
    read_topic_events,
)
from shelfrank.sources import models, store, versions
from shelfrank.workspace import session_settings
from tests.helpers import (
    STORE_SCHEMA,
    assert_same_rows,
    make_model,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

SCHEMA = "name string, amount int"


@pytest.fixture
def keyed(spark, tmp_path) -> versions.VersionedTable:
    return versions.VersionedTable(spark, str(tmp_path / "table"), SCHEMA, key=["name"])


@pytest.fixture
def model(spark):
    return make_model(spark, {"u": [1, 2], "unfitted": None}, {"p": [3, 4]})


def test_upsert_replaces_all_rows_for_key_and_preserves_earlier_snapshots(spark, keyed):
    assert keyed.read().collect() == []
    keyed.replace(table(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 1)]))
    snapshot_df = keyed.read()
    keyed.upsert(table(spark, SCHEMA, [("a", 3), ("c", 3), ("c", 4)]))
    keyed.upsert(table(spark, SCHEMA, [("c", 5)]))
    assert collect_sorted_rows(keyed.read()) == [("a", 3), ("b", 1), ("c", 5)]
    keyed.replace(table(spark, SCHEMA, []))
    assert keyed.read().collect() == []
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("a", 2), ("b", 1)]


def test_failed_write_leaves_table_unchanged(spark, keyed):
    keyed.replace(table(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="lost"):
        keyed.replace(
            spark.range(4).selectExpr(
                "'b' AS name", "int(if(id = 3, raise_error('lost'), id)) AS amount"
            )
        )
    assert collect_sorted_rows(keyed.read()) == [("a", 1)]
    keyed.upsert(table(spark, SCHEMA, [("b", 2)]))
    assert collect_sorted_rows(keyed.read()) == [("a", 1), ("b", 2)]


def test_old_versions_are_listed_only_if_pointer_file_is_corrupt(
    spark, keyed, monkeypatch
):
    keyed.replace(table(spark, SCHEMA, [("a", 1)]))
    with monkeypatch.context() as patch:
        patch.delattr(versions, "version_folders")
        patch.delattr(versions, "finished_versions")
        keyed.upsert(table(spark, SCHEMA, [("b", 2)]))
        assert collect_sorted_rows(keyed.read()) == [("a", 1), ("b", 2)]
    # Truncate the pointer file to simulate a writer crashing mid-write.
    Path(keyed.path, "_RECENT").write_text('["version=00')
    keyed.upsert(table(spark, SCHEMA, [("a", 3)]))
    assert collect_sorted_rows(keyed.read()) == [("a", 3), ("b", 2)]


def test_tagged_write_is_idempotent_across_compaction(spark, keyed, monkeypatch):
    monkeypatch.setattr(versions, "CHANGES_BEFORE_COMPACTION", 2)
    log = replace(keyed, key=())
    for batch in (0, 0, 1, 2, 2, 3):
        log.upsert(table(spark, SCHEMA, [("a", batch)]), tag=f"job-{batch}")
    assert len(versions.live_versions(spark, log.path)) == 2
    log.compact()
    log.upsert(table(spark, SCHEMA, [("a", 3)]), tag="job-3")
    assert collect_sorted_rows(log.read()) == [("a", batch) for batch in range(4)]
    assert (
        versions.superseded_folders(spark, log.path)
        == versions.version_folders(spark, log.path)[:-1]
    )


@pytest.mark.parametrize(
    "user_id, found, products",
    [
        ("u1", True, ["p2", "p1"]),
        ("u2", True, []),
        ("u3", False, None),
        ("U1", False, None),
    ],
)
def test_lookup_is_exact_and_pushed_down(spark, tmp_path, user_id, found, products):
    path = str(tmp_path)
    store.write_recommendations(
        table(spark, STORE_SCHEMA, [("u1", ["old"]), ("u2", []), ("u3", None)]), path
    )
    store.upsert_recommendations(
        table(spark, STORE_SCHEMA, [("u1", ["p2", "p1"])]), path
    )
    result_df = recommendations_for_user(
        store.read_recommendations(spark, path), user_id
    )
    assert f"EqualTo(user_id,{user_id})" in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == [(user_id, found, products)]


def test_missing_store_reads_as_empty(spark, tmp_path):
    for read_store in (store.read_recommendations, store.read_recommendation_object):
        store_df = read_store(spark, str(tmp_path / "missing"))
        assert collect_sorted_rows(recommendations_for_user(store_df, "u")) == [
            ("u", False, None)
        ]


def test_unversioned_table_is_readable_but_rejects_upserts(spark, tmp_path):
    recommendations_df = table(spark, STORE_SCHEMA, [("u", ["p"])])
    path = str(tmp_path / "plain")
    recommendations_df.write.parquet(path)
    with pytest.raises(ValueError, match="plain table"):
        store.upsert_recommendations(recommendations_df, path)
    assert_same_rows(store.read_recommendations(spark, path), recommendations_df)


def test_json_export_preserves_recommendations_and_overwrites_existing_file(
    spark, tmp_path
):
    recommendations = {
        "": ["p"],
        ' "a"\n': ["q", None, "q"],
        "A": [],
        "a": ["\xe9"],
        "z": ["beyond the cap"],
    }
    input_df = table(spark, STORE_SCHEMA, [*recommendations.items(), ("0", None)])
    path = tmp_path / "export.json"
    for max_users in (5, 4, 0):
        store.write_recommendation_object(input_df, str(path), max_users)
        expected = list(recommendations.items())[:max_users]
        assert json.loads(path.read_text()) == dict(expected)
        assert_same_rows(store.read_recommendation_object(spark, str(path)), expected)
    with pytest.raises(ValueError):
        store.write_recommendation_object(input_df, str(path), 10**9)


def test_store_refresh_is_idempotent(spark, odd_dir, tmp_path):
    store.write_recommendations(read_serving_store(spark, odd_dir), str(tmp_path))
    first_run, second_run = (
        refresh_active_users(
            read_topic_events(spark, odd_dir),
            load_saved_model(spark, odd_dir),
            str(tmp_path),
        )
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run.replace("inserted", "updated", "action"))


def test_active_user_gets_empty_list_when_model_has_no_products(
    spark, tmp_path, model, at_any_size
):
    store.write_recommendations(
        table(spark, STORE_SCHEMA, [("u", ["old"]), ("idle", ["old"])]), str(tmp_path)
    )
    model_without_products = replace(
        model, product_factors=model.product_factors.where("product_index < 0")
    )
    refreshed_df = refresh_active_users(
        table(spark, "user_id string", [("u",)]), model_without_products, str(tmp_path)
    )
    assert collect_sorted_rows(refreshed_df) == [
        ("idle", ["old"], "kept"),
        ("u", [], "updated"),
    ]


def test_reloaded_model_matches_original_predictions(spark, odd_dir, tmp_path, model):
    original = load_saved_model(spark, odd_dir)
    ratings_df = ratings(spark, odd_dir)
    for version in (model, original):
        assert models.save_model(version, str(tmp_path)) == models.SaveResult(
            str(tmp_path), error=None
        )
    loaded = models.load_model(spark, str(tmp_path))
    assert loaded.rank == original.rank
    assert_same_rows(
        score_pairs(ratings_df, loaded), score_pairs(ratings_df, original), tolerance=0
    )


def test_save_falls_back_to_timestamped_path_when_target_cannot_be_replaced(
    spark, tmp_path, model
):
    blocked_path = tmp_path / "model"
    blocked_path.write_text("in the way")
    result = models.save_model(model, str(blocked_path))
    assert result.saved and re.fullmatch(
        rf"{re.escape(str(blocked_path))}_\d{{14}}", result.path
    )
    assert models.load_model(spark, result.path).users().count() == 1
    assert blocked_path.read_text() == "in the way"


def test_failed_save_reports_single_line_error_and_preserves_previous_model(
    spark, tmp_path, model
):
    models.save_model(model, str(tmp_path))
    failing_labels = model.user_labels.withColumn(
        "user_id", F.raise_error("disk full\ndetails").cast("string")
    )
    result = models.save_model(
        replace(model, rank=7, user_labels=failing_labels), str(tmp_path)
    )
    assert not result.saved and "disk full" in result.error and "\n" not in result.error
    with pytest.raises(OSError, match="disk full"):
        result.require_saved()
    assert models.load_model(spark, str(tmp_path)).rank == 2


def test_loading_missing_model_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        models.load_model(spark, str(tmp_path))


def test_intermediate_tables_are_written_to_session_checkpoint_dir(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, settings), session_settings(
        spark, {workspace.SHARED_FOLDER_KEY: str(tmp_path)}
    ):
        materialized_df, metrics = workspace.materialize_with_metrics(
            spark.range(5), total="sum(id)"
        )
    assert metrics == {"total": 10}
    assert all(
        Path(name.removeprefix("file:")).is_relative_to(tmp_path)
        for name in materialized_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
