"""Timeline and catalog edits with several changes to one row or episode."""

from __future__ import annotations

import datetime as dt

import pytest

from castlake.operators import abtest, catalog_changes, markers

NOW = dt.datetime(2026, 5, 1)
CLIPS = ("id string, episode_id string, asset_id string, clip_type string, order_index int, created_at timestamp_ntz, "
         "start_offset double, end_offset double, ab_test_group_id string, ab_test_variant_ids string, ab_test_group_name string")
INSERTED = ("clip_id string, offset double, inserted array<struct<asset_id:string,ab_test_group_id:string,"
            "ab_test_variant_ids:string,ab_test_group_name:string>>")


@pytest.fixture()
def clips(spark):
    rows = [(f"c{i}", "e", "film", "content", i, NOW, i * 100.0, i * 100.0 + 100, None, None, None) for i in range(3)]
    return spark.createDataFrame(rows, CLIPS)


def timeline(df):
    return [(r.source_clip_id or r.asset_id, r.start_offset, r.end_offset) for r in df.orderBy("position").collect()]


def test_patches_of_one_row_apply_together(spark):
    rows = spark.createDataFrame([("e", "old", "t.png", 1.0)], "id string, title string, thumbnail_path string, duration double")
    patches = spark.createDataFrame(
        [("e", "new", True, None, False), ("e", None, False, None, True), ("e", "new", True, None, False)],
        "id string, title string, set_title boolean, thumbnail_path string, set_thumbnail_path boolean")
    assert [tuple(r) for r in catalog_changes.apply_patch(rows, patches, NOW).collect()] == [("e", "new", None, 1.0)]


def test_moves_of_one_marker_add_up(spark):
    table = spark.createDataFrame([("m", "e", 10.0)], "id string, episode_id string, timestamp double")
    episodes = spark.createDataFrame([("e", 100.0)], "id string, duration double")
    moves = spark.createDataFrame([("m", 20.0), ("m", 30.0)], "marker_id string, delta double")
    assert [r.timestamp for r in markers.move_markers(table, episodes, moves).collect()] == [60.0]


def test_asset_patches_clean_their_values(spark):
    assets = spark.createDataFrame([(i, "n", 5.0, "f") for i in "abcd"], "id string, name string, duration double, folder string")
    patches = spark.createDataFrame(
        [("a", None, True, 0.0, True, " ", True), ("b", "m", True, 7.0, True, "", True), ("c", None, False, None, False, " g ", True)],
        "id string, name string, set_name boolean, duration double, set_duration boolean, folder string, set_folder boolean")
    out = catalog_changes.patch_assets(assets, patches, NOW).orderBy("id").collect()
    assert [tuple(r) for r in out] == [("a", "n", 5.0, "f"), ("b", "m", 7.0, None), ("c", "n", 5.0, "g"), ("d", "n", 5.0, "f")]


def test_conversions_count_once_and_name_one_winner(spark):
    report = spark.createDataFrame([("t", "e", "x", 4), ("t", "e", "y", 0), ("u", "e", "x", 1)],
                                   "test_id string, episode_id string, variant string, clicks long")
    events = spark.createDataFrame(
        [("1", "t", "x", 150), ("1", "t", "x", 150), ("2", "t", "y", 150), ("3", "t", "y", None), ("4", "u", "x", 0), ("5", None, "x", 9)],
        "conversion_id string, test_id string, ad_id string, value_cents long")
    out = abtest.ab_conversion_report(report, events).orderBy("test_id", "variant").collect()
    assert [(r.conversions, r.conversion_rate, float(r.revenue), r.is_winner) for r in out] == [
        (1, 25.0, 1.5, False), (2, None, 1.5, True), (1, 100.0, 0.0, False)]


def test_marker_winner_update_is_stable(spark):
    table = spark.createDataFrame([("m", "AB_TEST", None, NOW), ("n", "AB_TEST", "old", NOW), ("o", "AUTO", None, NOW)],
                                  "id string, type string, winner_id string, updated_at timestamp_ntz")
    ranked = spark.createDataFrame([("m", "x", 3, 1), ("m", "y", 1, 2), ("n", "x", 0, 1)],
                                   "marker_id string, ad_id string, plays long, rank int")
    once = abtest.marker_winners(table, ranked, NOW)
    assert [(r.winner_id, r.changed) for r in once.orderBy("id").collect()] == [("x", True), ("old", False), (None, False)]
    assert abtest.marker_winners(once.drop("changed"), ranked, NOW).where("changed").count() == 0
