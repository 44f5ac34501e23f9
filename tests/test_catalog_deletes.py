"""Bulk deletes and marker patches on hand-made rows."""

import datetime as dt

import pytest

from castlake.operators.catalog_deletes import delete_items
from castlake.operators.markers import patch_markers
from castlake.sources.schemas import AD_MARKERS, MARKER_ADS, TABLES

NOW, OLD = dt.datetime(2026, 6, 1), dt.datetime(2026, 1, 1)


@pytest.fixture()
def tables(spark):
    rows = {
        "ad_markers": [("m1", "e1", 5.0, "AUTO", None, OLD, OLD), ("m2", "e1", 9.0, "STATIC", None, OLD, OLD)],
        "marker_ads": [("x1", "m1", "a1", 0), ("x2", "m1", "a2", 1), ("x3", "m2", "a3", 0)],
        "ad_sets": [("s1", "one", OLD, OLD), ("s2", "two", OLD, OLD)],
        "ad_set_ads": [("y1", "s1", "a1", 0), ("y2", "s1", "a1", 1), ("y3", "s2", "a4", 0)],
        "ab_test_group_sets": [("g1", "G", "s1", 0), ("g2", "H", "s2", 0), ("g3", "H", "s2", 1)],
        "assets": [(a, a, a, "audio", "ad", 1.0, None, OLD) for a in ("a1", "a2", "a3", "a4", "a5")],
        "episode_clips": [("c1", "e1", "a5", "ad", 0, OLD, 0.0, -1.0, None, None, None)],
    }
    return {n: spark.createDataFrame(r, TABLES[n]) for n, r in rows.items()}


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id string")


def test_each_kind_sees_earlier_deletions(spark, tables):
    requests = {"ad": _ids(spark, "a1", "a2", "a3", "a4", "a5", "a1", None), "ad_set": _ids(spark, "s1", "s2", "gone"),
                "ab_group": _ids(spark, "G"), "marker": _ids(spark, "m1")}
    after, report = delete_items(tables, requests)
    assert sorted(tuple(r) for r in report.collect()) == sorted([
        ("marker", "m1", True, 2), ("ab_group", "G", True, 1), ("ad_set", "s1", True, 2), ("ad_set", "s2", False, 0),
        ("ad_set", "gone", False, 0), ("ad", "a1", True, 0), ("ad", "a2", True, 0), ("ad", "a3", False, 0),
        ("ad", "a4", False, 0), ("ad", "a5", False, 0)])
    left = {n: sorted(r[0] for r in df.collect()) for n, df in after.items()}
    assert left == {"ad_markers": ["m2"], "marker_ads": ["x3"], "ad_sets": ["s2"], "ad_set_ads": ["y3"],
                    "ab_test_group_sets": ["g2", "g3"], "assets": ["a3", "a4", "a5"], "episode_clips": ["c1"]}


def test_items_in_use_stay_whole(spark, tables):
    after, report = delete_items(tables, {"ad_set": _ids(spark, "s1"), "ad": _ids(spark, "a1")})
    assert [(r.deleted, r.dependents) for r in report.collect()] == [(False, 0), (False, 0)]
    assert after["ad_sets"].count() == 2 and after["ad_set_ads"].count() == 3 and after["assets"].count() == 5


PATCH = "id string, timestamp double, type string, ad_ids array<string>, winner_id string, set_winner_id boolean"


def test_patches_apply_or_are_rejected_whole(spark, tables):
    markers = spark.createDataFrame(
        [(m, "e1", 9.0, "STATIC", "w", OLD, OLD) for m in ("time", "type", "ads", "twice", "unknown", "winner", "none", "clear")], AD_MARKERS)
    ads = spark.createDataFrame([(f"r{i}", m, "a5", 3) for i, m in enumerate(("ads", "twice", "clear"))], MARKER_ADS)
    patches = spark.createDataFrame([
        ("time", -1.0, None, ["a1"], None, True), ("type", 1.0, "auto", None, None, False), ("ads", None, "AB_TEST", ["a2", "a1"], None, False),
        ("twice", None, None, ["a1", "a1"], None, False), ("unknown", 3.0, None, ["a1", "b"], None, False),
        ("winner", 0.0, None, None, None, True), ("clear", None, None, [], "v", True), ("missing", 1.0, None, ["b"], None, True)], PATCH)
    new, new_ads, outcome = patch_markers(markers, ads, tables["assets"], patches, NOW)
    stay = (9.0, "STATIC", "w")
    assert {r.id: tuple(r)[1:] for r in outcome.collect()} == {
        "time": (*stay, [], True), "type": (*stay, [], True), "ads": (9.0, "AB_TEST", "w", ["a2", "a1"], False),
        "twice": (*stay, ["a5"], True), "unknown": (*stay, [], True), "winner": (0.0, "STATIC", None, [], False),
        "none": (*stay, [], False), "clear": (9.0, "STATIC", "v", [], False)}
    assert {r.id for r in new.where("updated_at > created_at").collect()} == {"ads", "winner", "clear"}
    assert sorted((r.marker_id, r.ad_id, r.position) for r in new_ads.collect()) == [("ads", "a1", 1), ("ads", "a2", 0), ("twice", "a5", 3)]
    assert new.dtypes == markers.dtypes
