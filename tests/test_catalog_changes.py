"""Set-based catalog changes on hand-made rows, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from castlake.functions.text import title_from_file_name
from castlake.operators import catalog_changes
from castlake.sources.schemas import AD_SET_ADS, AD_SETS, ASSETS

NOW = dt.datetime(2026, 1, 1)


def test_append_members_skips_present_but_uses_position(spark):
    sets = spark.createDataFrame([("s1", "Set", NOW, NOW), ("s2", "Empty", NOW, NOW)], AD_SETS)
    members = spark.createDataFrame([("m1", "s1", "a", 0), ("m2", "s1", "b", 4)], AD_SET_ADS)
    changes = spark.createDataFrame(
        [("s1", "b", 0), ("s1", "c", 1), ("s1", "c", 2), ("s2", "a", 0), ("gone", "a", 0)],
        "ad_set_id string, asset_id string, idx int")
    inserted, table, new_sets = catalog_changes.append_members(sets, members, changes, NOW)
    got = sorted((r.ad_set_id, r.asset_id, r.position) for r in inserted.collect())
    assert got == [("s1", "c", 6), ("s2", "a", 0)]  # 'b' present (slot 5 used), second 'c' ignored
    assert table.count() == 4
    assert {r.id: r.updated_at for r in new_sets.collect()} == {"s1": NOW, "s2": NOW}


def test_replace_members_with_empty_list(spark):
    members = spark.createDataFrame([("m1", "s1", "a", 0), ("m2", "s2", "b", 0)], AD_SET_ADS)
    targets = spark.createDataFrame([("s1",)], "ad_set_id string")
    entries = spark.createDataFrame([], "ad_set_id string, asset_id string, idx int")
    out = catalog_changes.replace_members(members, targets, entries)
    assert [(r.ad_set_id, r.asset_id) for r in out.collect()] == [("s2", "b")]


def test_apply_patch_clear_versus_keep(spark):
    eps = spark.createDataFrame([("e1", "Title", "/v.mp4", 10.0, "/t.jpg", None, NOW, NOW)],
                                "id string, title string, video_path string, duration double, thumbnail_path string, "
                                "published_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz")
    patches = spark.createDataFrame([("e1", None, True, None, True)],
                                    "id string, thumbnail_path string, set_thumbnail_path boolean, title string, set_title boolean")
    out = catalog_changes.apply_patch(eps, patches, dt.datetime(2026, 2, 1)).collect()[0]
    assert out.thumbnail_path is None and out.title == "Title" and out.updated_at == dt.datetime(2026, 2, 1)


def test_set_column_counts_real_changes(spark):
    assets = spark.createDataFrame([("a", "A", "/a.mp4", "video", "ad", 1.0, "X", NOW),
                                    ("b", "B", "/b.mp4", "video", "ad", 2.0, None, NOW)], ASSETS)
    changes = spark.createDataFrame([("a", "X"), ("b", "Y")], "id string, value string")
    changed, table = catalog_changes.set_column(assets, changes, "folder")
    assert [(r.id, r.old_value, r.new_value) for r in changed.collect()] == [("b", None, "Y")]
    assert {r.id: r.folder for r in table.collect()} == {"a": "X", "b": "Y"}


def test_title_from_file_name(spark):
    df = spark.createDataFrame([("my-demo_clip.final.mp4",), ("noext",)], "f string")
    got = [r[0] for r in df.select(title_from_file_name(F.col("f"))).collect()]
    assert got == ["my demo clip.final", "noext"]


def test_replace_marker_ads(spark):
    marker_ads = spark.createDataFrame([("r1", "m1", "a", 0), ("r2", "m1", "b", 1), ("r3", "m2", "c", 0)],
                                       "id string, marker_id string, ad_id string, position int")
    targets = spark.createDataFrame([("m1",)], "marker_id string")
    entries = spark.createDataFrame([("m1", "b", 5), ("m1", "d", 9)], "marker_id string, ad_id string, idx int")
    out = catalog_changes.replace_members(marker_ads, targets, entries, parent="marker_id", child="ad_id")
    assert sorted((r.marker_id, r.ad_id, r.position) for r in out.collect()) == [
        ("m1", "b", 0), ("m1", "d", 1), ("m2", "c", 0)]


def test_list_set_members_numbering(spark):
    import random

    from castlake.operators.catalog import list_set_members

    rnd = random.Random(3)
    assets = spark.createDataFrame([(f"a{i}", f"A{i}", "/x", "video", "ad", float(i), None, NOW) for i in range(20)], ASSETS)
    rows = [(f"m{i:03d}", rnd.choice(["s1", "s1", "s1", "s2", "s3"]), f"a{rnd.randrange(25)}", rnd.randrange(10))
            for i in range(300)]  # positions repeat, some assets are unknown
    members = spark.createDataFrame(rows, AD_SET_ADS).repartition(7)
    got = {(r.ad_set_id, r.play_order): (r.member_position, r.asset_id) for r in list_set_members(members, assets).collect()}
    expected = {}
    for s in {r[1] for r in rows}:
        known = sorted((r for r in rows if r[1] == s and int(r[2][1:]) < 20), key=lambda r: (r[3], r[0]))
        for i, r in enumerate(known):
            expected[(s, i + 1)] = (r[3], r[2])
    assert got == expected
