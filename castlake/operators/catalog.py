"""Catalog reads: listings, nested read models, folders and search.

The catalog (assets, ad sets, A/B groups, episodes, clips, markers) is
queried as whole tables: one job answers for every set, group or episode at
once instead of one request at a time.  Nested read models are built with one
join and one ``collect_list`` per parent, sorted by position and row id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.functions.ordering import with_position
from castlake.functions.text import ascii_lower, parse_string_array

NO_FOLDER = "__none__"  # bucket of items without a folder
DEFAULT_GROUP_NAME = "AB Test"  # shown for an A/B clip without a group name


class _Any:
    """Marker for "no filter" in listing parameters."""


ANY = _Any()


def ads_of(assets: DataFrame) -> DataFrame:
    """Ad assets: content_type exactly 'ad'."""
    return assets.filter(F.col("content_type") == "ad")


def list_assets(assets: DataFrame, type=ANY, content_type=ANY, folder=ANY) -> DataFrame:
    """Filtered asset listing, newest first; ``folder=None`` means no folder (IS NULL)."""
    df = assets
    if type is not ANY:
        df = df.filter(F.col("type") == type)
    if content_type is not ANY:
        df = df.filter(F.col("content_type") == content_type)
    if folder is None:
        df = df.filter(F.col("folder").isNull())
    elif folder is not ANY:
        df = df.filter(F.col("folder") == folder)
    df = with_position(df, [F.col("created_at").desc(), F.col("id").asc()])
    return df.select("position", "id", "name", "file_path", "type", "content_type", "duration", "folder", "created_at")


def list_ads(assets: DataFrame) -> DataFrame:
    """All ads ordered by folder (no folder first), then name, then id."""
    df = with_position(
        ads_of(assets), [F.col("folder").asc_nulls_first(), F.col("name").asc(), F.col("id").asc()]
    )
    return df.select("position", "id", "name", "folder", "file_path", "duration", "created_at")


def ad_folders(assets: DataFrame) -> DataFrame:
    """Distinct named folders of ads (non-null, non-empty)."""
    return (
        ads_of(assets)
        .filter(F.col("folder").isNotNull() & (F.col("folder") != ""))
        .select("folder")
        .distinct()
    )


def list_ad_folders(assets: DataFrame) -> DataFrame:
    """Named ad folders in case-insensitive order (ASCII letters folded), ties by exact value."""
    df = with_position(ad_folders(assets), [ascii_lower(F.col("folder")).asc(), F.col("folder").asc()])
    return df.select("position", "folder")


def list_folders(assets: DataFrame) -> DataFrame:
    """Distinct non-null folders of ads, the empty name included."""
    return ads_of(assets).filter(F.col("folder").isNotNull()).select("folder").distinct()


def list_episodes(episodes: DataFrame) -> DataFrame:
    """Episodes, newest created first."""
    df = with_position(episodes, [F.col("created_at").desc(), F.col("id").asc()])
    return df.select("position", "id", "title", "video_path", "duration", "thumbnail_path",
                     "published_at", "created_at", "updated_at")


def _nest(members: DataFrame, parent: str, element: list[str], order: list[str]) -> DataFrame:
    """``parent`` -> array of ``element`` fields, sorted by ``order`` fields."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in element])
    sorted_arr = F.array_sort(F.collect_list(packed))
    return members.groupBy(parent).agg(
        F.transform(sorted_arr, lambda x: F.struct(*[x[c].alias(c) for c in element])).alias("_items")
    )


def _empty_if_null(c: Column, like: str) -> Column:
    return F.coalesce(c, F.array().cast(like))


_ASSET_ELEMENT = "array<struct<position:int,id:string,name:string,duration:double>>"


def known_set_members(ad_set_ads: DataFrame, assets: DataFrame) -> DataFrame:
    """Set members whose asset exists, with the asset's fields."""
    a = assets.select(F.col("id").alias("_asset_id"), F.col("name").alias("asset_name"),
                      F.col("duration").alias("asset_duration"), F.col("folder").alias("asset_folder"))
    return ad_set_ads.join(a, ad_set_ads["asset_id"] == a["_asset_id"]).drop("_asset_id")


def hydrate_ad_sets(ad_sets: DataFrame, ad_set_ads: DataFrame, assets: DataFrame) -> DataFrame:
    """Every ad set with its known member assets nested in play order (empty array if none)."""
    m = known_set_members(ad_set_ads, assets).select(
        "ad_set_id", F.col("position"), F.col("id").alias("member_id"),
        F.col("asset_id").alias("id"), F.col("asset_name").alias("name"), F.col("asset_duration").alias("duration"),
    )
    nested = _nest(m, "ad_set_id", ["position", "id", "name", "duration"], ["position", "member_id"])
    out = ad_sets.join(nested, ad_sets["id"] == nested["ad_set_id"], "left")
    return out.select(ad_sets["id"], ad_sets["name"], _empty_if_null(F.col("_items"), _ASSET_ELEMENT).alias("assets"))


def hydrate_ab_test_groups(group_sets: DataFrame, ad_sets: DataFrame, ad_set_ads: DataFrame,
                           assets: DataFrame) -> DataFrame:
    """Every A/B group with its known ad sets in order, each with its known assets in order."""
    sets = hydrate_ad_sets(ad_sets, ad_set_ads, assets).select(
        F.col("id").alias("_set_id"), F.col("name").alias("_set_name"), F.col("assets").alias("_set_assets")
    )
    gs = group_sets.join(sets, group_sets["ad_set_id"] == sets["_set_id"]).select(
        "ab_test_group_id", "position", F.col("id").alias("row_id"), F.col("_set_id").alias("id"),
        F.col("_set_name").alias("name"), F.col("_set_assets").alias("assets"),
    )
    nested = _nest(gs, "ab_test_group_id", ["position", "id", "name", "assets"], ["position", "row_id"])
    groups = group_sets.select("ab_test_group_id").distinct()
    like = f"array<struct<position:int,id:string,name:string,assets:{_ASSET_ELEMENT}>>"
    return groups.join(nested, "ab_test_group_id", "left").select(
        "ab_test_group_id", _empty_if_null(F.col("_items"), like).alias("ad_sets")
    )


def hydrate_markers(markers: DataFrame, marker_ads: DataFrame, assets: DataFrame) -> DataFrame:
    """Every ad marker with its position in its episode and its known ads nested by position."""
    a = assets.select(F.col("id").alias("_ad"), "name", "duration")
    m = marker_ads.join(a, marker_ads["ad_id"] == a["_ad"]).select(
        "marker_id", "position", F.col("id").alias("row_id"), F.col("ad_id").alias("id"), "name", "duration"
    )
    nested = _nest(m, "marker_id", ["position", "id", "name", "duration"], ["position", "row_id"])
    pos = F.row_number().over(Window.partitionBy("episode_id").orderBy("timestamp", "id"))
    out = markers.withColumn("position", pos).join(nested, markers["id"] == nested["marker_id"], "left")
    return out.select("id", "episode_id", "timestamp", "type", "winner_id", "position",
                      _empty_if_null(F.col("_items"), _ASSET_ELEMENT).alias("ads"))


def list_clips(clips: DataFrame, assets: DataFrame) -> DataFrame:
    """Clips with an existing asset, numbered per episode by order_index then id."""
    a = assets.select(F.col("id").alias("_asset"), F.col("name").alias("asset_name"),
                      F.col("duration").alias("asset_duration"))
    joined = clips.join(a, clips["asset_id"] == a["_asset"])
    pos = F.row_number().over(Window.partitionBy("episode_id").orderBy("order_index", "id"))
    return joined.select("id", "episode_id", pos.alias("position"), "order_index", "clip_type", "asset_id",
                         "asset_name", "asset_duration", "start_offset", "end_offset")


def restore_ab_variants(clips: DataFrame, assets: DataFrame) -> DataFrame:
    """A/B clips' stored variant id lists as ordered lists of existing assets (one row per element)."""
    ab = clips.filter(F.col("ab_test_group_id").isNotNull() & F.col("ab_test_variant_ids").isNotNull())
    ab = ab.withColumn("_ids", parse_string_array(F.col("ab_test_variant_ids"))).filter(F.col("_ids").isNotNull())
    listed = ab.select(
        F.col("id").alias("clip_id"), "episode_id",
        F.coalesce(F.col("ab_test_group_name"), F.lit(DEFAULT_GROUP_NAME)).alias("group_name"),
        F.posexplode("_ids").alias("_pos", "asset_id"),
    )
    a = assets.select(F.col("id").alias("_asset"), F.col("name").alias("asset_name"))
    known = listed.join(a, listed["asset_id"] == a["_asset"])
    pos = F.row_number().over(Window.partitionBy("clip_id").orderBy("_pos")) - 1
    return known.select("clip_id", "episode_id", pos.cast("int").alias("variant_position"),
                        "asset_id", "asset_name", "group_name")


def folder_counts(assets: DataFrame) -> DataFrame:
    """Ads in total ('all'), without folder ('none') and per named folder ('folder')."""
    ads = ads_of(assets)
    unfoldered = F.col("folder").isNull() | (F.col("folder") == "")
    totals = ads.agg(
        F.count(F.lit(1)).alias("all"), F.count(F.when(unfoldered, 1)).alias("none")
    ).select(F.explode(F.array(
        F.struct(F.lit("all").alias("bucket"), F.lit(None).cast("string").alias("folder"), F.col("all").alias("assets")),
        F.struct(F.lit("none").alias("bucket"), F.lit(None).cast("string").alias("folder"), F.col("none").alias("assets")),
    )).alias("r")).select("r.*")
    named = ads.filter(~unfoldered).groupBy("folder").agg(F.count(F.lit(1)).alias("assets")).select(
        F.lit("folder").alias("bucket"), "folder", "assets"
    )
    return totals.unionByName(named)


def _placement(member_keys: DataFrame, owner: str, folders: DataFrame) -> DataFrame:
    """Bucket of each owner from its members' folder keys (see ``folder_buckets``)."""
    keys = member_keys.groupBy(owner).agg(
        F.countDistinct("_key").alias("_n"), F.max("_key").alias("_k")
    )
    listed = folders.select(F.col("folder").alias("_listed"))
    j = keys.join(listed, keys["_k"] == listed["_listed"], "left")
    return j.select(
        owner,
        F.when(F.col("_n") != 1, F.lit(NO_FOLDER))
        .when(F.col("_k") == NO_FOLDER, F.lit(NO_FOLDER))
        .when(F.col("_listed").isNotNull(), F.col("_k"))
        .alias("bucket"),
    )


def folder_buckets(assets: DataFrame, ad_sets: DataFrame, ad_set_ads: DataFrame,
                   group_sets: DataFrame) -> DataFrame:
    """Library folder of each ad, ad set and A/B group.

    A set (or group) sits in a folder only when all its known assets share
    that folder; mixed or empty sets go to '__none__'; a set whose single key
    is the empty folder or a folder no ad uses is placed nowhere.
    """
    folders = ad_folders(assets)
    ads = ads_of(assets).select(
        F.lit("ad").alias("item_kind"), F.col("id").alias("item_id"),
        F.when(F.col("folder").isNull() | (F.col("folder") == ""), F.lit(NO_FOLDER)).otherwise(F.col("folder")).alias("bucket"),
    )
    members = known_set_members(ad_set_ads, assets).select(
        "ad_set_id", F.coalesce(F.col("asset_folder"), F.lit(NO_FOLDER)).alias("_key")
    )
    set_keys = ad_sets.select(F.col("id").alias("ad_set_id")).join(members, "ad_set_id", "left")
    sets = _placement(set_keys, "ad_set_id", folders)
    sets = sets.select(F.lit("set").alias("item_kind"), F.col("ad_set_id").alias("item_id"), "bucket")
    known_sets = group_sets.join(ad_sets.select(F.col("id").alias("ad_set_id")), "ad_set_id")
    group_keys = group_sets.select("ab_test_group_id").distinct().join(
        known_sets.join(members, "ad_set_id").select("ab_test_group_id", "_key"), "ab_test_group_id", "left"
    )
    groups = _placement(group_keys, "ab_test_group_id", folders).select(
        F.lit("group").alias("item_kind"), F.col("ab_test_group_id").alias("item_id"), "bucket"
    )
    return ads.unionByName(sets).unionByName(groups).filter(F.col("bucket").isNotNull())


def library_search(assets: DataFrame, ad_sets: DataFrame, ad_set_ads: DataFrame, group_sets: DataFrame,
                   q: str) -> DataFrame:
    """Ads, sets and groups whose names, or their members' names, contain ``q`` (case-insensitive)."""
    needle = q.strip().lower()

    def hit(c: Column) -> Column:
        return F.coalesce(F.lower(c).contains(needle), F.lit(False))

    ads = ads_of(assets).filter(hit(F.col("name"))).select(F.lit("ad").alias("item_kind"), F.col("id").alias("item_id"))
    member_hits = known_set_members(ad_set_ads, assets).filter(hit(F.col("asset_name"))).select("ad_set_id")
    named_sets = ad_sets.filter(hit(F.col("name"))).select(F.col("id").alias("ad_set_id"))
    set_hits = named_sets.unionByName(member_hits).distinct()
    sets = ad_sets.join(set_hits, ad_sets["id"] == set_hits["ad_set_id"], "left_semi").select(
        F.lit("set").alias("item_kind"), F.col("id").alias("item_id")
    )
    known_sets = group_sets.join(ad_sets.select(F.col("id").alias("ad_set_id")), "ad_set_id")
    groups = known_sets.join(set_hits, "ad_set_id", "left_semi").select(
        F.lit("group").alias("item_kind"), F.col("ab_test_group_id").alias("item_id")
    ).distinct()
    return ads.unionByName(sets).unionByName(groups)


def ad_picker_filter(assets: DataFrame, folder: str, search: str) -> DataFrame:
    """Ads of one folder (exact) whose lower-cased name contains the lower-cased search text."""
    ads = ads_of(assets).filter(F.col("folder") == folder)
    ads = ads.filter(F.coalesce(F.lower("name").contains(search.lower()), F.lit(False)))
    return ads.select("id", "name", "folder")


def ad_set_duration(ad_sets: DataFrame, ad_set_ads: DataFrame, assets: DataFrame) -> DataFrame:
    """Members (known, repeats counted) and their total duration per ad set."""
    m = known_set_members(ad_set_ads, assets).groupBy("ad_set_id").agg(
        F.count(F.lit(1)).alias("members"), F.sum("asset_duration").alias("total_duration")
    )
    out = ad_sets.select(F.col("id").alias("ad_set_id")).join(m, "ad_set_id", "left")
    return out.select("ad_set_id", F.coalesce("members", F.lit(0).cast("bigint")).alias("members"),
                      F.coalesce("total_duration", F.lit(0.0)).alias("total_duration"))


def group_variant_count(group_sets: DataFrame, ad_sets: DataFrame, ad_set_ads: DataFrame,
                        assets: DataFrame) -> DataFrame:
    """Variants (all known member assets of all known sets) and the first variant's duration per group."""
    known_sets = group_sets.join(ad_sets.select(F.col("id").alias("ad_set_id")), "ad_set_id").select(
        "ab_test_group_id", "ad_set_id", F.col("position").alias("set_pos"), F.col("id").alias("set_row")
    )
    first_set = known_sets.groupBy("ab_test_group_id").agg(
        F.min(F.struct("set_pos", "set_row", "ad_set_id")).alias("_first")
    ).select("ab_test_group_id", F.col("_first.ad_set_id").alias("first_set"))
    members = known_set_members(ad_set_ads, assets).select(
        "ad_set_id", F.col("position").alias("m_pos"), F.col("id").alias("m_row"), "asset_duration"
    )
    first_member = members.groupBy("ad_set_id").agg(
        F.min(F.struct("m_pos", "m_row", "asset_duration")).alias("_m")
    ).select(F.col("ad_set_id").alias("first_set"), F.col("_m.asset_duration").alias("first_variant_duration"))
    variants = known_sets.join(members, "ad_set_id").groupBy("ab_test_group_id").agg(
        F.count(F.lit(1)).alias("variants")
    )
    groups = group_sets.select("ab_test_group_id").distinct()
    out = groups.join(variants, "ab_test_group_id", "left").join(first_set, "ab_test_group_id", "left")
    out = out.join(first_member, "first_set", "left")
    return out.select(
        "ab_test_group_id",
        F.coalesce("variants", F.lit(0).cast("bigint")).alias("variants"),
        F.coalesce("first_variant_duration", F.lit(0.0)).alias("first_variant_duration"),
    )


def api_projection_clips(clips: DataFrame) -> DataFrame:
    """Clips in the application's field names; missing offsets become 0 and -1."""
    return clips.select(
        "id",
        F.col("episode_id").alias("episodeId"),
        F.col("asset_id").alias("assetId"),
        F.col("clip_type").alias("clipType"),
        F.col("order_index").alias("orderIndex"),
        F.col("created_at").alias("createdAt"),
        F.coalesce("start_offset", F.lit(0.0)).alias("startOffset"),
        F.coalesce("end_offset", F.lit(-1.0)).alias("endOffset"),
        F.col("ab_test_group_id").alias("abTestGroupId"),
        F.col("ab_test_variant_ids").alias("abTestVariantIds"),
        F.col("ab_test_group_name").alias("abTestGroupName"),
    )


# Field names the application uses for each catalog table (snake_case -> camelCase).
API_FIELDS = {
    "assets": {"file_path": "filePath", "content_type": "contentType", "created_at": "createdAt"},
    "episodes": {"video_path": "videoPath", "thumbnail_path": "thumbnailPath", "published_at": "publishedAt",
                 "created_at": "createdAt", "updated_at": "updatedAt"},
}


def api_projection(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` in the application's field names (other columns keep theirs)."""
    names = API_FIELDS[table]
    return df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])


def list_set_members(ad_set_ads: DataFrame, assets: DataFrame) -> DataFrame:
    """Flat, play-ordered listing of every set's known members: one row per member.

    The same content as ``hydrate_ad_sets`` without nesting: the in-set order
    number comes from a global running count over (set, position, row id)
    minus the set's first number, so even a set holding a large share of all
    memberships is numbered across many tasks.
    """
    known = known_set_members(ad_set_ads, assets)
    numbered = with_position(known, [F.col("ad_set_id"), F.col("position"), F.col("id")], "_g")
    first = numbered.groupBy(F.col("ad_set_id").alias("_set")).agg(F.min("_g").alias("_first"))
    j = numbered.join(first, numbered["ad_set_id"] == first["_set"])
    return j.select(
        "ad_set_id", (F.col("_g") - F.col("_first") + 1).cast("int").alias("play_order"),
        F.col("position").alias("member_position"), "asset_id",
        F.col("asset_name").alias("name"), F.col("asset_duration").alias("duration"),
    )
