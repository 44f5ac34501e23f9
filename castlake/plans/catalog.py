"""Catalog jobs over the tables under ``root``: listings, nested models, audits, folder edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castlake.operators import catalog, catalog_changes, integrity
from castlake.sources.publish import publish_tables
from castlake.sources.tables import Tables

SEED_PREFIX = "seed-"  # id prefix of the demo rows a fresh catalog is seeded with


def list_assets(spark: SparkSession, root: str) -> DataFrame:
    """Audio ads without a folder, newest first."""
    return catalog.list_assets(Tables(spark, root).assets, type="audio", content_type="ad", folder=None)


def list_ads(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_ads(Tables(spark, root).assets)


def list_ad_folders(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_ad_folders(Tables(spark, root).assets)


def list_folders(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_folders(Tables(spark, root).assets)


def list_episodes(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_episodes(Tables(spark, root).episodes)


def hydrate_ad_sets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.hydrate_ad_sets(t.ad_sets, t.ad_set_ads, t.assets)


def hydrate_ab_test_groups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.hydrate_ab_test_groups(t.ab_test_group_sets, t.ad_sets, t.ad_set_ads, t.assets)


def hydrate_markers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.hydrate_markers(t.ad_markers, t.marker_ads, t.assets)


def list_clips(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.list_clips(t.episode_clips, t.assets)


def restore_ab_variants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.restore_ab_variants(t.episode_clips, t.assets)


def folder_counts(spark: SparkSession, root: str) -> DataFrame:
    return catalog.folder_counts(Tables(spark, root).assets)


def folder_buckets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.folder_buckets(t.assets, t.ad_sets, t.ad_set_ads, t.ab_test_group_sets)


def library_search(spark: SparkSession, root: str, q: str = "  Harbor ") -> DataFrame:
    t = Tables(spark, root)
    return catalog.library_search(t.assets, t.ad_sets, t.ad_set_ads, t.ab_test_group_sets, q)


def ad_picker_filter(spark: SparkSession, root: str, folder: str = "Spring Promo", search: str = "ER") -> DataFrame:
    return catalog.ad_picker_filter(Tables(spark, root).assets, folder, search)


def ad_set_duration(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.ad_set_duration(t.ad_sets, t.ad_set_ads, t.assets)


def group_variant_count(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.group_variant_count(t.ab_test_group_sets, t.ad_sets, t.ad_set_ads, t.assets)


def api_projection_clips(spark: SparkSession, root: str) -> DataFrame:
    return catalog.api_projection_clips(Tables(spark, root).episode_clips)


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.check_domains(t.assets, t.episode_clips, t.ad_markers)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.check_unique(t.marker_ads, t.ad_set_ads, t.ab_test_group_sets)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.check_references(t.episodes, t.assets, t.episode_clips, t.ad_markers, t.marker_ads,
                                      t.ad_sets, t.ad_set_ads, t.ab_test_group_sets)


def check_marker_rules(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.check_marker_rules(t.ad_markers, t.marker_ads)


def check_nonempty_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.check_nonempty_names(t.assets, t.episodes, t.ad_sets)


def rename_folder(spark: SparkSession, root: str, old: str = "Spring Promo", new: str = "Seasonal") -> DataFrame:
    """Rename an ad folder, write the new assets table, return the changed rows."""
    changes, table = catalog_changes.rename_folder(Tables(spark, root).assets, old, new)
    paths = publish_tables(spark, "rename_folder", {"assets": table, "changes": changes})
    return spark.read.parquet(paths["changes"])


def clear_folder(spark: SparkSession, root: str, folder: str = "Legacy") -> DataFrame:
    changes, table = catalog_changes.clear_folder(Tables(spark, root).assets, folder)
    paths = publish_tables(spark, "clear_folder", {"assets": table, "changes": changes})
    return spark.read.parquet(paths["changes"])


def purge_by_prefix(spark: SparkSession, root: str, prefix: str = SEED_PREFIX) -> DataFrame:
    """Remove demo rows by id prefix from the catalog tables; one report row per table."""
    t = Tables(spark, root)
    names = ["assets", "episodes", "episode_clips", "ad_sets", "ad_set_ads", "ab_test_group_sets"]
    after, report = catalog_changes.purge_by_prefix({n: getattr(t, n) for n in names}, prefix)
    publish_tables(spark, "purge_by_prefix", after)
    return report


def api_projection_assets(spark: SparkSession, root: str) -> DataFrame:
    """Assets in the application's field names."""
    return catalog.api_projection(Tables(spark, root).assets, "assets")


def api_projection_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Episodes in the application's field names."""
    return catalog.api_projection(Tables(spark, root).episodes, "episodes")


def list_ad_set_members(spark: SparkSession, root: str) -> DataFrame:
    """Every ad set's known members as flat rows in play order."""
    t = Tables(spark, root)
    return catalog.list_set_members(t.ad_set_ads, t.assets)
