"""Catalog jobs against independent DuckDB SQL, on the small and the odd tables."""

import os

import pytest

from castlake.plans import catalog, catalog_sql
from row_compare import assert_same_rows

CASES = [
    (catalog.list_assets, catalog_sql.LIST_ASSETS_SQL),
    (catalog.list_ads, catalog_sql.LIST_ADS_SQL),
    (catalog.list_ad_folders, catalog_sql.LIST_AD_FOLDERS_SQL),
    (catalog.list_folders, catalog_sql.LIST_FOLDERS_SQL),
    (catalog.list_episodes, catalog_sql.LIST_EPISODES_SQL),
    (catalog.hydrate_ad_sets, catalog_sql.HYDRATE_AD_SETS_SQL),
    (catalog.list_ad_set_members, catalog_sql.LIST_AD_SET_MEMBERS_SQL),
    (catalog.hydrate_ab_test_groups, catalog_sql.HYDRATE_AB_TEST_GROUPS_SQL),
    (catalog.hydrate_markers, catalog_sql.HYDRATE_MARKERS_SQL),
    (catalog.list_clips, catalog_sql.LIST_CLIPS_SQL),
    (catalog.restore_ab_variants, catalog_sql.RESTORE_AB_VARIANTS_SQL),
    (catalog.folder_counts, catalog_sql.FOLDER_COUNTS_SQL),
    (catalog.folder_buckets, catalog_sql.FOLDER_BUCKETS_SQL),
    (catalog.library_search, catalog_sql.LIBRARY_SEARCH_SQL),
    (catalog.ad_picker_filter, catalog_sql.AD_PICKER_FILTER_SQL),
    (catalog.ad_set_duration, catalog_sql.AD_SET_DURATION_SQL),
    (catalog.group_variant_count, catalog_sql.GROUP_VARIANT_COUNT_SQL),
    (catalog.api_projection_clips, catalog_sql.API_PROJECTION_CLIPS_SQL),
    (catalog.api_projection_assets, catalog_sql.API_PROJECTION_ASSETS_SQL),
    (catalog.api_projection_episodes, catalog_sql.API_PROJECTION_EPISODES_SQL),
    (catalog.check_domains, catalog_sql.CHECK_DOMAINS_SQL),
    (catalog.check_unique, catalog_sql.CHECK_UNIQUE_SQL),
    (catalog.check_references, catalog_sql.CHECK_REFERENCES_SQL),
    (catalog.check_marker_rules, catalog_sql.CHECK_MARKER_RULES_SQL),
    (catalog.check_nonempty_names, catalog_sql.CHECK_NONEMPTY_NAMES_SQL),
    (catalog.rename_folder, catalog_sql.RENAME_FOLDER_SQL),
    (catalog.clear_folder, catalog_sql.CLEAR_FOLDER_SQL),
    (catalog.purge_by_prefix, catalog_sql.PURGE_BY_PREFIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), sql, root)
