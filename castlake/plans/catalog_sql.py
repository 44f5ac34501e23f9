"""Independent SQL statements (DuckDB dialect) for the catalog jobs, used by the tests."""

LIST_ASSETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS position,
       id, name, file_path, type, content_type, duration, folder, created_at
FROM assets WHERE type = 'audio' AND content_type = 'ad' AND folder IS NULL"""

LIST_ADS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY folder ASC NULLS FIRST, name, id) AS INTEGER) AS position,
       id, name, folder, file_path, duration, created_at
FROM assets WHERE content_type = 'ad'"""

LIST_AD_FOLDERS_SQL = """
WITH f AS (SELECT DISTINCT folder FROM assets WHERE content_type = 'ad' AND folder IS NOT NULL AND folder <> '')
SELECT CAST(row_number() OVER (
         ORDER BY translate(folder, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), folder
       ) AS INTEGER) AS position, folder
FROM f"""

LIST_FOLDERS_SQL = "SELECT DISTINCT folder FROM assets WHERE content_type = 'ad' AND folder IS NOT NULL"

LIST_EPISODES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS position,
       id, title, video_path, duration, thumbnail_path, published_at, created_at, updated_at
FROM episodes"""

_SET_MEMBERS = """
members AS (
  SELECT s.ad_set_id, s.position, s.id AS member_row, a.id AS asset_id, a.name, a.duration, a.folder
  FROM ad_set_ads s JOIN assets a ON s.asset_id = a.id
),
hydrated_sets AS (
  SELECT st.id, st.name,
         coalesce((SELECT list({'position': m.position, 'id': m.asset_id, 'name': m.name, 'duration': m.duration}
                               ORDER BY m.position, m.member_row)
                   FROM members m WHERE m.ad_set_id = st.id), []) AS assets
  FROM ad_sets st
)"""

HYDRATE_AD_SETS_SQL = f"WITH {_SET_MEMBERS} SELECT id, name, assets FROM hydrated_sets"

HYDRATE_AB_TEST_GROUPS_SQL = f"""WITH {_SET_MEMBERS},
groups AS (SELECT DISTINCT ab_test_group_id FROM ab_test_group_sets)
SELECT g.ab_test_group_id,
       coalesce((SELECT list({{'position': gs.position, 'id': h.id, 'name': h.name, 'assets': h.assets}}
                             ORDER BY gs.position, gs.id)
                 FROM ab_test_group_sets gs JOIN hydrated_sets h ON gs.ad_set_id = h.id
                 WHERE gs.ab_test_group_id = g.ab_test_group_id), []) AS ad_sets
FROM groups g"""

HYDRATE_MARKERS_SQL = """
SELECT m.id, m.episode_id, m.timestamp, m.type, m.winner_id,
       CAST(row_number() OVER (PARTITION BY m.episode_id ORDER BY m.timestamp, m.id) AS INTEGER) AS position,
       coalesce((SELECT list({'position': ma.position, 'id': a.id, 'name': a.name, 'duration': a.duration}
                             ORDER BY ma.position, ma.id)
                 FROM marker_ads ma JOIN assets a ON ma.ad_id = a.id WHERE ma.marker_id = m.id), []) AS ads
FROM ad_markers m"""

LIST_CLIPS_SQL = """
SELECT c.id, c.episode_id,
       CAST(row_number() OVER (PARTITION BY c.episode_id ORDER BY c.order_index, c.id) AS INTEGER) AS position,
       c.order_index, c.clip_type, c.asset_id, a.name AS asset_name, a.duration AS asset_duration,
       c.start_offset, c.end_offset
FROM episode_clips c JOIN assets a ON c.asset_id = a.id"""

# A/B clips whose stored list is a JSON array of strings, one row per element.
AB_ELEMENTS_CTE = """
ab AS (
  SELECT * FROM episode_clips
  WHERE ab_test_group_id IS NOT NULL AND ab_test_variant_ids IS NOT NULL
    AND CASE WHEN json_valid(ab_test_variant_ids) AND json_type(ab_test_variant_ids) = 'ARRAY'
             THEN coalesce(list_bool_and(list_transform(json_extract(ab_test_variant_ids, '$[*]'),
                                                        lambda e: json_type(e) = 'VARCHAR')), true)
             ELSE false END
),
ab_el AS (
  SELECT id AS clip_id, episode_id, coalesce(ab_test_group_name, 'AB Test') AS group_name,
         unnest(from_json(ab_test_variant_ids, '["VARCHAR"]')) AS asset_id,
         unnest(range(len(from_json(ab_test_variant_ids, '["VARCHAR"]')))) AS pos
  FROM ab
),
restored AS (
  SELECT e.clip_id, e.episode_id,
         CAST(row_number() OVER (PARTITION BY e.clip_id ORDER BY e.pos) - 1 AS INTEGER) AS variant_position,
         e.asset_id, a.name AS asset_name, e.group_name
  FROM ab_el e JOIN assets a ON e.asset_id = a.id
)"""

RESTORE_AB_VARIANTS_SQL = f"WITH {AB_ELEMENTS_CTE} SELECT * FROM restored"

FOLDER_COUNTS_SQL = """
SELECT 'all' AS bucket, CAST(NULL AS VARCHAR) AS folder, count(*) AS assets FROM assets WHERE content_type = 'ad'
UNION ALL
SELECT 'none', NULL, count(*) FROM assets WHERE content_type = 'ad' AND (folder IS NULL OR folder = '')
UNION ALL
SELECT 'folder', folder, count(*) FROM assets WHERE content_type = 'ad' AND folder <> '' GROUP BY folder"""

FOLDER_BUCKETS_SQL = f"""WITH {_SET_MEMBERS},
folders AS (SELECT DISTINCT folder FROM assets WHERE content_type = 'ad' AND folder IS NOT NULL AND folder <> ''),
set_keys AS (
  SELECT st.id, count(DISTINCT coalesce(m.folder, '__none__')) FILTER (WHERE m.asset_id IS NOT NULL) AS n,
         max(coalesce(m.folder, '__none__')) FILTER (WHERE m.asset_id IS NOT NULL) AS k
  FROM ad_sets st LEFT JOIN members m ON m.ad_set_id = st.id GROUP BY st.id
),
group_members AS (
  SELECT gs.ab_test_group_id, m.folder, m.asset_id
  FROM ab_test_group_sets gs JOIN ad_sets st ON gs.ad_set_id = st.id JOIN members m ON m.ad_set_id = st.id
),
group_keys AS (
  SELECT g.ab_test_group_id AS id,
         count(DISTINCT coalesce(gm.folder, '__none__')) FILTER (WHERE gm.asset_id IS NOT NULL) AS n,
         max(coalesce(gm.folder, '__none__')) FILTER (WHERE gm.asset_id IS NOT NULL) AS k
  FROM (SELECT DISTINCT ab_test_group_id FROM ab_test_group_sets) g
  LEFT JOIN group_members gm ON gm.ab_test_group_id = g.ab_test_group_id
  GROUP BY g.ab_test_group_id
),
placed AS (
  SELECT 'ad' AS item_kind, id AS item_id,
         CASE WHEN folder IS NULL OR folder = '' THEN '__none__' ELSE folder END AS bucket
  FROM assets WHERE content_type = 'ad'
  UNION ALL
  SELECT 'set', id, CASE WHEN n <> 1 THEN '__none__' WHEN k = '__none__' THEN '__none__'
                         WHEN k IN (SELECT folder FROM folders) THEN k END FROM set_keys
  UNION ALL
  SELECT 'group', id, CASE WHEN n <> 1 THEN '__none__' WHEN k = '__none__' THEN '__none__'
                           WHEN k IN (SELECT folder FROM folders) THEN k END FROM group_keys
)
SELECT * FROM placed WHERE bucket IS NOT NULL"""

LIBRARY_SEARCH_SQL = f"""WITH {_SET_MEMBERS},
set_hits AS (
  SELECT id FROM ad_sets WHERE contains(lower(name), 'harbor')
  UNION SELECT ad_set_id FROM members WHERE contains(lower(name), 'harbor')
)
SELECT 'ad' AS item_kind, id AS item_id FROM assets WHERE content_type = 'ad' AND contains(lower(name), 'harbor')
UNION ALL
SELECT 'set', id FROM ad_sets WHERE id IN (SELECT id FROM set_hits)
UNION ALL
SELECT DISTINCT 'group', gs.ab_test_group_id FROM ab_test_group_sets gs
JOIN ad_sets st ON gs.ad_set_id = st.id WHERE st.id IN (SELECT id FROM set_hits)"""

AD_PICKER_FILTER_SQL = """
SELECT id, name, folder FROM assets
WHERE content_type = 'ad' AND folder = 'Spring Promo' AND contains(lower(name), 'er')"""

AD_SET_DURATION_SQL = f"""WITH {_SET_MEMBERS}
SELECT st.id AS ad_set_id, count(m.asset_id) AS members, coalesce(sum(m.duration), 0.0) AS total_duration
FROM ad_sets st LEFT JOIN members m ON m.ad_set_id = st.id GROUP BY st.id"""

GROUP_VARIANT_COUNT_SQL = f"""WITH {_SET_MEMBERS},
known AS (SELECT gs.* FROM ab_test_group_sets gs JOIN ad_sets st ON gs.ad_set_id = st.id),
first_set AS (SELECT DISTINCT ON (ab_test_group_id) ab_test_group_id, ad_set_id FROM known
              ORDER BY ab_test_group_id, position, id),
first_member AS (SELECT DISTINCT ON (ad_set_id) ad_set_id, duration FROM members ORDER BY ad_set_id, position, member_row),
variants AS (SELECT k.ab_test_group_id, count(*) AS variants FROM known k JOIN members m ON m.ad_set_id = k.ad_set_id
             GROUP BY 1)
SELECT g.ab_test_group_id, coalesce(v.variants, 0) AS variants, coalesce(fm.duration, 0.0) AS first_variant_duration
FROM (SELECT DISTINCT ab_test_group_id FROM ab_test_group_sets) g
LEFT JOIN variants v USING (ab_test_group_id)
LEFT JOIN first_set fs USING (ab_test_group_id)
LEFT JOIN first_member fm ON fm.ad_set_id = fs.ad_set_id"""

API_PROJECTION_CLIPS_SQL = """
SELECT id, episode_id AS episodeId, asset_id AS assetId, clip_type AS clipType, order_index AS orderIndex,
       created_at AS createdAt, coalesce(start_offset, 0.0) AS startOffset, coalesce(end_offset, -1.0) AS endOffset,
       ab_test_group_id AS abTestGroupId, ab_test_variant_ids AS abTestVariantIds, ab_test_group_name AS abTestGroupName
FROM episode_clips"""

CHECK_DOMAINS_SQL = """
SELECT 'assets' AS table_name, id AS row_id, 'type' AS column_name, type AS value FROM assets
WHERE type IS NULL OR type NOT IN ('video', 'audio')
UNION ALL SELECT 'assets', id, 'content_type', content_type FROM assets
WHERE content_type IS NULL OR content_type NOT IN ('content', 'ad')
UNION ALL SELECT 'episode_clips', id, 'clip_type', clip_type FROM episode_clips
WHERE clip_type IS NULL OR clip_type NOT IN ('content', 'ad')
UNION ALL SELECT 'ad_markers', id, 'type', type FROM ad_markers
WHERE type IS NULL OR type NOT IN ('AUTO', 'STATIC', 'AB_TEST')"""

CHECK_UNIQUE_SQL = """
SELECT 'marker_ads' AS table_name, marker_id AS parent_id, ad_id AS child_id, count(*) AS copies
FROM marker_ads GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'ad_set_ads', ad_set_id, asset_id, count(*) FROM ad_set_ads GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL SELECT 'ab_test_group_sets', ab_test_group_id, ad_set_id, count(*) FROM ab_test_group_sets
GROUP BY 2, 3 HAVING count(*) > 1"""


def _dangling(table: str, column: str, parent: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, id AS row_id, {column} AS missing_value "
            f"FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)")


CHECK_REFERENCES_SQL = " UNION ALL ".join([
    _dangling("episode_clips", "episode_id", "episodes"),
    _dangling("episode_clips", "asset_id", "assets"),
    _dangling("ad_markers", "episode_id", "episodes"),
    _dangling("marker_ads", "marker_id", "ad_markers"),
    _dangling("marker_ads", "ad_id", "assets"),
    _dangling("ad_set_ads", "ad_set_id", "ad_sets"),
    _dangling("ad_set_ads", "asset_id", "assets"),
    _dangling("ab_test_group_sets", "ad_set_id", "ad_sets"),
])

CHECK_MARKER_RULES_SQL = """
WITH m AS (
  SELECT mk.id AS marker_id, mk.episode_id, mk.timestamp, mk.type,
         (SELECT count(*) FROM marker_ads ma WHERE ma.marker_id = mk.id) AS ad_count
  FROM ad_markers mk
)
SELECT marker_id, 'negative_time' AS rule, episode_id, ad_count FROM m WHERE timestamp < 0
UNION ALL SELECT marker_id, 'bad_type', episode_id, ad_count FROM m
WHERE type IS NULL OR type NOT IN ('AUTO', 'STATIC', 'AB_TEST')
UNION ALL SELECT marker_id, 'static_needs_one', episode_id, ad_count FROM m WHERE type = 'STATIC' AND ad_count <> 1
UNION ALL SELECT marker_id, 'ab_test_needs_two', episode_id, ad_count FROM m WHERE type = 'AB_TEST' AND ad_count < 2"""

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

CHECK_NONEMPTY_NAMES_SQL = f"""
SELECT 'assets' AS table_name, id AS row_id, 'name' AS column_name FROM assets
WHERE name IS NULL OR trim(name, {_WS}) = ''
UNION ALL SELECT 'assets', id, 'file_path' FROM assets WHERE file_path IS NULL OR trim(file_path, {_WS}) = ''
UNION ALL SELECT 'episodes', id, 'title' FROM episodes WHERE title IS NULL OR trim(title, {_WS}) = ''
UNION ALL SELECT 'ad_sets', id, 'name' FROM ad_sets WHERE name IS NULL OR trim(name, {_WS}) = ''"""

RENAME_FOLDER_SQL = """
SELECT id, folder AS old_folder, 'Seasonal' AS folder FROM assets WHERE content_type = 'ad' AND folder = 'Spring Promo'"""

CLEAR_FOLDER_SQL = "SELECT id, folder AS old_folder FROM assets WHERE content_type = 'ad' AND folder = 'Legacy'"


def _purge(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, count(*) AS rows_before, "
            f"count(*) FILTER (WHERE lower(substr(id, 1, 5)) = 'seed-') AS rows_removed, "
            f"count(*) FILTER (WHERE id IS NULL OR lower(substr(id, 1, 5)) <> 'seed-') AS rows_after FROM {table}")


PURGE_BY_PREFIX_SQL = " UNION ALL ".join(
    _purge(t) for t in ["assets", "episodes", "episode_clips", "ad_sets", "ad_set_ads", "ab_test_group_sets"]
)

API_PROJECTION_ASSETS_SQL = """
SELECT id, name, file_path AS filePath, type, content_type AS contentType, duration, folder, created_at AS createdAt
FROM assets"""

API_PROJECTION_EPISODES_SQL = """
SELECT id, title, video_path AS videoPath, duration, thumbnail_path AS thumbnailPath, published_at AS publishedAt,
       created_at AS createdAt, updated_at AS updatedAt
FROM episodes"""

LIST_AD_SET_MEMBERS_SQL = """
SELECT s.ad_set_id, CAST(row_number() OVER (PARTITION BY s.ad_set_id ORDER BY s.position, s.id) AS INTEGER) AS play_order,
       s.position AS member_position, s.asset_id, a.name, a.duration
FROM ad_set_ads s JOIN assets a ON a.id = s.asset_id"""
