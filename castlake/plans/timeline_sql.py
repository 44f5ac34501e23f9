"""Independent SQL statements (DuckDB dialect) for the timeline and A/B jobs, used by the tests."""

from castlake.plans.catalog_sql import AB_ELEMENTS_CTE
from castlake.plans.pipeline_sql import AD_EVENT_CANDIDATES_CTE

PACKED_CTE = """
lc AS (
  SELECT c.id, c.episode_id, c.clip_type, c.asset_id, c.order_index, c.start_offset, c.end_offset,
         c.ab_test_group_name, a.name AS asset_name, a.duration AS asset_duration,
         row_number() OVER (PARTITION BY c.episode_id ORDER BY c.order_index, c.id) AS position
  FROM episode_clips c JOIN assets a ON c.asset_id = a.id
),
pk AS (
  SELECT *, greatest(CASE WHEN end_offset >= 0 THEN end_offset ELSE coalesce(asset_duration, 0) END
                     - start_offset, 0.0) AS dur
  FROM lc
),
packed AS (
  SELECT *, coalesce(sum(dur) OVER (PARTITION BY episode_id ORDER BY position
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start
  FROM pk
)"""

PACK_CLIPS_SQL = f"""WITH {PACKED_CTE}
SELECT id, episode_id, CAST(position AS INTEGER) AS position, clip_type, asset_id, start, dur FROM packed"""

EPISODE_DURATION_SQL = f"""WITH {PACKED_CTE}
SELECT e.id AS episode_id, count(p.id) AS clips, coalesce(arg_max(p.start + p.dur, p.position), 0.0) AS duration
FROM episodes e LEFT JOIN packed p ON p.episode_id = e.id GROUP BY e.id"""

NEXT_CLIP_SQL = f"""WITH {PACKED_CTE}
SELECT id AS clip_id, episode_id,
       lead(id) OVER w AS next_clip_id,
       coalesce(lead(start) OVER w, start + dur) AS next_start,
       lead(start_offset) OVER w AS seek_offset
FROM packed WINDOW w AS (PARTITION BY episode_id ORDER BY position)"""

CONTENT_ASSET_SUMMARY_SQL = f"""WITH {PACKED_CTE},
per AS (SELECT episode_id, asset_id, sum(dur) AS total_dur, min(position) AS first_pos
        FROM packed WHERE clip_type = 'content' GROUP BY 1, 2)
SELECT episode_id, asset_id, CAST(row_number() OVER (PARTITION BY episode_id ORDER BY first_pos) AS INTEGER) AS ordinal,
       total_dur
FROM per"""

_CLOCK = """CASE WHEN floor({x} / 3600) > 0
     THEN printf('%d:%02d:%02d', CAST(floor({x} / 3600) AS BIGINT), CAST(floor(({x} % 3600) / 60) AS BIGINT), CAST(floor({x}) AS BIGINT) % 60)
     ELSE printf('%02d:%02d', CAST(floor(({x} % 3600) / 60) AS BIGINT), CAST(floor({x}) AS BIGINT) % 60) END"""


def clock(x: str) -> str:
    """'mm:ss' / 'h:mm:ss' label of a seconds expression (floored)."""
    return _CLOCK.format(x=f"floor({x})")


EPISODE_AD_MARKERS_SQL = f"""WITH {PACKED_CTE}, {AB_ELEMENTS_CTE},
counts AS (SELECT clip_id, count(*) AS n FROM restored GROUP BY 1)
SELECT p.episode_id,
       CAST(row_number() OVER (PARTITION BY p.episode_id ORDER BY p.position) AS INTEGER) AS marker_number,
       p.id AS clip_id, p.start, p.dur, {clock('p.start')} AS time_label,
       CASE WHEN c.n > 0 THEN 'ab' ELSE 'single' END AS kind,
       CAST(CASE WHEN c.n > 0 THEN c.n ELSE 1 END AS INTEGER) AS variants,
       CASE WHEN c.n > 0 THEN coalesce(p.ab_test_group_name, 'AB Test') ELSE p.asset_name END AS label
FROM packed p LEFT JOIN counts c ON c.clip_id = p.id
WHERE p.clip_type = 'ad'"""

AUTO_PLACE_MARKERS_SQL = """
WITH eps AS (
  SELECT id AS episode_id, duration AS d,
         CASE WHEN duration > 600 THEN 600.0 ELSE floor(duration / 3) END AS step
  FROM episodes WHERE duration > 0
),
cands AS (
  SELECT episode_id, d, k * step AS timestamp
  FROM eps, range(1, 100000) r(k)
  WHERE step > 0 AND k * step < d - 30
)
SELECT c.episode_id, c.timestamp, 'AUTO' AS type FROM cands c
WHERE NOT EXISTS (SELECT 1 FROM ad_markers m WHERE m.episode_id = c.episode_id AND abs(m.timestamp - c.timestamp) < 30)"""

CONTENT_PACKED_CTE = PACKED_CTE.replace(
    "FROM episode_clips c JOIN assets a ON c.asset_id = a.id",
    "FROM episode_clips c JOIN assets a ON c.asset_id = a.id WHERE c.clip_type IS DISTINCT FROM 'ad'",
).replace("lc AS", "clc AS").replace("FROM lc", "FROM clc").replace("pk AS", "cpk AS").replace(
    "FROM pk", "FROM cpk").replace("packed AS", "content AS")

AD_ZONES_SQL = f"""WITH {PACKED_CTE}, {CONTENT_PACKED_CTE},
totals AS (SELECT episode_id, arg_max(start + dur, position) AS t FROM content GROUP BY 1),
queue AS (SELECT episode_id, count(*) FILTER (WHERE clip_type = 'ad') + 1 AS n FROM packed GROUP BY 1)
SELECT t.episode_id, CAST(i AS INTEGER) AS zone_index,
       t.t * (2 * i + 1) / (2 * q.n + 1) AS zone_start, t.t * (2 * i + 2) / (2 * q.n + 1) AS zone_end
FROM totals t JOIN queue q USING (episode_id), range(0, 10000) r(i)
WHERE t.t >= 1 AND i < q.n"""

AUDIO_ENERGY_SQL = f"""WITH {PACKED_CTE},
samples AS (SELECT DISTINCT asset_id, sample_idx, amplitude FROM audio_samples),
lengths AS (SELECT asset_id, max(sample_idx) + 1 AS n FROM samples GROUP BY 1),
bounds AS (
  SELECT p.episode_id, p.id AS clip_id, p.asset_id, p.start, p.start_offset,
         CAST(floor(8 * p.start_offset) AS BIGINT) AS a,
         least(CAST(floor(8 * CASE WHEN p.end_offset >= 0 THEN p.end_offset ELSE l.n / 8.0 END) AS BIGINT), l.n) AS b
  FROM packed p JOIN lengths l USING (asset_id) WHERE p.clip_type = 'content'
),
windows AS (SELECT b.*, s FROM bounds b, LATERAL (SELECT unnest(range(b.a, b.b - 3, 2)) AS s))
SELECT w.episode_id, w.clip_id, w.s AS window_start, w.start + w.s / 8.0 - w.start_offset AS virtual_time,
       sqrt(coalesce(sum(x.amplitude * x.amplitude), 0) / 4.0) AS energy
FROM windows w LEFT JOIN samples x ON x.asset_id = w.asset_id AND x.sample_idx BETWEEN w.s AND w.s + 3
GROUP BY w.episode_id, w.clip_id, w.s, w.start, w.start_offset"""

_REPORT_CTE = f"""{AD_EVENT_CANDIDATES_CTE}, {AB_ELEMENTS_CTE},
tv AS (SELECT DISTINCT clip_id AS test_id, episode_id, asset_id AS variant FROM restored),
report AS (
  SELECT tv.test_id, tv.episode_id, tv.variant,
         count(e.event_type) FILTER (WHERE e.event_type = 'impression') AS impressions,
         count(e.event_type) FILTER (WHERE e.event_type = 'complete') AS completions,
         count(e.event_type) FILTER (WHERE e.event_type = 'click') AS clicks
  FROM tv LEFT JOIN silver_ad_events e ON e.video_id = tv.episode_id AND e.ad_id = tv.variant
  GROUP BY 1, 2, 3
),
rates AS (
  SELECT *, round(100.0 * clicks / nullif(impressions, 0), 2) AS ctr,
         round(100.0 * completions / nullif(impressions, 0), 2) AS completion_rate
  FROM report
)"""

AB_VARIANT_REPORT_SQL = f"WITH {_REPORT_CTE} SELECT * FROM rates"

AB_WINNER_SQL = f"""WITH {_REPORT_CTE},
best AS (SELECT DISTINCT ON (test_id) test_id, variant, ctr FROM rates WHERE ctr IS NOT NULL
         ORDER BY test_id, ctr DESC, impressions DESC, variant)
SELECT b.test_id, b.variant AS winner, b.ctr AS winner_ctr,
       (SELECT sum(impressions) FROM rates r WHERE r.test_id = b.test_id) AS total_impressions
FROM best b"""

AB_SUMMARY_SQL = f"""WITH {_REPORT_CTE}
SELECT count(DISTINCT test_id) AS tests, coalesce(sum(impressions), 0) AS total_impressions,
       coalesce(avg(ctr), 0.0) AS avg_ctr FROM rates"""

AB_SIGNIFICANCE_SQL = f"""WITH {_REPORT_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY ctr DESC, impressions DESC, variant) AS r
           FROM rates WHERE impressions > 0),
pairs AS (
  SELECT w.test_id, w.variant AS winner, u.variant AS runner_up,
         CAST(w.clicks AS DOUBLE) AS c1, CAST(w.impressions AS DOUBLE) AS n1,
         CAST(u.clicks AS DOUBLE) AS c2, CAST(u.impressions AS DOUBLE) AS n2
  FROM ranked w JOIN ranked u ON w.test_id = u.test_id AND w.r = 1 AND u.r = 2
),
z AS (
  SELECT *, sqrt(((c1 + c2) / (n1 + n2)) * (1 - (c1 + c2) / (n1 + n2)) * (1 / n1 + 1 / n2)) AS root FROM pairs
)
SELECT test_id, winner, runner_up,
       CASE WHEN root <> 0 THEN (c1 / n1 - c2 / n2) / root END AS z,
       coalesce(abs(CASE WHEN root <> 0 THEN (c1 / n1 - c2 / n2) / root END) >= 1.959964, false) AS significant
FROM z"""

AB_DAILY_IMPRESSIONS_SQL = f"""WITH {AD_EVENT_CANDIDATES_CTE}, {AB_ELEMENTS_CTE},
tv AS (SELECT DISTINCT clip_id AS test_id, episode_id, asset_id AS variant FROM restored),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-07-18', DATE '2026-08-01', INTERVAL 1 DAY) t(d)),
grid AS (SELECT DISTINCT test_id, day FROM tv, days),
counts AS (
  SELECT tv.test_id, e.event_date AS day, count(*) AS impressions
  FROM tv JOIN silver_ad_events e ON e.video_id = tv.episode_id AND e.ad_id = tv.variant
  WHERE e.event_type = 'impression' GROUP BY 1, 2
),
filled AS (SELECT g.test_id, g.day, coalesce(c.impressions, 0) AS impressions
           FROM grid g LEFT JOIN counts c USING (test_id, day))
SELECT test_id, day, impressions,
       coalesce(100.0 * impressions / nullif(max(impressions) OVER (PARTITION BY test_id), 0), 0.0) AS bar_percent
FROM filled"""

RANK_MARKER_ADS_SQL = f"""WITH {AD_EVENT_CANDIDATES_CTE},
ads AS (SELECT DISTINCT ma.marker_id, ma.ad_id, m.episode_id
        FROM marker_ads ma JOIN ad_markers m ON ma.marker_id = m.id WHERE m.type = 'AB_TEST'),
c AS (
  SELECT a.marker_id, a.ad_id,
         count(e.event_type) FILTER (WHERE e.event_type = 'impression') AS plays,
         count(e.event_type) FILTER (WHERE e.event_type = 'click') AS clicks,
         count(e.event_type) FILTER (WHERE e.event_type = 'complete') AS completions
  FROM ads a LEFT JOIN silver_ad_events e ON e.video_id = a.episode_id AND e.ad_id = a.ad_id
  GROUP BY 1, 2
)
SELECT marker_id, ad_id, plays, 100.0 * clicks / nullif(plays, 0) AS ctr,
       100.0 * completions / nullif(plays, 0) AS completion_rate,
       CAST(row_number() OVER (PARTITION BY marker_id ORDER BY plays DESC, ad_id) AS INTEGER) AS rank
FROM c"""

PUBLISH_AB_TESTS_SQL = f"""WITH {PACKED_CTE}, {AB_ELEMENTS_CTE},
names AS (SELECT clip_id, list(asset_name ORDER BY variant_position) AS names FROM restored GROUP BY 1)
SELECT n.clip_id, c.episode_id, e.title AS episode_title,
       coalesce(c.ab_test_group_id, n.clip_id) AS ab_test_group_id,
       coalesce(p.start, 0.0) AS clip_timestamp,
       coalesce(c.ab_test_group_name, 'AB Test') || ' @ ' || {clock('coalesce(p.start, 0.0)')} AS ab_test_group_name,
       to_json(n.names)::VARCHAR AS variant_names
FROM names n JOIN episode_clips c ON c.id = n.clip_id JOIN episodes e ON e.id = c.episode_id
LEFT JOIN packed p ON p.id = n.clip_id"""

LIST_PUBLISHED_AB_TESTS_SQL = f"""WITH published AS ({PUBLISH_AB_TESTS_SQL})
SELECT clip_id, episode_id, ab_test_group_name, clip_timestamp,
       coalesce(from_json(variant_names, '["VARCHAR"]'), []) AS variant_names
FROM published"""

MERGE_ADJACENT_SIBLINGS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN clip_type = 'content' AND lag(clip_type) OVER w = 'content'
                      AND asset_id = lag(asset_id) OVER w AND lag(end_offset) OVER w = start_offset
                 THEN 0 ELSE 1 END AS starts_run
  FROM episode_clips WINDOW w AS (PARTITION BY episode_id ORDER BY order_index, id)
),
r AS (SELECT *, sum(starts_run) OVER (PARTITION BY episode_id ORDER BY order_index, id) AS run FROM o),
runs AS (SELECT episode_id, run, arg_max(end_offset, (order_index, id)) AS run_end FROM r GROUP BY 1, 2)
SELECT r.id, r.episode_id,
       CAST(row_number() OVER (PARTITION BY r.episode_id ORDER BY r.order_index, r.id) AS INTEGER) AS position,
       r.start_offset, runs.run_end AS end_offset
FROM r JOIN runs USING (episode_id, run) WHERE r.starts_run = 1"""

MERGE_RECORDS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN clip_type = 'content' AND lag(clip_type) OVER w = 'content'
                      AND asset_id = lag(asset_id) OVER w AND lag(end_offset) OVER w = start_offset
                 THEN 0 ELSE 1 END AS starts_run
  FROM episode_clips WINDOW w AS (PARTITION BY episode_id ORDER BY order_index, id)
),
r AS (SELECT *, sum(starts_run) OVER (PARTITION BY episode_id ORDER BY order_index, id) AS run FROM o),
heads AS (SELECT episode_id, run, id AS kept_id FROM r WHERE starts_run = 1)
SELECT r.episode_id, h.kept_id, r.id AS deleted_id, r.end_offset AS new_end_offset, r.start_offset AS split_offset
FROM r JOIN heads h USING (episode_id, run) WHERE r.starts_run = 0"""

QUIET_SPOTS_SQL = f"""WITH {PACKED_CTE}, {CONTENT_PACKED_CTE},
totals AS (SELECT episode_id, arg_max(start + dur, position) AS t FROM content GROUP BY 1),
existing AS (SELECT episode_id, asset_id,
                    row_number() OVER (PARTITION BY episode_id ORDER BY position) - 1 AS zone_index
             FROM packed WHERE clip_type = 'ad'),
queue_n AS (SELECT episode_id, count(*) FILTER (WHERE clip_type = 'ad') + 1 AS n FROM packed GROUP BY 1),
queue AS (
  SELECT episode_id, zone_index, asset_id AS ad_asset_id FROM existing
  UNION ALL SELECT episode_id, n - 1, (SELECT min(id) FROM assets WHERE content_type = 'ad') FROM queue_n
),
zones AS (
  SELECT t.episode_id, i AS zone_index, t.t * (2 * i + 1) / (2 * q.n + 1) AS zs, t.t * (2 * i + 2) / (2 * q.n + 1) AS ze
  FROM totals t JOIN queue_n q USING (episode_id), range(0, 10000) r(i) WHERE t.t >= 1 AND i < q.n
),
samples AS (SELECT DISTINCT asset_id, sample_idx, amplitude FROM audio_samples),
lengths AS (SELECT asset_id, max(sample_idx) + 1 AS n FROM samples GROUP BY 1),
bounds AS (
  SELECT c.episode_id, c.id AS clip_id, c.asset_id, c.start, c.start_offset,
         CAST(floor(8 * c.start_offset) AS BIGINT) AS a,
         least(CAST(floor(8 * CASE WHEN c.end_offset >= 0 THEN c.end_offset ELSE l.n / 8.0 END) AS BIGINT), l.n) AS b
  FROM content c JOIN lengths l USING (asset_id) WHERE c.clip_type = 'content'
),
windows AS (SELECT b.*, s FROM bounds b, LATERAL (SELECT unnest(range(b.a, b.b - 3, 2)) AS s)),
energy AS (
  SELECT w.episode_id, w.start + w.s / 8.0 - w.start_offset AS vt,
         sqrt(coalesce(sum(x.amplitude * x.amplitude), 0) / 4.0) AS energy
  FROM windows w LEFT JOIN samples x ON x.asset_id = w.asset_id AND x.sample_idx BETWEEN w.s AND w.s + 3
  GROUP BY w.episode_id, w.clip_id, w.s, w.start, w.start_offset
),
cands AS (
  SELECT e.episode_id, z.zone_index, e.vt, e.energy FROM energy e
  JOIN zones z ON z.episode_id = e.episode_id AND e.vt BETWEEN z.zs AND z.ze
),
located AS (
  SELECT c.*, coalesce(
           (SELECT arg_min(struct_pack(clip_type := k.clip_type, start := k.start, dur := k.dur), k.position)
            FROM content k WHERE k.episode_id = c.episode_id AND k.start <= c.vt AND c.vt < k.start + greatest(k.dur, 0.001)),
           (SELECT arg_max(struct_pack(clip_type := k.clip_type, start := k.start, dur := k.dur), k.position)
            FROM content k WHERE k.episode_id = c.episode_id)) AS clip
  FROM cands c
),
valid AS (
  SELECT * FROM located
  WHERE clip.clip_type = 'content' AND c_off(vt, clip.start) > 0.1 AND c_off(vt, clip.start) < clip.dur - 0.1
)
SELECT DISTINCT ON (v.episode_id, v.zone_index) v.episode_id, CAST(v.zone_index AS INTEGER) AS zone_index,
       v.vt AS time, v.energy, q.ad_asset_id
FROM valid v LEFT JOIN queue q ON q.episode_id = v.episode_id AND q.zone_index = v.zone_index
ORDER BY v.episode_id, v.zone_index, v.energy, v.vt"""
QUIET_SPOTS_SQL = QUIET_SPOTS_SQL.replace("c_off(vt, clip.start)", "(vt - clip.start)")
