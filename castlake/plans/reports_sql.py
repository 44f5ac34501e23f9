"""Independent SQL statements (DuckDB dialect) for the reports, used by the tests."""

from castlake.plans.pipeline_sql import AD_EVENT_CANDIDATES_CTE, AD_OPPORTUNITY_CANDIDATES_CTE, PLAYBACK_CANDIDATES_CTE
from castlake.plans.timeline_sql import PACKED_CTE

CAMPAIGN_DELIVERY_SQL = f"""WITH {AD_EVENT_CANDIDATES_CTE}
SELECT campaign_id, ad_id,
  count(*) FILTER (event_type = 'impression') AS impressions, count(*) FILTER (event_type = 'start') AS starts,
  count(*) FILTER (event_type = 'first_quartile') AS first_quartiles, count(*) FILTER (event_type = 'midpoint') AS midpoints,
  count(*) FILTER (event_type = 'third_quartile') AS third_quartiles, count(*) FILTER (event_type = 'complete') AS completions,
  count(*) FILTER (event_type = 'click') AS clicks,
  count(DISTINCT video_id) FILTER (event_type = 'impression') AS episodes,
  min(event_date) FILTER (event_type = 'impression') AS first_day, max(event_date) FILTER (event_type = 'impression') AS last_day,
  100.0 * clicks / nullif(impressions, 0) AS click_rate, 100.0 * completions / nullif(impressions, 0) AS completion_rate
FROM silver_ad_events GROUP BY 1, 2"""

LISTENER_COHORT_RETENTION_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE},
seen AS (SELECT user_id_hash, date_trunc('week', event_date)::DATE AS week FROM silver_playback WHERE event_date IS NOT NULL),
cohorts AS (SELECT user_id_hash, min(week) AS cohort_week FROM seen GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset, any_value(cohort_users) AS cohort_users,
       count(DISTINCT user_id_hash) AS active_users, 100.0 * count(DISTINCT user_id_hash) / any_value(cohort_users) AS retention_percent
FROM seen JOIN cohorts USING (user_id_hash) JOIN sizes USING (cohort_week) GROUP BY 1, 2"""

SHOW_MONTHLY_REPORT_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE}, {AD_EVENT_CANDIDATES_CTE}, {AD_OPPORTUNITY_CANDIDATES_CTE},
p AS (SELECT *, date_trunc('month', event_date)::DATE AS month,
             date_trunc('month', min(event_date) OVER (PARTITION BY show_id, user_id_hash))::DATE AS first FROM silver_playback),
a AS (SELECT *, date_trunc('month', event_date)::DATE AS month FROM silver_ad_events),
o AS (SELECT *, date_trunc('month', event_date)::DATE AS month FROM silver_ad_opportunities),
keys AS (SELECT show_id, month FROM p UNION SELECT show_id, month FROM a UNION SELECT show_id, month FROM o),
pm AS (SELECT show_id, month, sum(views) AS views, sum(watch_time_ms) AS watch, count(DISTINCT user_id_hash) AS listeners,
              count(DISTINCT user_id_hash) FILTER (first = month) AS fresh, count(DISTINCT video_id) AS episodes FROM p GROUP BY 1, 2),
best AS (SELECT show_id, month, video_id, row_number() OVER (PARTITION BY show_id, month ORDER BY sum(views) DESC, video_id) AS n
         FROM p GROUP BY 1, 2, 3),
am AS (SELECT show_id, month, count(*) FILTER (event_type = 'impression') AS i, count(*) FILTER (event_type = 'complete') AS c FROM a GROUP BY 1, 2),
om AS (SELECT show_id, month, sum(opportunities) AS n FROM o GROUP BY 1, 2)
SELECT k.show_id, k.month, coalesce(views, 0)::BIGINT AS views, coalesce(watch, 0)::BIGINT AS watch_time,
       coalesce(listeners, 0) AS listeners, coalesce(fresh, 0) AS new_listeners, coalesce(episodes, 0) AS episodes,
       video_id AS top_episode, coalesce(om.n, 0)::BIGINT AS opportunities, coalesce(i, 0) AS impressions, coalesce(c, 0) AS completions
FROM keys k
LEFT JOIN pm ON pm.show_id = k.show_id AND pm.month IS NOT DISTINCT FROM k.month
LEFT JOIN best ON best.show_id = k.show_id AND best.month IS NOT DISTINCT FROM k.month AND best.n = 1
LEFT JOIN am ON am.show_id = k.show_id AND am.month IS NOT DISTINCT FROM k.month
LEFT JOIN om ON om.show_id = k.show_id AND om.month IS NOT DISTINCT FROM k.month"""

# The whole silver table is built anew as of every ingestion date.
_AS_OF = PLAYBACK_CANDIDATES_CTE.replace("  SELECT\n    timestamp AS event_timestamp", "  SELECT r,\n    timestamp AS event_timestamp").replace(
    "PARTITION BY trim(user_id_hash)", "PARTITION BY r, trim(user_id_hash)").replace(
    "  FROM playback_events\n", "  FROM playback_events JOIN dates ON _ingested_at::DATE <= r\n").replace(
    "  SELECT event_timestamp, event_date, c_show_id", "  SELECT r, event_timestamp, event_date, c_show_id")

DAILY_FIGURE_HISTORY_SQL = f"""WITH dates AS (SELECT DISTINCT _ingested_at::DATE AS r FROM playback_events), {_AS_OF},
days AS (SELECT DISTINCT event_date AS day FROM pb_candidates),
known AS (SELECT day, r, coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(watch_time_ms), 0)::BIGINT AS watch_time
          FROM days CROSS JOIN dates LEFT JOIN silver_playback s USING (r) WHERE s.event_date IS NOT DISTINCT FROM day GROUP BY 1, 2),
every AS (SELECT d.day, t.r, coalesce(k.views, 0) AS views, coalesce(k.watch_time, 0) AS watch_time
          FROM days d CROSS JOIN dates t LEFT JOIN known k ON k.r = t.r AND k.day IS NOT DISTINCT FROM d.day),
steps AS (SELECT *, lag(views, 1, 0) OVER w AS v, lag(watch_time, 1, 0) OVER w AS t,
                 last_value(views) OVER (PARTITION BY day ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final
          FROM every WINDOW w AS (PARTITION BY day ORDER BY r))
SELECT day, r AS known_on, views, watch_time, 100.0 * views / nullif(final, 0) AS percent_of_final
FROM steps WHERE views <> v OR watch_time <> t"""

AD_BREAK_DROPOFF_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE}, {PACKED_CTE},
breaks AS (SELECT id, episode_id, asset_id, round(start * 1000)::BIGINT AS f, round((start + dur) * 1000)::BIGINT AS t
           FROM packed WHERE clip_type = 'ad'),
plays AS (SELECT video_id, watch_time_ms AS w FROM silver_playback WHERE watch_time_ms < 86400000)
SELECT id AS clip_id, episode_id, asset_id, count(*) FILTER (w >= f) AS reached, count(*) FILTER (w >= f AND w < t) AS left_during,
       count(*) FILTER (w >= f - (t - f) AND w < f) AS left_before,
       100.0 * count(*) FILTER (w >= f AND w < t) / nullif(count(*) FILTER (w >= f), 0) AS drop_percent
FROM breaks LEFT JOIN plays ON video_id = episode_id GROUP BY 1, 2, 3"""

# One qualified play leads to the next, step by step.
QUALIFIED_PLAYS_SQL = f"""WITH RECURSIVE {PLAYBACK_CANDIDATES_CTE},
long_plays AS (SELECT user_id_hash, video_id, event_timestamp AS played FROM silver_playback
               WHERE watch_time_ms >= 60000 AND event_timestamp IS NOT NULL),
qualified AS (
  SELECT user_id_hash, video_id, min(played) AS played FROM long_plays GROUP BY 1, 2
  UNION ALL
  SELECT q.user_id_hash, q.video_id, min(p.played) FROM qualified q JOIN long_plays p
    ON p.user_id_hash = q.user_id_hash AND p.video_id = q.video_id AND p.played >= q.played + INTERVAL 24 HOUR GROUP BY 1, 2),
per_day AS (SELECT video_id, played::DATE AS day, count(*) AS n FROM qualified GROUP BY 1, 2),
plays AS (SELECT video_id, event_date AS day, count(*) AS plays FROM silver_playback GROUP BY 1, 2)
SELECT video_id, day, plays, coalesce(n, 0) AS qualified_plays FROM plays LEFT JOIN per_day USING (video_id, day)"""
