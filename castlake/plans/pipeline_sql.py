"""Independent SQL statements (DuckDB dialect) for the pipeline jobs, used by the tests.

Each constant states what one job returns, written independently of the
DataFrame code, over views named after the input tables.
"""

_DELIVERED_ORDER_PLAYBACK = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "_ingested_at", "_source_file", "timestamp", "show_id", "video_id", "user_id_hash",
        "provider", "views", "watch_time_ms", "likes", "comments", "shares", "country",
        "device_type", "source",
    ]
)

PLAYBACK_CANDIDATES_CTE = f"""
pb_ranked AS (
  SELECT
    timestamp AS event_timestamp,
    CAST(timestamp AS DATE) AS event_date,
    trim(show_id) AS c_show_id,
    trim(video_id) AS c_video_id,
    trim(user_id_hash) AS c_user_id_hash,
    lower(trim(provider)) AS c_provider,
    views AS c_views,
    CAST(greatest(0, least(coalesce(watch_time_ms, 86400000), 86400000)) AS BIGINT) AS c_watch_time_ms,
    likes AS c_likes, comments AS c_comments, shares AS c_shares,
    upper(trim(country)) AS c_country,
    lower(trim(device_type)) AS c_device_type,
    lower(trim(source)) AS c_source,
    _ingested_at AS c_ingested_at,
    row_number() OVER (
      PARTITION BY trim(user_id_hash), trim(video_id), timestamp
      ORDER BY {_DELIVERED_ORDER_PLAYBACK}
    ) AS rn
  FROM playback_events
),
pb_candidates AS (
  SELECT event_timestamp, event_date, c_show_id AS show_id, c_video_id AS video_id,
         c_user_id_hash AS user_id_hash, c_provider AS provider, c_views AS views,
         c_watch_time_ms AS watch_time_ms, c_likes AS likes, c_comments AS comments,
         c_shares AS shares, c_country AS country, c_device_type AS device_type,
         c_source AS source, c_ingested_at AS _ingested_at
  FROM pb_ranked WHERE rn = 1
),
silver_playback AS (
  SELECT * FROM pb_candidates
  WHERE user_id_hash IS NOT NULL AND video_id IS NOT NULL AND show_id IS NOT NULL
    AND coalesce(views > 0, false)
),
user_episodes AS (SELECT DISTINCT user_id_hash, video_id FROM silver_playback)
"""

_DELIVERED_ORDER_AD_EVENTS = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["_ingested_at", "_source_file", "timestamp", "campaign_id", "ad_id", "show_id",
              "video_id", "event_type", "country"]
)

AD_EVENT_CANDIDATES_CTE = f"""
ae_ranked AS (
  SELECT timestamp AS event_timestamp, CAST(timestamp AS DATE) AS event_date,
         campaign_id AS c_campaign_id, ad_id AS c_ad_id, show_id AS c_show_id,
         video_id AS c_video_id, lower(trim(event_type)) AS c_event_type,
         upper(trim(country)) AS c_country, _ingested_at AS c_ingested_at,
         row_number() OVER (
           PARTITION BY ad_id, video_id, lower(trim(event_type)), timestamp
           ORDER BY {_DELIVERED_ORDER_AD_EVENTS}
         ) AS rn
  FROM ad_events
),
ae_candidates AS (
  SELECT event_timestamp, event_date, c_campaign_id AS campaign_id, c_ad_id AS ad_id,
         c_show_id AS show_id, c_video_id AS video_id, c_event_type AS event_type,
         c_country AS country, c_ingested_at AS _ingested_at
  FROM ae_ranked WHERE rn = 1
),
silver_ad_events AS (
  SELECT * FROM ae_candidates
  WHERE campaign_id IS NOT NULL AND ad_id IS NOT NULL AND show_id IS NOT NULL
    AND coalesce(event_type IN ('impression', 'start', 'first_quartile', 'midpoint',
                                'third_quartile', 'complete', 'click'), false)
)
"""

_DELIVERED_ORDER_OPPS = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["_ingested_at", "_source_file", "timestamp", "show_id", "video_id", "country",
              "opportunities", "filled", "unfilled"]
)

AD_OPPORTUNITY_CANDIDATES_CTE = f"""
ao_ranked AS (
  SELECT timestamp AS event_timestamp, CAST(timestamp AS DATE) AS event_date,
         show_id AS c_show_id, video_id AS c_video_id, upper(trim(country)) AS c_country,
         opportunities AS c_opportunities, filled AS c_filled, unfilled AS c_unfilled,
         _ingested_at AS c_ingested_at,
         row_number() OVER (
           PARTITION BY show_id, video_id, timestamp ORDER BY {_DELIVERED_ORDER_OPPS}
         ) AS rn
  FROM ad_opportunities
),
ao_candidates AS (
  SELECT event_timestamp, event_date, c_show_id AS show_id, c_video_id AS video_id,
         c_country AS country, c_opportunities AS opportunities, c_filled AS filled,
         c_unfilled AS unfilled, c_ingested_at AS _ingested_at
  FROM ao_ranked WHERE rn = 1
),
silver_ad_opportunities AS (
  SELECT * FROM ao_candidates
  WHERE show_id IS NOT NULL AND coalesce(opportunities > 0, false)
)
"""

SILVER_PLAYBACK_SQL = f"WITH {PLAYBACK_CANDIDATES_CTE} SELECT * FROM silver_playback"
SILVER_AD_EVENTS_SQL = f"WITH {AD_EVENT_CANDIDATES_CTE} SELECT * FROM silver_ad_events"
SILVER_AD_OPPORTUNITIES_SQL = f"WITH {AD_OPPORTUNITY_CANDIDATES_CTE} SELECT * FROM silver_ad_opportunities"

USER_EPISODES_SQL = f"WITH {PLAYBACK_CANDIDATES_CTE} SELECT * FROM user_episodes"

USER_FIRST_SEEN_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE}
SELECT user_id_hash, min(event_date) AS first_date FROM silver_playback GROUP BY user_id_hash"""

DIM_EPISODES_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE}
SELECT video_id, show_id, min(event_date) AS published_at, max(watch_time_ms) AS duration_ms
FROM silver_playback GROUP BY video_id, show_id"""


def _rule_rows(table: str, source: str, rules: list[tuple[str, str, str]]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{name}' AS rule, '{action}' AS action, "
        f"count(*) AS checked, count(*) FILTER (WHERE NOT coalesce({expr}, false)) AS failed FROM {source}"
        for name, expr, action in rules
    ]
    return " UNION ALL ".join(parts)


EXPECTATION_REPORT_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE}, {AD_EVENT_CANDIDATES_CTE}, {AD_OPPORTUNITY_CANDIDATES_CTE}
{_rule_rows('playback_events', 'pb_candidates', [
    ('has_user', 'user_id_hash IS NOT NULL', 'drop'),
    ('has_video', 'video_id IS NOT NULL', 'drop'),
    ('has_show', 'show_id IS NOT NULL', 'drop'),
    ('valid_views', 'views > 0', 'drop'),
    ('valid_watch_time', 'watch_time_ms >= 0', 'warn'),
    ('valid_timestamp', 'event_timestamp IS NOT NULL', 'warn'),
    ('known_provider', "provider IN ('youtube', 'spotify', 'apple', 'rss')", 'warn'),
])}
UNION ALL
{_rule_rows('ad_events', 'ae_candidates', [
    ('has_campaign', 'campaign_id IS NOT NULL', 'drop'),
    ('has_ad', 'ad_id IS NOT NULL', 'drop'),
    ('has_show', 'show_id IS NOT NULL', 'drop'),
    ('valid_event_type', "event_type IN ('impression', 'start', 'first_quartile', 'midpoint', 'third_quartile', 'complete', 'click')", 'drop'),
])}
UNION ALL
{_rule_rows('ad_opportunities', 'ao_candidates', [
    ('has_show', 'show_id IS NOT NULL', 'drop'),
    ('positive_opportunities', 'opportunities > 0', 'drop'),
    ('filled_lte_total', 'filled <= opportunities', 'warn'),
    ('unfilled_consistent', 'unfilled = opportunities - filled', 'warn'),
])}
"""

EPISODE_OVERLAP_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE},
totals AS (SELECT video_id, count(*) AS users_in_a FROM user_episodes GROUP BY video_id),
pairs AS (
  SELECT a.video_id AS episode_a, b.video_id AS episode_b, count(*) AS shared_users
  FROM user_episodes a JOIN user_episodes b
    ON a.user_id_hash = b.user_id_hash AND a.video_id < b.video_id
  GROUP BY 1, 2
)
SELECT episode_a, episode_b, shared_users, users_in_a,
       round(100.0 * shared_users / users_in_a, 1) AS overlap_percent
FROM pairs JOIN totals ON pairs.episode_a = totals.video_id"""

EPISODE_PAIRS_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE}
SELECT a.video_id AS episode_a, b.video_id AS episode_b, count(*) AS shared_users
FROM user_episodes a JOIN user_episodes b
  ON a.user_id_hash = b.user_id_hash AND a.video_id < b.video_id
GROUP BY 1, 2"""

RETENTION_FUNNEL_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE},
per_user AS (SELECT user_id_hash, count(DISTINCT video_id) AS n FROM user_episodes GROUP BY 1),
thresholds AS (SELECT * FROM (VALUES (1), (2), (3), (5), (10)) t(threshold)),
counts AS (
  SELECT threshold, count(*) AS users FROM thresholds JOIN per_user ON n >= threshold GROUP BY 1
)
SELECT CAST(threshold AS VARCHAR) || '+' AS episodes_watched_bucket, users,
       round(100.0 * users / (SELECT count(*) FROM per_user), 1) AS percent_of_total_users
FROM counts"""

NEW_VS_RETURNING_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE},
first_seen AS (SELECT user_id_hash, min(event_date) AS first_date FROM silver_playback GROUP BY 1),
daily AS (SELECT DISTINCT event_date, user_id_hash FROM silver_playback)
SELECT d.event_date AS day,
       count(*) FILTER (WHERE f.first_date = d.event_date) AS new_users,
       count(*) FILTER (WHERE f.first_date < d.event_date) AS returning_users
FROM daily d JOIN first_seen f USING (user_id_hash)
GROUP BY d.event_date"""

RELATIVE_PERFORMANCE_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE},
dim AS (SELECT video_id, show_id, min(event_date) AS published_at FROM silver_playback GROUP BY 1, 2),
latest AS (SELECT * FROM dim ORDER BY published_at DESC NULLS LAST, video_id, show_id LIMIT 10),
win AS (
  SELECT video_id, published_at,
         CAST(greatest(date_diff('day', (SELECT max(published_at) FROM latest), DATE '2026-08-03'), 1) AS INTEGER) AS window_days
  FROM latest
),
sums AS (
  SELECT s.video_id, w.window_days,
         sum(views) AS views,
         sum(CASE WHEN provider <> 'youtube' THEN views ELSE 0 END) AS listens,
         sum(likes) AS likes, sum(comments) AS comments, sum(shares) AS shares,
         sum(watch_time_ms) AS watch_time
  FROM silver_playback s JOIN win w ON s.video_id = w.video_id
  WHERE s.event_date >= w.published_at AND s.event_date < w.published_at + w.window_days
  GROUP BY 1, 2
),
long AS (
  UNPIVOT sums ON views, listens, likes, comments, shares, watch_time INTO NAME metric VALUE value
)
SELECT video_id AS episode_id, metric, window_days, CAST(value AS BIGINT) AS value,
       CAST(rank() OVER (PARTITION BY metric ORDER BY value DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY metric) AS out_of
FROM long"""

DAILY_PERFORMANCE_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE}
SELECT event_date AS day, sum(views) AS views,
       sum(CASE WHEN provider <> 'youtube' THEN views ELSE 0 END) AS listens,
       sum(views) AS streams, sum(watch_time_ms) AS watch_time
FROM silver_playback GROUP BY event_date"""

AUDIENCE_SOURCE_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE},
d AS (SELECT event_date AS day, source, sum(views) AS views FROM silver_playback GROUP BY 1, 2)
SELECT day, source, views, round(100.0 * views / sum(views) OVER (PARTITION BY day), 1) AS share_percent
FROM d"""

GEO_BREAKDOWN_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE}
SELECT country, sum(views) AS views,
       sum(CASE WHEN provider <> 'youtube' THEN views ELSE 0 END) AS listens,
       count(DISTINCT user_id_hash) AS unique_users
FROM silver_playback GROUP BY country"""

DEVICE_BREAKDOWN_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE}
SELECT device_type, provider AS platform, sum(views) AS views, sum(watch_time_ms) AS watch_time
FROM silver_playback GROUP BY 1, 2"""

AD_DELIVERY_FUNNEL_SQL = f"""WITH {AD_EVENT_CANDIDATES_CTE}, {AD_OPPORTUNITY_CANDIDATES_CTE},
o AS (SELECT event_date AS day, sum(opportunities) AS opportunities FROM silver_ad_opportunities GROUP BY 1),
a AS (SELECT event_date AS day,
             count(*) FILTER (WHERE event_type = 'impression') AS impressions,
             count(*) FILTER (WHERE event_type = 'complete') AS completions
      FROM silver_ad_events GROUP BY 1)
SELECT coalesce(o.day, a.day) AS day, coalesce(o.opportunities, 0) AS opportunities,
       coalesce(a.impressions, 0) AS impressions, coalesce(a.completions, 0) AS completions,
       round(100.0 * coalesce(a.impressions, 0) / nullif(coalesce(o.opportunities, 0), 0), 1) AS fill_rate
FROM o FULL OUTER JOIN a ON o.day = a.day"""

TOP_VIDEOS_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE},
v AS (SELECT video_id, sum(views) AS views,
             sum(CASE WHEN provider <> 'youtube' THEN views ELSE 0 END) AS listens,
             sum(watch_time_ms) AS watch_time
      FROM silver_playback GROUP BY 1)
SELECT video_id, views, listens, watch_time,
       CAST(rank() OVER (ORDER BY 2 * views + listens DESC) AS INTEGER) AS rank
FROM v"""

DAILY_MULTI_METRIC_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE}
SELECT event_date, sum(views) AS total_views, sum(watch_time_ms) AS total_watch_time,
       sum(likes) AS total_likes, sum(comments) AS total_comments, sum(shares) AS total_shares,
       count(DISTINCT user_id_hash) AS unique_users
FROM silver_playback GROUP BY event_date"""

DEDUP_COUNT_SQL = """
SELECT (SELECT count(*) FROM playback_events) AS input_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id_hash, video_id, timestamp FROM playback_events)) AS surviving_rows"""

EPISODE_COMPLETION_SQL = f"""WITH {PLAYBACK_CANDIDATES_CTE}
SELECT s.video_id, count(*) AS plays, avg(s.watch_time_ms) FILTER (WHERE s.watch_time_ms < 86400000) / 1000.0 AS avg_watch_seconds,
       CASE WHEN bool_or(e.duration > 0)
            THEN round(100.0 * count(*) FILTER (WHERE e.duration > 0 AND s.watch_time_ms >= 900.0 * e.duration
                                                    AND s.watch_time_ms < 86400000)
                       / nullif(count(*) FILTER (WHERE s.watch_time_ms < 86400000), 0), 1) END AS completion_rate
FROM silver_playback s LEFT JOIN episodes e ON e.id = s.video_id
GROUP BY s.video_id"""
