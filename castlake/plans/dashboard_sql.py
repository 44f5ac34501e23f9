"""Independent SQL statements (DuckDB dialect) for the dashboard jobs, used by the tests."""

from castlake.plans.pipeline_sql import (
    AD_DELIVERY_FUNNEL_SQL,
    AUDIENCE_SOURCE_SQL,
    DAILY_PERFORMANCE_SQL,
    DEVICE_BREAKDOWN_SQL,
    EPISODE_OVERLAP_SQL,
    GEO_BREAKDOWN_SQL,
    NEW_VS_RETURNING_SQL,
    RELATIVE_PERFORMANCE_SQL,
    TOP_VIDEOS_SQL,
)


def _over(rollup_sql: str, body: str) -> str:
    return f"WITH rollup AS ({rollup_sql}) {body}"


OVERLAP_TOP20_SQL = _over(EPISODE_OVERLAP_SQL, """
SELECT CAST(row_number() OVER (ORDER BY shared_users DESC, episode_a, episode_b) AS INTEGER) AS position,
       episode_a, episode_b, shared_users, users_in_a, overlap_percent
FROM rollup ORDER BY shared_users DESC, episode_a, episode_b LIMIT 20""")


def _last90(rollup_sql: str) -> str:
    return _over(rollup_sql, "SELECT * FROM rollup ORDER BY day DESC NULLS LAST LIMIT 90")


NEW_VS_RETURNING_LAST90_SQL = _last90(NEW_VS_RETURNING_SQL)
DAILY_PERFORMANCE_LAST90_SQL = _last90(DAILY_PERFORMANCE_SQL)
AD_FUNNEL_LAST90_SQL = _last90(AD_DELIVERY_FUNNEL_SQL)

AUDIENCE_SOURCE_PIVOT_SQL = _over(AUDIENCE_SOURCE_SQL, """,
days AS (SELECT DISTINCT day FROM rollup ORDER BY day DESC NULLS LAST LIMIT 90)
SELECT d.day,
  max(views) FILTER (WHERE source = 'search') AS search,
  max(views) FILTER (WHERE source = 'browse') AS browse,
  max(views) FILTER (WHERE source = 'direct') AS direct,
  max(views) FILTER (WHERE source = 'notification') AS notification,
  max(views) FILTER (WHERE source = 'external') AS external,
  max(views) FILTER (WHERE source = 'playlist') AS playlist
FROM days d JOIN rollup r ON d.day IS NOT DISTINCT FROM r.day
GROUP BY d.day""")

DEVICE_PLATFORM_PIVOT_SQL = _over(DEVICE_BREAKDOWN_SQL, """
SELECT device_type,
  coalesce(sum(views) FILTER (WHERE platform = 'youtube'), 0) AS youtube,
  coalesce(sum(views) FILTER (WHERE platform = 'spotify'), 0) AS spotify,
  coalesce(sum(views) FILTER (WHERE platform = 'apple'), 0) AS apple,
  coalesce(sum(views) FILTER (WHERE platform = 'rss'), 0) AS rss
FROM rollup GROUP BY device_type""")

RELATIVE_PERFORMANCE_MATRIX_SQL = _over(RELATIVE_PERFORMANCE_SQL, """,
wide AS (
  SELECT episode_id, max(window_days) AS window_days,
    max(value) FILTER (WHERE metric = 'views') AS views,
    max(value) FILTER (WHERE metric = 'listens') AS listens,
    max(value) FILTER (WHERE metric = 'likes') AS likes,
    max(value) FILTER (WHERE metric = 'comments') AS comments,
    max(value) FILTER (WHERE metric = 'shares') AS shares,
    CAST((max(value) FILTER (WHERE metric = 'watch_time') + 1800000) // 3600000 AS BIGINT) AS watch_time_hours,
    CAST(coalesce(max(rank) FILTER (WHERE metric = 'listens'), 999) AS INTEGER) AS sort_rank
  FROM rollup GROUP BY episode_id
)
SELECT CAST(row_number() OVER (ORDER BY sort_rank, episode_id) AS INTEGER) AS position, *
FROM wide""")

GEO_TOP15_SQL = _over(GEO_BREAKDOWN_SQL, """
SELECT CAST(row_number() OVER (ORDER BY views DESC, country ASC NULLS LAST) AS INTEGER) AS position,
       country, views, listens, unique_users
FROM rollup ORDER BY views DESC, country ASC NULLS LAST LIMIT 15""")

TOP_VIDEOS_TOP25_SQL = _over(TOP_VIDEOS_SQL, """,
head AS (SELECT * FROM rollup ORDER BY rank, video_id LIMIT 25),
h AS (SELECT *, CAST(floor(watch_time / 3600000) AS BIGINT) AS hours FROM head)
SELECT video_id, rank, views, listens,
  CASE WHEN hours >= 1000
       THEN CAST(round(CAST(hours AS DECIMAL(38, 3)) / 1000, 1) AS DECIMAL(38, 1))::VARCHAR || 'k hrs'
       ELSE CAST(hours AS VARCHAR) || ' hrs' END AS watch_time_text,
  rank <= 3 AS podium
FROM h""")
