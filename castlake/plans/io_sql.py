"""Independent SQL statements (DuckDB dialect) for the ingestion, landing, export and refresh jobs."""

from castlake.plans import pipeline_sql as p

INGEST_PLAYBACK_EVENTS_SQL = "SELECT * FROM playback_events"
INGEST_AD_EVENTS_SQL = "SELECT * FROM ad_events"
INGEST_AD_OPPORTUNITIES_SQL = "SELECT * FROM ad_opportunities"

LAND_EVENTS_BY_DATE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(timestamp AS DATE) AS event_date, count(*) AS rows FROM {t} GROUP BY 2"
    for t in ["playback_events", "ad_events", "ad_opportunities"]
)

READ_DATE_RANGE_SQL = """
SELECT *, CAST(timestamp AS DATE) AS event_date FROM playback_events
WHERE CAST(timestamp AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'"""

_GOLD = {
    "episode_overlap": p.EPISODE_OVERLAP_SQL,
    "listener_retention_funnel": p.RETENTION_FUNNEL_SQL,
    "new_vs_returning": p.NEW_VS_RETURNING_SQL,
    "relative_performance": p.RELATIVE_PERFORMANCE_SQL,
    "daily_performance": p.DAILY_PERFORMANCE_SQL,
    "audience_source": p.AUDIENCE_SOURCE_SQL,
    "geo_breakdown": p.GEO_BREAKDOWN_SQL,
    "device_breakdown": p.DEVICE_BREAKDOWN_SQL,
    "ad_delivery_funnel": p.AD_DELIVERY_FUNNEL_SQL,
    "top_videos": p.TOP_VIDEOS_SQL,
}

EXPORT_ROLLUPS_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS graph, (SELECT count(*) FROM ({sql})) AS row_count" for g, sql in _GOLD.items()
)

READ_ROLLUP_SQL = p.DAILY_PERFORMANCE_SQL

_SILVER = {
    "playback_events": p.SILVER_PLAYBACK_SQL,
    "ad_events": p.SILVER_AD_EVENTS_SQL,
    "ad_opportunities": p.SILVER_AD_OPPORTUNITIES_SQL,
    "user_episodes": p.USER_EPISODES_SQL,
    "user_first_seen": p.USER_FIRST_SEEN_SQL,
    "dim_episodes": p.DIM_EPISODES_SQL,
}

REFRESH_ALL_LAYERS_SQL = " UNION ALL ".join(
    [f"SELECT 'bronze' AS layer, '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count"
     for t in ["playback_events", "ad_events", "ad_opportunities"]]
    + [f"SELECT 'silver', '{t}', (SELECT count(*) FROM ({sql}))" for t, sql in _SILVER.items()]
    + [f"SELECT 'gold', '{g}', (SELECT count(*) FROM ({sql}))" for g, sql in _GOLD.items()]
)

