"""Upload manifest audit: MIME allow-lists, size caps, transcoding and file names.

A manifest has one row per file to upload: name, mime, size_bytes (null when
unknown) and kind ('episode' or 'ad').  The audit adds the verdict columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions.text import sanitize_file_name

# MIME types accepted for episode uploads and for ad uploads.
EPISODE_MIME_TYPES = ["video/mp4", "video/quicktime", "video/webm"]
AD_MIME_TYPES = [
    "video/mp4", "video/quicktime", "video/webm",
    "audio/mpeg", "audio/wav", "audio/mp4", "audio/ogg",
]
MAX_EPISODE_BYTES = 500 * 1024 * 1024  # 500 MB
MAX_AD_BYTES = 100 * 1024 * 1024  # 100 MB
TRANSCODE_MIME = "video/quicktime"  # re-encoded to mp4 for browser playback


def audit_upload_manifest(manifest: DataFrame) -> DataFrame:
    is_episode = F.col("kind") == "episode"
    allowed = F.when(is_episode, F.col("mime").isin(EPISODE_MIME_TYPES)).otherwise(F.col("mime").isin(AD_MIME_TYPES))
    cap = F.when(is_episode, F.lit(MAX_EPISODE_BYTES)).otherwise(F.lit(MAX_AD_BYTES)).cast("bigint")
    within = F.col("size_bytes") <= cap
    return manifest.select(
        "name", "kind", "mime", "size_bytes",
        F.coalesce(allowed, F.lit(False)).alias("type_allowed"),
        within.alias("within_size_cap"),
        (F.col("mime") == TRANSCODE_MIME).alias("needs_transcode"),
        sanitize_file_name(F.col("name")).alias("sanitized_name"),
        (F.coalesce(allowed, F.lit(False)) & F.coalesce(within, F.lit(True))).alias("accepted"),
    )
