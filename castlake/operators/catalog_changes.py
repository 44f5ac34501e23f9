"""Set-based catalog changes: a change-set DataFrame applied to a whole table.

Each operator takes the current table(s) and a change set and returns the
new table(s) plus a report of what changed, so a batch of edits for many
sets or episodes runs as one job and is written atomically by the caller.
New row ids are derived from the row's content, so a retried task produces
the same ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.functions.text import ascii_lower

ASSET_DEFAULTS = {"content_type": "content", "duration": 0.0, "folder": None}


def content_id(*cols: Column) -> Column:
    """A stable id for a new row, from the values that define it."""
    return F.substring(F.sha2(F.concat_ws("\u0001", *[c.cast("string") for c in cols]), 256), 1, 21)


def one_change(changes: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: of several changes to one row the largest, column by column from the left."""
    others = [c for c in changes.columns if c != key]
    return changes.groupBy(key).agg(F.max(F.struct(*others)).alias("_c")).select(key, "_c.*")


def append_members(ad_sets: DataFrame, members: DataFrame, changes: DataFrame, now: dt.datetime,
                   parent: str = "ad_set_id", child: str = "asset_id") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append members to the end of their parents' ordered lists.

    Works for any ordered membership table (id, parent, child, position):
    ad set members by default, or A/B group sets / marker ads with other
    ``parent`` and ``child`` names.  ``changes``: (parent, child, idx) with
    idx the 0-based place in the list for that parent.  The i-th listed child
    gets position max + 1 + i; pairs already present (or listed earlier) are
    skipped but keep their slot; parents missing from ``ad_sets`` are ignored.
    Returns (inserted rows, new membership table, new parent table).
    """
    known = changes.join(ad_sets.select(F.col("id").alias(parent)), parent, "left_semi")
    top = members.groupBy(parent).agg(F.max("position").alias("_max"))
    placed = known.join(top, parent, "left").withColumn(
        "position", (F.coalesce(F.col("_max"), F.lit(-1)) + 1 + F.col("idx")).cast("int")
    )
    first = F.row_number().over(Window.partitionBy(parent, child).orderBy("idx"))
    placed = placed.withColumn("_first", first).filter(F.col("_first") == 1)
    inserted = placed.join(members.select(parent, child), [parent, child], "left_anti")
    inserted = inserted.select(
        content_id(F.col(parent), F.col(child), F.col("position")).alias("id"), parent, child, "position",
    )
    new_members = members.unionByName(inserted)
    changed = inserted.select(F.col(parent).alias("_changed")).distinct()
    new_sets = ad_sets.join(changed, ad_sets["id"] == changed["_changed"], "left").withColumn(
        "updated_at", F.when(F.col("_changed").isNotNull(), F.lit(now)).otherwise(F.col("updated_at"))
    ).drop("_changed")
    return inserted, new_members, new_sets


def replace_members(members: DataFrame, replaced_sets: DataFrame, entries: DataFrame,
                    parent: str = "ad_set_id", child: str = "asset_id") -> DataFrame:
    """Replace the member lists of ``replaced_sets`` (parent) with ``entries`` (parent, child, idx).

    All rows of a replaced parent go; its entries come in with positions
    0..n-1 in idx order (an empty list leaves it without members).  Works for
    ad set members by default and for other ordered membership tables.
    """
    kept = members.join(replaced_sets.select(parent).distinct(), parent, "left_anti")
    ranked = entries.withColumn(
        "position", (F.row_number().over(Window.partitionBy(parent).orderBy("idx")) - 1).cast("int")
    )
    fresh = ranked.select(
        content_id(F.col(parent), F.col(child), F.col("position")).alias("id"), parent, child, "position",
    )
    return kept.unionByName(fresh)


# Episode fields a patch may carry; "clears" fields take an explicit null,
# "keeps" fields ignore a null and keep the stored value.
EPISODE_CLEARABLE = ["thumbnail_path", "published_at"]
EPISODE_KEEP_ON_NULL = ["title", "video_path", "duration"]


def apply_patch(episodes: DataFrame, patches: DataFrame, now: dt.datetime,
                clearable: list[str] | None = None, keep_on_null: list[str] | None = None) -> DataFrame:
    """Apply partial updates to a table keyed by ``id`` (episodes by default).

    ``patches``: id, and per field ``f`` a value column ``f`` and a boolean
    ``set_f`` telling whether the field is present in the patch.  Missing
    columns mean the field is absent from every patch.  ``clearable`` fields
    take a present null; ``keep_on_null`` fields ignore it.  ``updated_at``
    is stamped on patched rows when the table has it.  Several patches for one
    row apply together; for a field that more than one sets, the largest value.
    """
    clearable = EPISODE_CLEARABLE if clearable is None else clearable
    keep_on_null = EPISODE_KEEP_ON_NULL if keep_on_null is None else keep_on_null
    fields = clearable + keep_on_null
    p = patches.select(
        F.col("id").alias("_pid"),
        *[(F.col(f) if f in patches.columns else F.lit(None)).alias(f"_v_{f}") for f in fields],
        *[(F.coalesce(F.col(f"set_{f}"), F.lit(False)) if f"set_{f}" in patches.columns else F.lit(False)).alias(f"_s_{f}")
          for f in fields],
    ).groupBy("_pid").agg(
        *[F.max(F.when(F.col(f"_s_{f}"), F.col(f"_v_{f}"))).alias(f"_v_{f}") for f in fields],
        *[F.max(f"_s_{f}").alias(f"_s_{f}") for f in fields],
    )
    j = episodes.join(p, episodes["id"] == p["_pid"], "left")
    cols = []
    for f in episodes.columns:
        if f in clearable:
            cols.append(F.when(F.col(f"_s_{f}"), F.col(f"_v_{f}").cast(episodes.schema[f].dataType)).otherwise(F.col(f)).alias(f))
        elif f in keep_on_null:
            cols.append(F.when(F.col(f"_s_{f}") & F.col(f"_v_{f}").isNotNull(),
                               F.col(f"_v_{f}").cast(episodes.schema[f].dataType)).otherwise(F.col(f)).alias(f))
        elif f == "updated_at":
            cols.append(F.when(F.col("_pid").isNotNull(), F.lit(now)).otherwise(F.col(f)).alias(f))
        else:
            cols.append(F.col(f))
    return j.select(*cols)


def patch_assets(assets: DataFrame, patches: DataFrame, now: dt.datetime) -> DataFrame:
    """Apply partial updates of name, duration and folder to assets (see ``apply_patch``).

    A duration must be above 0 and a name not null to replace the old one.  An
    empty or null folder clears it, one of spaces only changes nothing.
    """
    folder = F.trim("folder")
    clean = patches.withColumn("duration", F.when(F.col("duration") > 0, F.col("duration"))).withColumn(
        "set_folder", F.col("set_folder") & ~F.coalesce((F.col("folder") != "") & (folder == ""), F.lit(False))
    ).withColumn("folder", F.nullif(folder, F.lit("")))
    return apply_patch(assets, clean, now, clearable=["folder"], keep_on_null=["name", "duration"])


def append_rows(assets: DataFrame, staged: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert staged assets with defaults filled in; ids already present are rejected.
    An id staged several times is one asset.

    Returns (inserted rows, rejected rows, new assets table).
    """
    filled = staged
    for column, default in ASSET_DEFAULTS.items():
        value = F.lit(default).cast(assets.schema[column].dataType)
        filled = filled.withColumn(column, F.coalesce(F.col(column), value) if column in staged.columns else value)
    filled = filled.withColumn("created_at", F.coalesce(F.col("created_at"), F.lit(now)) if "created_at" in staged.columns else F.lit(now))
    filled = filled.select(*[F.col(f.name).cast(f.dataType) for f in assets.schema.fields])
    filled = one_change(filled, "id").select(*assets.columns)
    existing = assets.select("id")
    inserted = filled.join(existing, "id", "left_anti")
    rejected = filled.join(existing, "id", "left_semi")
    return inserted, rejected, assets.unionByName(inserted)


def rename_folder(assets: DataFrame, old: str, new: str) -> tuple[DataFrame, DataFrame]:
    """Rename folder ``old`` (exact match) to ``new`` on ad assets; returns (changes, new table)."""
    hit = (F.col("content_type") == "ad") & (F.col("folder") == old)
    hit = F.coalesce(hit, F.lit(False))
    changes = assets.filter(hit).select("id", F.col("folder").alias("old_folder"), F.lit(new).alias("folder"))
    table = assets.withColumn("folder", F.when(hit, F.lit(new)).otherwise(F.col("folder")))
    return changes, table


def clear_folder(assets: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Move every ad out of ``folder``; returns (changes, new table)."""
    hit = F.coalesce((F.col("content_type") == "ad") & (F.col("folder") == folder), F.lit(False))
    changes = assets.filter(hit).select("id", F.col("folder").alias("old_folder"))
    table = assets.withColumn("folder", F.when(hit, F.lit(None).cast("string")).otherwise(F.col("folder")))
    return changes, table


def cascade_delete(episodes: DataFrame, clips: DataFrame, markers: DataFrame, marker_ads: DataFrame,
                   doomed: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete episodes (``doomed``: episode_id) with their clips, markers and markers' ads.

    Returns the four new tables and a report table_name, rows_deleted, rows_left.
    """
    ids = doomed.select(F.col("episode_id").alias("_eid")).distinct()
    new_eps = episodes.join(ids, episodes["id"] == ids["_eid"], "left_anti")
    new_clips = clips.join(ids, clips["episode_id"] == ids["_eid"], "left_anti")
    gone_markers = markers.join(ids, markers["episode_id"] == ids["_eid"], "left_semi").select(F.col("id").alias("_mid"))
    new_markers = markers.join(ids, markers["episode_id"] == ids["_eid"], "left_anti")
    new_marker_ads = marker_ads.join(gone_markers, marker_ads["marker_id"] == gone_markers["_mid"], "left_anti")
    tables = {"episodes": new_eps, "episode_clips": new_clips, "ad_markers": new_markers, "marker_ads": new_marker_ads}
    before = {"episodes": episodes, "episode_clips": clips, "ad_markers": markers, "marker_ads": marker_ads}
    return tables, _change_report(before, tables, "rows_deleted", "rows_left")


def _before_after(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: table_name, rows before, rows after (a single aggregate over both sides)."""
    tagged = before.select(F.lit(0).alias("_side")).unionByName(after.select(F.lit(1).alias("_side")))
    return tagged.agg(
        F.count(F.when(F.col("_side") == 0, 1)).alias("_b"),
        F.count(F.when(F.col("_side") == 1, 1)).alias("_a"),
    ).select(F.lit(name).alias("table_name"), "_b", "_a")


def _change_report(before: dict[str, DataFrame], after: dict[str, DataFrame], removed: str, left: str) -> DataFrame:
    report = None
    for name in before:
        row = _before_after(name, before[name], after[name]).select(
            "table_name", (F.col("_b") - F.col("_a")).alias(removed), F.col("_a").alias(left)
        )
        report = row if report is None else report.unionByName(row)
    return report


def purge_by_prefix(tables: dict[str, DataFrame], prefix: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove rows whose id starts with ``prefix`` (ASCII letters case-insensitive) from each table."""
    p = prefix.lower()
    after = {name: df.filter(~F.coalesce(ascii_lower(F.col("id")).startswith(p), F.lit(False)))
             for name, df in tables.items()}
    report = None
    for name, df in tables.items():
        row = _before_after(name, df, after[name]).select(
            "table_name", F.col("_b").alias("rows_before"),
            (F.col("_b") - F.col("_a")).alias("rows_removed"), F.col("_a").alias("rows_after"),
        )
        report = row if report is None else report.unionByName(row)
    return after, report


def set_column(table: DataFrame, changes: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Set ``column`` of the rows in ``changes`` (id, value); returns (changed rows, new table).

    A row counts as changed only when its value actually differs.
    """
    c = one_change(changes.select(F.col("id").alias("_cid"), F.col("value").alias("_new")), "_cid")
    j = table.join(c, table["id"] == c["_cid"], "left")
    hit = F.col("_cid").isNotNull()
    differs = hit & ~F.col(column).eqNullSafe(F.col("_new").cast(table.schema[column].dataType))
    changed = j.filter(differs).select("id", F.col(column).alias("old_value"),
                                       F.col("_new").cast(table.schema[column].dataType).alias("new_value"))
    new_table = j.withColumn(column, F.when(hit, F.col("_new").cast(table.schema[column].dataType))
                             .otherwise(F.col(column))).drop("_cid", "_new")
    return changed, new_table
