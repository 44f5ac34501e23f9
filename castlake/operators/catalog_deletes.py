"""Deleting catalog items in bulk, with what belongs to them, unless they are still in use."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """How one kind of item hangs together with the tables, each given as (table, column)."""

    name: str
    rows: tuple[str, str]  # where the item itself is stored
    members: tuple[str, str] | None = None  # rows that go with it
    users: tuple[tuple[str, str], ...] = ()  # rows that may name it: then it stays


# In the order of deletion: what a kind uses comes after it.  An A/B group is stored as its member rows only.
KINDS = [
    Kind("published_test", ("published_tests", "clip_id")),
    Kind("marker", ("ad_markers", "id"), ("marker_ads", "marker_id")),
    Kind("ab_group", ("ab_test_group_sets", "ab_test_group_id"), ("ab_test_group_sets", "ab_test_group_id")),
    Kind("ad_set", ("ad_sets", "id"), ("ad_set_ads", "ad_set_id"), (("ab_test_group_sets", "ad_set_id"),)),
    Kind("ad", ("assets", "id"), None, (("episode_clips", "asset_id"), ("marker_ads", "ad_id"), ("ad_set_ads", "asset_id"))),
]


def _ids(table: DataFrame, column: str) -> DataFrame:
    return table.select(F.col(column).alias("_id")).where("_id is not null").distinct()


def _without(table: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    return table.join(gone.select(F.col("_id").alias("_gone")), F.col(column) == F.col("_gone"), "left_anti")


def delete_items(tables: dict[str, DataFrame], requests: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the requested items kind by kind; each kind sees the earlier deletions.

    ``requests`` holds a DataFrame with a column ``id`` per kind name.  Returns
    all tables as they are afterwards and one row per request: kind, id,
    deleted (false if the item is in use or doesn't exist) and dependents, the
    rows that went with it.  Repeated and null ids are no further requests.
    """
    tables, reports = dict(tables), []
    for kind in KINDS:
        if kind.name not in requests:
            continue
        asked = _ids(requests[kind.name], "id")
        gone = asked.join(_ids(tables[kind.rows[0]], kind.rows[1]), "_id", "left_semi")
        for table, column in kind.users:
            gone = gone.join(_ids(tables[table], column), "_id", "left_anti")
        gone = gone.withColumn("_deleted", F.lit(True))
        report = asked.join(gone, "_id", "left")
        if kind.members:
            table, column = kind.members
            counts = tables[table].groupBy(F.col(column).alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
            report = report.join(counts, "_id", "left")
        else:
            report = report.withColumn("_rows", F.lit(0).cast("bigint"))
        deleted = F.coalesce("_deleted", F.lit(False))
        reports.append(report.select(
            F.lit(kind.name).alias("kind"), F.col("_id").alias("id"), deleted.alias("deleted"),
            F.when(deleted, F.coalesce("_rows", F.lit(0))).otherwise(0).cast("bigint").alias("dependents")))
        for table, column in {kind.rows, kind.members} - {None}:
            tables[table] = _without(tables[table], column, gone)
    return tables, reduce(DataFrame.union, reports)
