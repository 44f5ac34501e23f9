"""Hand-made playback rows for the silver build's cleaning, tie and rule semantics."""

import datetime as dt

from castlake.operators import silver
from castlake.operators.expectations import rule_report
from castlake.sources.schemas import PLAYBACK_EVENTS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
B1 = dt.datetime(2026, 3, 1, 13, 0, 0)
B2 = dt.datetime(2026, 3, 2, 13, 0, 0)


def row(**kw):
    base = dict(timestamp=T0, show_id=" s1 ", video_id="v1", user_id_hash="u1", provider=" YouTube ",
                views=1, watch_time_ms=1000, likes=0, comments=0, shares=0, country=" us ",
                device_type="Mobile ", source="Search", _ingested_at=B1, _source_file="f1")
    base.update(kw)
    return tuple(base[f.name] for f in PLAYBACK_EVENTS.fields)


def test_cleaning_null_watch_and_tabs(spark):
    df = spark.createDataFrame([row(watch_time_ms=None, source="\tSearch ")], PLAYBACK_EVENTS)
    out = silver.silver_playback(df).collect()[0]
    assert out.watch_time_ms == 86_400_000  # a missing watch time counts as a full day
    assert out.show_id == "s1" and out.provider == "youtube" and out.country == "US"
    assert out.source == "\tsearch"  # only spaces are trimmed
    assert out.event_date == dt.date(2026, 3, 1)


def test_newer_bad_row_removes_key(spark):
    rows = [row(), row(views=0, _ingested_at=B2, _source_file="f2")]
    df = spark.createDataFrame(rows, PLAYBACK_EVENTS)
    assert silver.silver_playback(df).count() == 0
    report = {r.rule: (r.checked, r.failed) for r in
              rule_report(silver.playback_candidates(df), silver.PLAYBACK_RULES, "playback_events").collect()}
    assert report["valid_views"] == (1, 1)


def test_ties_broken_by_file_then_values(spark):
    rows = [row(watch_time_ms=5, _source_file="a"), row(watch_time_ms=7, _source_file="b"),
            row(user_id_hash=" u1", watch_time_ms=9, _source_file="b")]
    df = spark.createDataFrame(rows, PLAYBACK_EVENTS)
    out = silver.silver_playback(df).collect()
    assert len(out) == 1
    # same file: the greater delivered user id (' u1' < 'u1') loses to 'u1'
    assert out[0].watch_time_ms == 7


def test_null_keys_group_together(spark):
    rows = [row(user_id_hash=None, _source_file="a"), row(user_id_hash=None, _source_file="b")]
    df = spark.createDataFrame(rows, PLAYBACK_EVENTS)
    assert silver.playback_candidates(df).count() == 1
    assert silver.silver_playback(df).count() == 0


def test_ad_events_key_uses_cleaned_type_but_raw_ids(spark):
    from castlake.sources.schemas import AD_EVENTS

    rows = [(T0, "c1", "ad1", "s1", "v1", " Impression", " us", B1, "f1"),
            (T0, "c1", "ad1", "s1", "v1", "impression", "US", B2, "f2"),   # same cleaned key, newer
            (T0, "c1", "ad1 ", "s1", "v1", "impression", "US", B1, "f1"),  # ids are not trimmed
            (T0, "c1", "ad1", "s1", "v1", "mid_point", "US", B1, "f1")]    # unknown type is dropped
    out = silver.silver_ad_events(spark.createDataFrame(rows, AD_EVENTS)).collect()
    assert sorted((r.ad_id, r.event_type, r._ingested_at) for r in out) == [("ad1", "impression", B2),
                                                                          ("ad1 ", "impression", B1)]


def test_opportunity_warn_rules_count_nulls_as_failures(spark):
    from castlake.sources.schemas import AD_OPPORTUNITIES

    rows = [(T0, "s1", "v1", "us", 3, 5, None, B1, "f"),
            (T0 + dt.timedelta(seconds=1), "s1", "v1", "us", 0, 0, 0, B1, "f")]
    df = spark.createDataFrame(rows, AD_OPPORTUNITIES)
    report = {r.rule: r.failed for r in rule_report(silver.ad_opportunity_candidates(df), silver.AD_OPPORTUNITY_RULES,
                                                    "ad_opportunities").collect()}
    assert report == {"has_show": 0, "positive_opportunities": 1, "filled_lte_total": 1, "unfilled_consistent": 1}
    kept = silver.silver_ad_opportunities(df).collect()
    assert len(kept) == 1 and kept[0].filled == 5 and kept[0].country == "US"
