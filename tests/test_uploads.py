"""Upload manifest audit on made-up manifest rows."""

from castlake.operators.uploads import audit_upload_manifest


def test_audit_verdicts(spark):
    # file names and sizes are made up for the test
    manifest = spark.createDataFrame([
        ("show intro (final).mov", "video/quicktime", 10 * 1024 * 1024, "episode"),
        ("jingle.mp3", "audio/mpeg", 5 * 1024 * 1024, "episode"),
        ("spot.mp3", "audio/mpeg", 101 * 1024 * 1024, "ad"),
        ("spot.ogg", "audio/ogg", None, "ad"),
        ("a" * 150 + ".mp4", "video/mp4", 1, "ad"),
    ], "name string, mime string, size_bytes bigint, kind string")
    rows = {r.name: r for r in audit_upload_manifest(manifest).collect()}
    mov = rows["show intro (final).mov"]
    assert mov.accepted and mov.needs_transcode and mov.sanitized_name == "show_intro__final_.mov"
    assert not rows["jingle.mp3"].type_allowed
    assert rows["spot.mp3"].within_size_cap is False and not rows["spot.mp3"].accepted
    assert rows["spot.ogg"].accepted and rows["spot.ogg"].within_size_cap is None
    assert len(rows["a" * 150 + ".mp4"].sanitized_name) == 100
