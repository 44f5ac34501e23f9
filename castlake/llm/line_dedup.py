"""Removing passages of three or more lines that an earlier document already has.

A line ends at a line feed.  So that a long paragraph on one line is compared
too, it is cut further at sentence ends.  Every three consecutive lines of a
text form a window.  Windows are hashed and compared over the whole corpus; of
equal windows the first (smallest id, then earliest line) stays, and the lines
that the others cover are removed.  Only hashes, never texts, are grouped.

Three short sentences in a row are ordinary language: a window that holds parts
of a line counts only from ``PASSAGE`` characters on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.llm.staging import stored

LINES = 3
PASSAGE = 150
HOT, TRACKED = 1000, 10_000  # windows frequent enough to be joined on their own, and counters to find them with
# Sentence ends that more of the line follows, and line feeds with the blank lines after them; blanks stay before the cut.
_END = r"""[.!?…]++["')\]]*+[ \t]++(?!\n|\z)|[。！？]++(?!\n|\z)|\n(?:[ \t\r\f\x0B]*+\n)*+(?!\z)"""
_MARK = "\ue000"  # a private character; texts that use it are cut at line feeds only


def text_lines(text: Column) -> Column:
    """The lines of a text with their ends; joining them gives the text again."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.instr(text, _MARK) == 0, F.split(F.regexp_replace(text, _END, "$0" + _MARK), _MARK)).otherwise(
        F.split(text, r"(?<=\n)(?!\z)"))


def line_windows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every window of three lines: its document, first line ``at``, 96-bit hash, and whether it ends the text."""
    lines = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), F.transform(
        text_lines(F.col(text)),
        lambda x: F.struct(F.xxhash64(F.trim(x, F.lit(" \t\r\f\x0b\n"))).alias("hash"), F.length(x).alias("length"),
                           F.endswith(x, F.lit("\n")).alias("whole"))).alias("lines"))

    def window(at: Column) -> Column:
        parts = [F.get("lines", at + i) for i in range(LINES)]
        hashes, ends = [p["hash"] for p in parts], at + LINES == F.size("lines")
        whole = parts[0]["whole"] & parts[1]["whole"] & (parts[2]["whole"] | ends)
        return F.struct(at.alias("at"), F.xxhash64(*hashes).alias("h1"), F.hash(*hashes).alias("h2"), ends.alias("ends"),
                        (whole | (sum(p["length"] for p in parts) >= PASSAGE)).alias("counts"))

    places = F.when(F.size("lines") >= LINES, F.sequence(F.lit(0), F.size("lines") - LINES))
    return lines.select("key", "row", F.explode(F.transform(places, window)).alias("w")).select(
        "key", "row", "w.*").where("counts").drop("counts")


def repeated_lines(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The lines to remove from each document, ``_row`` (hash of key and text).

    ``_cut`` lists them as ranges (first, last), ``_number`` counts them and
    ``_ends`` says whether the last line of the text is among them.
    """
    windows = stored(line_windows(docs, key, text), "line-windows")
    place = F.struct(F.col("key").isNull().alias("last"), "key", "row", "at")
    # A window in very many documents would fill one task: at most HOT of these are reduced to their first places
    # before any shuffle. Finding them by estimate is safe, as both ways give the same lines.
    top = windows.agg(F.expr(f"approx_top_k(h1, {HOT}, {TRACKED})"), F.count(F.lit(1))).first()
    hot = F.col("h1").isin([t["item"] for t in top[0] or [] if t["count"] * HOT > top[1]])
    firsts = windows.where(hot).groupBy("h1", "h2").agg(F.min(place).alias("first"))
    same = Window.partitionBy("h1", "h2").orderBy(place)
    later = windows.where(hot).join(F.broadcast(firsts), ["h1", "h2"]).select("row", "at", "ends", "first").union(
        windows.where(~hot).withColumn("first", F.first(place).over(same)).select("row", "at", "ends", "first"))
    same_row = F.col("row") == F.col("first.row")
    # A passage that repeats within its own length keeps the lines of its first window.
    start = F.when(same_row, F.greatest("at", F.col("first.at") + LINES)).otherwise(F.col("at"))
    covered = later.where(~(same_row & (F.col("at") == F.col("first.at")))).select(
        "row", start.alias("start"), (F.col("at") + LINES - 1).alias("stop"), "ends").where("start <= stop")
    order = Window.partitionBy("row").orderBy("stop")
    apart = F.col("start") > F.lag("stop", 1, -2).over(order) + 1
    ranges = covered.withColumn("apart", apart.cast("int")).withColumn("range", F.sum("apart").over(order)).groupBy(
        "row", "range").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.max("ends").alias("ends"))
    return ranges.groupBy(F.col("row").alias("_row")).agg(
        F.collect_list(F.struct("start", "stop")).alias("_cut"),
        F.sum(F.col("stop") - F.col("start") + 1).alias("_number"), F.max("ends").alias("_ends"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        removed: str | None = "lines_removed") -> DataFrame:
    """``docs`` with every later copy of a three-line passage cut from ``text``.

    Lines are compared without outer white space; blank lines belong to the
    line before them.  Texts of fewer than three lines, empty and null texts
    stay as they are.  Rows that agree in key and text count as one document.
    ``removed`` names a column with the number of lines cut (None: no column);
    an input column of that name is replaced.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"),
                       F.xxhash64(key, text).alias("_row"))
    joined = rows.join(repeated_lines(docs, key, text), "_row", "left")
    whole = F.col(f"_doc.`{text}`")
    cut = lambda at: F.exists("_cut", lambda r: at.between(r["start"], r["stop"]))
    # The lines are an argument of filter, not looked up from within it: they are cut once a text, wherever this is used.
    rest = F.array_join(F.filter(text_lines(whole), lambda _, at: ~cut(at)), "")
    # Where the last line goes, so does the break before it.
    rest = F.when(F.col("_ends"), F.regexp_replace(rest, r"[ \t\n]\z", "")).otherwise(rest)
    left = F.when(F.col("_cut").isNull(), whole).otherwise(rest)
    columns = [left.alias(c) if c == text else F.col(f"_doc.`{c}`").alias(c) for c in docs.columns if c != removed]
    if removed:
        columns.append(F.coalesce("_number", F.lit(0)).cast("long").alias(removed))
    return joined.select(*columns)
