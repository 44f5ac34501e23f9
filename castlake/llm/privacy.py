"""Finding and removing personal data, also where other words give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
The other words of the same documents are then judged by the corpus: a word that
hardly ever appears in a document without a certain address or number tells as
much as the number itself.  The measure is the pointwise mutual information of
word and entity over whole documents, as a share of the entity's own
information; from ``GENERALISE`` on a word is replaced by a general term, from
``REMOVE`` on it is removed, wherever it stands in any document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.llm.staging import stored

# A match can only start where no earlier character could belong to it, or right after the match before
# (\G).  Possessive repeats keep the time in proportion to the text's length.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a valid match; quicker to look for than the match itself.
HINTS = {
    "email": lambda t: t.contains("@"),
    "ip": lambda t: t.rlike(KINDS["ip"]),
    "card": lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"),
    "phone": lambda t: t.contains("+"),
}
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
_IP = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"
WORD = r"[\p{L}\p{N}]{3,}+"
# What counts as the surroundings of a match (characters on each side) and of a word (words on each side).
CONTEXT, CONTEXT_WORDS = 60, 4
GENERALISE, REMOVE = 0.7, 0.9
SPAN = "struct<kind:string,start:int,end:int,value:string>"
PLACE = "struct<kind:string,start:int,end:int>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(_IP),
    "card": lambda m: F.length(_digits(m)).between(13, 19) & F.call_function("luhn_check", _digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
}


def _parts(text: Column, pattern: str) -> Column:
    """All matches (hit), each with the text before it (gap); the last gap has no hit."""
    return F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Kind, start, end (code points, end exclusive) and value of every valid match.

    Spark gives the matches and the text between them; their lengths add up to
    the places.
    """
    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    parts = _parts(text, pattern)

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + F.length(x["gap"])
        end = begin + F.length(x["hit"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), x["hit"].alias("value"))
        return F.when(x["hit"].isNull(), a).otherwise(F.struct(
            end.alias("at"), F.when(VALID[kind](x["hit"]), F.array_append(a["found"], span)).otherwise(a["found"]).alias("found")))

    return F.when(HINTS[kind](text), F.aggregate(parts, start, step, lambda a: a["found"])).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """All pattern matches of a text: by kind, then by place."""
    return F.concat(*(matches(text, kind, pattern) for kind, pattern in KINDS.items()))


def _entity(text: Column, span: Column) -> Column:
    """The match as an entity, and a hash of the text on both sides of it."""
    low = F.greatest(span["start"] - CONTEXT, F.lit(0))
    return F.struct(
        F.concat_ws(":", span["kind"], F.lower(span["value"])).alias("entity"),
        F.xxhash64(F.substring(text, low + 1, span["start"] - low),
                   F.substring(text, span["end"] + 1, F.lit(CONTEXT))).alias("near"))


def telling_words(rows: DataFrame) -> DataFrame:
    """Term and kind of the words that give an entity away: "term" to generalise, "telling" to remove.

    ``rows`` has row, entities and words of every document.  Two documents are
    the least that can show a link, as any word of a single one stands with its
    entities every time.  Copies of one passage count as one: the surroundings
    of both entity and word must differ somewhere.
    """
    differ = lambda c: F.min(c) < F.max(c)
    uses = rows.select("row", F.explode("entities").alias("e")).groupBy("row", "e.entity").agg(F.min("e.near").alias("near"))
    uses = stored(uses, "entity-documents")
    entities = uses.groupBy("entity").agg(F.count(F.lit(1)).alias("all_entity"), differ("near").alias("differ"))
    entities = stored(entities.where("differ").drop("differ"), "entities")
    uses = uses.join(entities.select("entity"), "entity", "left_semi")
    around = F.transform("words", lambda w, i: F.struct(w.alias("term"), F.xxhash64(F.slice(
        "words", F.greatest(i + 1 - CONTEXT_WORDS, F.lit(1)), F.lit(2 * CONTEXT_WORDS + 1))).alias("around")))
    words = (
        rows.where(F.size("entities") > 0).join(uses.select("row"), "row", "left_semi")
        .select("row", F.explode(around).alias("w")).groupBy("row", "w.term").agg(F.min("w.around").alias("around"))
    )
    pairs = uses.join(words, "row").groupBy("entity", "term").agg(
        F.count(F.lit(1)).alias("both"), (differ("near") & differ("around")).alias("differ"))
    pairs = stored(pairs.where("differ").drop("differ"), "entity-terms")
    # Counted before the join: only one row per word and task is shuffled.
    totals = _distinct_words(rows).groupBy("term").agg(F.count(F.lit(1)).alias("all_term"))
    corpus = float(max(rows.count(), 2))
    own = F.log(corpus / F.least(F.col("all_entity"), F.lit(corpus - 1)))
    shared = F.log(F.col("both") * corpus / (F.col("all_entity") * F.greatest("all_term", "both")))
    disclosed = pairs.join(totals, "term").join(entities, "entity").groupBy("term").agg(F.max(shared / own).alias("disclosed"))
    return disclosed.where(F.col("disclosed") >= GENERALISE).select(
        "term", F.when(F.col("disclosed") >= REMOVE, "telling").otherwise("term").alias("kind"))


def _distinct_words(rows: DataFrame) -> DataFrame:
    return rows.select("row", F.explode(F.array_distinct("words")).alias("term"))


def _term_spans(text: Column, base: Column, kinds: Column) -> Column:
    """Kind, start and end of every word that ``kinds`` (term to kind) holds, outside the matches in ``base``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{PLACE}>").alias("found"))

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + F.length(x["gap"])
        end = begin + F.length(x["hit"])
        kind = F.element_at(kinds, F.lower(x["hit"]))
        free = ~F.exists(base, lambda b: (b["start"] < end) & (begin < b["end"]))
        span = F.struct(kind.alias("kind"), begin.alias("start"), end.alias("end"))
        return F.when(x["hit"].isNull(), a).otherwise(F.struct(end.alias("at"), F.when(
            kind.isNotNull() & free, F.array_append(a["found"], span)).otherwise(a["found"]).alias("found")))

    return F.array_sort(F.aggregate(_parts(text, WORD), start, step, lambda a: a["found"]))


def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, row (hash of key and text), ``base`` and ``terms``.

    ``base`` holds the pattern matches, ``terms`` the words to generalise (kind
    "term") or remove (kind "telling").  Null and empty texts have none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), whole.alias("text"))
    found = texts.withColumn("found", pattern_spans(F.col("text")))
    base = F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    # Parts of an address are no words of the text.
    rest = F.when(F.size("found") > 0, redacted(F.col("text"), F.col("found"), lambda kind: F.lit(" "))).otherwise(F.col("text"))
    rows = stored(found.select(
        "key", "row", base.alias("base"), F.transform("found", lambda s: _entity(F.col("text"), s)).alias("entities"),
        F.transform(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0)), F.lower).alias("words")), "personal-data")
    hits = _distinct_words(rows).join(stored(telling_words(rows), "telling-words"), "term").groupBy("row").agg(
        F.map_from_entries(F.collect_set(F.struct("term", "kind"))).alias("kinds"))
    marked = hits.join(rows.select("row", "base"), "row").dropDuplicates(["row"])
    terms = texts.select("row", "text").join(marked, "row").select(
        "row", _term_spans(F.col("text"), F.col("base"), F.col("kinds")).alias("terms")).dropDuplicates(["row"])
    none = F.array().cast(f"array<{PLACE}>")
    return rows.select("key", "row", "base").join(terms, "row", "left").withColumn(
        "terms", F.coalesce("terms", none)).withColumnRenamed("key", key)


def _label(kind: Column) -> Column:
    return F.when(kind == "telling", "").otherwise(F.concat(F.lit("["), F.upper(kind), F.lit("]")))


def redacted(text: Column, spans: Column, label=_label) -> Column:
    """``text`` with every span replaced by its kind in brackets; telling words vanish."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(by_place, start, lambda a, s: F.when(s["start"] >= a["at"], F.struct(
        s["end"].alias("at"), F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), label(s["kind"])).alias("out"),
    )).otherwise(F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data and words that give it away taken out of ``text``."""
    spans = personal_spans(docs, key, text).select(F.col("row").alias("_row"), F.concat("base", "terms").alias("_spans"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"), F.xxhash64(key, text).alias("_row"))
    joined = rows.join(spans.dropDuplicates(["_row"]), "_row")
    own = F.col(f"_doc.`{text}`")
    clean = F.when(F.size("_spans") > 0, redacted(own, F.col("_spans"))).otherwise(own)
    return joined.select(*(clean.alias(c) if c == text else F.col(f"_doc.`{c}`").alias(c) for c in docs.columns))
