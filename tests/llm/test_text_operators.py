"""Deduplication, decontamination, quality and mixing against brute force and on odd rows."""

from __future__ import annotations

import collections
import random

import numpy as np
from pyspark.sql import functions as F

from castlake.llm import decontaminate, jobs, line_dedup, mixing, near_dup, quality, substrings
from castlake.llm.components import components


def _words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def test_lines_of_later_copies_go(texts):
    docs = texts(["a\nb\n\nc\nd", "x\na\nb\nc\nd\ny", None, "", "q\nq\nq\nq\nq", "a\nb"])
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {0: ("a\nb\n\nc\nd", 0), 1: ("x\ny", 4), 2: (None, 0), 3: ("", 0), 4: ("q\nq\nq", 2), 5: ("a\nb", 0)}


def test_long_passages_on_one_line_go(texts):
    passage = " ".join(" ".join(_words(15, i)) + "." for i in range(4))
    docs = texts([f"One. {passage} Two.", f"Three.  {passage} Four!", passage, "No. 3.5 is  kept.\n\n  As it is. \n"])
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {0: f"One. {passage} Two.", 1: "Three.  Four!", 2: "", 3: "No. 3.5 is  kept.\n\n  As it is. \n"}


def test_extra_columns_with_clashing_names_survive(texts):
    docs = texts(["a\nb\nc", "a\nb\nc"]).withColumn("row", F.lit("r")).withColumn("lines", F.lit(1)).withColumn("key", F.lit(2.0))
    assert line_dedup.drop_repeated_lines(docs, removed=None).columns == docs.columns
    kept = near_dup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]


def _groups(values: list[str | None]) -> dict[int, tuple[int, int]]:
    """Number of two-word shingles and smallest linked document, found by comparing every pair."""
    sets = []
    for v in values:
        w = (v or "").lower().split()
        sets.append({tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    root, before = list(range(len(values))), None
    while root != before:
        before = list(root)
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_duplicate_groups_match_brute_force(texts):
    rng, values = random.Random(3), [None, "", "one", "One", "one two"]
    for group in range(6):
        base = _words(60 if group else 400, group)
        for copy in range(12):
            values.append(" ".join(w if rng.random() > copy / 100 else "zz%d" % rng.randint(0, 99) for w in base))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dup.near_duplicates(texts(values), words=2).collect()}
    assert got == _groups(values)


def test_unlike_texts_of_one_list_meet_in_small_parties(texts, monkeypatch):
    # Any two texts share up to 78% of their shingles, too few for a link; every 16th shares more.
    monkeypatch.setattr(near_dup, "BLOCK_ROWS", 4)
    base, values = _words(80, 5), []
    for i in range(48):
        at = i % 16 * 5
        values.append(" ".join(base[:at] + [f"own{i % 16}{c}" for c in "abcde"] + base[at + 5:] + ["end"] * (i // 16)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dup.near_duplicates(texts(values), words=2).collect()}
    assert got == _groups(values) and len({c for _, c in got.values()}) == 16


def test_groups_larger_than_a_block_stay_whole(texts, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK_ROWS", 4)
    base = _words(80, 1)
    docs = texts([" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(30)])
    assert {r.component_id for r in near_dup.near_duplicates(docs, words=2).collect()} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.a: r.b for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, 101: 100}


def test_repeated_places_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(60):
        text, length = rng.integers(0, 3, rng.integers(9, 200)).astype(np.int16), int(rng.integers(1, 8))
        parts = [tuple(text[i:i + length]) for i in range(len(text) - length + 1)]
        counts = collections.Counter(parts)
        got = substrings.repeated_starts(np.append(text, 256), length)[:len(parts)]
        assert list(got) == [counts[p] > 1 for p in parts]


def test_passages_match_brute_force(texts):
    long = " ".join(_words(300, 5))
    values = ["ab" * 300, None, "", "x" * 199, "y" * 201, "é" * 150, long, "start " + long[100:420] + " end", long[900:1099]]
    raw, size = [(v or "").encode() for v in values], substrings.LENGTH
    counts = collections.Counter(r[i:i + size] for r in raw for i in range(len(r) - size + 1))
    got = {r.doc_id: r for r in substrings.drop_repeated_passages(texts(values)).collect()}
    for i, r in enumerate(raw):
        gone = np.zeros(len(r), bool)
        for k in range(len(r) - size + 1):
            if counts[r[k:k + size]] > 1:
                gone[k:k + size] = True
        assert bytes(got[i].kept) == bytes(np.frombuffer(r, np.uint8)[~gone]) and got[i].n_removed == gone.sum()


def test_edit_distance_to_the_closest_part():
    def slow(item, text):
        last = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            row = [i]
            for j, d in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
            last = row
        return min(last)

    rng = random.Random(2)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (80, 120))
        assert decontaminate.closest_end(item, text)[0] == slow(item, text)


def test_benchmark_items_are_found_with_few_edits(spark, texts):
    item, other = " ".join(_words(30, 8)), " ".join(_words(30, 9))
    changed = item[:40] + "x" + item[41:90] + item[92:]
    docs = texts([f"Some text. {item.upper()}!", f"before {changed} after", other, None, "", item[:60]])
    items = spark.createDataFrame([(1, item), (2, None), (3, "short"), (None, other)], "item_id long, text string")
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == [3, 4, 5]
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 6


def test_short_items_are_found_as_whole_words(spark, texts):
    docs = texts(["What is two plus two?", "somewhat is two plus twofold", "Here: what is  two plus two", "What is one plus two?"])
    items = spark.createDataFrame([(None, "What is two plus two?")], "item_id long, text string")
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == [1, 3]


def test_every_changed_letter_of_a_repetitive_item_is_found():
    item = "again and again and again the same words come again and"
    finder = decontaminate.ItemFinder([(7, item)], decontaminate.ERROR_SHARE, 40)
    for at, letter in enumerate(item):
        copy = item[:at] + "x" + item[at + 1:]
        if letter != " ":
            assert [m["item_id"] for m in finder.find(f"and again and {copy} again")], copy
    assert finder.find("again and again and again " * 9) == []
    assert [m["start"] for m in finder.find(f"{item} {item} and {item}")] == [0, 56, 116]


def test_targets_and_words_taken(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "c", None]), "w " * rng.randint(0, 60)) for i in range(900)]
    rows += [(1000 + i, "tiny", "one two") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix_assignment(docs, shards=8).collect()
    size = collections.Counter()
    for _, s, t in rows:
        size[s] += len(t.split())
    names = sorted(s for s in size if s) + [None]
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, rest = {}, set(names), sum(size.values())
    while over := {s for s in free if rest * weight[s] / sum(weight[x] for x in free) > 3 * size[s]}:
        target |= {s: 3.0 * size[s] for s in over}
        free -= over
        rest = sum(size.values()) - sum(target.values())
    target |= {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
    source, taken = {r[0]: r[1] for r in rows}, collections.Counter()
    for r in got:
        assert abs(r.target - target[source[r.doc_id]]) < 1e-6 and len(r.shards) <= 3
        taken[source[r.doc_id]] += r.size * len(r.shards)
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in names)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_a_very_long_document_does_not_cost_the_target(spark):
    rows = [(i, "a", "w " * 300) for i in range(2560)] + [(3000, "a", "w " * 500_000)]
    rows += [(4000 + i, "b", "w " * 425) for i in range(1000)]
    got = mixing.mix_assignment(spark.createDataFrame(rows, "doc_id long, source string, text string"), shards=8).collect()
    for own in ([r for r in got if r.doc_id < 4000], [r for r in got if r.doc_id >= 4000]):
        assert abs(sum(r.size * len(r.shards) for r in own) - own[0].target) <= 0.02 * own[0].target


def test_quality_of_held_out_documents(spark, sf_medium):
    scores = jobs.document_quality(spark, sf_medium)
    labels = jobs.table(spark, sf_medium, "labels")
    right = scores.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] >= 0.95


def test_repeated_lines_match_brute_force(texts):
    rng = random.Random(8)
    values = ["\n".join(rng.choices("abcd", k=rng.randint(0, 12))) for _ in range(60)]
    first, expected = {}, []
    for at, value in enumerate(values):
        lines, gone = value.split("\n"), set()
        for i in range(len(lines) - 2):
            doc, place = first.setdefault(tuple(lines[i:i + 3]), (at, i))
            if (doc, place) != (at, i):
                gone |= set(range(max(i, place + 3) if doc == at else i, i + 3))
        expected.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    got = [r.text for r in line_dedup.drop_repeated_lines(texts(values)).orderBy("doc_id").collect()]
    assert got == expected


def test_short_common_sentences_stay(texts):
    values = ["One talk. Yes. No. Maybe. The end of it.", "Quite another text. Yes. No. Maybe. It goes on.", "ab. c. d. " * 30]
    assert [r.text for r in line_dedup.drop_repeated_lines(texts(values)).orderBy("doc_id").collect()] == values


def test_frequent_windows_are_cut_like_others(texts, monkeypatch):
    values = ["a\nb\nc"] * 50 + [f"{i}\n{i}x\n{i}y\nend {i}" for i in (1, 2, 1)]
    usual = [tuple(r) for r in line_dedup.drop_repeated_lines(texts(values)).orderBy("doc_id").collect()]
    monkeypatch.setattr(line_dedup, "HOT", 1)  # no window is frequent enough
    assert [tuple(r) for r in line_dedup.drop_repeated_lines(texts(values)).orderBy("doc_id").collect()] == usual
    assert [r[1] for r in usual if r[1]] == ["a\nb\nc", *values[50:52]]


def test_quality_is_learnt_from_every_label(spark):
    only = spark.range(25_000).orderBy(F.xxhash64("id").desc()).first().id  # the one bad text, with the last key by hash
    texts = {1: "Calm words in a plain sentence.", 0: "$$$ ### @@@ !!! ###"}
    rows = [(i, texts[i != only], int(i != only)) for i in range(25_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(8)
    model = quality.fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    scores = {r.text: r.score for r in table.select("text", quality.quality_score(model, F.col("text")).alias("score")).distinct().collect()}
    assert scores[texts[1]] >= quality.CUT > scores[texts[0]]
