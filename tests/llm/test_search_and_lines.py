"""Spelling variants, line de-duplication and ranked search against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadlens.llm import lexical_search, line_dedup, spelling

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_up_words(rng: random.Random) -> list[str]:
    """Words of few letters, so that many are near each other, with repeated letters and accents."""
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(4, 10))) for _ in range(300)]
    return [word for n, word in enumerate(words) for _ in range(10 ** (n % 4) if n < 60 else 2)]


def test_near_words_match_all_pairs(spark):
    occurrences = [*made_up_words(random.Random(3)), "only", None, "abc"]
    words = spark.createDataFrame([(word, "extra") for word in occurrences], "word string, n string")
    found = {r["word"]: r for r in spelling.spelling_variants(words, min_length=4).collect()}
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= 4 and n >= 2}
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    forms = {a: min(bs, key=lambda b: (-counts[b], b)) for a, bs in near.items() if bs}
    forms = {a: b for a, b in forms.items() if counts[b] >= 10 * counts[a]}
    assert found.keys() == counts.keys()
    for word, row in found.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        assert tuple(row) == (word, form, root, counts[word], len(near[word]), counts.get(form))
    assert any(r["root"] != (r["form"] or r["word"]) for r in found.values())  # some chains are longer than one


def test_words_of_odd_texts(spark, odd_docs):
    texts = [(1, "Straße, NAÏVETÉ x1longword2"), (2, None), (3, ""), (4, "z" * 100_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = [(r["id"], r["word"]) for r in spelling.words_of(docs).collect()]
    assert found == [(1, "naÏvetÉ"), (1, "longword"), (4, "z" * 100_000)]
    assert spelling.spelling_variants(spelling.words_of(docs.union(docs))).count() == 3
    assert spelling.spelling_variants(spelling.words_of(odd_docs.limit(0))).count() == 0


def kept_by_brute_force(docs, min_length=10):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = defaultdict(set)
    for row, (doc, text) in enumerate(docs):
        for line in (text or "").split("\n"):
            holders[key(line)].add((doc is not None, doc or 0, row))
    shared = {k: min(rows)[2] for k, rows in holders.items() if len(k) >= min_length and len(rows) > 1}
    return [
        "\n".join(line for line in (text or "").split("\n") if shared.get(key(line), row) == row)
        for row, (_, text) in enumerate(docs)
    ]


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_shared_lines_stay_in_the_first_document(spark, partitions):
    rng = random.Random(7)
    lines = ["a very common line", " A very common LINE\t", "short", "", "ÄÖÜ line é", "äöü line é", "ninechars", "tencharsé!"]
    lines += [f"line number {n}" for n in range(30)]
    docs = [(rng.randrange(50), "\n".join(rng.choices(lines, k=rng.randrange(12)))) for _ in range(150)]
    docs += [(None, "a very common line\nshort"), (None, None), (60, "a very common line\n" * 5000), (60, "x" * 100_000)]
    table = spark.createDataFrame([(a, b, n, "x", 1) for n, (a, b) in enumerate(docs)], "doc_id int, text string, n int, keep string, id int")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = line_dedup.drop_repeated_lines(table.coalesce(1)).orderBy("n").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = kept_by_brute_force(docs)
    assert [r["text"] or "" for r in found] == expected
    lost = [len((a or "").split("\n")) - len(b.split("\n")) for (_, a), b in zip(docs, expected)]
    assert all(r["n_dropped"] == n or not r["text"] for r, n in zip(found, lost))


def test_sorted_lines_are_followed_across_batches():
    """However the lines of a range are cut into batches, the same ones come out."""
    keys = [1, 1, 1, 2, 2, 3, 3, 3, 3, 4, 5, 5, 5]
    rows = [1, 1, 2, 3, 4, 1, 1, 5, 6, 7, 2, 2, 3]
    lines = pa.record_batch({"id": rows, "row": rows, "position": range(13), "high": keys, "low": keys})
    for size in range(1, 14):
        batches = [lines.slice(at, size) for at in range(0, 13, size)]
        found = pa.Table.from_batches(line_dedup.later_lines(iter(batches))).sort_by("position").to_pydict()
        assert [p for p, s in zip(found["position"], found["settled"]) if s] == [2, 4, 7, 8, 12]
        assert [p for p, s in zip(found["position"], found["settled"]) if not s] == [0, 1, 10, 11]


def test_empty_table_keeps_its_columns(odd_docs):
    assert line_dedup.drop_repeated_lines(odd_docs.limit(0)).columns == [*odd_docs.columns, "n_dropped"]
    assert line_dedup.drop_repeated_lines(odd_docs.limit(0)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked_by_brute_force(items, docs, k):
    counts = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in docs]
    counts = [(doc, c, c.total()) for doc, c in counts if c]
    total, holding = sum(n for _, _, n in counts), Counter(term for _, c, _ in counts for term in c)
    for item, text in items:
        scored = []
        for doc, c, n in counts:
            norm = 50 + 50 * n * len(counts) // total
            parts = [
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                for t in set(TERM.findall((text or "").translate(LOWER)))
                if t in c
            ]
            scored.append((-sum(parts), doc))
        for rank, (score, doc) in enumerate(sorted(s for s in scored if s[0])[:k], 1):
            yield item, rank, doc, -score


@pytest.mark.parametrize("at_once", [4, 1000])
def test_search_matches_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "_CELLS", 500)  # so that documents come in several blocks
    rng = random.Random(1)
    words = [f"w{n}" for n in range(60)] + ["The", "ÉTÉ", "été", "漢字", "x_y", "a-b"]
    texts = [" ".join(words[min(int(rng.expovariate(0.1)), 65)] for _ in range(rng.randrange(40))) for _ in range(200)]
    docs = list(enumerate([None, "", "...", *texts, *[texts[7]] * 30]))
    items = [(n, " ".join(rng.choices(words, k=rng.randrange(1, 15)))) for n in range(9)] + [(9, None), (10, "absent"), (11, "!")]
    items.append((12, items[0][1]))
    found = lexical_search.search(
        spark.createDataFrame([(a, b, 1) for a, b in items], "item_id int, text string, score int"),
        spark.createDataFrame([(a, b, 1, "n") for a, b in docs], "doc_id long, text string, item int, n string").repartition(5),
        k=10,
    )
    assert sorted(map(tuple, found.collect())) == sorted(ranked_by_brute_force(items, docs, 10))


def test_shared_sets_rebuild_every_item():
    rng = random.Random(2)
    items = [rng.sample(range(30), rng.randrange(1, 20)) for _ in range(40)]
    rounds, nodes = lexical_search.share_sets(items, 30)
    members = {n: {n} for n in range(30)}
    for a, b in (pair for pairs in rounds for pair in pairs.tolist()):
        assert not members[a] & members[b]
        members[len(members)] = members[a] | members[b]
    for item, left in zip(items, nodes):
        assert sorted(term for node in left for term in members[node]) == sorted(item)
    assert sum(map(len, rounds)) + sum(map(len, nodes)) < sum(map(len, items))


def test_search_of_odd_tables(spark, odd_docs):
    items = spark.createDataFrame([(None, "same word"), (1, "same"), (1, "same")], "item_id int, text string")
    found = lexical_search.search(items, odd_docs)
    assert found.where(F.col("item_id") == 1).count() == 4 and found.where("item_id is null").count() == 3
    assert lexical_search.search(items.limit(0), odd_docs).count() == 0
    assert lexical_search.search(items, odd_docs.limit(0)).count() == 0
