"""SimHash groups, repeated passages and benchmark phrases against plain Python versions."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
import xxhash
from corpus import ascii_lower, documents, empty, words

from leaderwatch.llm import phrase_index, repeats, simhash
from leaderwatch.llm.components import components
from leaderwatch.session import checkpoint_root


def plain_fingerprint(text, shingle=3):
    found = words(ascii_lower(text))
    if not found:
        return 0
    hashes = [xxhash.xxh64(" ".join(found[i:i + shingle]), seed=42).intdigest()
              for i in range(max(1, len(found) - shingle + 1))]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints_and_groups(spark):
    docs = documents(spark)
    found = {r.doc_id: (r.bits % 2**64, r.component_id) for r in simhash.near_duplicates(docs, 3, 2).collect()}
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = plain_components(prints, links)
    assert found == {i: (prints[i], groups[i]) for i in prints}
    kept = simhash.one_of_each(docs, 3, 2)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(groups.values())
    assert simhash.near_duplicates(empty(spark), 3, 2).count() == 0


def test_rows_with_repeated_or_missing_ids_are_dropped_too(spark):
    copied, own, other = "one two three four five six", "a quite different text about apples", "nothing like the rest of them"
    rows = [(7, copied), (7, copied), (None, copied), (3, copied), (None, own), (None, own), (7, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.one_of_each(docs, 3, 2).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(own, None), (other, 7), (copied, 3)]
    items = spark.createDataFrame([(1, "two three four five")], "item_id long, text string")
    clean = phrase_index.clean_documents(docs, items, window=3).collect()
    # The other text with doc_id 7 belongs to a contaminated document.
    assert sorted((r.text, r.doc_id) for r in clean) == [(own, None), (own, None)]


@pytest.mark.parametrize("radius", [1, 2, 5])
def test_bit_sliced_links_find_every_close_pair(spark, radius, monkeypatch):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 20)
    flips = [sum(1 << int(k) for k in rng.choice(63, rng.integers(0, 7), replace=False)) for _ in range(400)]
    values = sorted({int(base[i % 20]) ^ f for i, f in enumerate(flips)})
    monkeypatch.setattr(simhash, "PART", 8)  # so that buckets are cut and their parts meet in pairs
    frame = spark.createDataFrame(list(enumerate(values)), "doc long, bits long")
    roots = {r.node: r.root for r in components(simhash.links_within(frame, radius)).collect()}
    links = [(i, j) for i, a in enumerate(values) for j, b in enumerate(values) if i < j and (a ^ b).bit_count() <= radius]
    expected = plain_components(range(len(values)), links)
    assert {i: roots.get(i, i) for i in expected} == expected


def test_components_of_a_long_chain_and_a_wide_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(i, 5) for i in range(200, 400)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(200, 400)}


@pytest.mark.parametrize("window", [50, 7])
def test_repeated_passages(spark, window):
    docs = documents(spark)
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - window + 1):
            first.setdefault(tuple(texts[i][k:k + window]), i)
    expected = {}
    for i, found in texts.items():
        gone = {k + j for k in range(len(found) - window + 1) if first[tuple(found[k:k + window])] < i
                for j in range(window)}
        expected[i] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))
    result = repeats.without_repeats(docs, window)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in result.collect()} == expected
    assert sum(n for _, n, _ in expected.values()) > 0
    assert repeats.without_repeats(empty(spark)).count() == 0


def test_documents_without_id_keep_their_passages(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, "x a b c d")],
                                 "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.text) for r in repeats.without_repeats(docs, 3).collect()))
    assert found == [(0, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, "x")]


def test_phrases_and_near_phrases(spark):
    docs = spark.createDataFrame([
        (1, "zero One TWO, three four five six"), (2, "one two other three four"), (3, None), (4, "one"),
        (5, "two three four-one two three"), (5, "nothing here")], "doc_id long, text string")
    items = spark.createDataFrame([(10, "One two three four"), (10, "One two three four"), (11, "four five"), (12, ""),
                                   (None, "nothing"), (13, None)], "item_id long, text string")
    rows = phrase_index.phrase_matches(docs, items, window=3, slop=1).collect()
    found = sorted((r.doc_id, r.n_words, [(s.first, s.end) for s in r.spans], r.item_ids, r.near_ids) for r in rows)
    assert found == [
        (1, 7, [(1, 6)], ["10", "11"], []), (2, 5, [], [], ["10"]), (3, 0, [], [], []), (4, 1, [], [], []),
        (5, 2, [], [], []), (5, 6, [(0, 6)], ["10"], [])]
    clean = phrase_index.clean_documents(docs, items, window=3)
    assert {r.doc_id for r in clean.collect()} == {2, 3, 4}
    assert phrase_index.phrase_matches(empty(spark), items).count() == 0
    assert phrase_index.contamination(docs, items.limit(0)).filter("contaminated").count() == 0


def test_phrases_are_found_without_an_index_on_disk(spark):
    docs, items = documents(spark), documents(spark).limit(5).withColumnRenamed("doc_id", "item_id")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.iterdir())
    assert phrase_index.contamination(docs, items).filter("contaminated").count() >= 5
    assert set(root.iterdir()) == before


def test_clean_documents_stay_where_they_are(spark):
    """Only the numbers of contaminated rows are sent between tasks, never texts."""
    docs = documents(spark)
    items = docs.filter("length(text) > 300").limit(2).withColumnRenamed("doc_id", "item_id")
    clean = phrase_index.clean_documents(docs, items)
    assert 0 < clean.count() < docs.count()
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
