"""What the jobs return for whole tables, against plain Python written from their descriptions."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest
from corpus import ascii_lower, documents, words

from leaderwatch.llm import jobs

LETTERS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The folder, its texts by doc_id, and benchmark items copied from them or made up."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(spark).write.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    some = LETTERS.findall(ascii_lower(texts[0]))
    items = [(2, " ".join(some[5:25])), (10, " ".join(some[20:40]).upper()), (3, " ".join(some[50:54])), (4, "not in any text"),
             (5, None), (6, " - ")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def test_contaminated_documents(spark, corpus):
    folder, texts, items = corpus
    expected = {}
    for i, text in texts.items():
        found, hit, held = LETTERS.findall(ascii_lower(text)), set(), set()
        for item, content in items:
            wanted = LETTERS.findall(ascii_lower(content))
            size = min(13, len(wanted))
            windows = {tuple(wanted[k:k + size]) for k in range(len(wanted) - size + 1)} if size else set()
            for k in range(len(found) - size + 1):
                if tuple(found[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    held.add(str(item))
        expected[i] = (len(found), len(hit), len(held), sha256(",".join(sorted(held))), bool(hit) and 20 * len(hit) >= len(found))
    rows = jobs.benchmark_contamination(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == expected and len(rows) == len(texts)
    assert expected[0][2:] == (3, sha256("10,2,3"), True)


def test_passages_of_earlier_documents(spark, corpus):
    folder, texts, _ = corpus
    first, expected = {}, {}
    for i in sorted(texts):
        found = words(texts[i])
        windows = [tuple(found[k:k + 50]) for k in range(len(found) - 49)]
        for window in windows:
            first.setdefault(window, i)
        gone = {k + j for k, window in enumerate(windows) if first[window] < i for j in range(50)}
        expected[i] = (len(found), len(gone), sha256(" ".join(w for k, w in enumerate(found) if k not in gone)))
    assert {r.doc_id: tuple(r)[1:] for r in jobs.repeated_passages(spark, folder).collect()} == expected


def test_rule_counts(spark, corpus):
    folder, texts, _ = corpus
    rows = {r.doc_id: r for r in jobs.host_quality(spark, folder).collect()}
    for i, text in texts.items():
        found, text = words(text), text or ""
        lines = [line for line in text.split("\n") if words(line)]
        triples = Counter(zip(found, found[1:], found[2:]))
        repeated = {k + j for k, t in enumerate(zip(found, found[1:], found[2:])) if triples[t] > 1 for j in range(3)}
        failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
        assert tuple(rows[i])[1:7] == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
                                       len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and rows[i].kept)
    assert len(rows) == len(texts)


def test_shards_and_near_duplicates(spark, corpus):
    folder, texts, _ = corpus
    rows = jobs.balanced_shards(spark, folder).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    slots = Counter(r.shard for r in rows)
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in slots.items() for k in range(n)} and set(slots) <= set(range(24))
    groups = jobs.near_duplicate_groups(spark, folder).collect()
    assert {r.fingerprint for r in groups if not words(texts[r.doc_id])} == {"0" * 16}
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r.component_id <= r.doc_id for r in groups)
