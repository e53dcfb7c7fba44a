"""Token files, shards, the mixture, quality rules and page texts."""

from __future__ import annotations

import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from corpus import documents, empty, words
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leaderwatch.llm import host_rules, jobs, mixing, page_text, sharding, tokens


def test_token_files_read_back(spark, tmp_path):
    docs = documents(spark).union(spark.createDataFrame(
        [(1, "a <|endoftext|> <|ENDOFTEXT|> b", None, None, 1, 1, "")], documents(spark, 1).schema))
    path = str(tmp_path / "out")
    tokens.write_tokens(docs, path, jobs.vocabulary_path(), 1)
    found = {r.doc_id: r for r in tokens.read_tokens(spark, path).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in tokens.token_checksums(tokens.read_tokens(spark, path)).collect()}
    tokenizer, start = Tokenizer.from_file(jobs.vocabulary_path()), 0
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert (found[row.doc_id].start, found[row.doc_id].n_tokens, found[row.doc_id].ids) == (start, len(ids), ids)
        assert sums[row.doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    files = [pq.ParquetFile(f).metadata for f in Path(path, "tokens").glob("*.parquet")]
    columns = {c.path_in_schema: c for m in files for g in range(m.num_row_groups)
               for c in (m.row_group(g).column(k) for k in range(m.num_columns))}
    assert columns["ids.list.element"].has_dictionary_page and columns["ids.list.element"].has_offset_index
    assert "DELTA_BINARY_PACKED" in columns["part_start"].encodings
    tokens.write_tokens(empty(spark), str(tmp_path / "none"), jobs.vocabulary_path(), 1)
    assert tokens.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_shards_are_even_and_numbered_without_gaps(spark):
    docs = documents(spark, 600)
    rows = sharding.sharded(docs, 4).collect()
    held, slots = Counter(), defaultdict(list)
    for r in rows:
        held[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == docs.count() and set(held) == set(range(4))
    assert max(held.values()) < 1.02 * min(held.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.sharded(empty(spark), 4).count() == 0


def test_one_large_group_of_copies_is_split_between_shards(spark):
    rows = [(i, "same text again" if i % 3 else f"own text {i}") for i in range(900)]
    found = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string"), 6)
    sizes = [r.n for r in found.groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(sizes) == 6 and max(sizes) < 1.05 * min(sizes)


def test_shortages_go_to_siblings_before_ancestors(spark):
    """Source a is short, so b takes over; language y is short as a whole, so x takes over."""
    rows = [("d", "x", "a", 10), ("d", "x", "b", 1000), ("d", "y", "c", 20), ("d", "y", "d", 30)]
    leaves = spark.createDataFrame(rows, "domain string, lang string, source string, tokens long")
    one = {"domain": F.lit(1.0), "lang": F.lit(1.0), "source": F.lit(1.0)}
    found = {r.source: round(r.budget, 6) for r in mixing.budgets(leaves, one, 400, max_epochs=2).collect()}
    assert found == {"a": 20, "b": 280, "c": 40, "d": 60}
    assert {r.source: r.budget for r in mixing.budgets(leaves, one, 1e9, 2).collect()} == {"a": 20, "b": 2000, "c": 40, "d": 60}


def test_copies_meet_the_budgets(spark):
    docs = documents(spark, 900).select("doc_id", "text", "source")
    weights = {"source": F.when(F.col("source") == "small", 3.0).otherwise(1.0)}
    mixed = mixing.mixture(docs, weights, max_epochs=5)
    copies = {r.doc_id: r.copies for r in mixing.with_copies(docs, mixed, ["source"]).collect()}
    taken, longest = Counter(), 0
    for row in docs.collect():
        taken[row.source] += len(words(row.text)) * copies[row.doc_id]
        longest = max(longest, len(words(row.text)))
    for row in mixed.collect():
        assert abs(taken[row.source] - row.budget) <= longest
    assert mixing.mixture(docs.limit(0), weights).count() == 0


def test_quality_rules_and_hosts(spark):
    good = " ".join(f"word{i}" for i in range(60))
    junk = " ".join(f"word{i} ##" for i in range(60))
    some = " ".join(f"word{i}" for i in range(60)) + " " + "# " * 4
    rows = [(1, good, "fine"), (2, "too short", "fine"), (3, some, "fine"), (4, None, None), (5, "a b c " * 40, "fine")]
    rows += [(10 + i, junk, "bad") for i in range(30)] + [(50, some, "bad"), (51, good, "bad")]
    rows += [(100 + i, good, "fine") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_words", F.lit(-1))
    found = {r.doc_id: r for r in host_rules.quality_verdicts(docs).collect()}
    assert found[5].n_repeat_words == 120 and found[5].base_failed and found[4].base_failed
    assert [found[i].kept for i in (1, 2, 3, 10, 50, 51)] == [True, False, True, False, False, True]
    kept = host_rules.good_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}
    assert host_rules.quality_verdicts(docs.limit(0)).count() == 0


def test_counts_of_one_text():
    text = "a  b\tc\na b c\n \na b c\n#é"
    assert host_rules.count_text(text) == (10, 11, 1, 4, 1, 9)


def page(body: str) -> str:
    return f"<html><head><title>T</title></head><body>{body}</body></html>"


def test_page_texts(spark):
    """Pages made up for the test: with article element, without, and broken ones."""
    menu, note = "<div>Home</div><div>News</div>", "<p>All rights kept</p>"
    rows = [
        (1, "http://a.org/x/1", page(f"{menu}<p>First   &amp; own</p>{note}")),
        (2, "http://a.org/x/2", page(f"{menu}<p>Second<br>own</p><ul><li>item</ul>{note}")),
        (3, "http://a.org/x/3", page(f"<nav>Home</nav><article><h1>Own</h1><p>text<div class='ad'>Buy</div><p>end"
                                     f"<form>Name</form></article><aside>More</aside>{note}")),
        (4, "http://b.org/", page(f"{menu}<section class='comments'><p>Nice</p></section><script>x('<p>')</script>")),
        (5, None, page("<p>alone</p>")), (6, "http://c.org", None), (7, "http://c.org", "text <b>bold</b>er <a hre"),
    ]
    found = {r.page_id: r.text for r in page_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "First & own", 2: "Second own\n\nitem", 3: "Own\n\ntext\n\nend", 4: "Home\n\nNews",
                     5: "alone", 6: "", 7: "text bolder"}


def test_text_beside_an_article_element_stays(spark):
    """Made-up pages whose main text stands in a plain div beside a small card."""
    rows = [(i, f"http://a.org/{i}", page(f"<div>Home</div><div>Long text {i}</div><article>Card {i}</article><p>Rights</p>"))
            for i in range(3)]
    found = {r.page_id: r.text for r in page_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Long text {i}\n\nCard {i}" for i in range(3)}


def test_copies_of_a_page_keep_their_text(spark):
    """Made-up pages: one under many query strings with changing adverts, between two others, over several tasks."""
    text = lambda own, n: page(f"<div>Home</div><div class='ad'>Buy {n}</div><p>{own}</p><p>Rights</p>")
    rows = [(0, "http://a.org/a", text("First", 0)), (99, "http://a.org/c", text("Last", 99))]
    rows += [(i, f"http://a.org/b?from={i}", text("Copied", i)) for i in range(1, 41)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    for together in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", together)
        try:
            found = {r.page_id: r.text for r in page_text.main_texts(pages).collect()}
        finally:
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
        assert found == {0: "First", 99: "Last"} | {i: "Copied" for i in range(1, 41)}


def test_longest_common_subsequence():
    rng = np.random.default_rng(2)
    for _ in range(40):
        a, b = (rng.integers(0, 6, rng.integers(0, 30)).tolist() for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        pairs = page_text.aligned(a, b)
        assert len(pairs) == best[-1, -1] and all(a[i] == b[j] for i, j in pairs)
        assert all(p < q and r < s for (p, r), (q, s) in zip(pairs, pairs[1:]))


def test_small_groups_of_copies_stay_together_and_shards_are_even(spark):
    """Twelve groups of five copies fit into four shards whole; one group of 300 fits into none."""
    texts = [f"text {i} " + "word " * (20 + i) for i in range(12)] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sharding.sharded(docs, 4).collect()
    homes = {}
    for row in found:
        homes.setdefault(row.text_crc32, set()).add(row.shard)
    assert all(len(shards) == 1 for shards in homes.values())
    many = docs.unionByName(spark.createDataFrame([(1000 + i, "many " * 20) for i in range(300)], docs.schema))
    held = {}
    for row in sharding.sharded(many, 4).collect():
        held[row.shard] = held.get(row.shard, 0) + row.size
    assert len(held) == 4 and max(held.values()) < 1.1 * min(held.values())


def test_broken_pages_are_scanned_once():
    """A megabyte of tags without an end, with odd quotes or within a script takes well under a second each."""
    pages = ["<a " * 350_000, "<b '\">" * 150_000, "<!" * 500_000, "<script>" + "</script " * 100_000, "<p>ok " + "<i it's " * 120_000]
    for page in pages:
        began = time.process_time()
        page_text.page_lines(page)
        assert time.process_time() - began < 2
    assert page_text.page_lines("<p>one <a <b>two</b> three</p><i") == [("one <a two three", page_text.OTHER)]
