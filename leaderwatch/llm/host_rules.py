"""Quality rules judged per document and per host.

Every document is counted and held against a few rules. Failures are added up
per host, and each host's failure rate is shrunk toward the rate of all hosts
with a beta prior fitted to them, so that a host with two documents is not
condemned by one. Documents of hosts with a high rate must meet halved limits.

Nulls: a null text has no words and fails. Rows with a null host share one
host. Repeated rows are judged alike. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaderwatch.llm.storage import stored

MIN_WORDS = 50
#: Share of words inside repeated three-word windows.
MAX_REPEATED = 0.5
#: Symbols per word, and share of repeated lines.
MAX_SYMBOLS = 0.1
MAX_DUP_LINES = 0.5
#: Shrunk failure rate from which a host's documents meet halved limits.
STRICT_RATE = 0.5

SYMBOLS = re.compile(rb"[#*$%&|<>]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    hit = np.zeros(len(words), bool)
    at = np.flatnonzero([seen[w] > 1 for w in windows])
    for k in range(3):
        hit[at + k] = True
    return int(hit.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one text."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = sum(data.count(c) for c in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))
    return (len(words), len(text) - spaces, sum(map(len, SYMBOLS.findall(data))),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [count_text(t) for t in batch["text"].to_pylist()]
        counts = np.array(rows, np.int64).reshape(-1, len(COUNTS))
        kept = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays(
            [batch[n] for n in kept] + [pa.array(counts[:, i]) for i in range(len(COUNTS))],
            names=kept + COUNTS)


def rule_counts(rows: DataFrame) -> DataFrame:
    """The counts of each row's ``text``, in place of that column."""
    kept = [f for f in rows.schema if f.name != "text"]
    return rows.mapInArrow(count_batches, T.StructType(
        kept + [T.StructField(n, T.LongType()) for n in COUNTS]))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | \
        (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def rule_failed(scale: float | Column = 1.0) -> Column:
    """Too many symbols or repeated lines, with the limits multiplied by ``scale``."""
    return (F.col("n_symbols") > scale * MAX_SYMBOLS * F.col("n_words")) | \
        (F.col("n_dup_lines") > scale * MAX_DUP_LINES * F.col("n_lines"))


def host_verdicts(counted: DataFrame) -> DataFrame:
    """Per ``host``: documents, failures, the shrunk failure rate and ``strict``.

    The prior's mean and weight come from the hosts' own rates (method of
    moments). Hosts that differ no more than chance allows get a heavy prior.
    """
    hosts = stored(counted.groupBy("host").agg(
        F.count("*").alias("n_docs"),
        F.sum((base_failed() | rule_failed()).cast("long")).alias("n_failed")), "host-failures")
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(F.sum("n_docs"), F.sum("n_failed"), F.count("*"),
                      F.sum(rate * rate * F.col("n_docs"))).first()
    docs, failed, n_hosts, squares = (float(x or 0) for x in total)
    mean = failed / docs if docs else 0.0
    chance = mean * (1 - mean)
    # Variance between hosts beyond the binomial noise within them.
    between = max(squares / docs - mean**2 - chance * n_hosts / docs, 0.0) if docs else 0.0
    weight = max(chance / between - 1, 1.0) if between > chance * 1e-6 else 1e6
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("host_rate", shrunk).withColumn("strict", shrunk > STRICT_RATE)


def judged(counted: DataFrame, hosts: DataFrame) -> DataFrame:
    """``counted`` with host_rate, base_failed and kept."""
    verdicts = hosts.select(F.col("host").alias("judged_host"), "host_rate", "strict")
    scale = F.when(F.col("strict"), 0.5).otherwise(1.0)
    return counted.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")), "left") \
        .withColumn("base_failed", base_failed()) \
        .withColumn("kept", ~F.col("base_failed") & ~rule_failed(scale)) \
        .drop("judged_host", "strict")


def quality_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: doc_id, host, the counts, base_failed, host_rate and kept."""
    counted = stored(rule_counts(docs.select(
        "doc_id", F.col(host).alias("host"), "text")), "rule-counts")
    return judged(counted, host_verdicts(counted))


def good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with all their columns as they were."""
    text, name = F.col("text"), F.col(host).alias("host")
    hosts = stored(host_verdicts(rule_counts(docs.select(name, text))), "host-verdicts")
    counted = rule_counts(docs.select(F.struct("*").alias("document"), name, text))
    return judged(counted, hosts).filter("kept").select("document.*")
