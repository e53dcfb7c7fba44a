"""Secrets in texts: passwords and keys by their form, and random strings by their letters.

Three patterns find values assigned to names like ``password``, access key ids and
long hexadecimal numbers. Other long strings are judged by two kinds of character
Markov model: how likely each character follows the one before in random strings,
and in the ordinary words, names and numbers of the corpus. A string is taken for a
secret if a model of random strings makes it far more likely.

Everything runs as DataFrame functions. Nulls: a null text has no secrets, and rows
without doc_id are kept. Repeated rows are returned each. An empty table gives no
rows. Other columns are not read.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NAMES = "(?i:password|passwd|secret|token|api_?key)"
VALUE = "[A-Za-z0-9+/_.=-]"
#: The kinds of secret with a form of their own, in the order in which they are listed.
FORMS = {
    "assign": NAMES + r"""["']?\x20*[:=]\x20*["']?(""" + VALUE + "+)",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
#: Characters that an assigned value has at least.
SHORTEST_VALUE = 6
#: Strings that the Markov models judge, and what shows that a form covers them already.
RUN = VALUE + "{20,}"
COVERED = NAMES + r"""(["']?\x20*[:=]|$)|""" + FORMS["access"] + "|" + FORMS["hex"]
#: Log-likelihood ratio from which a string counts as random: odds of 22,000 to one.
RATIO = 10.0
#: Different characters that a random string has at least; rules drawn with dashes have fewer.
VARIETY = 8

#: Strings of each random kind that the models learn from, besides those of the corpus.
GENERATED = 4096
#: First and last character code of a value, and how many codes lie there.
FIRST, LAST = ord("+"), ord("z")
CODES = LAST - FIRST + 1

FOUND = "array<struct<start: int, end: int, kind: string, value: string>>"
#: Matches whose places are added up in one list; longer lists are built of several.
BLOCK = 512


def places(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern in order, with their first and last character's place, the end exclusive.

    The text is split at the matches, so places are sums of lengths.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.expr(f"cast(array() as {FOUND})")

    def step(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        match = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(end.isNull(), so_far["found"]).otherwise(F.concat(so_far["found"], F.array(match))).alias("found"))

    def block(done: Column, listed: Column, at: Column) -> Column:
        begin = F.struct(F.coalesce(F.try_element_at(done, F.lit(-1))["at"], F.lit(0)).alias("at"), none.alias("found"))
        return F.concat(done, F.array(F.aggregate(F.slice(listed, at, BLOCK), begin, step)))

    def joined(listed: Column) -> Column:
        blocks = F.aggregate(F.sequence(F.lit(1), F.size(listed), F.lit(BLOCK)),
                             F.expr(f"cast(array() as array<struct<at: int, found: {FOUND}>>)"),
                             lambda done, at: block(done, listed, at))
        return F.flatten(F.transform(blocks, lambda b: b["found"]))

    # As the one element of a list, the pieces are worked out once.
    return F.element_at(F.transform(F.array(pieces), joined), 1)


def generated_samples(spark: SparkSession) -> DataFrame:
    """(label, sample) of random strings in the usual alphabets."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.regexp_replace(F.base64(F.unhex(digest)), "=+$", "")
    kinds = {"hex": digest, "base64": coded, "capitals": F.upper(coded)}
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("label"), c.alias("sample")) for k, c in kinds.items()]))
    return spark.range(GENERATED).select(rows.alias("_")).select("_.*")


def labelled_samples(docs: DataFrame) -> DataFrame:
    """(label, sample) of the corpus's own strings: ``hex`` or ``capitals`` by their form, ``ordinary`` otherwise."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(VALUE + "{8,64}"), F.lit(0))).alias("sample")
    label = F.when(F.col("sample").rlike(f"^{FORMS['hex']}$"), "hex") \
        .when(F.col("sample").rlike(f"^{FORMS['access']}$"), "capitals").otherwise("ordinary")
    return docs.select(runs).select(label.alias("label"), "sample")


def markov_ratios(samples: DataFrame) -> dict[str, list[float]]:
    """For each random label, the log-likelihood ratio to ``ordinary`` of every pair of characters.

    Only the counts of pairs reach the driver, at most 6,400 for each label.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("sample") - 1), lambda i: F.substring("sample", i, F.lit(2)))
    rows = samples.filter(F.length("sample") > 1).select("label", F.explode(pairs).alias("pair")) \
        .groupBy("label", "pair").agg(F.count(F.lit(1)).alias("n")).collect()
    counts: dict[str, list[int]] = {"ordinary": [0] * CODES**2}
    for label, pair, n in rows:
        counts.setdefault(label, [0] * CODES**2)[(ord(pair[0]) - FIRST) * CODES + ord(pair[1]) - FIRST] += n

    def logs(table: list[int]) -> list[float]:
        totals = [sum(table[i : i + CODES]) for i in range(0, CODES**2, CODES)]
        return [log((n + 0.5) / (totals[i // CODES] + 0.5 * CODES)) for i, n in enumerate(table)]

    ordinary = logs(counts.pop("ordinary"))
    return {label: [a - b for a, b in zip(logs(table), ordinary)] for label, table in counts.items()}


def likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """The sum of the ratios of all neighbouring characters."""
    table = F.expr(f"array({', '.join(f'{x:.6f}D' for x in ratios)})")
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.ascii(c) - FIRST)

    def step(so_far: Column, code: Column) -> Column:
        ratio = F.when(so_far["last"] >= 0, F.element_at(table, so_far["last"] * CODES + code + 1)).otherwise(0.0)
        return F.struct(code.alias("last"), (so_far["sum"] + ratio).alias("sum"))

    return F.aggregate(codes, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), step, lambda s: s["sum"])


def is_random(value: Column, ratios: dict[str, list[float]]) -> Column:
    """Whether any model of random strings beats the ordinary one by far."""
    best = F.greatest(*[likelihood_ratio(value, table) for table in ratios.values()], F.lit(0.0))
    return (F.size(F.array_distinct(F.split(value, ""))) >= VARIETY) & (best > RATIO)


def with_secrets(docs: DataFrame, ratios: dict[str, list[float]]) -> DataFrame:
    """doc_id and ``secrets``: start, end, kind and value of each, by start and kind; ends are exclusive.

    Strings that only the models find are of the kind ``random``; they never overlap the others.
    """
    text = F.coalesce("text", F.lit(""))
    value_length = lambda s: F.length(F.regexp_extract(s["value"], FORMS["assign"], 1))
    assigned = F.filter(places(text, FORMS["assign"], "assign"), lambda s: value_length(s) >= SHORTEST_VALUE)
    strings = F.filter(places(text, f"{FORMS['assign']}|{RUN}", "random"), lambda s: ~s["value"].rlike(COVERED))
    found = F.concat(assigned, *[places(text, FORMS[k], k) for k in ("access", "hex")],
                     F.filter(strings, lambda s: is_random(s["value"], ratios)))
    order = [*FORMS, "random"]
    rank = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, order)), s["kind"]).alias("rank"), s.alias("secret"))
    in_order = F.transform(F.sort_array(F.transform(found, rank)), lambda r: r["secret"])
    # Most texts hold nothing of interest, which one look tells.
    any_form = f"{NAMES}|{FORMS['access']}|{RUN}"
    return docs.select("doc_id", F.when(text.rlike(any_form), in_order).otherwise(F.expr(f"cast(array() as {FOUND})")).alias("secrets"))


def secrets(docs: DataFrame) -> DataFrame:
    """The secrets of all documents, with models learned from the whole corpus."""
    samples = labelled_samples(docs).unionByName(generated_samples(docs.sparkSession))
    return with_secrets(docs, markov_ratios(samples))
