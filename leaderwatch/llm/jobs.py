"""The operators applied to the tables of a folder, with production settings.

Each job takes (spark, folder), where the folder holds ``documents.parquet`` and
its companions, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaderwatch.llm import (
    collocations, host_rules, language, mixing, page_text, phrase_index, pitman_yor, repeats, secrets, sharding, simhash,
    tokens, whitening)
from leaderwatch.llm.storage import read_table
from leaderwatch.session import work_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
#: Words in a shingle, and bits in which linked fingerprints differ at most.
SHINGLE, RADIUS = 3, 2
#: Shards of the corpus.
SHARDS = 24
#: Consecutive words that count as a repeated passage.
PASSAGE = 50
#: Consecutive words of a benchmark item that count as copied.
WINDOW = 13

#: Directions of the embeddings that are whitened.
COMPONENTS = 4


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and describe them as read back.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, the checksum of the ids as little-endian 32-bit integers.
    """
    path = work_path(spark, "tokens")
    tokens.write_tokens(read_table(spark, folder, "documents"), path, vocabulary_path(), END_ID)
    return tokens.token_checksums(tokens.read_tokens(spark, path))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its component of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), SHINGLE, RADIUS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there; shards hold nearly equal bytes.

    ``law`` names what is kept equal. ``grown_shard`` is null: with another number
    of shards the documents are dealt anew.
    """
    found = sharding.sharded(read_table(spark, folder, "documents"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model of the corpus; a fifth of it is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    found = pitman_yor.scored(read_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document earlier documents hold, and a digest of the words kept."""
    found = repeats.without_repeats(read_table(spark, folder, "documents"), PASSAGE)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, folder, "documents")
    network = language.trained(docs.filter(~held_out).select("text", "lang"))
    return language.predicted(docs.select("doc_id", held_out.alias("held_out"), "text"), network)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words inside phrases of benchmark items, and which items those are."""
    found = phrase_index.contamination(read_table(spark, folder, "documents"),
                                       read_table(spark, folder, "benchmark"), WINDOW)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "near_ids")


def mixture_levels(docs: DataFrame) -> DataFrame:
    """``docs`` with the top level of the mixture: long, middle-sized and short texts."""
    size = F.coalesce(F.length("text"), F.lit(0))
    return docs.withColumn("domain", F.when(size >= 8000, "long").when(size >= 1000, "middle").otherwise("short"))


def mixture_weights() -> dict[str, Column]:
    """Fixed shares by length; languages and sources by size, with the large ones held back."""
    domain, tempered = F.col("domain"), F.pow(F.col("tokens"), F.lit(0.8))
    return {"domain": F.when(domain == "long", 0.35).when(domain == "middle", 0.55).otherwise(0.1),
            "lang": tempered, "source": tempered}


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mixture takes each document, with its place in the mixture's tree."""
    docs = mixture_levels(read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text"))
    weights = mixture_weights()
    mixed = mixing.mixture(docs, weights)
    return mixing.with_copies(docs.drop("text"), mixed, list(weights))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The rule counts and the verdict of every document; documents of one source share a host."""
    found = host_rules.quality_verdicts(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "n_lines", "host_rate")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = page_text.main_texts(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the four directions of largest spread, scaled to variance one."""
    found = whitening.whitened(read_table(spark, folder, "embeddings"), COMPONENTS)
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and random strings, and how many of each form."""
    found = secrets.secrets(read_table(spark, folder, "documents"))
    formed = F.filter("secrets", lambda s: s["kind"] != "random")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[number(kind).alias(f"n_{kind}") for kind in secrets.FORMS],
                        F.sha2(listed(formed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
