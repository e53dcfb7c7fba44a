"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over a window of a text's bytes; each filter's
highest value over the window goes to a softmax layer. The network is trained in
numpy on a bounded sample of labelled texts. To predict, every window of the
whole text is scored, and the text's label has the highest mean log-probability.

Nulls: a text that is null or has no letter is ``und`` with score 0. Rows without
a label aren't learned from. Without any labelled text all texts are ``und``.
Repeated rows are predicted alike. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
#: Bytes in a window; widths of the filters, filters of each width, numbers per byte.
LENGTH, WIDTHS, FILTERS, DEPTH = 256, (2, 3, 4), 16, 8
#: Texts per label, windows per text, and passes of the training.
TEXTS, WINDOWS, PASSES = 1000, 2, 4
#: Windows scored at a time.
BATCH = 256
LETTER = regex.compile(r"\p{L}")


class ByteNetwork:
    """Embedding, convolutions, maximum over the window, softmax."""

    def __init__(self, labels: list[str], seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.weights = [rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32)]
        self.weights += [rng.normal(0, (w * DEPTH) ** -0.5, (w * DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights += [np.zeros((len(WIDTHS) * FILTERS, len(labels)), np.float32),
                         np.zeros((1, len(labels)), np.float32)]

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Highest value of each filter, and for each width the stretches read and where the highest stood."""
        numbers = self.weights[0][windows].reshape(len(windows), -1)
        tops, reads = [], []
        for width, filters in zip(WIDTHS, self.weights[1:-2]):
            stretches = np.ascontiguousarray(
                np.lib.stride_tricks.sliding_window_view(numbers, width * DEPTH, axis=1)[:, ::DEPTH])
            values = (stretches.reshape(-1, width * DEPTH) @ filters).reshape(*stretches.shape[:2], FILTERS)
            at = values.argmax(axis=1)
            tops.append(np.take_along_axis(values, at[:, None], 1)[:, 0])
            reads.append((stretches, at))
        return np.maximum(np.concatenate(tops, axis=1), 0), reads

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        scores = self.pooled(windows)[0] @ self.weights[-2] + self.weights[-1]
        scores = scores - scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Of the mean loss, for each weight array."""
        tops, reads = self.pooled(windows)
        scores = tops @ self.weights[-2] + self.weights[-1]
        wrong = np.exp(scores - scores.max(axis=1, keepdims=True))
        wrong /= wrong.sum(axis=1, keepdims=True)
        wrong[np.arange(len(truth)), truth] -= 1
        wrong /= len(truth)
        back = (wrong @ self.weights[-2].T) * (tops > 0)
        embedding, own = np.zeros_like(self.weights[0]), []
        rows = np.arange(len(windows))[:, None]
        for k, (width, (stretches, at)) in enumerate(zip(WIDTHS, reads)):
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            own.append(np.einsum("nfd,nf->df", stretches[rows, at], part))
            to_bytes = (part[:, :, None] * self.weights[1 + k].T[None]).reshape(*part.shape, width, DEPTH)
            for j in range(width):
                np.add.at(embedding, windows[rows, at + j], to_bytes[:, :, j])
        return [embedding, *own, tops.T @ wrong, wrong.sum(axis=0, keepdims=True)]

    def train(self, windows: np.ndarray, truth: np.ndarray, passes: int, seed: int = 4) -> None:
        """Adam over shuffled batches."""
        rng, step = np.random.default_rng(seed), 0
        means = [[np.zeros_like(w) for w in self.weights] for _ in range(2)]
        for turn in range(passes):
            order = rng.permutation(len(truth))
            for at in range(0, len(order), 64):
                step += 1
                chosen = order[at : at + 64]
                for w, g, m, v in zip(self.weights, self.gradients(windows[chosen], truth[chosen]), *means):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.01 * 0.8**turn * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def windows_of(data: bytes) -> np.ndarray:
    """The whole text in windows of LENGTH bytes; the last one reaches back, a short text is padded."""
    values = np.frombuffer(data, np.uint8)
    if len(values) <= LENGTH:
        return np.pad(values, (0, LENGTH - len(values)))[None]
    full = values[: len(values) // LENGTH * LENGTH].reshape(-1, LENGTH)
    return full if len(values) % LENGTH == 0 else np.concatenate([full, values[None, -LENGTH:]])


def trained(labelled: DataFrame, texts: int = TEXTS, passes: int = PASSES) -> ByteNetwork | None:
    """A network trained on up to ``texts`` different texts per label of (text, lang), chosen by hash.

    The sample comes to the driver: at most ``texts`` x WINDOWS x LENGTH characters a label.
    """
    room = F.greatest(F.length("text") - LENGTH, F.lit(0)) + 1
    starts = [F.pmod(F.xxhash64("text", F.lit(k)), room).cast("int") + 1 for k in range(WINDOWS)]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    sample = labelled.filter("lang is not null and text is not null").select(
        "lang", F.xxhash64("text").alias("place"),
        F.array(*[F.substring("text", s, F.lit(LENGTH)) for s in starts]).alias("windows")) \
        .dropDuplicates(["lang", "place"]).withColumn("rank", rank).filter(F.col("rank") <= texts).select("lang", "place", "windows").collect()
    read = [(r.lang, w) for r in sorted(sample, key=lambda r: (r.lang, r.place)) for w in r.windows if LETTER.search(w)]
    labels = sorted({lang for lang, _ in read})
    truth = np.array([labels.index(lang) for lang, _ in read])
    windows = [windows_of(w.encode())[0] for _, w in read]
    if not labels:
        return None
    network = ByteNetwork(labels)
    network.train(np.stack(windows), truth, passes)
    return network


def predict_batches(batches: Iterator[pa.RecordBatch], network: ByteNetwork | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        labels, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        held: list[tuple[int, np.ndarray]] = []
        sums = np.zeros((len(texts), len(network.labels) if network else 1))
        counts, waiting = np.zeros(len(texts)), 0

        def score() -> None:
            windows = np.concatenate([w for _, w in held])
            owner = np.repeat([i for i, _ in held], [len(w) for _, w in held])
            for at in range(0, len(windows), BATCH):
                found = network.log_probabilities(windows[at : at + BATCH])
                np.add.at(sums, owner[at : at + BATCH], found)
            np.add.at(counts, owner, 1)
            held.clear()

        for i, text in enumerate(texts):
            if network and text and LETTER.search(text):
                held.append((i, windows_of(text.encode())))
                waiting += len(held[-1][1])
                if waiting >= BATCH:
                    score()
                    waiting = 0
        if held:
            score()
        for i in np.flatnonzero(counts):
            mean = np.exp(sums[i] / counts[i])
            labels[i], scores[i] = network.labels[int(mean.argmax())], mean.max() / mean.sum()
        yield pa.RecordBatch.from_arrays(
            [*(batch[n] for n in batch.schema.names if n != "text"), pa.array(labels, pa.string()), pa.array(scores)],
            names=[*(n for n in batch.schema.names if n != "text"), "lang_pred", "score"])


def predicted(rows: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """lang_pred and score (0 to 1) of each row's ``text``, in place of that column."""
    kept = [f for f in rows.schema if f.name != "text"]
    return rows.mapInArrow(partial(predict_batches, network=network), T.StructType(
        [*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
