"""Language identification by a convolutional network over bytes.

Filters of several widths slide over fixed-length byte windows; the strongest
response of each filter goes to a softmax layer. The network is trained in numpy, either
on a bounded sample of labelled texts or by all tasks on all of them, and then applied to
every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.llm.common import parts_by_bytes, read_documents, stored_meanwhile, text_or_empty, texts_by_bytes

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
MANY_WINDOWS = 100_000  # above, training goes over each window once
FINE = 1 << 24  # steps of a parameter from one whole number to the next when copies are averaged


def windows_of(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut whole texts into windows padded with zeros: the windows, their text's place and their real bytes."""
    counts = np.array([max(1, -(-len(t) // window)) for t in texts], dtype=np.int64)
    padded = b"".join(t.ljust(n * window, b"\0") for t, n in zip(texts, counts.tolist(), strict=True))
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    sizes = np.minimum(np.array([len(t) for t in texts], dtype=np.int64)[owner] - place * window, window)
    return np.frombuffer(padded, np.uint8).reshape(-1, window), owner, np.maximum(sizes, 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class ByteNetwork:
    """Weights: a vector for each byte, filters by width, and the softmax layer over the pooled responses."""

    languages: list[str]
    vectors: np.ndarray
    filters: dict[int, np.ndarray]  # width -> (width, vector size, filters)
    biases: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], rng: np.random.Generator, size: int = 8, each: int = 16) -> ByteNetwork:
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(np.prod(shape[:-1]))).astype(np.float32)
        pooled = each * len(WIDTHS)
        return cls(
            languages, rng.standard_normal((256, size)).astype(np.float32), {w: draw(w, size, each) for w in WIDTHS},
            np.zeros(pooled, np.float32), draw(pooled, len(languages)), np.zeros(len(languages), np.float32),
        )

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What a pair of bytes adds to every filter when it is a window's first pair, and when it is the second.

        A filter's response is a sum over its bytes, so two look-ups replace the products.
        """
        each = self.filters[2].shape[2]
        by_byte = {(w, k): self.vectors @ f[k] for w, f in self.filters.items() for k in range(w)}
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(65536, each)
        none = np.zeros((256, each), np.float32)
        first = np.concatenate([pair(by_byte[w, 0], by_byte[w, 1]) for w in WIDTHS], axis=1)
        second = np.concatenate([pair(by_byte.get((w, 2), none), by_byte.get((w, 3), none)) for w in WIDTHS[1:]], axis=1)
        return first + self.biases, second

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each window, at least 0."""
        first, second = self._tables
        each = self.filters[2].shape[2]
        pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        response = first[pairs[:, :-2]]
        response[:, :, each:] += second[pairs[:, 2:]]
        return np.maximum(response.max(axis=1), 0)

    def predict(self, windows: np.ndarray, block: int = 64) -> np.ndarray:
        """Class probabilities of each window; small blocks stay in the processor's cache."""
        pooled = [self.pooled(windows[i : i + block]) for i in range(0, len(windows), block)]
        return _softmax(np.concatenate(pooled) @ self.dense + self.dense_bias)

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters.values(), self.biases, self.dense, self.dense_bias]

    def gradients(self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """Of the weighted cross-entropy, in the order of ``parameters``. Only the strongest place of a filter learns."""
        n, positions = len(windows), windows.shape[1] - max(WIDTHS) + 1
        vectors = self.vectors.take(windows, axis=0)
        size = vectors.shape[2]
        pooled, strongest = [], {}
        start = 0
        for w, f in self.filters.items():
            spans = np.lib.stride_tricks.sliding_window_view(vectors.reshape(n, -1), w * size, axis=1)[:, ::size][:, :positions]
            response = spans.reshape(n * positions, -1) @ f.reshape(-1, f.shape[2])
            response = response.reshape(n, positions, -1) + self.biases[start : start + f.shape[2]]
            response = np.ascontiguousarray(response.transpose(0, 2, 1))  # the strongest place is found faster along a row
            strongest[w] = response.argmax(axis=2)
            pooled.append(np.take_along_axis(response, strongest[w][:, :, None], axis=2)[:, :, 0])
            start += f.shape[2]
        pooled = np.concatenate(pooled, axis=1)
        active = np.maximum(pooled, 0)
        slope = _softmax(active @ self.dense + self.dense_bias)
        slope[np.arange(n), labels] -= 1
        slope *= (weights / n)[:, None]
        back = (slope @ self.dense.T) * (pooled > 0)
        by_byte, by_filter, start = np.zeros_like(self.vectors), [], 0
        for w, f in self.filters.items():
            own = back[:, start : start + f.shape[2]]
            places = strongest[w][:, :, None] + np.arange(w)  # (n, filters, w)
            codes = windows[np.arange(n)[:, None, None], places]
            by_filter.append(np.einsum("nf,nfws->wsf", own, self.vectors[codes], optimize=True))
            np.add.at(by_byte, codes, np.einsum("nf,wsf->nfws", own, f, optimize=True))
            start += f.shape[2]
        return [by_byte, *by_filter, back.sum(axis=0), active.T @ slope, slope.sum(axis=0)]


class Training:
    """Fits a network by Adam, window by window; windows are cut short at random, as texts may be short."""

    def __init__(self, net: ByteNetwork, rng: np.random.Generator, batch: int = 64, rate: float = 0.004):
        self.net, self.rng, self.batch, self.rate = net, rng, batch, rate
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
        self.step = 0

    def learn(self, windows: np.ndarray, sizes: np.ndarray, target: np.ndarray, weights: np.ndarray) -> None:
        """Go over the windows once, in random order."""
        order = self.rng.permutation(len(windows))
        for i in range(0, len(order), self.batch):
            pick = order[i : i + self.batch]
            length = np.where(self.rng.random(len(pick)) < 0.5, self.rng.integers(12, WINDOW + 1, len(pick)), WINDOW)
            shown = np.where(np.arange(WINDOW) < np.minimum(length, sizes[pick])[:, None], windows[pick], 0).astype(np.uint8)
            self.step += 1
            for p, (m, v), g in zip(self.net.parameters(), self.moments, self.net.gradients(shown, target[pick], weights[pick]), strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.999**self.step)) + 1e-8)


def language_weights(windows: np.ndarray) -> np.ndarray:
    """What a window of each language weighs, from their numbers of windows: rare languages count as much as common ones."""
    return (windows.sum() / len(windows) / windows).astype(np.float32)


def train(texts: list[bytes], labels: list[str], epochs: int = 6, seed: int = 7) -> ByteNetwork:
    """Fit a network to texts that are all at hand."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    net = ByteNetwork.start(languages, rng)
    windows, owner, sizes = windows_of(texts)
    target = np.array([languages.index(x) for x in labels])[owner]
    weights = language_weights(np.bincount(target, minlength=len(languages)))[target]
    training = Training(net, rng)
    for _ in range(epochs):
        training.learn(windows, sizes, target, weights)
    return net


def _train_copy(net: ByteNetwork, weights: np.ndarray, turn: int, turns: int):
    """Train a copy of ``net`` on every ``turns``-th window of a task's texts: its parameters times its windows, and these."""
    place = {lang: i for i, lang in enumerate(net.languages)}

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training, seen = Training(net, np.random.default_rng([turn, TaskContext.get().partitionId()])), 0
        for part in (part for batch in batches for part in parts_by_bytes(batch, 1)):
            windows, owner, sizes = windows_of([t.encode() for t in part[1].to_pylist()])
            target = np.array([place[x] for x in part[0].to_pylist()])[owner]
            own = np.arange((turn - seen) % turns, len(windows), turns)
            training.learn(windows[own], sizes[own], target[own], weights[target[own]])
            seen += len(windows)
        learned = len(range(turn, seen, turns))
        if learned:
            # whole numbers, so that their sum doesn't depend on the order of tasks
            values = np.rint(np.concatenate([p.ravel() for p in net.parameters()]).astype(np.float64) * FINE).astype(np.int64) * learned
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values) + 1)), pa.array(np.append(values, learned))], names=["place", "total"])

    return copy


def fit_all(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rounds: int = 6) -> ByteNetwork | None:
    """Train on all labelled texts, each from its first to its last byte; None when there are none.

    Texts are dealt out at random. In each round every task trains a copy of the network,
    and the mean of all copies, weighted by the windows they have seen, starts the next
    round. Every round goes over all windows if they are few, else each window has its turn
    in one of the rounds.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text")).where(F.col("lang").isNotNull() & has_letter("text"))
    with stored_meanwhile(rows.repartition(F.xxhash64("text", F.monotonically_increasing_id())), "labelled-texts") as dealt:
        sizes = dealt.groupBy("lang").agg(F.sum(F.ceil(F.octet_length("text") / WINDOW)).alias("windows")).orderBy("lang").collect()
        if not sizes:
            return None
        windows = np.array([r.windows for r in sizes], np.int64)
        net = ByteNetwork.start([r.lang for r in sizes], np.random.default_rng(7))
        turns = rounds if windows.sum() > MANY_WINDOWS else 1
        for turn in range(rounds):
            copies = dealt.mapInArrow(_train_copy(net, language_weights(windows), turn % turns, turns), "place long, total long")
            *totals, learned = (r.total for r in copies.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect())
            mean, start = np.array(totals) / learned / FINE, 0
            for p in net.parameters():
                p[...] = mean[start : start + p.size].reshape(p.shape)
                start += p.size
        return net


def labelled_sample(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 500, chars: int = 1024) -> DataFrame:
    """At most ``per_language`` excerpts of each language, ``text, lang``, from the texts with the least hashes.

    Rows without text or language don't count, and copies of a text count once. How many
    texts a language has tells below which hash enough of them lie; no other row is
    shuffled, so a common language doesn't burden one task.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang")).where("text rlike '\\\\p{L}' and lang is not null")
    rows = rows.withColumn("pick", F.shiftrightunsigned(F.xxhash64("text"), 11))
    texts = {r.lang: r.texts for r in rows.groupBy("lang").agg(F.approx_count_distinct("pick").alias("texts")).collect()}
    # twice as many as needed, as the number of texts is an estimate and chance decides on those below the bound
    most = [(lang, int(min(1.0, (2 * per_language + 50) / max(n, 1)) * 2**53)) for lang, n in texts.items()]
    bound = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(least)) for lang, least in most)) if most else F.lit(0)
    rows = rows.where(F.col("pick") <= bound).dropDuplicates(["lang", "pick"])
    start = F.lit(1) + F.pmod("pick", F.greatest(F.length("text") - chars, F.lit(1)))
    excerpts = rows.select("lang", "pick", F.substr("text", start.cast("int"), F.lit(chars)).alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "text"))
    return excerpts.withColumn("rank", rank).where(F.col("rank") <= per_language).select("text", "lang")


def fit(sample: DataFrame) -> ByteNetwork | None:
    """Train on a bounded sample with columns ``text, lang``; None when it has no rows."""
    rows = sorted((r.lang, r.text) for r in sample.collect())
    return train([t.encode() for _, t in rows], [lang for lang, _ in rows]) if rows else None


def language_column(net: ByteNetwork):
    """A column function from text to ``struct<lang_pred, score>``: the mean over the text's windows by their bytes."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(net.languages, dtype=object)
        for texts in (part for batch in batches for part in texts_by_bytes(batch)):
            windows, owner, sizes = windows_of([t.encode() for t in texts])
            shares = net.predict(windows) * sizes[:, None]
            totals = np.zeros((len(texts), len(names)))
            np.add.at(totals, owner, shares)
            totals /= totals.sum(axis=1, keepdims=True)
            found = [pa.array(names[totals.argmax(axis=1)], pa.string()), pa.array(totals.max(axis=1).clip(0, 1), pa.float64())]
            yield pa.StructArray.from_arrays(found, names=["lang_pred", "score"])

    return predict


def has_letter(text_col: str) -> Column:
    """Whether a text has a letter of any script; a NULL text has none."""
    return text_or_empty(text_col).rlike(r"\p{L}")


def identify(docs: DataFrame, net: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; ``und`` with score 0 for texts without a letter.

    Without a network (no labelled text existed) every row is ``und``.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("body"))
    if net is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = rows.select("doc_id", has_letter("body").alias("has_letter"), language_column(net)("body").alias("found"))
    return rows.select(
        "doc_id",
        F.when(F.col("has_letter"), F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("found.score")).otherwise(0.0).alias("score"),
    )


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept out of training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of all documents, learned from those that aren't held out."""
    docs = read_documents(spark, source_dir)
    net = fit(labelled_sample(docs.where(~held_out())))
    flags = docs.withColumn("doc_id", F.struct("doc_id", held_out().alias("held_out")))
    return identify(flags, net).select("doc_id.doc_id", "doc_id.held_out", "lang_pred", "score")
