"""Log-probabilities of whole texts under an n-gram model of the corpus itself.

The model is a weighted automaton. A state is a run of words that the training texts
contain. It has an arc for each word seen after it; for any other word a failure arc
leads, at a cost, to the state without the first word. Reading a text from left to
right follows the arcs and adds up their weights.

The model grows with the corpus and fits no single machine. So texts are dealt out in
shards of bounded size, and each shard gets only that part of the automaton which its
texts can reach: every shard asks for the counts of its own n-grams, and each range of
n-gram hashes is summed up in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import parts_by_bytes, read_documents, stored, text_or_empty
from candlelake.llm.words import WordHasher, runs

_U = np.uint64
END = _U(0x5851F42D4C957F2D)  # the token that closes every text
SHARD_BYTES = 4 << 20  # of text; counting a shard's n-grams takes some fifty times as much memory
RANGE_KEYS = 1 << 21  # n-grams that one range of hashes holds on average
PIECE = 256  # words that the automaton reads in a row; longer texts are read in pieces side by side


def pack(numbers: np.ndarray) -> bytes:
    """The bytes of equal weight side by side, which compress well in sorted or small numbers."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(packed, np.uint8).reshape(size, -1).T.copy().view(kind).reshape(-1)


class Shard:
    """Some texts as word numbers, and their n-grams of every order with one place for each distinct one."""

    def __init__(self, lengths: np.ndarray, vocabulary: np.ndarray, words: np.ndarray, order: int):
        self.words, self.n_words = words, len(vocabulary)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        offset = np.arange(len(words)) - np.repeat(self.starts, lengths)
        ends = [np.flatnonzero(offset >= k) for k in range(order)]
        hashes = [runs(vocabulary[words], k + 1)[at - k] for k, at in enumerate(ends)]
        # the lowest bit tells single words from longer n-grams
        hashes = [h | _U(1) if k == 0 else h & ~_U(1) for k, h in enumerate(hashes)]
        self.keys, found = np.unique(np.concatenate(hashes), return_inverse=True)
        #: by order, the place in ``keys`` of the n-gram that ends at each word; -1 where the text is too short
        self.places = np.full((order, len(words)), -1, np.int64)
        for k, part in enumerate(np.split(found, np.cumsum([len(h) for h in hashes])[:-1])):
            self.places[k, ends[k]] = part

    def counts(self, training: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs in the texts marked as ``training``."""
        places = self.places[:, np.repeat(training, self.ends - self.starts)]
        return np.bincount(places[places >= 0], minlength=len(self.keys))


class BackoffAutomaton:
    """The states and arcs that a shard's texts can reach, from the counts of its n-grams in all training texts.

    An n-gram's probability mixes its share among what follows its first words with the
    probability of the shorter n-gram, which weighs as much as ``prior`` occurrences.
    Single words have one occurrence added, and so has the class of all unknown words.
    """

    def __init__(self, shard: Shard, counts: np.ndarray, tokens: int, distinct: int, prior: float):
        order, n = len(shard.places), len(shard.keys)
        self.n_words, self.unknown = shard.n_words, -math.log10(tokens + distinct + 1)
        # state 0 has read nothing; the n-gram at place i leads to state i + 1
        self.failure, self.penalty = np.zeros(n + 1, np.int64), np.append(0, np.log10(prior / (counts + prior)))
        probability = np.zeros(n)
        arcs, weights, targets = [], [], []
        for k, places in enumerate(shard.places):
            last = np.full(n, -1)
            last[places[places >= 0]] = np.flatnonzero(places >= 0)  # some place where each n-gram ends
            seen = np.flatnonzero((last >= 0) & (counts > 0))
            last = last[seen]
            if k == 0:
                before, shorter = np.zeros(len(seen), np.int64), np.zeros(len(seen), np.int64)
                probability[seen] = (counts[seen] + 1) / (tokens + distinct + 1)
            else:
                before, shorter = shard.places[k - 1, last - 1] + 1, shard.places[k - 1, last] + 1
                probability[seen] = (counts[seen] + prior * probability[shorter - 1]) / (counts[before - 1] + prior)
            self.failure[seen + 1] = shorter
            arcs.append(before * self.n_words + shard.words[last])
            weights.append(np.log10(probability[seen]))
            targets.append(seen + 1 if k < order - 1 else shorter)
        codes = np.concatenate(arcs)
        by_code = np.argsort(codes)
        self.arcs = np.append(codes[by_code], -1)
        self.weights, self.targets = np.concatenate(weights)[by_code], np.concatenate(targets)[by_code]
        self.warm_up = order - 1  # words after which the state no longer depends on where reading began

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word in each of many states: the next states and the log-probabilities."""
        state, gain, todo = state.copy(), np.zeros(len(word)), np.arange(len(word))
        while len(todo):
            code = state[todo] * self.n_words + word[todo]
            arc = np.searchsorted(self.arcs[:-1], code)
            found = self.arcs[arc] == code
            arc, done, todo = arc[found], todo[found], todo[~found]
            gain[done] += self.weights[arc]
            state[done] = self.targets[arc]
            gain[todo] += np.where(state[todo] > 0, self.penalty[state[todo]], self.unknown)
            failed = todo[state[todo] > 0]
            state[failed] = self.failure[state[failed]]
            todo = failed
        return state, gain

    def scores(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log-probability of each text, all read from left to right side by side."""
        pieces = -(-(ends - starts) // PIECE)
        text = np.repeat(np.arange(len(starts)), pieces)
        begin = starts[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(begin + PIECE, ends[text]) - begin
        # a piece inside a text starts some words early, only to reach its state
        early = np.minimum(self.warm_up, begin - starts[text])
        order = np.argsort(-(length + early), kind="stable")
        text, begin, early, length = text[order], begin[order], early[order], (length + early)[order]
        state, total = np.zeros(len(text), np.int64), np.zeros(len(text))
        for step in range(length.max(initial=0)):
            active = np.searchsorted(-length, -step)
            state[:active], gain = self.step(state[:active], words[begin[:active] - early[:active] + step])
            total[:active] += np.where(step >= early[:active], gain, 0)
        return np.bincount(text, total, len(starts))


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of the texts in rows ``doc_id, training, body``."""
    hasher, first = WordHasher(lower=True), TaskContext.get().partitionId() << 32
    rows: list[pa.RecordBatch] = []
    texts: list[np.ndarray] = []
    size = 0

    def shard(number: int) -> pa.RecordBatch:
        vocabulary, words = np.unique(np.concatenate(texts), return_inverse=True)
        ids, training = (pa.concat_arrays([r[i] for r in rows]) for i in (0, 1))
        row = (first + number, ids.to_pylist(), training.to_pylist(), [len(t) for t in texts], len(words), pack(vocabulary), pack(words.astype(np.uint32)))
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary())
        names = ["shard", "doc_ids", "training", "lengths", "n_tokens", "vocabulary", "words"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

    number = 0
    for batch in batches:
        for part in parts_by_bytes(batch, 2):
            texts += [np.append(t, END) for found in hasher.batches(part[2].to_pylist()) for t in found]
            rows.append(part.select([0, 1]))
            size += part[2].nbytes
            if size >= SHARD_BYTES:
                yield shard(number)
                number, size = number + 1, 0
                rows.clear()
                texts.clear()
    if rows:
        yield shard(number)


def _requests(order: int, bits: int):
    """For each shard and range of hashes: the n-grams in order of their hash, and their counts in the shard."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                shard = Shard(np.array(row["lengths"]), unpack(row["vocabulary"], _U), unpack(row["words"], np.uint32), order)
                counts = shard.counts(np.array(row["training"])).astype(np.uint32)
                span = (shard.keys >> _U(64 - bits)).astype(np.int64) if bits else np.zeros(len(shard.keys), np.int64)
                cuts = [0, *(np.flatnonzero(np.diff(span)) + 1).tolist(), len(span)]
                parts = list(zip(cuts, cuts[1:], strict=False))
                columns = [
                    pa.array(span[cuts[:-1]]), pa.array([row["shard"]] * len(parts), pa.int64()),
                    pa.array([pack(shard.keys[a:b]) for a, b in parts], pa.binary()), pa.array([pack(counts[a:b]) for a, b in parts], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["span", "shard", "keys", "counts"])

    return ask


def _sum_up(asked: pa.Table) -> pa.Table:
    """Answers to all requests of one range: the counts summed over shards, and once the range's distinct words and tokens."""
    keys = [unpack(k, _U) for k in asked["keys"].to_pylist()]
    kinds, found = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpack(c, np.uint32) for c in asked["counts"].to_pylist()])
    totals = np.bincount(found, counts).astype(np.int64)
    words = totals[(kinds & _U(1)) == 1]
    once = np.zeros((2, len(keys)), np.int64)
    once[:, 0] = np.count_nonzero(words), words.sum()
    answers = [pack(t) for t in np.split(totals[found], np.cumsum([len(k) for k in keys])[:-1])]
    return pa.table({"span": asked["span"], "shard": asked["shard"], "totals": pa.array(answers, pa.binary()), "distinct": once[0], "tokens": once[1]})


def score_texts(
    docs: DataFrame, training: Column, order: int = 2, prior: float = 4.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    The model learns from all rows for which ``training`` is true. Words are what ASCII
    white space separates, with A-Z in lower case; one end token follows them, also in
    an empty or NULL text. ``score`` is the log10 probability of the whole text,
    ``base_score`` the same from single words alone, and ``n_known`` counts tokens that the
    training texts contain. Repeated rows count as often as they occur. Words and n-grams
    are told apart by 64-bit hashes.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), text_or_empty(text_col).alias("body"))
    dealt = rows.mapInArrow(_deal, "shard long, doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, n_tokens long, vocabulary binary, words binary")
    shards = stored(dealt, "model-shards")
    n_tokens = shards.agg(F.sum("n_tokens")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(n_tokens * order / RANGE_KEYS))) if n_tokens else 0
    asked = shards.mapInArrow(_requests(order, bits), "span long, shard long, keys binary, counts binary")
    answers = asked.groupBy("span").applyInArrow(_sum_up, "span long, shard long, totals binary, distinct long, tokens long")
    answers = stored(answers, "model-counts")
    distinct, tokens = (x or 0 for x in answers.agg(F.sum("distinct"), F.sum("tokens")).first())

    def score(shard_rows: pa.Table, counted: pa.Table) -> pa.Table:
        row = shard_rows.to_pylist()[0]
        shard = Shard(np.array(row["lengths"]), unpack(row["vocabulary"], _U), unpack(row["words"], np.uint32), order)
        counts = np.concatenate([unpack(t, np.int64) for t in counted.sort_by("span")["totals"].to_pylist()])
        single = counts[shard.places[0]]
        by_text = lambda values: np.add.reduceat(values, shard.starts)
        automaton = BackoffAutomaton(shard, counts, tokens, distinct, prior)
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": shard.ends - shard.starts,
            "n_known": by_text((single > 0).astype(np.int64)), "train_tokens": np.full(len(shard.starts), tokens),
            "base_score": by_text(np.log10((single + 1) / (tokens + distinct + 1))),
            "score": automaton.scores(shard.words, shard.starts, shard.ends),
        })

    both = shards.groupBy("shard").cogroup(answers.select("span", "shard", "totals").groupBy("shard"))
    return both.applyInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents scored by a model of six in seven of them, chosen by a checksum of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(read_documents(spark, source_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
