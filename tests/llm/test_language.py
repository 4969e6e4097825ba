from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from candlelake.llm import language
from tests.llm.rows import by_id, documents


def test_held_out_accuracy_and_short_texts(spark, sf_medium):
    got = language.languages(spark, sf_medium).collect()
    truth = {r.doc_id: r for r in spark.read.parquet(f"{sf_medium}/documents.parquet").collect()}
    tested = [r for r in got if r.held_out and r.lang_pred != "und"]
    right = sum(truth[r.doc_id].lang == r.lang_pred for r in tested)
    assert len(got) == len(truth) and len(tested) > 150 and right >= 0.97 * len(tested)
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    net = language.train([b"aba ab " * 30, b"xyx xy " * 30] * 20, ["one", "two"] * 20)
    texts = ["ab aba", None, "", "123 $$", "xy xyx " * 20_000]
    got = by_id(language.identify(documents(spark, texts), net))
    assert [got[i].lang_pred for i in range(5)] == ["one", "und", "und", "und", "two"]
    assert language.identify(documents(spark, []), net).count() == 0
    assert language.fit(language.labelled_sample(documents(spark, texts))) is None  # no row has a language
    assert {r.lang_pred for r in language.identify(documents(spark, texts), None).collect()} == {"und"}


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    net = language.ByteNetwork.start(["a", "b", "c"], rng)
    for name in ("vectors", "biases", "dense", "dense_bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    net.filters = {w: f.astype(np.float64) for w, f in net.filters.items()}
    windows, labels = rng.integers(0, 256, (5, 40)).astype(np.uint8), np.array([0, 1, 2, 0, 1])
    slopes = net.gradients(windows, labels, np.ones(5))

    def loss():
        net.__dict__.pop("_tables", None)
        return -np.log(net.predict(windows)[np.arange(5), labels]).mean()

    for p, g in zip(net.parameters(), slopes, strict=True):
        spot = np.unravel_index(np.abs(g).argmax(), g.shape)
        before = p[spot]
        p[spot] = before + 1e-6
        up = loss()
        p[spot] = before - 1e-6
        assert abs((up - loss()) / 2e-6 - g[spot]) < 1e-4
        p[spot] = before


def test_training_reaches_every_window_of_every_text(monkeypatch):
    texts = ["a" * 700, "b" * 256, "c", "d" * 300, "e" * 5000]
    seen = Counter()
    monkeypatch.setattr(language.Training, "learn", lambda self, windows, *_: seen.update(windows[:, 0].tolist()))
    monkeypatch.setattr(language, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    net = language.ByteNetwork.start(["one"], np.random.default_rng(1))
    rows = [pa.RecordBatch.from_arrays([pa.array(["one"]), pa.array([t])], names=["lang", "text"]) for t in texts]
    learned = [list(language._train_copy(net, np.ones(1, np.float32), turn, 6)(iter(rows))) for turn in range(6)]
    assert {chr(k): n for k, n in seen.items()} == {"a": 3, "b": 1, "c": 1, "d": 2, "e": 20}
    assert sum(batch["total"][-1].as_py() for turn in learned for batch in turn) == 27


def test_copies_trained_apart_make_one_network(spark):
    rows = [(f"aba ab {i} " * 30, "one") for i in range(60)] + [(f"xyx xy {i} " * 30, "two") for i in range(60)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4, "lang")
    net = language.fit_all(docs)
    got = by_id(language.identify(documents(spark, ["ab aba ab aba", "xy xyx xy xyx"]), net))
    assert [got[i].lang_pred for i in range(2)] == ["one", "two"]
    assert language.fit_all(docs.where("lang is null")) is None
