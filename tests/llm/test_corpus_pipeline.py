import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlelake.llm.common import in_places, stored
from candlelake.session import checkpoint_root
from tests.llm.rows import documents


def test_each_stage_drops_its_own_cases(spark, tmp_path):
    item = "what is the capital of the land beyond the second river in the north"
    prose = " ".join(f"word{i}" for i in range(80))
    other = "a clean text about rivers and roads that nobody else has written so far"
    texts = [prose, prose, prose.replace("word40", "changed"), "123 456 ...", f"intro {item} outro", other, None]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents(spark, texts, lang="en").write.parquet(f"{tmp_path}/documents.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert sorted(docs.columns) == sorted(documents(spark, []).columns), name
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[0, 1, 2, 4, 5], [0, 2, 4, 5], [0, 4, 5], [0, 5]]


def test_unlabelled_documents_stay_if_they_have_a_letter(spark, tmp_path):
    docs = documents(spark, ["a text about rivers", "123 456 ...", None, "река"], lang=None)
    assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, docs, str(tmp_path)).collect()) == [0, 3]


def test_missing_languages_are_filled_in(spark, tmp_path):
    rows = [(i, f"the house of the {w} and the road", "en") for i, w in enumerate("abcdefghijklmnop")]
    rows += [(20 + i, f"das Haus und die {w} mit dem Weg", "de") for i, w in enumerate("abcdefghijklmnop")]
    rows += [(50, "the house and the river of the road", None), (51, "das Haus mit dem Weg und die Tür", None), (52, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, str(tmp_path)).collect()}
    assert len(got) == 34 and (got[50], got[51]) == ("en", "de")


def test_rows_without_an_id_or_with_a_common_one_are_judged_alone(spark, tmp_path):
    item = "what is the capital of the land beyond the second river in the north"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    prose = " ".join(f"word{i}" for i in range(80))
    clean = [f"clean text number {w} about rivers and roads" for w in ("one", "two", "three")]
    rows = [(1, clean[0]), (1, prose), (1, prose), (None, prose), (None, clean[1]), (2, item), (2, clean[2]), (None, f"so {item}"), (3, prose + " more")]
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' lang", "'x' row").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text", "row").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted([(1, clean[0]), (1, prose), (0, clean[1]), (2, clean[2])])


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_whole_run(spark, sf_small):
    kept = corpus_pipeline.run(spark, sf_small).collect()
    assert kept and all(r.n_tokens > 0 for r in kept)


def test_every_labelled_text_counts(spark, tmp_path):
    common = [(i, f"the house of the {i} and the road by the river", "en") for i in range(700)]
    rare = [(1000 + i, f"{i} das Haus und der Weg mit dem Fluss", "de") for i in range(700)]
    odd = [(2000, "zq xj qz jx", "en"), (2001, "ß", "en")]
    docs = spark.createDataFrame(common + rare + odd, "doc_id long, text string, lang string")
    got = {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, str(tmp_path)).collect()}
    assert got == {r[0] for r in common + rare + odd}  # no labelled text is less certain than the least certain one


def test_language_stage_leaves_no_copy_of_the_texts(spark, tmp_path):
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    docs = documents(spark, ["the house and the road", "the river", "12 34"], lang="en")
    assert corpus_pipeline.identify_language(spark, docs, str(tmp_path)).count() == 2
    assert set(os.listdir(folder)) == before


@pytest.mark.parametrize("inside", [True, False])
def test_rows_are_found_by_their_places(spark, inside):
    marked = {0, 1, 7, 8, 9, 32767, 32768, 32769, 70_000, 1 << 33, (1 << 33) + 5}
    places = sorted({p + d for p in marked for d in (0, 1, 2, 8) if p + d >= 0} | {200_000})
    rows = spark.createDataFrame([(p, "x") for p in places], "id long, bits string")
    found = in_places(rows, F.col("id"), spark.createDataFrame([(p,) for p in marked], "id long"), inside)
    assert sorted(map(tuple, found.collect())) == [(p, "x") for p in places if (p in marked) == inside]
