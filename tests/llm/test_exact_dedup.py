import hashlib

import pytest
from pyspark.sql import functions as F

from candlelake.llm.exact_dedup import copy_groups
from tests.llm.rows import by_id, documents

TEXTS = ["a b", None, "", "a b", "a  b", "A b", "é" * 50_000, "a b", "é" * 50_000]


@pytest.mark.parametrize("weak_hash", [False, True])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_match_brute_force(spark, keep, weak_hash):
    options = {"content_hash": lambda text: F.length(text)} if weak_hash else {}
    got = by_id(copy_groups(documents(spark, TEXTS), keep=keep, **options))
    for i, text in enumerate(TEXTS):
        same = [j for j, other in enumerate(TEXTS) if (other or "") == (text or "")]
        stays = min(same) if keep == "smallest" else max(same)
        assert tuple(got[i]) == (i, stays, len(same), i == stays, hashlib.sha256((text or "").encode()).hexdigest())


def test_empty_table_and_null_or_repeated_ids(spark):
    assert copy_groups(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "x"), (3, "x"), (3, "x"), (None, "y")], "doc_id long, text string")
    got = sorted(((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in copy_groups(rows).collect()), key=str)
    assert got == [("3", 3, 3, True), ("3", 3, 3, True), ("None", 3, 3, False), ("None", None, 1, True)]
