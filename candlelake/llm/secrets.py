"""Secret scans: known credential shapes and strings of high entropy.

All work is done by SQL expressions on each row: regular expressions find the
known shapes, and a fold over each candidate string keeps the character counts of
a sliding window and its Shannon entropy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import read_documents, text_or_empty

#: Kinds of known shapes in their order of listing: pattern, the group that counts, its least length.
SHAPES = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

#: A string with letters and digits that may be a key; shorter ones carry too little entropy to tell.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Least entropy in bits a character, by character class: the class's pattern and the bound for a window of 20.
#: About one in a hundred random strings of 20 characters of the class stays below its bound, fewer of longer ones.
CLASSES = (("^[0-9]+$", 99.0), ("^([0-9a-f-]+|[0-9A-F-]+)$", 2.9), ("^([a-z0-9_-]+|[A-Z0-9_-]+)$", 3.4), ("[a-z].*[A-Z]|[A-Z].*[a-z]", 3.64), ("", 3.9))
#: Strings that look random but are no secrets: placeholders, alphabets, UUIDs.
ALLOWED = (
    "(?i:example|placeholder|changeme|dummy|0123456789|abcdefghij"
    "|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$)"
)
#: A lower-case path counts only by its segments, and a segment of plain words and numbers not at all.
PATH = "^/?([a-z_-]+/)+[a-z0-9_-]*$"
SLUG = "^[a-z]*[0-9]*([_-][a-z]*[0-9]*)*$"

_BLOCK = 512


def find_spans(text: Column, pattern: str, group: int, least: int, kind: str, order: int) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start, order, end, kind, found>>``.

    Positions count code points, the end is exclusive. Matches whose ``group`` is
    shorter than ``least`` are found and then dropped. The pieces between matches
    give the positions; matches are folded in blocks so that a text with very many
    of them takes linear time.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    span = "struct<start:bigint,order:int,end:bigint,kind:string,found:string,part:string>"
    rows = F.arrays_zip(gaps.alias("gap"), found.alias("found"), parts.alias("part"))

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["gap"])
        end = start + F.coalesce(F.length(row["found"]), F.lit(0))
        new = F.struct(
            start.cast("bigint").alias("start"), F.lit(order).alias("order"), end.cast("bigint").alias("end"),
            F.lit(kind).alias("kind"), row["found"].alias("found"), row["part"].alias("part"),
        ).cast(span)
        return F.struct(end.cast("bigint").alias("at"), F.concat(state["spans"], F.array(new)).alias("spans"))

    def block(state: Column, first: Column) -> Column:
        empty = F.array().cast(f"array<{span}>")
        inner = F.aggregate(
            F.slice(state["rows"], first, F.lit(_BLOCK)), F.struct(state["at"].alias("at"), empty.alias("spans")), step
        )
        return F.struct(
            inner["at"].alias("at"), state["rows"].alias("rows"),
            F.concat(state["blocks"], F.array(inner["spans"])).alias("blocks"),
        )

    start = F.struct(
        F.lit(0).cast("bigint").alias("at"), rows.alias("rows"), F.array().cast(f"array<array<{span}>>").alias("blocks")
    )
    firsts = F.sequence(F.lit(1), F.size(gaps), F.lit(_BLOCK))
    spans = F.flatten(F.aggregate(firsts, start, block, lambda state: state["blocks"]))
    kept = F.filter(spans, lambda s: s["found"].isNotNull() & (F.length(s["part"]) >= least))
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast(f"array<{span}>"))


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy (bits a character) of any ``window`` consecutive ASCII characters.

    One pass: when a character enters or leaves, only its own count changes, and with
    it the sum of n * log2(n) that gives the entropy.
    """
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c))
    term = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def change(counts: Column, total: Column, code: Column, by: int) -> tuple[Column, Column]:
        n = F.get(counts, code)
        return F.transform(counts, lambda c, i: F.when(i == code, c + by).otherwise(c)), total + term(n + by) - term(n)

    def slide(state: Column, i: Column) -> Column:
        counts, total = change(state["counts"], state["total"], F.get(state["codes"], i), 1)
        entered = F.struct(counts.alias("counts"), total.alias("total"))
        # the character that leaves; while the window fills, none does
        gone = F.when(i >= window, F.get(state["codes"], i - window))
        return F.aggregate(
            F.array(entered), F.struct(state["codes"].alias("codes"), state["counts"].alias("counts"), state["total"].alias("total"), state["best"].alias("best")),
            lambda old, new: _left(old, new, gone, i, change, window),
        )

    start = F.struct(
        codes.alias("codes"), F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
    )
    return F.aggregate(F.sequence(F.lit(0), F.length(text) - 1), start, slide, lambda s: s["best"])


def _left(old, new, gone, i, change, window):
    counts, total = change(new["counts"], new["total"], gone, -1)
    counts = F.when(gone.isNull(), new["counts"]).otherwise(counts)
    total = F.when(gone.isNull(), new["total"]).otherwise(total)
    entropy = F.when(i >= window - 1, F.log2(F.lit(float(window))) - total / window).otherwise(F.lit(0.0))
    return F.struct(
        old["codes"].alias("codes"), counts.alias("counts"), total.alias("total"), F.greatest(old["best"], entropy).alias("best")
    )


def _random_looking(found: Column) -> Column:
    """Whether a candidate looks like a key, as a whole or in one segment of a path."""
    segments = F.filter(F.split(found, "/"), lambda s: (F.length(s) >= WINDOW) & ~s.rlike(SLUG))
    return F.exists(F.when(found.rlike(PATH), segments).otherwise(F.array_union(F.array(found), segments)), _key_like)


def _key_like(found: Column) -> Column:
    """Whether a string mixes letters and digits, is not allow-listed and reaches its class's entropy."""
    least = F.lit(CLASSES[-1][1])
    for pattern, bound in reversed(CLASSES[:-1]):
        least = F.when(found.rlike(pattern), F.lit(bound)).otherwise(least)
    plain = ~found.rlike("[0-9]") | ~found.rlike("[A-Za-z]") | found.rlike(ALLOWED)
    return F.when(plain, F.lit(False)).otherwise(peak_entropy(found) >= least)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, known, random``: spans of known shapes and of random-looking strings, by start.

    A NULL or empty text has empty arrays. Rows are independent of one another.
    """
    text = F.col("body")
    known = [find_spans(text, *shape, kind, order) for order, (kind, shape) in enumerate(SHAPES.items())]
    random = find_spans(text, CANDIDATE, 0, WINDOW, "entropy", len(SHAPES))
    return (
        docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("body"))
        .select("doc_id", F.array_sort(F.concat(*known)).alias("known"), F.filter(random, lambda s: _random_looking(s["found"])).alias("random"))
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in all documents: counts by known shape, a digest of those spans, and every span."""
    found = scan_secrets(read_documents(spark, source_dir))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in SHAPES],
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )
