"""Property: last-write-wins upserts over any split and order of landings end in the full refresh."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlelake.operators import candles
from candlelake.operators.incremental import merge_latest_into_fact, read_fact_table
from candlelake.plans.pipeline import CandlePipeline
from tests.helpers import SYMBOLS, pair_map, raw_frames

D0 = datetime(2024, 1, 1)

landing = st.tuples(
    st.sampled_from(["binance_us", "coinbase", "kraken"]),
    st.integers(0, 5),  # candle hour
    st.integers(0, 4),  # landing hour
    st.integers(0, 3),  # batch number
    st.integers(1, 9),  # close
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(landing, min_size=3, max_size=25), seed=st.integers(0, 10_000), parts=st.integers(1, 4))
def test_any_split_and_order_ends_in_full_refresh(spark, tmp_path_factory, rows, seed, parts):
    made = []
    for venue, hour, landed, batch, close in rows:
        # a landing never happens before its candle starts; repeats of one batch carry the same values
        loaded = D0 + timedelta(hours=hour + landed, minutes=batch)
        made.append((venue, SYMBOLS[venue], "1h", D0 + timedelta(hours=hour), str(close), str(close), str(close),
                     str(close), "1", loaded, f"batch-{batch}-{hour}-{landed}-{close}"))
    rng = random.Random(seed)
    rng.shuffle(made)
    chunks = [made[i::parts] for i in range(parts)]
    pm = pair_map(spark)
    root = tmp_path_factory.mktemp("lww")
    fact_path = str(root / "fact")
    for i, chunk in enumerate(chunks):
        if not chunk:
            continue
        batch = CandlePipeline(raw_frames(spark, chunk), pm).fact()
        merge_latest_into_fact(spark, batch, fact_path, str(root / f"work-{i}"))
    got = read_fact_table(spark, fact_path).select(*candles.FACT_COLUMNS)
    want = CandlePipeline(raw_frames(spark, made), pm).fact()
    assert got.subtract(want).count() == 0 and want.subtract(got).count() == 0
    assert got.count() == want.count()
