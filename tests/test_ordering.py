"""Distributed ranks, running sums and exact quantiles against pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vendorlens.functions.ordering import exact_quantiles, in_ranges, top_k, with_rank_and_running


def frame(spark, values, groups=None):
    rows = [(i, float(v) if v is not None else None, (groups[i] if groups else "g"))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id bigint, v double, g string")


def test_rank_and_running_sum_match_pandas(spark):
    rng = np.random.default_rng(7)
    # Ties, a value repeated on a third of the rows, and a few nulls.
    values = list(rng.integers(0, 50, 300).astype(float)) + [7.0] * 150 + [None] * 5
    df = frame(spark, values)
    out = with_rank_and_running(df, [("v", False), ("id", True)], {"run": "v"}, ranges=16)
    got = out.toPandas().sort_values("rank")
    ref = df.toPandas().sort_values(["v", "id"], ascending=[False, True], na_position="last")
    assert list(got["rank"]) == list(range(1, len(values) + 1))
    assert list(got["id"]) == list(ref["id"])
    known = ref["v"].notna().values
    np.testing.assert_allclose(got["run"].values[known], ref["v"].cumsum().values[known],
                               rtol=1e-12)


def test_rank_restarts_per_group(spark):
    values = [5, 3, 3, 9, 1, 1, 2]
    groups = ["a", "a", "b", "b", "b", "a", "b"]
    out = with_rank_and_running(frame(spark, values, groups), [("v", True), ("id", True)],
                                {"run": "v"}, partition_by=["g"], ranges=3).toPandas()
    for g, part in out.groupby("g"):
        part = part.sort_values("rank")
        assert list(part["rank"]) == list(range(1, len(part) + 1))
        assert list(part["v"]) == sorted(part["v"])
        np.testing.assert_allclose(part["run"], part["v"].cumsum())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-20, 20), min_size=1, max_size=40),
       st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]))
def test_exact_quantile_matches_numpy(spark, values, p):
    got = exact_quantiles(frame(spark, values), "v", {"q": p}).first().q
    assert got == pytest.approx(float(np.quantile(np.array(values, dtype=float), p)), abs=1e-9)


def test_grouped_quantiles_and_empty_input(spark):
    df = frame(spark, [10, 20, 50, 80, 1, 2], ["x", "x", "x", "x", "y", "y"])
    got = {r.g: r.q for r in exact_quantiles(df, "v", {"q": 0.25}, ["g"]).collect()}
    assert got == {"x": pytest.approx(17.5), "y": pytest.approx(1.25)}
    empty = exact_quantiles(df.where("v > 1000"), "v", {"q": 0.5}).collect()
    assert len(empty) == 1 and empty[0].q is None


def test_top_k_ranks(spark):
    df = frame(spark, [3, 1, 4, 1, 5, 9, 2, 6])
    rows = top_k(df, 3, [("v", False), ("id", True)]).orderBy("rank").collect()
    assert [(r.rank, r.v) for r in rows] == [(1, 9.0), (2, 6.0), (3, 5.0)]


def test_results_survive_repartitioning(spark):
    df = frame(spark, list(range(100)))
    a = with_rank_and_running(df.repartition(7), [("v", True)], {"run": "v"}).toPandas()
    b = with_rank_and_running(df.coalesce(1), [("v", True)], {"run": "v"}).toPandas()
    pd.testing.assert_frame_equal(a.sort_values("id").reset_index(drop=True),
                                  b.sort_values("id").reset_index(drop=True))


def test_rows_tied_on_the_first_column_spread_over_ranges(spark):
    df = frame(spark, [0.0] * 900 + list(range(1, 101)))
    order = [("v", False), ("id", True)]
    tied = in_ranges(df, order, ranges=8).where("v = 0").groupBy("__range").count().collect()
    assert len(tied) >= 6 and max(r["count"] for r in tied) < 300
    ranked = with_rank_and_running(df, order, {"run": "v"}, ranges=8).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 1001))
    assert [r["id"] for r in ranked] == [*range(999, 899, -1), *range(900)]
