"""The largest sums over spans of days, against sums added up one by one."""

from fractions import Fraction

import numpy as np
import pandas as pd

from stockpulse.operators import span_tops


def test_block_tops_match_brute_force_over_several_pieces(monkeypatch):
    monkeypatch.setattr(span_tops, "KEYS", 7)
    monkeypatch.setattr(span_tops, "SPANS", 5)
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"day": rng.integers(1, 31, 600), "key": rng.integers(100, 140, 600), "value": rng.integers(-40, 60, 600) / 10})
    rows = rows.groupby(["day", "key"], as_index=False)["value"].first()
    first = rng.integers(1, 31, 40)
    spans = pd.DataFrame({"first": first, "last": np.minimum(first + rng.choice([0, 1, 6, 29], 40), 30)}).drop_duplicates()
    got = span_tops.block_tops(rows, spans, 4)
    found = {span: list(zip(part["key"], part["value"].round(6))) for span, part in got.groupby(["first", "last"])}
    for s, e in spans.itertuples(index=False):
        sums: dict[int, Fraction] = {}
        for d, k, v in rows.itertuples(index=False):
            if s <= d <= e:
                sums[k] = sums.get(k, Fraction(0)) + Fraction(str(v))
        expected = sorted(sums.items(), key=lambda kv: (-kv[1], kv[0]))[:4]
        assert found.get((s, e), []) == [(k, float(v)) for k, v in expected]


def test_unbounded_and_undefined_values_stay_in_their_spans():
    rows = pd.DataFrame({"day": [1, 1, 2, 2, 3], "key": [5, 6, 5, 7, 5], "value": [1.0, np.nan, np.inf, 2.0, 4.0]})
    spans = pd.DataFrame({"first": [1, 2, 3], "last": [1, 2, 3]})
    got = span_tops.block_tops(rows, spans, 2).sort_values(["first"], kind="stable")
    assert [str(x) for x in got["value"]] == ["nan", "1.0", "inf", "2.0", "4.0"] and list(got["key"]) == [6, 5, 5, 7, 5]


def test_sums_that_are_equal_as_decimals_tie(spark):
    rows = spark.createDataFrame([(1, 2, 0.1), (2, 2, 0.2), (1, 1, 0.3), (3, 3, 9.0)], "day int, key long, value double")
    spans = spark.createDataFrame([(1, 2), (3, 3)], "first int, last int")
    got = span_tops.top_sums(rows, spans, 2).orderBy("first", "rank").collect()
    assert [(r["first"], r["rank"], r["key"], r["value"]) for r in got] == [(1, 1, 1, 0.3), (1, 2, 2, 0.3), (3, 1, 3, 9.0)]


def test_each_span_counts_its_keys_over_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(span_tops, "ROWS", 50)
    # Every key has three rows on its day.
    rows = spark.range(300).selectExpr("cast(1 + id % 2 as int) day", "id % 100 key", "cast(id % 100 as double) value")
    spans = spark.createDataFrame([(1, 1), (1, 2), (2, 2)], "first int, last int")
    got = span_tops.top_sums(rows, spans, 1, size=150_000).orderBy("first", "last").collect()
    assert [(r["first"], r["last"], r["key"], r["value"], r["keys"]) for r in got] == [(1, 1, 98, 294.0, 50), (1, 2, 99, 297.0, 100), (2, 2, 99, 297.0, 50)]
