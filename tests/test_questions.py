"""Date phrases, keyword flags, the JSON context and prompts."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from stockpulse.operators import questions
from stockpulse.plans import jobs

ASKED = dt.date(2024, 7, 10)

# Chat questions made up for the test.
PHRASES = [
    ("오늘 입고 현황", "day", "2024-07-10", "2024-07-10"),
    ("TODAY 현황", "day", "2024-07-10", "2024-07-10"),
    ("어제 배송 몇 건", "day", "2024-07-09", "2024-07-09"),
    ("일주일 재고 추이", "week", "2024-07-04", "2024-07-10"),
    ("6월 1일부터 8월 15일까지 출고", "range", "2024-06-01", "2024-08-15"),
    ("6월 1일에서~8월 15일 출고", "range", "2024-06-01", "2024-08-15"),
    ("6월 1일~15일 입고", "range", "2024-06-01", "2024-06-15"),
    ("6월 1일부터 15일까지 입고", "range", "2024-06-01", "2024-06-15"),
    ("6/1~6/30 현황", "range", "2024-06-01", "2024-06-30"),
    ("2월 재고", "range", "2024-02-01", "2024-02-29"),
    ("2023년 2월 재고", "range", "2023-02-01", "2023-02-28"),
    ("6월 7일 출고", "day", "2024-06-07", "2024-06-07"),
    ("2024-6-1 입고", "day", "2024-06-01", "2024-06-01"),
    ("06/01 입고", "day", "2024-06-01", "2024-06-01"),
    ("최근 7일 출고", "week", "2024-07-04", "2024-07-10"),
    ("2월 30일 출고", "invalid", None, None),
    ("13월 재고", "invalid", None, None),
    ("2024/06/01 입고", "invalid", None, None),
    ("재고　현황", "day", "2024-07-10", "2024-07-10"),
    ("6월　1일 ~ 7월 2일 출고", "range", "2024-06-01", "2024-07-02"),
    ("6월 1일에서 15일까지 출고", "range", "2024-06-01", "2024-06-15"),
    ("2023년 12월 1일-12월 31일 입고", "range", "2023-12-01", "2023-12-31"),
    ("6월 1일부터 8월 재고", "day", "2024-06-01", "2024-06-01"),
    ("6월 20일~31일 입고", "invalid", None, None),
    ("2/29 입고 확인", "day", "2024-02-29", "2024-02-29"),
    ("17일 출고", "day", "2024-07-10", "2024-07-10"),
    ("this WEEK 6/1 현황", "week", "2024-07-04", "2024-07-10"),
]


def test_question_periods(spark):
    rows = [(i, t, ASKED) for i, (t, *_rest) in enumerate(PHRASES)]
    q = spark.createDataFrame(rows, "question_id bigint, text string, asked_on date")
    got = {r.question_id: r for r in questions.question_periods(q).collect()}
    for i, (text, kind, start, end) in enumerate(PHRASES):
        r = got[i]
        assert r.kind == kind, text
        assert (str(r.start_date) if r.start_date else None) == start, text
        assert (str(r.end_date) if r.end_date else None) == end, text


def test_a_phrase_without_a_year_means_the_year_asked_or_the_one_given(spark):
    # Chat questions made up for the test.
    rows = [(1, "2월 재고", dt.date(2023, 3, 1)), (2, "2024년 2월 재고", dt.date(2023, 3, 1)), (3, "2/29 입고", dt.date(2023, 3, 1))]
    q = spark.createDataFrame(rows, "question_id bigint, text string, asked_on date")
    asked = {r.question_id: (r.kind, str(r.end_date), r.description) for r in questions.question_periods(q).collect()}
    assert asked == {1: ("range", "2023-02-28", "2023년 2월 전체"), 2: ("range", "2024-02-29", "2024년 2월 전체"), 3: ("invalid", "None", "2/29")}
    fixed = {r.question_id: str(r.end_date) for r in questions.question_periods(q, default_year=2024).collect()}
    assert fixed == {1: "2024-02-29", 2: "2024-02-29", 3: "2024-02-29"}


def test_reversed_range_is_kept_and_matches_nothing(spark):
    q = spark.createDataFrame([(1, "8월 15일부터 6월 1일까지 출고", ASKED)], "question_id bigint, text string, asked_on date")
    r = questions.question_periods(q).collect()[0]
    assert r.kind == "range" and r.start_date > r.end_date


def test_flags_plain_substrings(spark):
    # Made-up chat messages.
    q = spark.createDataFrame(
        [(1, "입고 알려줘"), (2, "입 고 알려줘"), (3, "inbound please"), (4, "재고확인")], "question_id bigint, text string"
    )
    got = {r.question_id: r.is_warehouse for r in questions.flag_warehouse_questions(q).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True}


@pytest.fixture(scope="module")
def context(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return folder, {r.period_id: json.loads(r.context) for r in jobs.period_context(spark, folder).collect()}


def test_context_agrees_with_summaries(spark, context):
    folder, ctx = context
    inb = {r.period_id: r for r in jobs.inbound_summary(spark, folder).collect()}
    out = {r.period_id: r for r in jobs.outbound_summary(spark, folder).collect()}
    per = {r.period_id: r for r in jobs.report_periods(spark, folder).collect()}
    for pid, doc in ctx.items():
        assert set(doc) == {
            "query_description", "query_date", "target_date", "inbound", "inventory", "outbound", "data_summary_note",
        }
        assert doc["inbound"]["total_records"] == inb[pid].total_records
        assert doc["inbound"]["unique_containers"] == inb[pid].unique_containers
        assert doc["outbound"]["total_box_qty"] == out[pid].total_box_qty
        limit = 5 if doc["inbound"]["total_records"] > 10000 else 10
        assert len(doc["inbound"]["top_skus"]) <= limit
        p = per[pid]
        if p.kind == "week":
            assert doc["query_date"] == doc["target_date"] == "week"
        if p.kind == "day":
            assert doc["target_date"] == str(p.start_date)
        if p.kind == "invalid":
            assert doc["query_date"] == "invalid" and doc["inbound"]["total_records"] == 0
        assert doc["inventory"]["columns"][:2] == ["sku_code", "snapshot_month"]
        assert len(doc["inventory"]["sample_data"]) == 5


def test_prompts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = jobs.grounded_prompts(spark, folder).collect()
    ctx_of = {}
    texts = {r.question_id: r.text for r in jobs.question_log(spark, folder).collect()}
    for r in got:
        if not r.is_warehouse:
            assert r.prompt == texts[r.question_id] and r.period_id is None
        else:
            assert texts[r.question_id] in r.prompt and "SKU" in r.prompt
            ctx_of.setdefault(r.period_id, set()).add(r.prompt.split("Records:\n", 1)[1].split("\n\nSummarise", 1)[0])
    assert all(len(v) == 1 for v in ctx_of.values())


def _pandas_context(folder: str) -> dict:
    """Every period's context document rebuilt with pandas from the stated rules."""
    import math

    import pandas as pd

    def typed(name):
        df = pd.read_parquet(f"{folder}/{name}.parquet")
        ok = df.date.str.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2}(\.\d+)?)?)?").fillna(False)
        df = df[ok].copy()
        df["date"] = pd.to_datetime(df.date.str[:10], errors="coerce").dt.date
        return df[df.date.notna()]

    inb, outb = typed("inbound"), typed("outbound")
    inv = pd.read_parquet(f"{folder}/inventory.parquet")
    per = pd.read_parquet(f"{folder}/report_periods.parquet")

    def clean(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        return v.item() if hasattr(v, "item") else v

    def section(df, qty, order, counts):
        n = len(df)
        top = df[df.sku_code.notna()].groupby("sku_code")[qty].sum(min_count=0).fillna(0).reset_index()
        top = top.sort_values([qty, "sku_code"], ascending=[False, True]).head(5 if n > 10000 else 10)
        samp = df.sort_values(order, na_position="first", kind="mergesort").head(3 if n > 10000 else 5)
        out = dict(counts(df))
        out["top_skus"] = {str(int(k)): float(v) for k, v in zip(top.sku_code, top[qty])}
        out["sample_data"] = [
            {c: str(v) if c == "date" else clean(v) for c, v in zip(samp.columns, r)} for r in samp.itertuples(index=False)
        ]
        return out

    def inb_counts(df):
        return {"total_records": len(df), "total_quantity": int(df.in_qty.sum()) if len(df) else 0,
                "unique_skus": int(df.sku_code.nunique()), "unique_containers": int(df.in_cntr.nunique())}

    def out_counts(df):
        return {"total_records": len(df), "total_box_qty": int(df.box_qty.sum()) if len(df) else 0,
                "total_ea_qty": int(df.ea_qty.sum()) if len(df) else 0,
                "unique_skus": int(df.sku_code.nunique()), "unique_channels": int(df.channel.nunique())}

    first5 = inv.sort_values(["sku_code", "snapshot_month"], kind="mergesort").head(5)
    inventory = {"total_skus": len(inv), "columns": list(inv.columns),
                 "sample_data": [{c: clean(v) for c, v in zip(inv.columns, row)} for row in first5.itertuples(index=False)]}
    docs = {}
    for p in per.itertuples():
        usable = p.kind in ("day", "range", "week") and p.start_date is not None and p.end_date is not None and p.start_date <= p.end_date
        mi = inb[(inb.date >= p.start_date) & (inb.date <= p.end_date)] if usable else inb.iloc[0:0]
        mo = outb[(outb.date >= p.start_date) & (outb.date <= p.end_date)] if usable else outb.iloc[0:0]
        s, e = (str(p.start_date) if p.start_date else None), (str(p.end_date) if p.end_date else None)
        # A range with a missing end has no target text.
        span = f"{s} ~ {e}" if s and e else None
        head = {"range": (p.description, p.description, span), "day": (s, s, s), "week": ("week",) * 3}.get(
            p.kind, (p.description, "invalid", "invalid"))
        total = len(mi) + len(mo)
        docs[p.period_id] = {
            "query_description": head[0], "query_date": head[1], "target_date": head[2],
            "inbound": section(mi, "in_qty", ["date", "in_cntr", "sku_code", "in_qty"], inb_counts),
            "inventory": inventory,
            "outbound": section(mo, "box_qty", ["date", "sku_code", "channel", "box_qty", "ea_qty"], out_counts),
            "data_summary_note": "" if total <= 20000 else f"데이터가 많아 ({total:,}건) 통계 요약과 상위 항목만 제공합니다. 샘플 데이터는 축소되었습니다.",
        }
    return docs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_context_matches_pandas(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {r.period_id: json.loads(r.context) for r in jobs.period_context(spark, folder).collect()}
    exp = _pandas_context(folder)
    assert set(got) == set(exp)
    for pid in exp:
        assert got[pid] == exp[pid], pid


def test_a_question_is_read_once_for_its_period(spark):
    # A chat question made up for the test.
    q = spark.createDataFrame([(1, "6월 1일~15일 입고", ASKED)], "question_id bigint, text string, asked_on date")
    plan = questions.question_periods(q)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") < 40


def test_documents_travel_once_per_period(spark, data_root):
    folder = f"{data_root}/sf0.01"
    plan = jobs.grounded_prompts(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    last_join = next(line for line in plan.splitlines() if " Join " in line)
    assert "period_id" in last_join and "question_id" not in last_join


def _one_sketch_a_day(spark, n: int):
    return spark.range(1, n + 1).groupBy(F.col("id").cast("int").alias("day")).agg(F.hll_sketch_agg("id").alias("sketch"))
