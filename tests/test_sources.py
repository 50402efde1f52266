"""Readers and the question run: CSV with a byte-order mark, missing files, reruns."""

import json
import os
import tempfile

import pytest
from stockpulse.plans import batch, jobs
from stockpulse.sources.shipments import read_shipments
from stockpulse.sources.warehouse import load_inbound, load_inventory, load_outbound


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ledger_csv_with_bom_and_missing_files(spark):
    d = _tmp()
    path = os.path.join(d, "inbound.csv")
    # Made-up ledger rows for the test.
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write("date,sku_code,in_qty,in_cntr\n")
        f.write("2024-06-01,1000001,5,ABCD1234567\n")
        f.write("2024-06-01 13:05:00,1000002,-2,ABCD1234567\n")
        f.write("2024/06/02,1000003,1,ABCD7654321\n")  # an unreadable date
    loaded = load_inbound(spark, path)
    assert loaded.rows.columns == ["date", "sku_code", "in_qty", "in_cntr"]
    rows = sorted(loaded.rows.collect())
    assert [str(r.date) for r in rows] == ["2024-06-01", "2024-06-01"] and rows[1].in_qty == -2.0
    q = loaded.quarantine.collect()
    assert len(q) == 1 and q[0].reason == "unreadable date" and q[0].date == "2024/06/02"
    assert load_inbound(spark, os.path.join(d, "nope.csv")) is None
    assert load_outbound(spark, os.path.join(d, "nope.csv")) is None
    assert load_inventory(spark, os.path.join(d, "nope.csv")) is None


def test_shipments_need_required_columns(spark):
    d = _tmp()
    path = os.path.join(d, "shipment_202401.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("date\tsku_code\tdegr\n2024.01.01\t1\t냉장\n")
    with pytest.raises(ValueError):
        read_shipments(spark, path)
    with pytest.raises(ValueError):
        read_shipments(spark, os.path.join(d, "x.xlsx"))


def test_tab_separated_shipments_read_as_text(spark):
    d = _tmp()
    path = os.path.join(d, "shipment_202401.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("date\tsku_code\tdegr\tbox_qty\n2024.01.01\t1\t 냉장 \t 6 \n")
    df = read_shipments(spark, path)
    assert dict(df.dtypes)["box_qty"] == "string"


def test_question_run_rerun_adds_nothing(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = _tmp()
    args = (
        jobs.question_log(spark, folder),
        jobs.inbound_rows(spark, folder),
        jobs.inventory_rows(spark, folder),
        jobs.outbound_rows(spark, folder),
        out,
    )
    first = batch.question_answer_run(spark, *args).count()
    second = batch.question_answer_run(spark, *args)
    assert second.count() == first == jobs.question_log(spark, folder).count()
    assert second.select("question_id").distinct().count() == first


def test_parsers_stay_short(spark):
    """Each parser names its input once, so that its generated code stays small enough to be compiled."""
    from stockpulse.functions.text import parse_day, parse_decimal, strip_space

    # Made-up texts.
    texts = ["　2024.01.05\t", "2024-01-05 10:00:00", "2024.02.30", " 6 ", "-.5", "1,200", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_day("t").cast("string"), parse_decimal("t"), strip_space("t")).collect()
    assert [tuple(r) for r in got] == [
        ("2024-01-05", None, "2024.01.05"), ("2024-01-05", None, texts[1]), (None, None, texts[2]), (None, 6.0, "6"),
        (None, -0.5, "-.5"), (None, None, "1,200"), (None, None, ""), (None, None, None)]
    for parser in (parse_day, parse_decimal, strip_space):
        assert df.select(parser("t"))._jdf.queryExecution().analyzed().toString().split("\n")[0].count("t#") == 1


def test_quality_report_shuffles_no_text_but_the_file(spark):
    from stockpulse.operators.prepare import shipment_quality_report

    # Made-up rows: two copies, and two rows that differ only in where a null stands.
    rows = [("2024.01.05", 1, "a", "2", None, "x", "shipment_202401.csv")] * 2 + [
        ("2024.01.05", 1, "a", "2", "x", None, "shipment_202401.csv"), ("2023.12.31", None, " ", "12d", None, None, "shipment_202401.csv")]
    report = shipment_quality_report(spark.createDataFrame(rows, "date string, sku_code bigint, degr string, box_qty string, doc_no string, remark string, src_file string"))
    assert tuple(report.first()) == ("shipment_202401.csv", 4, 1, 0, 1, 1, 0, 1, 1)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "remark" not in plan.split("RepartitionByExpression")[0] and "RepartitionByExpression" in plan
