"""DuckDB SQL that states what many jobs return, used to check them.

Each constant reads the raw tables (``shipments``, ``inbound``, ``outbound``,
``inventory``, ``questions``, ``report_periods``) registered as views and
recomputes one result independently of Spark. ``QUERIES`` maps job names to
their SQL.
"""

# Unicode White_Space characters as an RE2 class (see functions.text).
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace(CAST({expr} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g')"


def _num(expr: str) -> str:
    s = _strip(expr)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({s} AS DOUBLE) END"


def _day(expr: str, dots: bool = True) -> str:
    s = _strip(expr)
    if dots:
        s = f"replace({s}, '.', '-')"
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
    return f"CASE WHEN regexp_full_match({s}, '{pattern}') THEN TRY_CAST(substr({s}, 1, 10) AS DATE) END"


def _r2(expr: str, d: int = 2) -> str:
    return f"(round_even(({expr}) * {10**d}, 0) / {10**d})"


WEEKDAYS = "['월', '화', '수', '목', '금', '토', '일']"

PREPARED_SHIPMENTS = f"""
prepared AS (
  SELECT d AS date, sku_code, temp_category, box_qty, pcs_change, in_qty, plt_change, doc_no, src_file,
         year(d) AS year, month(d) AS month, day(d) AS day, isodow(d) - 1 AS dayofweek, week(d) AS week,
         quarter(d) AS quarter, {WEEKDAYS}[isodow(d)] AS weekday_kr,
         CASE WHEN month(d) IN (3, 4, 5) THEN '봄' WHEN month(d) IN (6, 7, 8) THEN '여름'
              WHEN month(d) IN (9, 10, 11) THEN '가을' ELSE '겨울' END AS season,
         CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN isodow(d) >= 6 THEN '주말' ELSE '평일' END AS day_type,
         CASE WHEN day(d) <= 7 THEN 1 ELSE 0 END AS is_month_start,
         CASE WHEN day(d) >= 24 THEN 1 ELSE 0 END AS is_month_end
  FROM (
    SELECT {_day('date')} AS d, CAST(sku_code AS BIGINT) AS sku_code, {_strip('degr')} AS temp_category,
           {_num('box_qty')} AS box_qty, coalesce({_num('pcs_change')}, 0) AS pcs_change,
           coalesce({_num('in_qty')}, 0) AS in_qty, coalesce({_num('plt_change')}, 0) AS plt_change,
           doc_no, src_file
    FROM shipments
  ) WHERE d IS NOT NULL
)"""

DAILY = """
daily AS (
  SELECT date, sku_code, temp_category,
         isodow(date) - 1 AS dayofweek, ['월', '화', '수', '목', '금', '토', '일'][isodow(date)] AS weekday_kr,
         CASE WHEN month(date) IN (3, 4, 5) THEN '봄' WHEN month(date) IN (6, 7, 8) THEN '여름'
              WHEN month(date) IN (9, 10, 11) THEN '가을' ELSE '겨울' END AS season,
         CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN isodow(date) >= 6 THEN '주말' ELSE '평일' END AS day_type,
         coalesce(sum(box_qty), 0) AS daily_boxes, coalesce(sum(pcs_change), 0) AS daily_pieces,
         coalesce(sum(in_qty), 0) AS daily_qty, coalesce(sum(plt_change), 0) AS daily_pallets
  FROM prepared WHERE sku_code IS NOT NULL AND temp_category IS NOT NULL
  GROUP BY date, sku_code, temp_category
)"""


def _with_daily(body: str) -> str:
    return f"WITH {PREPARED_SHIPMENTS},{DAILY}\n{body}"


SHIPMENT_INGEST_SQL = f"WITH {PREPARED_SHIPMENTS}\nSELECT * FROM prepared"

DAILY_DEMAND_SQL = _with_daily("SELECT * FROM daily")

WEEKLY_DEMAND_SQL = f"""WITH {PREPARED_SHIPMENTS}
SELECT strftime(date, '%Y-W%W') AS year_week, sku_code, temp_category,
       coalesce(sum(box_qty), 0) AS weekly_boxes, min(date) AS week_start_date,
       coalesce(sum(pcs_change), 0) AS weekly_pieces, coalesce(sum(in_qty), 0) AS weekly_qty
FROM prepared WHERE sku_code IS NOT NULL AND temp_category IS NOT NULL
GROUP BY 1, 2, 3"""

WEEKDAY_PATTERN_SQL = _with_daily(f"""
SELECT d.dayofweek, {WEEKDAYS}[d.dayofweek + 1] AS weekday_kr,
       {_r2('avg(daily_boxes)')} AS avg_boxes, {_r2('sum(daily_boxes)')} AS total_boxes,
       {_r2('stddev_samp(daily_boxes)')} AS std_boxes, {_r2('avg(daily_qty)')} AS avg_qty,
       {_r2('sum(daily_qty)')} AS total_qty
FROM (SELECT CAST(i AS INTEGER) AS dayofweek FROM range(7) t(i)) d
LEFT JOIN daily USING (dayofweek)
GROUP BY d.dayofweek""")

DAY_TYPE_PATTERN_SQL = _with_daily("SELECT day_type, avg(daily_boxes) AS avg_boxes FROM daily GROUP BY day_type")

ZONE_PATTERN_SQL = _with_daily(f"""
SELECT temp_category, {_r2('t')} AS total_boxes, {_r2('a')} AS avg_boxes, {_r2('s')} AS std_boxes,
       {_r2('tq')} AS total_qty, {_r2('aq')} AS avg_qty,
       row_number() OVER (ORDER BY t DESC, temp_category) AS rank_by_total,
       row_number() OVER (ORDER BY a DESC, temp_category) AS rank_by_mean
FROM (SELECT temp_category, sum(daily_boxes) t, avg(daily_boxes) a, stddev_samp(daily_boxes) s,
             sum(daily_qty) tq, avg(daily_qty) aq FROM daily GROUP BY temp_category)""")

TOP_SKUS_SQL = _with_daily(f"""
SELECT row_number() OVER (ORDER BY t DESC, sku_code) AS rank, sku_code, t AS total_boxes,
       {_r2('a')} AS avg_boxes, n AS days_count, q AS total_qty
FROM (SELECT sku_code, sum(daily_boxes) t, avg(daily_boxes) a, count(*) n, sum(daily_qty) q FROM daily GROUP BY sku_code)
ORDER BY t DESC, sku_code LIMIT 10""")

SEASON_PATTERN_SQL = _with_daily(f"""
SELECT s.season_order, s.season, {_r2('sum(daily_boxes)')} AS total_boxes, {_r2('avg(daily_boxes)')} AS avg_boxes,
       count(daily_boxes) AS days_count, {_r2('sum(daily_qty)')} AS total_qty
FROM (VALUES (1, '봄'), (2, '여름'), (3, '가을'), (4, '겨울')) s(season_order, season)
LEFT JOIN daily USING (season)
GROUP BY s.season_order, s.season""")

SCOPED_DEMAND_SQL = f"""WITH {PREPARED_SHIPMENTS}
SELECT src_file, date, sku_code, temp_category, coalesce(sum(box_qty), 0) AS daily_boxes,
       coalesce(sum(pcs_change), 0) AS daily_pieces, coalesce(sum(in_qty), 0) AS daily_qty,
       coalesce(sum(plt_change), 0) AS daily_pallets
FROM prepared
WHERE sku_code IS NOT NULL AND temp_category = '냉동' AND date >= DATE '2024-07-01'
GROUP BY 1, 2, 3, 4"""

SHIPMENT_QUALITY_REPORT_SQL = f"""
WITH flagged AS (
  SELECT src_file, {_day('date')} AS d, sku_code, degr, box_qty,
         row_number() OVER (PARTITION BY date, sku_code, degr, box_qty, pcs_change, in_qty, plt_change,
                                         doc_no, src_file, remark) AS copy_no
  FROM shipments
)
SELECT src_file, count(*) AS rows, count(*) FILTER (WHERE copy_no > 1) AS repeated_rows,
       count(*) FILTER (WHERE d IS NULL) AS bad_date_rows,
       count(*) FILTER (WHERE sku_code IS NULL) AS null_sku_rows,
       count(*) FILTER (WHERE degr IS NULL OR {_strip('degr')} = '') AS null_zone_rows,
       count(*) FILTER (WHERE box_qty IS NULL) AS null_box_rows,
       count(*) FILTER (WHERE box_qty IS NOT NULL AND ({_num('box_qty')}) IS NULL) AS junk_box_rows,
       count(*) FILTER (WHERE d IS NOT NULL AND regexp_extract(src_file, '([0-9]{{6}})', 1) <> ''
                        AND year(d) * 100 + month(d) < TRY_CAST(regexp_extract(src_file, '([0-9]{{6}})', 1) AS INTEGER)) AS late_rows
FROM flagged GROUP BY src_file"""

_SKU_BASE = """
pos AS (SELECT *, row_number() OVER (PARTITION BY sku_code ORDER BY date, temp_category) - 1 AS p FROM daily),
wd AS (SELECT sku_code, dayofweek, avg(daily_boxes) m FROM daily GROUP BY 1, 2),
se AS (SELECT sku_code, season, avg(daily_boxes) m FROM daily GROUP BY 1, 2),
zc AS (SELECT sku_code, temp_category, count(*) c FROM daily GROUP BY 1, 2),
f AS (
  SELECT sku_code, avg(daily_boxes) AS mean_demand, stddev_samp(daily_boxes) AS std_demand,
         max(daily_boxes) AS max_demand, min(daily_boxes) AS min_demand, sum(daily_boxes) AS total_demand,
         count(*) AS num_days,
         CASE WHEN count(*) = 1 THEN 0 ELSE regr_slope(daily_boxes, p) END AS trend,
         count(*) FILTER (WHERE daily_boxes = 0) / count(*) AS zero_demand_ratio,
         avg(daily_boxes) FILTER (WHERE is_weekend = 1) AS we, avg(daily_boxes) FILTER (WHERE is_weekend = 0) AS wdm
  FROM pos GROUP BY sku_code
),
feat AS (
  SELECT f.sku_code, mean_demand, std_demand, max_demand, min_demand, total_demand,
         CASE WHEN mean_demand <= 0 THEN 0 ELSE std_demand / mean_demand END AS cv,
         (SELECT stddev_samp(m) FROM wd WHERE wd.sku_code = f.sku_code) AS weekday_pattern_strength,
         (SELECT stddev_samp(m) FROM se WHERE se.sku_code = f.sku_code) AS seasonal_pattern_strength,
         trend, zero_demand_ratio,
         CASE WHEN wdm IS NULL OR wdm <= 0 THEN 0 ELSE we / wdm END AS weekend_ratio,
         (SELECT temp_category FROM zc WHERE zc.sku_code = f.sku_code ORDER BY c DESC, temp_category LIMIT 1) AS primary_temp,
         num_days
  FROM f
)"""

SKU_FEATURES_SQL = f"WITH {PREPARED_SHIPMENTS},{DAILY},{_SKU_BASE}\nSELECT * FROM feat"
SKU_DEMAND_STATS_SQL = (
    f"WITH {PREPARED_SHIPMENTS},{DAILY},{_SKU_BASE}\n"
    "SELECT sku_code, mean_demand, std_demand, max_demand, min_demand, total_demand, num_days, cv FROM feat"
)
SKU_PATTERN_STRENGTH_SQL = (
    f"WITH {PREPARED_SHIPMENTS},{DAILY},{_SKU_BASE}\n"
    "SELECT sku_code, weekday_pattern_strength, seasonal_pattern_strength FROM feat"
)
SKU_TREND_SQL = f"WITH {PREPARED_SHIPMENTS},{DAILY},{_SKU_BASE}\nSELECT sku_code, trend FROM feat"
SKU_INTERMITTENCY_SQL = f"WITH {PREPARED_SHIPMENTS},{DAILY},{_SKU_BASE}\nSELECT sku_code, zero_demand_ratio FROM feat"
SKU_WEEKEND_RATIO_SQL = f"WITH {PREPARED_SHIPMENTS},{DAILY},{_SKU_BASE}\nSELECT sku_code, weekend_ratio FROM feat"
SKU_PRIMARY_ZONE_SQL = f"WITH {PREPARED_SHIPMENTS},{DAILY},{_SKU_BASE}\nSELECT sku_code, primary_temp FROM feat"

FIRST_SEEN_SKUS_SQL = _with_daily("""
SELECT * FROM daily WHERE sku_code IN (
  SELECT sku_code FROM daily GROUP BY sku_code ORDER BY min(date), sku_code LIMIT 5)""")

MOVING_AVERAGE_FORECAST_SQL = _with_daily("""
SELECT date, sku_code, temp_category, daily_boxes,
       avg(daily_boxes) OVER (PARTITION BY sku_code ORDER BY date, temp_category ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7d,
       avg(daily_boxes) OVER (PARTITION BY sku_code ORDER BY date, temp_category ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS forecast
FROM daily""")

WEEKDAY_FORECAST_SQL = _with_daily("""
SELECT date, sku_code, temp_category, dayofweek, daily_boxes,
       avg(daily_boxes) OVER (PARTITION BY sku_code, dayofweek) AS forecast
FROM daily""")

HORIZON_FORECAST_SQL = _with_daily(f"""
, fut AS (SELECT CAST((SELECT max(date) FROM daily) + INTERVAL (i) DAY AS DATE) AS date FROM range(1, 8) t(i))
SELECT fut.date, {WEEKDAYS}[isodow(fut.date)] AS weekday, m.sku_code, m.temp_category, {_r2('m.mean', 1)} AS forecast_boxes
FROM fut JOIN (SELECT sku_code, temp_category, dayofweek, avg(daily_boxes) AS mean FROM daily GROUP BY 1, 2, 3) m
  ON m.dayofweek = isodow(fut.date) - 1""")

RECENT_DEMAND_SQL = _with_daily("""
, top AS (SELECT sku_code FROM daily GROUP BY sku_code ORDER BY sum(daily_boxes) DESC, sku_code LIMIT 1),
kept AS (SELECT d.* FROM daily d JOIN top USING (sku_code)
         WHERE d.date >= (SELECT max(date) FROM daily JOIN top USING (sku_code)) - INTERVAL 30 DAY)
SELECT date, sku_code, temp_category, daily_boxes,
       avg(daily_boxes) OVER (ORDER BY date, temp_category ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7d
FROM kept""")

DATASET_OVERVIEW_SQL = f"""WITH {PREPARED_SHIPMENTS}
SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS rows, count(DISTINCT sku_code) AS skus,
       list_sort(list(DISTINCT temp_category) FILTER (WHERE temp_category IS NOT NULL)) AS zones,
       sum(box_qty) AS total_boxes
FROM prepared"""

ZONE_SHARE_SQL = _with_daily("""
SELECT temp_category, t AS total_boxes, CASE WHEN sum(t) OVER () <> 0 THEN t * 100 / sum(t) OVER () END AS share_pct,
       row_number() OVER (ORDER BY t DESC, temp_category) AS position
FROM (SELECT temp_category, sum(daily_boxes) t FROM daily GROUP BY temp_category)""")

WEEKDAY_INSIGHTS_SQL = _with_daily("""
, per AS (SELECT weekday_kr, avg(daily_boxes) m FROM daily GROUP BY weekday_kr)
SELECT (SELECT weekday_kr FROM per ORDER BY m DESC, weekday_kr LIMIT 1) AS busiest_day,
       (SELECT m FROM per ORDER BY m DESC, weekday_kr LIMIT 1) AS busiest_mean,
       (SELECT weekday_kr FROM per ORDER BY m, weekday_kr LIMIT 1) AS quietest_day,
       (SELECT m FROM per ORDER BY m, weekday_kr LIMIT 1) AS quietest_mean,
       (SELECT avg(daily_boxes) FROM daily WHERE is_weekend = 0) AS weekday_mean,
       (SELECT avg(daily_boxes) FROM daily WHERE is_weekend = 1) AS weekend_mean""")

_LEDGERS = f"""
inb AS (SELECT {_day('date', False)} AS date, sku_code, in_qty, in_cntr FROM inbound),
inb_ok AS (SELECT * FROM inb WHERE date IS NOT NULL),
outb AS (SELECT {_day('date', False)} AS date, sku_code, box_qty, ea_qty, channel FROM outbound),
outb_ok AS (SELECT * FROM outb WHERE date IS NOT NULL),
usable AS (SELECT * FROM report_periods WHERE kind IN ('day', 'range', 'week')
           AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date)"""

INBOUND_LEDGER_LOAD_SQL = f"WITH {_LEDGERS}\nSELECT * FROM inb_ok"
OUTBOUND_LEDGER_LOAD_SQL = f"WITH {_LEDGERS}\nSELECT * FROM outb_ok"

PERIOD_ROWS_SQL = f"""WITH {_LEDGERS}
SELECT u.period_id, i.date, i.sku_code, i.in_qty, i.in_cntr
FROM usable u JOIN inb_ok i ON i.date BETWEEN u.start_date AND u.end_date"""

INBOUND_SUMMARY_SQL = f"""WITH {_LEDGERS}
SELECT p.period_id, count(i.date) AS total_records, CAST(trunc(coalesce(sum(i.in_qty), 0)) AS BIGINT) AS total_quantity,
       count(DISTINCT i.sku_code) AS unique_skus, count(DISTINCT i.in_cntr) AS unique_containers
FROM report_periods p LEFT JOIN usable u USING (period_id)
LEFT JOIN inb_ok i ON i.date BETWEEN u.start_date AND u.end_date
GROUP BY p.period_id"""

OUTBOUND_SUMMARY_SQL = f"""WITH {_LEDGERS}
SELECT p.period_id, count(o.date) AS total_records,
       CAST(trunc(coalesce(sum(o.box_qty), 0)) AS BIGINT) AS total_box_qty,
       CAST(trunc(coalesce(sum(o.ea_qty), 0)) AS BIGINT) AS total_ea_qty,
       count(DISTINCT o.sku_code) AS unique_skus, count(DISTINCT o.channel) AS unique_channels
FROM report_periods p LEFT JOIN usable u USING (period_id)
LEFT JOIN outb_ok o ON o.date BETWEEN u.start_date AND u.end_date
GROUP BY p.period_id"""

PERIOD_TOP_SKUS_SQL = f"""WITH {_LEDGERS},
m AS (
  SELECT u.period_id, 'inbound' AS ledger, i.sku_code, i.in_qty AS q FROM usable u JOIN inb_ok i ON i.date BETWEEN u.start_date AND u.end_date
  UNION ALL
  SELECT u.period_id, 'outbound', o.sku_code, o.box_qty FROM usable u JOIN outb_ok o ON o.date BETWEEN u.start_date AND u.end_date
),
n AS (SELECT period_id, ledger, count(*) AS rows FROM m GROUP BY 1, 2),
s AS (SELECT period_id, ledger, sku_code, coalesce(sum(q), 0) AS qty FROM m WHERE sku_code IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY period_id, ledger ORDER BY qty DESC, sku_code) AS rank FROM s)
SELECT r.period_id, r.ledger, CAST(r.rank AS INTEGER) AS rank, r.sku_code, r.qty
FROM r JOIN n USING (period_id, ledger)
WHERE r.rank <= CASE WHEN n.rows > 10000 THEN 5 ELSE 10 END"""

PERIOD_SAMPLES_SQL = f"""WITH {_LEDGERS},
m AS (
  SELECT u.period_id, 'inbound' AS ledger, i.date, i.sku_code, i.in_qty AS quantity, i.in_cntr AS detail,
         row_number() OVER (PARTITION BY u.period_id ORDER BY i.date NULLS FIRST, i.in_cntr NULLS FIRST,
                            i.sku_code NULLS FIRST, i.in_qty NULLS FIRST) AS row_no,
         count(*) OVER (PARTITION BY u.period_id) AS rows
  FROM usable u JOIN inb_ok i ON i.date BETWEEN u.start_date AND u.end_date
  UNION ALL
  SELECT u.period_id, 'outbound', o.date, o.sku_code, o.box_qty, o.channel,
         row_number() OVER (PARTITION BY u.period_id ORDER BY o.date NULLS FIRST, o.sku_code NULLS FIRST,
                            o.channel NULLS FIRST, o.box_qty NULLS FIRST, o.ea_qty NULLS FIRST),
         count(*) OVER (PARTITION BY u.period_id)
  FROM usable u JOIN outb_ok o ON o.date BETWEEN u.start_date AND u.end_date
)
SELECT period_id, ledger, CAST(row_no AS INTEGER) AS row_no, strftime(date, '%Y-%m-%d') AS date, sku_code, quantity, detail
FROM m WHERE row_no <= CASE WHEN rows > 10000 THEN 3 ELSE 5 END"""

LATEST_ROWS_SQL = f"""WITH {_LEDGERS}
SELECT * FROM inb_ok ORDER BY date DESC NULLS LAST, in_cntr DESC NULLS LAST, sku_code DESC NULLS LAST,
                              in_qty DESC NULLS LAST LIMIT 5000"""

INVENTORY_VS_OUTBOUND_SQL = f"""WITH {_LEDGERS},
inv AS (SELECT DISTINCT ON (sku_code, snapshot_month) sku_code, snapshot_month, stock_box FROM inventory),
o AS (SELECT sku_code, strftime(date, '%Y-%m') AS snapshot_month, sum(box_qty) AS b FROM outb_ok
      WHERE sku_code IS NOT NULL GROUP BY 1, 2)
SELECT inv.sku_code, inv.snapshot_month, inv.stock_box, coalesce(o.b, 0) AS out_boxes,
       CASE WHEN coalesce(o.b, 0) <> 0 THEN inv.stock_box / o.b END AS months_cover
FROM inv LEFT JOIN o USING (sku_code, snapshot_month)"""

FLAG_WAREHOUSE_QUESTIONS_SQL = """
SELECT question_id, (text LIKE '%출고%' OR text LIKE '%주문%' OR text LIKE '%배송%' OR text LIKE '%재고%'
       OR text LIKE '%입고%' OR text LIKE '%이상%' OR text LIKE '%현황%' OR text LIKE '%확인%') AS is_warehouse
FROM questions"""

HORIZON_TOTALS_SQL = f"""WITH h AS ({HORIZON_FORECAST_SQL})
SELECT 'date' AS level, date, CAST(NULL AS BIGINT) AS sku_code, sum(forecast_boxes) AS total_forecast FROM h GROUP BY date
UNION ALL
SELECT 'sku', CAST(NULL AS DATE), sku_code, sum(forecast_boxes) FROM h GROUP BY sku_code"""

RECOMMENDATIONS_SQL = _with_daily(f"""
, per AS (SELECT weekday_kr, avg(daily_boxes) m FROM daily GROUP BY weekday_kr),
z AS (SELECT temp_category, sum(daily_boxes) t FROM daily GROUP BY temp_category),
top AS (SELECT temp_category, t * 100 / (SELECT sum(t) FROM z) AS pct FROM z ORDER BY t DESC, temp_category LIMIT 1),
means AS (SELECT avg(daily_boxes) FILTER (WHERE is_weekend = 0) AS wd, avg(daily_boxes) FILTER (WHERE is_weekend = 1) AS we FROM daily)
SELECT 1 AS line_no, '• ' || (SELECT weekday_kr FROM per ORDER BY m DESC, weekday_kr LIMIT 1)
       || '요일은 입고량이 가장 많으므로 충분한 인력 및 공간 확보 필요' AS text
UNION ALL
SELECT 2, '• 주말 입고량이 평일 대비 ' || CASE WHEN we > wd THEN '높으므로' ELSE '낮으므로' END || ' 주말 운영 전략 검토' FROM means
UNION ALL
SELECT 3, '• ' || temp_category || ' 상품이 전체의 ' || printf('%.1f', {_r2('pct', 1)}) || '%를 차지하므로 별도 관리 필요' FROM top""")

SKU_DEMAND_CLASSES_SQL = f"""WITH {PREPARED_SHIPMENTS},{DAILY},{_SKU_BASE},
med AS (SELECT median(mean_demand) AS m FROM feat)
SELECT sku_code,
       CASE WHEN cv < 0.5 THEN '안정적' WHEN cv < 1.0 THEN '중간 변동성' WHEN cv >= 1.0 THEN '높은 변동성' END AS cv_band,
       CASE WHEN zero_demand_ratio < 0.1 THEN '안정적' WHEN zero_demand_ratio < 0.3 THEN '간헐적' ELSE '매우 불규칙' END AS zero_band,
       CASE WHEN mean_demand > med.m THEN '고수요' ELSE '저수요' END AS demand_level,
       CASE WHEN cv IS NULL THEN NULL
            ELSE (CASE WHEN mean_demand > med.m THEN '고수요' ELSE '저수요' END) || '-' || (CASE WHEN cv < 1.0 THEN '저변동' ELSE '고변동' END) END AS quadrant
FROM feat, med"""

QUERIES: dict[str, str] = {
    "shipment_ingest": SHIPMENT_INGEST_SQL,
    "shipment_quality_report": SHIPMENT_QUALITY_REPORT_SQL,
    "daily_demand": DAILY_DEMAND_SQL,
    "weekly_demand": WEEKLY_DEMAND_SQL,
    "weekday_pattern": WEEKDAY_PATTERN_SQL,
    "day_type_pattern": DAY_TYPE_PATTERN_SQL,
    "zone_pattern": ZONE_PATTERN_SQL,
    "top_skus": TOP_SKUS_SQL,
    "season_pattern": SEASON_PATTERN_SQL,
    "scoped_demand": SCOPED_DEMAND_SQL,
    "sku_features": SKU_FEATURES_SQL,
    "sku_demand_stats": SKU_DEMAND_STATS_SQL,
    "sku_pattern_strength": SKU_PATTERN_STRENGTH_SQL,
    "sku_trend": SKU_TREND_SQL,
    "sku_intermittency": SKU_INTERMITTENCY_SQL,
    "sku_weekend_ratio": SKU_WEEKEND_RATIO_SQL,
    "sku_primary_zone": SKU_PRIMARY_ZONE_SQL,
    "first_seen_skus": FIRST_SEEN_SKUS_SQL,
    "moving_average_forecast": MOVING_AVERAGE_FORECAST_SQL,
    "weekday_forecast": WEEKDAY_FORECAST_SQL,
    "horizon_forecast": HORIZON_FORECAST_SQL,
    "recent_demand": RECENT_DEMAND_SQL,
    "dataset_overview": DATASET_OVERVIEW_SQL,
    "zone_share": ZONE_SHARE_SQL,
    "weekday_insights": WEEKDAY_INSIGHTS_SQL,
    "inbound_ledger_load": INBOUND_LEDGER_LOAD_SQL,
    "outbound_ledger_load": OUTBOUND_LEDGER_LOAD_SQL,
    "period_rows": PERIOD_ROWS_SQL,
    "inbound_summary": INBOUND_SUMMARY_SQL,
    "outbound_summary": OUTBOUND_SUMMARY_SQL,
    "period_top_skus": PERIOD_TOP_SKUS_SQL,
    "period_samples": PERIOD_SAMPLES_SQL,
    "latest_rows": LATEST_ROWS_SQL,
    "inventory_vs_outbound": INVENTORY_VS_OUTBOUND_SQL,
    "flag_warehouse_questions": FLAG_WAREHOUSE_QUESTIONS_SQL,
    "horizon_totals": HORIZON_TOTALS_SQL,
    "recommendations": RECOMMENDATIONS_SQL,
    "sku_demand_classes": SKU_DEMAND_CLASSES_SQL,
}
