"""Segmentation invariants and brute-force checks on the sf0.01 tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpulse.functions.calendar import with_day_labels
from stockpulse.functions.ranking import exact_median
from stockpulse.operators import features, segment
from stockpulse.plans import jobs

FEATS = segment.FEATS


@pytest.fixture(scope="module")
def tables(spark, data_root):
    daily = jobs.daily_rows(spark, f"{data_root}/sf0.01").checkpoint()
    feats = features.sku_features(daily).checkpoint()
    scaled = segment.standardize_features(feats).checkpoint()
    pdf = scaled.toPandas().sort_values("sku_code").reset_index(drop=True)
    return daily, feats, scaled, pdf


def test_standardized_columns(tables):
    _, _, _, pdf = tables
    x = pdf[FEATS].to_numpy()
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    sd = x.std(axis=0)
    assert np.all((np.abs(sd - 1) < 1e-9) | (sd == 0))


def test_kmeans_is_a_fixed_point_ranked_by_demand(tables):
    _, feats, scaled, pdf = tables
    lab = segment.kmeans_clusters(scaled, feats, k=4, n_init=3).toPandas()
    m = pdf.merge(lab, on="sku_code")
    assert set(m.cluster) <= {0, 1, 2, 3}
    cents = m.groupby("cluster")[FEATS].mean()
    x = m[FEATS].to_numpy()
    d = np.sqrt(((x[:, None, :] - cents.to_numpy()[None, :, :]) ** 2).sum(axis=2))
    own = d[np.arange(len(m)), [list(cents.index).index(c) for c in m.cluster]]
    assert np.all(own <= d.min(axis=1) + 1e-6)
    fm = feats.toPandas().merge(lab, on="sku_code").groupby("cluster").mean_demand.mean()
    assert list(fm.sort_values(ascending=False).index) == sorted(fm.index)


def _components(x, eps):
    n = len(x)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    has = np.zeros(n, bool)
    for i, j in zip(*np.nonzero(np.triu(d <= eps, 1))):
        parent[find(i)] = find(j)
        has[i] = has[j] = True
    return [find(i) if has[i] else None for i in range(n)]


def test_dbscan_equals_brute_force(tables):
    _, _, scaled, pdf = tables
    got = segment.dbscan_clusters(scaled, 0.5, 2).toPandas().set_index("sku_code").loc[pdf.sku_code]
    roots = _components(pdf[FEATS].to_numpy(), 0.5)
    first = {}
    for sku, r in zip(pdf.sku_code, roots):
        if r is not None and r not in first:
            first[r] = sku
    order = {r: i for i, r in enumerate(sorted(first, key=lambda r: first[r]))}
    exp = [order[r] if r is not None else -1 for r in roots]
    assert list(got.cluster) == exp
    assert set(got.n_clusters) == {len(order)}


def test_pca_matches_numpy(tables):
    _, _, scaled, pdf = tables
    got = segment.pca_projection(scaled).toPandas().set_index("sku_code").loc[pdf.sku_code]
    x = pdf[FEATS].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(vals)[::-1]
    for c, col in enumerate(["pca1", "pca2"]):
        v = vecs[:, order[c]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(got[col].to_numpy(), x @ v, atol=1e-8)
    assert got.ev1.iloc[0] == pytest.approx(vals[order[0]] / vals.sum())


def test_k_distance_matches_brute_force(tables):
    _, _, scaled, pdf = tables
    x = pdf[FEATS].to_numpy()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    exp = np.sort(d, axis=1)[:, 4]
    got = segment.k_distance(scaled, 5).toPandas().set_index("sku_code").loc[pdf.sku_code]
    assert np.allclose(got.k_distance.to_numpy(), exp, atol=1e-9)
    assert sorted(got.position) == list(range(1, len(pdf) + 1))
    assert segment.k_distance(scaled.limit(4), 5).filter("k_distance is null").count() == 4


@pytest.mark.parametrize("values", [[3.0] * 50 + [1.0, 9.0], [1.0, 2.0, 4.0, 8.0], [5.0, None, 7.0], [None]])
def test_exact_median(spark, values):
    known = [v for v in values if v is not None]
    got = exact_median(spark.createDataFrame([(v,) for v in values], "x double"), "x").first()[0]
    assert got == (np.median(known) if known else None)


def test_quality_matches_brute_force(spark, tables):
    _, _, scaled, pdf = tables
    small = pdf.iloc[:300].copy()
    small["cluster"] = (small.sku_code % 3).astype(int)
    df = spark.createDataFrame(small[["sku_code", "cluster", *FEATS]])
    q = segment.cluster_quality(df).collect()[0]
    x = small[FEATS].to_numpy()
    lab = small.cluster.to_numpy()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    sil = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            sil.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        sil.append((b - a) / max(a, b))
    assert q.silhouette == pytest.approx(np.mean(sil), abs=1e-9)
    cents = {c: x[lab == c].mean(axis=0) for c in set(lab)}
    inertia = sum(((x[lab == c] - cents[c]) ** 2).sum() for c in cents)
    assert q.inertia == pytest.approx(inertia, rel=1e-9)


def test_approx_quantiles_within_rank_error(tables):
    daily = tables[0]
    got = {r.sku_code: r for r in features.approx_sku_demand_quantiles(daily).collect()}
    pdf = daily.select("sku_code", "daily_boxes").toPandas()
    for sku, g in list(pdf.groupby("sku_code"))[:300]:
        v = np.sort(g.daily_boxes.to_numpy())
        n = len(v)
        tol = max(1, int(np.ceil(0.01 * n)))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = int(np.ceil(q * n))
            val = getattr(got[sku], col)
            lo, hi = np.searchsorted(v, val, "left") + 1, np.searchsorted(v, val, "right")
            assert lo <= hi and lo - tol <= target <= hi + tol


def test_approx_distinct_counts_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r.period_id: r for r in jobs.inbound_summary(spark, folder).collect()}
    for r in jobs.approx_period_distinct_counts(spark, folder).collect():
        e = exact[r.period_id]
        assert r.total_records == e.total_records
        for a, b in ((r.approx_skus, e.unique_skus), (r.approx_containers, e.unique_containers)):
            assert (b == 0 and a == 0) or abs(a - b) <= 0.05 * b


def test_cluster_heatmap_scaling(spark, tables):
    _, feats, _, _ = tables
    lab = feats.withColumn("cluster", (F.col("sku_code") % 4).cast("int"))
    hm = segment.cluster_heatmap(lab).toPandas()
    for f, g in hm.groupby("feature"):
        vals = g.value.dropna()
        assert vals.empty or (vals.min() == pytest.approx(0) and vals.max() == pytest.approx(1))


def _vectors(spark, values):
    rows = [(i, *map(float, v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "sku_code bigint, " + ", ".join(f"{f} double" for f in segment.FEATS)).checkpoint()


def test_bootstrap_fits_end_where_nothing_moves(spark):
    x = np.random.default_rng(8).normal(size=(300, 7))
    blocks = _vectors(spark, x).groupBy((F.col("sku_code") % 3).alias("b")).agg(
        F.collect_list("sku_code").alias("sku_code"), F.flatten(F.collect_list(F.array(*segment.FEATS))).alias("vectors")).checkpoint()
    centres, rounds = segment.bootstrap_fits(blocks, 4, 6, 1, 2)
    drawn = segment._times_drawn(np.arange(300), np.arange(6), 1)
    assert drawn.mean() == pytest.approx(1, abs=0.1) and rounds.min() >= 2 and len(set(rounds)) > 1
    for fit in range(6):
        near = ((x[:, None] - centres[fit]) ** 2).sum(axis=2).argmin(axis=1)
        for j in range(4):
            weight = drawn[fit] * (near == j)
            assert np.allclose(centres[fit, j], weight @ x / weight.sum())


def test_clear_clusters_are_stable(spark):
    rng = np.random.default_rng(3)
    clear = rng.normal(size=(200, 7)) * 0.1 + np.repeat(np.eye(7)[:4] * 9, 50, axis=0)
    row = segment.cluster_stability(_vectors(spark, clear), resamples=12, starts=8).first()
    assert row.resamples == 12 and row.k == 4 and row.mean_ari > 0.95


def test_rand_index_by_hand():
    # Six items in clusters of 3 and 3 against 2 and 4: 4 shared pairs, 6 and 7 pairs, 15 in all.
    assert segment.rand_index(np.array([[2, 1], [0, 3]])) == pytest.approx((4 - 6 * 7 / 15) / (6.5 - 6 * 7 / 15))
    assert segment.rand_index(np.array([[3, 0], [0, 4]])) == 1.0


def test_choosing_k_reports_every_k(spark):
    clear = np.random.default_rng(3).normal(size=(60, 7)) * 0.1 + np.repeat(np.eye(7)[:3] * 9, 20, axis=0)
    rows = segment.select_k(_vectors(spark, clear), range(2, 5), n_init=4).collect()
    assert [r.k for r in rows] == [2, 3, 4] == [r.n_clusters for r in rows]
    assert max(rows, key=lambda r: r.silhouette).k == 3 and rows[0].inertia > rows[1].inertia > rows[2].inertia


def _labelled(spark):
    # Cluster 0 sells most; SKU 6 is far above the others of its cluster. Numbers made up for the tests.
    rows = [(1, 0, 10.0, 100.0), (2, 0, 12.0, 300.0), (3, 0, 14.0, 300.0), (4, 1, 1.0, 9.0), (5, 1, 2.0, 8.0), (6, 1, 9.0, 7.0), (7, 1, 3.0, 6.0), (8, 1, 2.0, 5.0)]
    made = spark.createDataFrame(rows, "sku_code bigint, cluster int, mean_demand double, total_demand double")
    other = {f: F.lit(0.6 if f == "cv" else 0.0) for f in segment.FEATS if f != "mean_demand"}
    return made.withColumns(other | {"trend": F.when(F.col("cluster") == 0, 0.5).otherwise(-0.5), "primary_temp": F.lit("냉장")})


def test_cluster_summaries_by_hand(spark):
    lab = _labelled(spark)
    words = {r.cluster: (r.skus, r.demand_level, r.variability, r.trend_type) for r in segment.interpret_clusters(lab).collect()}
    assert words == {0: (3, "고수요", "변동성 중간", "증가 추세"), 1: (5, "저수요", "변동성 중간", "감소 추세")}
    top = sorted((r.cluster, r["rank"], r.sku_code) for r in segment.cluster_representatives(lab).collect())
    assert top == [(0, 1, 2), (0, 2, 3), (0, 3, 1), (1, 1, 4), (1, 2, 5), (1, 3, 6)]
    boxes = {r.cluster: r[1:] for r in segment.cluster_demand_distribution(lab).collect()}
    assert boxes == {0: (11.0, 12.0, 13.0, 10.0, 14.0, 0), 1: (2.0, 2.0, 3.0, 1.0, 3.0, 1)}
    assert sorted(r[:2] for r in segment.cluster_members(lab).collect()) == [(0, 1), (0, 2), (0, 3), (1, 4), (1, 5), (1, 6), (1, 7), (1, 8)]


def test_policies_follow_the_rank_of_demand(spark):
    lab = _labelled(spark).withColumn("cluster", 1 - F.col("cluster"))
    policies = spark.createDataFrame([(0, "A", "s", 7, 14, "weekly", "front", "holt")], "cluster_rank int, segment_name string, stock_policy string, safety_days_min int, "
                                     "safety_days_max int, order_cycle string, storage_area string, forecast_model string")
    got = {r.sku_code: (r.cluster_rank, r.segment_name) for r in segment.cluster_policies(lab, policies).collect()}
    assert got == {i: (0, "A") if i < 4 else (1, None) for i in range(1, 9)}


def test_migration_names_the_months_that_change_cluster(spark):
    # SKU 1 sells 10 a day in January and 100 in February and March; SKU 2 stays. Made-up rows.
    rows = [(f"2024-{m:02d}-{d:02d}", s, "냉장", float(b)) for m in (1, 2, 3) for d in range(1, 15) for s, b in ((1, 10 if m == 1 else 100), (2, 10))]
    daily = with_day_labels(spark.createDataFrame(rows, "date string, sku_code bigint, temp_category string, daily_boxes double").withColumn("date", F.to_date("date")))
    stats = spark.range(1).select(*[F.lit(0.0).alias(f"{f}_mean") for f in segment.FEATS], *[F.lit(1.0).alias(f"{f}_std") for f in segment.FEATS])
    centres = [[b if f == "mean_demand" else 0.0 for f in segment.FEATS] for b in (10.0, 100.0)]
    got = segment.cluster_migration(daily, stats, centres).collect()
    assert [tuple(r) for r in got] == [(1, "2024-02", 0, 1)]


def test_each_pair_of_blocks_meets_once(spark):
    x = _vectors(spark, np.random.default_rng(5).normal(size=(700, 7))).withColumn("cluster", F.lit(0))
    met = [frozenset((r.block, r.other_block)) for r in segment.block_pairs(x).select("block", "other_block").collect()]
    blocks = len(frozenset().union(*met))
    assert blocks == 4 and len(met) == len(set(met)) == blocks * (blocks + 1) // 2


def test_equal_vectors_have_no_silhouette(spark):
    x = _vectors(spark, [[0.1, 0.2, 0.3, 50.7, 0, 0, 0]] * 6).withColumn("cluster", (F.col("sku_code") % 2).cast("int"))
    assert {r.silhouette for r in segment.silhouette_scores(x).collect()} == {0.0}


def test_fits_of_several_k_equal_single_fits(spark):
    x = _vectors(spark, np.random.default_rng(6).normal(size=(80, 7)))
    several = segment.kmeans_fits(x, [2, 3], n_init=3)
    for k in (2, 3):
        assert sorted(map(tuple, several[k].collect())) == sorted(map(tuple, segment.kmeans_fit(x, k, n_init=3).collect()))
