"""SKU segmentation: scaling, K-means, DBSCAN, cluster summaries and model reuse.

Work is per SKU, on the feature table (one row per SKU). Only small, bounded
results reach the driver: per-feature means and deviations, k centroids, a
7 x 7 covariance matrix. Iterative algorithms (K-means refinement, connected
components) checkpoint their state into ``spark.checkpoint.dir`` so lineage
stays short and lost executors only recompute one round.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.numeric import round_half_even
from stockpulse.functions.ranking import dense_index, exact_median, exact_quantiles
from stockpulse.operators.components import component_roots
from stockpulse.operators.features import CLUSTER_FEATURES
from stockpulse.operators.neighbours import kth_distances, linked_cells
from stockpulse.session import stored

FEATS = CLUSTER_FEATURES


# --- scaling -------------------------------------------------------------------------------------


def scaler_stats(features: DataFrame) -> DataFrame:
    """One row: mean and population std of each clustering feature (NULL read as 0)."""
    aggs = []
    for f in FEATS:
        x = F.coalesce(F.col(f), F.lit(0.0))
        aggs += [F.avg(x).alias(f"{f}_mean"), F.stddev_pop(x).alias(f"{f}_std")]
    return features.agg(*aggs)


def apply_scaler(features: DataFrame, stats: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Scale the seven features with stored stats; a zero deviation gives 0.

    ``stats`` is one row, so it is broadcast into the cross join.
    """
    keep = keep or ["sku_code"]
    cols = []
    for f in FEATS:
        x = F.coalesce(F.col(f), F.lit(0.0))
        s = F.col(f"{f}_std")
        cols.append(F.when(s == 0, F.lit(0.0)).otherwise((x - F.col(f"{f}_mean")) / s).alias(f))
    return features.crossJoin(F.broadcast(stats)).select(*keep, *cols)


def standardize_features(features: DataFrame) -> DataFrame:
    """z-score the seven clustering features with the population std."""
    return apply_scaler(features, scaler_stats(features))


def _sq_dist(centroid: list[float] | Column, prefix: str = "") -> Column:
    terms = []
    for i, f in enumerate(FEATS):
        c = centroid[i] if isinstance(centroid, list) else centroid[f]
        d = F.col(prefix + f) - (F.lit(float(c)) if isinstance(centroid, list) else c)
        terms.append(d * d)
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest_centroid(scaled: DataFrame, centroids: list[list[float]]) -> tuple[Column, Column]:
    """(index, distance) of the nearest centroid; ties go to the lower index."""
    pairs = [F.struct(_sq_dist(c).alias("d2"), F.lit(j).alias("j")) for j, c in enumerate(centroids)]
    best = F.least(*pairs) if len(pairs) > 1 else pairs[0]
    return best["j"].cast("int"), F.sqrt(best["d2"])


def centroids_of(scaled: DataFrame, label: str = "cluster") -> list[tuple[int, list[float]]]:
    """Mean scaled vector per label, collected: k rows of seven numbers."""
    rows = scaled.filter(F.col(label).isNotNull() & (F.col(label) >= 0)).groupBy(label).agg(
        *[F.avg(f).alias(f) for f in FEATS]
    ).orderBy(label).collect()
    return [(int(r[label]), [float(r[f]) for f in FEATS]) for r in rows]


# --- K-means -----------------------------------------------------------------------------------------


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _lloyd_refine(scaled: DataFrame, labels: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Lloyd steps with exact distances until no SKU changes cluster; raises if that does not happen.

    Guarantees each SKU is nearest to its own cluster's mean vector, whatever
    tolerance the library fit stopped at. Each round collects k centroids.
    """
    cur = labels
    for _ in range(max_rounds):
        cents = centroids_of(scaled.join(cur, "sku_code"))
        ids = [c[0] for c in cents]
        idx, _ = nearest_centroid(scaled, [c[1] for c in cents])
        mapping = F.element_at(F.array(*[F.lit(i) for i in ids]), idx + 1)
        new = _checkpoint(scaled.select("sku_code", mapping.alias("cluster")))
        changed = new.join(cur.withColumnRenamed("cluster", "_old"), "sku_code").filter(F.col("cluster") != F.col("_old"))
        cur = new
        if changed.isEmpty():
            return cur
    raise RuntimeError(f"K-means labels still change after {max_rounds} rounds")


#: K-means fits that run at the same time, and vectors per task of one fit.
FITS, FIT_ROWS = 16, 50_000


def kmeans_fits(scaled: DataFrame, ks, seed: int = 42, n_init: int = 10, max_iter: int = 300, tol: float = 1e-4) -> dict[int, DataFrame]:
    """For each k, the labels of the best of ``n_init`` Spark ML K-means fits by within-cluster sum of squares.

    A fit is a chain of many short jobs, which alone would leave most of the cluster idle. The fits don't depend on each
    other, so several run at once, each in no more tasks than its vectors need.
    """
    vec = VectorAssembler(inputCols=FEATS, outputCol="features").transform(scaled).select("sku_code", "features")
    vec = vec.coalesce(-(-vec.count() // FIT_ROWS) or 1).persist()
    vec.count()

    def fit(start: tuple[int, int]):
        model = KMeans(k=start[0], seed=seed + start[1], maxIter=max_iter, tol=tol, featuresCol="features").fit(vec)
        return model.summary.trainingCost, model

    with ThreadPoolExecutor(FITS) as pool:
        fits = list(pool.map(inheritable_thread_target(scaled.sparkSession)(fit), [(k, i) for k in ks for i in range(n_init)]))
    best = [min(fits[at : at + n_init], key=lambda f: f[0])[1] for at in range(0, len(fits), n_init)]
    labels = {k: model.transform(vec).select("sku_code", F.col("prediction").cast("int").alias("cluster")) for k, model in zip(ks, best, strict=True)}
    vec.unpersist()
    return labels


def kmeans_fit(scaled: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10, max_iter: int = 300, tol: float = 1e-4) -> DataFrame:
    """Labels of the best of ``n_init`` Spark ML K-means fits by within-cluster sum of squares."""
    return kmeans_fits(scaled, [k], seed, n_init, max_iter, tol)[k]


def rank_clusters(labels: DataFrame, features: DataFrame, label: str = "cluster", ties: str = "member") -> DataFrame:
    """Map cluster ids to 0.. by descending mean of unscaled mean_demand.

    Ties go to the cluster with the smallest member SKU (``ties="member"``) or
    to the smaller cluster id (``ties="id"``).
    """
    stats = labels.join(features.select("sku_code", "mean_demand"), "sku_code").groupBy(label).agg(
        F.avg("mean_demand").alias("_m"), F.min("sku_code").alias("_first")
    )
    tie = F.asc("_first") if ties == "member" else F.asc(label)
    # One row per cluster: a global window over k rows.
    w = Window.orderBy(F.desc_nulls_last("_m"), tie)
    return stats.select(label, (F.row_number().over(w) - 1).cast("int").alias("_rank"))


def kmeans_clusters(scaled: DataFrame, features: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10) -> DataFrame:
    """K-means SKU segments, ids 0..k-1 by descending cluster mean demand, at a Lloyd fixed point."""
    labels = kmeans_fit(scaled, k, seed, n_init)
    labels = _lloyd_refine(scaled, _checkpoint(labels))
    ranks = rank_clusters(labels, features)
    return labels.join(F.broadcast(ranks), "cluster").select("sku_code", F.col("_rank").alias("cluster"))


def segment_skus(features: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10) -> DataFrame:
    """The feature table plus each SKU's K-means cluster."""
    scaled = _checkpoint(standardize_features(features))
    labels = kmeans_clusters(scaled, features, k, seed, n_init)
    return features.join(labels, "sku_code")


# --- DBSCAN ------------------------------------------------------------------------------------------


def dbscan_clusters(scaled: DataFrame, eps: float = 0.5, min_samples: int = 2) -> DataFrame:
    """Density clusters on scaled vectors; isolated SKUs are noise (-1).

    With ``min_samples = 2`` (the point itself counted) clusters are exactly
    the connected components of the eps-neighbour graph. SKUs in one narrow
    cell are all neighbours, so a crowd of them costs one node.
    Clusters are numbered by ascending smallest sku_code.
    """
    if min_samples != 2:
        raise ValueError("only min_samples=2 (connected components) is supported")
    members, links = linked_cells(stored(scaled.select("sku_code", *FEATS), "vectors"), FEATS, "sku_code", eps)
    roots = component_roots(links).withColumnRenamed("node", "cell")
    labelled = stored(members.join(roots, "cell", "left").select("sku_code", F.coalesce("root", "cell").alias("label")), "components")
    real = labelled.groupBy("label").count().filter("count >= 2").select("label")
    numbered = dense_index(real, ["label"], "cid").withColumn("cid", F.col("cid").cast("int"))
    n_clusters = real.agg(F.count(F.lit(1)).cast("int").alias("n_clusters"))
    return (
        labelled.join(numbered, "label", "left")
        .crossJoin(F.broadcast(n_clusters))
        .select("sku_code", F.coalesce("cid", F.lit(-1)).cast("int").alias("cluster"), "n_clusters")
    )


# --- summaries of a labelling ------------------------------------------------------------------------


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("skus")).orderBy("cluster")


def cluster_profiles(labelled: DataFrame) -> DataFrame:
    """Mean of each unscaled clustering feature per cluster, NULLs skipped, to two decimals."""
    return labelled.groupBy("cluster").agg(*[round_half_even(F.avg(f)).alias(f) for f in FEATS]).orderBy("cluster")


def interpret_clusters(labelled: DataFrame) -> DataFrame:
    """Demand level, variability and trend labels per cluster from its mean features."""
    med = exact_median(labelled, "mean_demand")
    agg = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("skus"),
        F.avg("mean_demand").alias("avg_demand"),
        F.avg("cv").alias("avg_cv"),
        F.avg("trend").alias("avg_trend"),
        F.avg("zero_demand_ratio").alias("avg_zero_ratio"),
    )
    cv, tr = F.col("avg_cv"), F.col("avg_trend")
    return agg.crossJoin(F.broadcast(med)).select(
        "cluster", "skus", "avg_demand", "avg_cv", "avg_trend", "avg_zero_ratio",
        F.when(F.col("avg_demand") > F.col("_median"), "고수요").otherwise("저수요").alias("demand_level"),
        F.when(cv > 1.0, "변동성 높음").when(cv > 0.5, "변동성 중간").otherwise("변동성 낮음").alias("variability"),
        F.when(tr > 0, "증가 추세").when(tr < 0, "감소 추세").otherwise("안정적").alias("trend_type"),
    )


def cluster_representatives(labelled: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` SKUs by total demand per cluster (ties by smaller code)."""
    w = Window.partitionBy("cluster").orderBy(F.desc("total_demand"), F.asc("sku_code"))
    return (
        labelled.select("cluster", "sku_code", "total_demand", F.row_number().over(w).cast("int").alias("rank"))
        .filter(F.col("rank") <= n)
        .select("cluster", "rank", "sku_code", "total_demand")
    )


def cluster_demand_distribution(labelled: DataFrame) -> DataFrame:
    """Quartiles (linear interpolation), whiskers within 1.5 IQR and outlier count of mean demand."""
    q = exact_quantiles(labelled, "cluster", "mean_demand", [0.25, 0.5, 0.75])
    q = q.select("cluster", *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    x = F.col("mean_demand")
    return (
        labelled.select("cluster", "mean_demand")
        .join(F.broadcast(q), "cluster", "left")  # one row per cluster
        .groupBy("cluster", "q1", "median", "q3")
        .agg(
            F.min(F.when(x >= lo, x)).alias("whisker_low"),
            F.max(F.when(x <= hi, x)).alias("whisker_high"),
            F.count_if((x < lo) | (x > hi)).alias("outliers"),
        )
        .orderBy("cluster")
    )


def cluster_heatmap(labelled: DataFrame) -> DataFrame:
    """Cluster means per feature, min-max scaled across clusters; NULL when constant."""
    means = labelled.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATS])
    long = means.unpivot("cluster", FEATS, "feature", "m")
    w = Window.partitionBy("feature")
    lo, hi = F.min("m").over(w), F.max("m").over(w)
    return long.select(
        "feature", "cluster", F.when(hi != lo, (F.col("m") - lo) / (hi - lo)).alias("value")
    )


def cluster_members(labelled: DataFrame) -> DataFrame:
    return labelled.select("cluster", "sku_code", "primary_temp", "mean_demand", "total_demand")


def write_cluster_members(members: DataFrame, path: str) -> None:
    """CSV with a header, one ``cluster=<id>`` folder per cluster; replaces earlier output."""
    members.write.mode("overwrite").partitionBy("cluster").option("header", True).csv(path)


# --- projection --------------------------------------------------------------------------------------


def pca_projection(scaled: DataFrame) -> DataFrame:
    """Two principal components of the scaled vectors and their explained variance ratios.

    The 7 x 7 covariance comes from one aggregate of pairwise products; its
    eigen-decomposition on the driver is constant-size work. Each component is
    signed so that its largest-magnitude loading is positive.
    """
    prods = [F.sum(F.col(a) * F.col(b)).alias(f"{a}__{b}") for i, a in enumerate(FEATS) for b in FEATS[i:]]
    row = scaled.agg(F.count(F.lit(1)).alias("_n"), *prods).collect()[0]
    d = len(FEATS)
    cov = np.zeros((d, d))
    for i, a in enumerate(FEATS):
        for j in range(i, d):
            v = row[f"{a}__{FEATS[j]}"] or 0.0
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = float(vals.sum())
    comps = []
    for c in range(2):
        v = vecs[:, c]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    ratio = [float(vals[c] / total) if total > 0 else None for c in range(2)]

    def dot(v):
        out = None
        for i, f in enumerate(FEATS):
            t = F.col(f) * F.lit(float(v[i]))
            out = t if out is None else out + t
        return out

    return scaled.select(
        "sku_code",
        dot(comps[0]).alias("pca1"),
        dot(comps[1]).alias("pca2"),
        F.lit(ratio[0]).cast("double").alias("ev1"),
        F.lit(ratio[1]).cast("double").alias("ev2"),
    )


# --- quality -----------------------------------------------------------------------------------------


def block_pairs(points: DataFrame) -> DataFrame:
    """Every pair of blocks of SKUs once, to compare all vectors with each other in NumPy.

    Columns ``sku_code``, ``cluster``, ``vectors`` and ``block`` hold one block as arrays, those that start with
    ``other_`` a second one, which may be the same. Blocks hold about 8 sqrt(n) SKUs, so that a block travels
    sqrt(n) / 16 times and no row outgrows a task. The comparisons themselves grow with the square of the number of SKUs.
    """
    blocks = math.ceil(math.sqrt(points.count()) / 8) or 1
    lists = [F.collect_list("sku_code").alias("sku_code"), F.collect_list("cluster").alias("cluster"), F.flatten(F.collect_list(F.array(*FEATS))).alias("vectors")]
    packed = _checkpoint(points.groupBy(F.pmod(F.xxhash64("sku_code"), F.lit(blocks)).cast("int").alias("block")).agg(*lists))
    # Each block meets itself and the half of the circle of blocks that follows it, so all have equally much to do.
    others = packed.select(*[F.col(c).alias(f"other_{c}") for c in packed.columns], F.explode(F.sequence(F.lit(0), F.lit(blocks // 2))).alias("_step"))
    others = others.filter((2 * F.col("_step") != blocks) | (F.col("other_block") < blocks // 2))
    others = others.withColumn("block", (F.col("other_block") + F.col("_step")) % blocks).drop("_step")
    return packed.join(others.repartition(blocks, "block"), "block")


def _near_and_far(x: np.ndarray, y: np.ndarray):
    """(rows of ``x``, their distances to all of ``y``) for a few rows at a time, by one matrix product each.

    Squares below the product's rounding error count as zero, so that equal vectors have no distance.
    """
    xx, yy = (x * x).sum(axis=1), (y * y).sum(axis=1)
    left, right = np.column_stack([x, xx, np.ones(len(x))]), np.column_stack([-2 * y, np.ones(len(y)), yy]).T.copy()
    least, step = 1e-14 * (xx.max() + yy.max()), max(1, 100_000 // len(y))
    for at in range(0, len(x), step):
        d = left[at : at + step] @ right
        d *= d > least
        yield slice(at, at + step), np.sqrt(d, out=d)


def silhouette_scores(scaled: DataFrame) -> DataFrame:
    """Exact silhouette (Euclidean) of every SKU; 0 for a SKU alone in its cluster, or where there is one cluster."""
    sizes = {r["cluster"]: r["count"] for r in scaled.groupBy("cluster").count().orderBy("cluster").collect()}
    names = [f"to_{j}" for j in range(len(sizes))]

    def totals(batches):
        for pdf in batches:
            for b in pdf.itertuples():
                x, y = b.vectors.reshape(-1, len(FEATS)), b.other_vectors.reshape(-1, len(FEATS))
                member, other_member = (np.equal.outer(np.asarray(c), list(sizes)).astype(float) for c in (b.cluster, b.other_cluster))
                sums, other_sums = np.zeros((len(x), len(sizes))), np.zeros((len(y), len(sizes)))
                for rows, d in _near_and_far(x, y):
                    sums[rows] = d @ other_member
                    if b.block != b.other_block:
                        other_sums += d.T @ member[rows]
                yield pd.DataFrame({"sku_code": b.sku_code, "cluster": b.cluster} | dict(zip(names, sums.T)))
                if b.block != b.other_block:
                    yield pd.DataFrame({"sku_code": b.other_sku_code, "cluster": b.other_cluster} | dict(zip(names, other_sums.T)))

    schema = ", ".join(["sku_code bigint", "cluster int", *[f"{n} double" for n in names]])
    sums = block_pairs(scaled).mapInPandas(totals, schema).groupBy("sku_code", "cluster").agg(*[F.sum(n).alias(n) for n in names])
    own, others = F.lit(None).cast("double"), [F.lit(None).cast("double")] * 2
    for name, (label, size) in zip(names, sizes.items()):
        mine = F.col("cluster") == label
        own = F.when(mine, F.col(name) / (size - 1) if size > 1 else None).otherwise(own)
        others.append(F.when(~mine, F.col(name) / size))
    other = F.least(*others)
    return sums.select("sku_code", F.coalesce(F.try_divide(other - own, F.greatest(own, other)), F.lit(0.0)).alias("silhouette"))


def cluster_quality(scaled: DataFrame) -> DataFrame:
    """Inertia, silhouette, Calinski-Harabasz and Davies-Bouldin of a labelling of scaled vectors."""
    cents = dict(centroids_of(scaled))
    ids = sorted(cents)
    k = len(ids)
    overall = scaled.agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in FEATS]).collect()[0]
    n = int(overall["n"])
    c_all = [float(overall[f]) for f in FEATS]
    arr = F.array(*[F.lit(i) for i in ids])
    idx = F.array_position(arr, F.col("cluster")).cast("int")
    cent_cols = [F.element_at(F.array(*[F.lit(cents[i][d]) for i in ids]), idx) for d in range(len(FEATS))]
    d2 = None
    for d, f in enumerate(FEATS):
        t = (F.col(f) - cent_cols[d]) * (F.col(f) - cent_cols[d])
        d2 = t if d2 is None else d2 + t
    per = scaled.groupBy("cluster").agg(
        F.sum(d2).alias("ss"), F.avg(F.sqrt(d2)).alias("s"), F.count(F.lit(1)).alias("nj")
    ).collect()
    per = {int(r["cluster"]): r for r in per}
    inertia = float(sum(r["ss"] for r in per.values()))
    between = sum(per[i]["nj"] * sum((cents[i][d] - c_all[d]) ** 2 for d in range(len(FEATS))) for i in ids)
    ch = (between / (k - 1)) / (inertia / (n - k)) if k > 1 and n > k and inertia > 0 else None
    db = None
    if k > 1:
        tot = 0.0
        for i in ids:
            best = 0.0
            for j in ids:
                if i == j:
                    continue
                dist = math.sqrt(sum((cents[i][d] - cents[j][d]) ** 2 for d in range(len(FEATS))))
                val = (per[i]["s"] + per[j]["s"]) / dist if dist > 0 else float("inf")
                best = max(best, val)
            tot += best
        db = tot / k
    sil = silhouette_scores(scaled).agg(F.avg("silhouette").alias("silhouette"))
    return sil.select(
        F.lit(k).cast("int").alias("n_clusters"),
        F.lit(inertia).cast("double").alias("inertia"),
        F.col("silhouette"),
        F.lit(ch).cast("double").alias("calinski_harabasz"),
        F.lit(db).cast("double").alias("davies_bouldin"),
    )


def select_k(scaled: DataFrame, ks=range(2, 11), seed: int = 42, n_init: int = 10) -> DataFrame:
    """K-means inertia and silhouette for each k, to choose the number of segments."""
    labels = kmeans_fits(scaled, ks, seed, n_init)

    def score(k: int) -> tuple:
        q = cluster_quality(_checkpoint(scaled.join(labels[k], "sku_code"))).collect()[0]
        return int(k), q["inertia"], q["silhouette"], q["n_clusters"]

    with ThreadPoolExecutor(FITS) as pool:
        rows = list(pool.map(inheritable_thread_target(scaled.sparkSession)(score), ks))
    return scaled.sparkSession.createDataFrame(rows, "k int, inertia double, silhouette double, n_clusters int")


# --- stored model: assignment of newcomers and monthly migration -------------------------------------


def assign_to_centroids(
    features: DataFrame, stats: DataFrame, centroids: list[list[float]], keep: list[str] | None = None
) -> DataFrame:
    """Scale with stored stats and assign to the nearest stored centroid (ties: lower id)."""
    keep = keep or ["sku_code"]
    scaled = apply_scaler(features, stats, keep)
    idx, dist = nearest_centroid(scaled, centroids)
    return scaled.select(*keep, idx.alias("cluster"), dist.alias("distance"))


def assign_new_skus(
    daily: DataFrame, features: DataFrame, stats: DataFrame, centroids: list[list[float]], min_history_days: int = 90
) -> DataFrame:
    """Nearest stored centre per SKU; SKUs with under ``min_history_days`` of history stay unassigned."""
    hist = daily.groupBy("sku_code").agg(
        (F.datediff(F.max("date"), F.min("date")) + 1).cast("int").alias("history_days")
    )
    assigned = assign_to_centroids(features, stats, centroids)
    ok = F.col("history_days") >= min_history_days
    return hist.join(assigned, "sku_code").select(
        "sku_code",
        "history_days",
        F.when(ok, F.col("cluster")).alias("cluster"),
        F.when(ok, F.col("distance")).alias("distance"),
    )


def cluster_migration(daily: DataFrame, stats: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """SKUs whose monthly features move them to another stored centre than their previous month."""
    monthly = daily.withColumn("month", F.date_format("date", "yyyy-MM"))
    feats = sku_features_by(monthly, "month")
    assigned = assign_to_centroids(feats, stats, centroids, keep=["sku_code", "month"])
    w = Window.partitionBy("sku_code").orderBy("month")
    prev = assigned.withColumn("from_cluster", F.lag("cluster").over(w))
    return prev.filter(F.col("from_cluster").isNotNull() & (F.col("from_cluster") != F.col("cluster"))).select(
        "sku_code", "month", F.col("from_cluster").cast("int"), F.col("cluster").alias("to_cluster")
    )


def sku_features_by(daily: DataFrame, period: str) -> DataFrame:
    """The clustering features per (sku_code, ``period``) from that period's daily rows only."""
    from stockpulse.operators import features as fx

    w = Window.partitionBy("sku_code", period).orderBy("date", "temp_category")
    pos = daily.withColumn("_pos", (F.row_number().over(w) - 1).cast("double"))
    agg = pos.groupBy("sku_code", period).agg(
        *fx._stats_aggs(), *fx._pattern_aggs(), fx._trend_agg(), fx._zero_ratio_agg(), *fx._weekend_aggs()
    )
    return agg.withColumns({"cv": fx._cv(), **fx._pattern_cols(), "weekend_ratio": fx._weekend_ratio()}).select(
        "sku_code", period, *FEATS
    )


def cluster_policies(labelled: DataFrame, policies: DataFrame) -> DataFrame:
    """Each SKU's segment rank (0 = highest mean demand, ties to the smaller id) and its policy row."""
    ranks = rank_clusters(labelled.select("sku_code", "cluster"), labelled, ties="id")
    pol = policies.select(
        "cluster_rank", "segment_name", "stock_policy", "safety_days_min", "safety_days_max", "order_cycle",
        "storage_area", "forecast_model",
    )
    return (
        labelled.select("sku_code", "cluster")
        .join(F.broadcast(ranks), "cluster")
        .withColumnRenamed("_rank", "cluster_rank")
        .join(pol, "cluster_rank", "left")
        .select("sku_code", "cluster_rank", *pol.columns[1:])
    )


# --- nearest neighbours --------------------------------------------------------------------------------


def k_distance(scaled: DataFrame, k: int = 5) -> DataFrame:
    """Distance from each SKU to its k-th nearest vector (itself first, at 0), ranked descending; NULL below k SKUs."""
    scaled = stored(scaled.select("sku_code", *FEATS), "vectors")
    kth = kth_distances(scaled, FEATS, k)
    ranked = stored(scaled.join(kth, FEATS).select("sku_code", F.col("kth").alias("k_distance")), "k-distances")
    return dense_index(ranked, [F.desc_nulls_last("k_distance"), F.asc("sku_code")], "position", start=1)


# --- bootstrap stability -------------------------------------------------------------------------------


def _draws(sku: np.ndarray, number: np.ndarray) -> np.ndarray:
    """A random 64-bit integer per number (rows) and SKU (columns), the same whenever it is asked for."""
    x = sku.astype(np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15) + (number.astype(np.uint64)[:, None] + np.uint64(1)) * np.uint64(0xD1342543DE82EF95)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x


#: Chances that a SKU is drawn at most 0, 1, ... 9 times in a bootstrap resample (Poisson with mean 1).
_DRAWN = np.cumsum([math.exp(-1.0) / math.factorial(i) for i in range(10)])


def _times_drawn(sku: np.ndarray, resample: np.ndarray, seed: int) -> np.ndarray:
    return np.searchsorted(_DRAWN, _draws(sku, resample + seed * 1_000_003) / 2.0**64).astype(float)


def bootstrap_fits(blocks: DataFrame, k: int, resamples: int, seed: int, starts: int, max_rounds: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Centres of the best K-means fit to every bootstrap resample, and the rounds that each fit took.

    ``blocks`` holds arrays ``sku_code`` and ``vectors``. All fits share each round, which returns sums per block, fit
    and cluster, and a fit drops out once none of its SKUs changes cluster. Raises if one never does.
    """
    width, fits = len(FEATS), np.arange(resamples * starts)

    def over_blocks(schema: str, answer):
        def run(batches):
            for pdf in batches:
                for b in pdf.itertuples():
                    yield answer(b.sku_code, b.vectors.reshape(-1, width))
        return blocks.select("sku_code", "vectors").mapInPandas(run, schema)

    # Each start is k of the resample's SKUs: the first in a random order, from the first k of every block.
    def first(sku, x):
        drawn = _times_drawn(sku, fits // starts, seed) > 0
        order = np.where(drawn, _draws(sku, fits + (seed + 1) * 7_000_003) >> np.uint64(1), np.uint64(2**63 - 1))
        at = np.argsort(order, axis=1)[:, :k]
        fit, place = np.nonzero(np.take_along_axis(drawn, at, 1))
        return pd.DataFrame({"fit": fit, "key": order[fit, at[fit, place]].astype(np.int64), "sku_code": sku[at[fit, place]], "x": list(x[at[fit, place]])})

    ranked = over_blocks("fit long, key long, sku_code long, x array<double>", first)
    ranked = ranked.withColumn("j", F.row_number().over(Window.partitionBy("fit").orderBy("key", "sku_code")) - 1).filter(F.col("j") < k)
    centres = np.full((len(fits), k, width), np.inf)
    for r in ranked.collect():
        centres[r["fit"], r["j"]] = r["x"]

    marks, rounds, costs = np.full(len(fits), -1, object), np.zeros(len(fits), int), np.zeros(len(fits))
    active = fits
    names = ["weight", "cost", *[f"s{i}" for i in range(width)]]
    for _ in range(max_rounds):
        def step(sku, x, active=active, now=centres[active]):
            weight = _times_drawn(sku, active // starts, seed)
            squares = _squares(x, now)
            near, least = squares.argmin(axis=2), squares.min(axis=2)
            # Changes whenever a SKU changes cluster, whatever the order of the sums.
            mark = ((_draws(sku, np.zeros(1)) >> np.uint64(32)) * (near + 1).astype(np.uint64) * (weight > 0)).sum(axis=1)
            out = []
            for j in range(k):
                w = weight * (near == j)
                out.append(np.column_stack([w.sum(axis=1), (w * least).sum(axis=1), w @ x]))
            rows = pd.DataFrame(np.concatenate(out), columns=names)
            rows.insert(0, "fit", np.tile(active, k))
            rows.insert(1, "j", np.repeat(np.arange(k), len(active)))
            return rows.assign(mark=np.where(rows["j"] == 0, np.tile(mark % np.uint64(2**40), k), 0).astype(np.int64))

        schema = "fit long, j long, " + ", ".join(f"{n} double" for n in names) + ", mark long"
        sums = over_blocks(schema, step).groupBy("fit", "j").agg(*[F.sum(n).alias(n) for n in (*names, "mark")]).toPandas()
        held = sums["weight"].to_numpy() > 0
        at = sums["fit"].to_numpy(), sums["j"].to_numpy()
        centres[at[0][held], at[1][held]] = sums.loc[held, names[2:]].to_numpy() / sums.loc[held, ["weight"]].to_numpy()
        per_fit = sums.groupby("fit")[["mark", "cost"]].sum()
        done = [f for f in active if per_fit.loc[f, "mark"] == marks[f]]
        marks[per_fit.index], costs[per_fit.index] = per_fit["mark"], per_fit["cost"]
        rounds[active] += 1
        active = np.setdiff1d(active, done)
        if not len(active):
            best = costs.reshape(resamples, starts).argmin(axis=1)
            return centres[np.arange(resamples) * starts + best], rounds
    raise RuntimeError(f"{len(active)} fits still change after {max_rounds} rounds")


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances by fit, vector and centre."""
    return sum((x[None, :, None, f] - centres[:, None, :, f]) ** 2 for f in range(x.shape[1]))


def cluster_stability(scaled: DataFrame, k: int = 4, resamples: int = 100, seed: int = 42, starts: int = 3) -> DataFrame:
    """Bootstrap stability of K-means: mean and std of the adjusted Rand index.

    Every resample draws each SKU a Poisson(1) number of times and is fitted until it converges. The index compares,
    over the SKUs drawn, the resample's clustering with that of all data.
    """
    labels = kmeans_fit(scaled, k, seed, n_init=10)
    rows = scaled.join(labels, "sku_code")
    block = F.pmod(F.xxhash64("sku_code"), F.lit(-(-rows.count() // 1000) or 1)).alias("block")
    blocks = _checkpoint(rows.groupBy(block).agg(
        F.collect_list("sku_code").alias("sku_code"), F.collect_list("cluster").alias("cluster"), F.flatten(F.collect_list(F.array(*FEATS))).alias("vectors")))
    centres, _ = bootstrap_fits(blocks, k, resamples, seed, starts)

    def overlaps(batches):
        for pdf in batches:
            for b in pdf.itertuples():
                drawn = _times_drawn(b.sku_code, np.arange(resamples), seed)
                near = _squares(b.vectors.reshape(-1, len(FEATS)), centres).argmin(axis=2)
                for full in range(k):
                    own = drawn * (np.asarray(b.cluster) == full)
                    yield pd.DataFrame({"r": np.repeat(np.arange(resamples), k), "full": full, "boot": np.tile(np.arange(k), resamples),
                                        "nij": np.stack([(own * (near == j)).sum(axis=1) for j in range(k)], 1).ravel()})

    nij = blocks.mapInPandas(overlaps, "r long, full long, boot long, nij double").groupBy("r", "full", "boot").agg(F.sum("nij").alias("nij")).toPandas()
    index = [rand_index(own["nij"].to_numpy().reshape(k, k)) for _, own in nij.sort_values(["r", "full", "boot"]).groupby("r")]
    std = float(np.std(index, ddof=1)) if len(index) > 1 else None
    return scaled.sparkSession.createDataFrame(
        [(resamples, k, float(np.mean(index)) if index else None, std)], "resamples int, k int, mean_ari double, std_ari double")


def rand_index(overlap: np.ndarray) -> float:
    """Adjusted Rand index of two clusterings from the sizes of their overlaps; 1 where it is undefined."""
    both, one, other, every = ((n * (n - 1) / 2).sum() for n in (overlap, overlap.sum(axis=0), overlap.sum(axis=1), overlap.sum(keepdims=True)))
    expected = one * other / every if every else 0.0
    most = (one + other) / 2
    return float((both - expected) / (most - expected)) if most != expected else 1.0
