"""Similarity between current tickers: exact nearest peers and fundamentals clusters.

Nearest peers are found exactly without comparing every pair. Standardised
vectors are bucketed into a grid of cells of side ``s``; each ticker is compared
only with tickers in its own and the 3^d neighbouring cells (an equi-join on cell
keys). Any ticker outside those cells is farther than ``s``, so a ticker whose
k-th candidate distance is at most ``s`` has its final ranks. The rest are
retried with a doubled cell side until every ticker is settled; the last pass
(a side larger than the data's spread) covers all tickers by construction.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PEER_FEATURES = ("PL", "PVP", "ROE", "DivYield")


def standardize(df: DataFrame, features, id_col: str = "ticker", fill: bool = False) -> DataFrame:
    """``id_col`` plus ``z``: the features as (value - mean) / population std (0 if std 0).

    Rows with a null feature are dropped first or, with ``fill``, kept with the mean in
    its place; the statistics are one global aggregate row read back as scalar subqueries.
    """
    rows = df
    if not fill:
        for f in features:
            rows = rows.where(F.col(f).isNotNull())
    stats = rows.agg(
        *[F.avg(f).alias(f"m_{f}") for f in features],
        *[F.stddev_pop(f).alias(f"s_{f}") for f in features],
    )
    zs = []
    for f in features:
        mean = stats.select(f"m_{f}").scalar()
        sd = stats.select(f"s_{f}").scalar()
        zs.append(F.coalesce(F.when(sd > 0, (F.col(f) - mean) / sd), F.lit(0.0)))
    return rows.select(id_col, F.array(*zs).alias("z"))


def _distance(a: Column, b: Column) -> Column:
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))


def _cell(z: Column, side: float) -> Column:
    return F.transform(z, lambda v: F.floor(v / F.lit(side)).cast("long"))


def _initial_side(n_points: int, dims: int, k: int, spread: float) -> float:
    """Cell side for which a cell's 3^d neighbourhood holds about 2k points on average.

    Points are assumed to fill the cube of half-width ``spread`` (at most 3
    standard units, where nearly all standardised values lie).
    """
    extent = 2.0 * max(min(spread, 3.0), 0.5)
    per_cell = max(2.0 * k / 3 ** dims, 1.0 / max(n_points, 1))
    return max(extent * (per_cell / max(n_points, 1)) ** (1.0 / dims), 1e-3)


def nearest_peers(points: DataFrame, k: int = 5, side: float | None = None, max_passes: int = 64) -> DataFrame:
    """Exact k nearest peers of every point (``ticker``, ``z``) by Euclidean distance.

    Returns ``ticker, peer, distance, rank``; equal distances share the smallest
    rank and ranks above ``k`` are dropped. Points are checkpointed once, so the
    passes do not recompute the input.
    """
    points = points.select("ticker", "z").checkpoint()
    stats = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.size("z")).alias("dims"),
        F.max(F.array_max(F.transform("z", lambda v: F.abs(v)))).alias("spread"),
    ).first()
    n_points, dims, spread = stats["n"], stats["dims"] or 0, stats["spread"] or 0.0
    if n_points == 0 or dims == 0:
        return points.sparkSession.createDataFrame([], "ticker string, peer string, distance double, rank int")
    side = side or _initial_side(n_points, dims, k, spread)
    offsets = F.array(*[
        F.array(*[F.lit(o) for o in combo]) for combo in itertools.product((-1, 0, 1), repeat=dims)
    ])
    pending = points.select(F.col("ticker").alias("_src"), F.col("z").alias("_src_z"))
    settled = []
    for _ in range(max_passes):
        final = side > 2 * spread + 1
        grid = points.select(F.col("ticker").alias("peer"), "z", _cell(F.col("z"), side).alias("_cell"))
        probes = pending.select(
            "_src", "_src_z", F.explode(offsets).alias("_off"),
        ).select(
            "_src", "_src_z",
            F.zip_with(_cell(F.col("_src_z"), side), F.col("_off"), lambda c, o: c + o).alias("_cell"),
        )
        cand = probes.join(grid, "_cell").where(F.col("peer") != F.col("_src")).select(
            "_src", "peer", _distance(F.col("_src_z"), F.col("z")).alias("distance")
        )
        by_src = Window.partitionBy("_src").orderBy("distance")
        ranked = cand.select(
            "*",
            F.rank().over(by_src).alias("rank"),
            F.row_number().over(by_src).alias("_pos"),
            F.count(F.lit(1)).over(Window.partitionBy("_src")).alias("_found"),
        ).where(F.col("rank") <= k).checkpoint()
        kth = ranked.groupBy("_src").agg(
            F.max(F.when(F.col("_pos") == k, F.col("distance"))).alias("_kth"),
            F.max("_found").alias("_found"),
        )
        done_src = kth.where(
            F.lit(final)
            | (F.col("_kth") <= F.lit(side))
            | (F.col("_found") >= F.lit(n_points - 1))
        ).select("_src")
        settled.append(
            ranked.join(done_src, "_src").select(
                F.col("_src").alias("ticker"), "peer", "distance", F.col("rank").cast("int").alias("rank")
            )
        )
        pending = pending.join(done_src, "_src", "left_anti").checkpoint()
        if final or pending.isEmpty():
            break
        side *= 2
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def ticker_nearest_peers(current: DataFrame, k: int = 5) -> DataFrame:
    """For each current ticker with PL, PVP, ROE and DivYield, its k nearest peers."""
    return nearest_peers(standardize(current, PEER_FEATURES), k)


CLUSTER_FEATURES = ("PL", "PVP", "DivYield", "ROE", "ROIC", "MrgLiq", "LiqCorr", "DivBrutaPatrimonio")


def fundamentals_clusters(current: DataFrame, k: int = 6, seed: int = 7,
                          features=CLUSTER_FEATURES) -> DataFrame:
    """K-means clusters of current tickers over standardised fundamentals.

    Uses Spark MLlib's distributed k-means (k-means|| initialisation) on every ticker,
    a missing feature counting as average; returns ``ticker, cluster, distance`` where distance
    is to the assigned centre in standardised units.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    pts = standardize(current, features, fill=True).withColumn("features", array_to_vector("z")).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(pts)
    centers = model.clusterCenters()
    assigned = model.transform(pts)
    centre = F.element_at(
        F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers]), F.col("cluster") + 1
    )
    return assigned.select(
        "ticker",
        F.col("cluster").cast("int").alias("cluster"),
        _distance(vector_to_array("features"), centre).alias("distance"),
    )
