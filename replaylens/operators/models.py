"""Learned and iterative reports: round-win model, death hot spots.

Both run as Spark jobs over the whole data: the win model is MLlib logistic
regression, and the hot spots are Lloyd's k-means iterations expressed as
DataFrame aggregates, with only the centroids (at most ``k`` per map)
passing through the driver between iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replaylens.functions.columns import SIDES
from replaylens.session import materialize

TRAIN_BELOW = 8000
HOTSPOTS = 8


def round_win_examples(last_rounds: DataFrame, equipment: DataFrame, ids: DataFrame) -> DataFrame:
    """Labelled rounds: both sides' equipment, CT-win label, train/test split.

    The split uses the last four digits of the match id, so every round of a
    match falls on the same side of it and a re-run splits identically.
    """
    rounds = last_rounds.where(F.col("winner").isin(*SIDES)).join(equipment, ["demo_key", "round_num"]).where(
        F.col("ct_equip_value").isNotNull() & F.col("t_equip_value").isNotNull()
    ).join(ids, "demo_key")
    ct, t = F.col("ct_equip_value").cast("double"), F.col("t_equip_value").cast("double")
    return rounds.select(
        "demo_key", "round_num",
        (F.col("winner") == "ct").cast("double").alias("label"),
        (ct / 1000.0).alias("ct_k"), (t / 1000.0).alias("t_k"),
        F.log1p(F.greatest(ct, F.lit(0.0))).alias("ct_log"), F.log1p(F.greatest(t, F.lit(0.0))).alias("t_log"),
        (F.substring(F.col("match_id"), -4, 4).cast("int") < TRAIN_BELOW).alias("train"),
    )


def round_win_model(examples: DataFrame) -> DataFrame:
    """Fit logistic regression on the training rounds; predict P(CT wins) on the rest.

    Features are the two equipment values and their logarithms, nothing
    else. Returns (demo_key, round_num, p_ct) for the test rounds.
    """
    examples = materialize(examples, "win-examples")
    inputs = ["ct_k", "t_k", "ct_log", "t_log"]
    train = VectorAssembler(inputCols=inputs, outputCol="features").transform(examples.where(F.col("train")))
    model = LogisticRegression(maxIter=50, regParam=0.001, featuresCol="features", labelCol="label").fit(train)
    odds = sum((F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, inputs, strict=True)), F.lit(model.intercept))
    return examples.where(~F.col("train")).select("demo_key", "round_num", (1 / (1 + F.exp(-odds))).alias("p_ct"))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _nearest_centroid(state: dict) -> F.Column:
    """Id of the nearest centroid of the row's map; ties go to the lower id.

    The centroids (at most ``k`` per map) are literals inside one SQL
    expression, so each task evaluates it with no join or shuffle, and the
    expression is parsed once per iteration.
    """
    by_map: dict = {}
    for (m, c), (x, y) in sorted(state.items()):
        by_map.setdefault(m, []).append(f"named_struct('cid', {int(c)}, 'cx', {float(x)!r}D, 'cy', {float(y)!r}D)")
    lookup = ", ".join(f"{_sql_text(m)}, array({', '.join(e)})" for m, e in by_map.items())
    dist = "(x - c.cx) * (x - c.cx) + (y - c.cy) * (y - c.cy)"
    return F.expr(
        f"aggregate(map({lookup})[map_name], named_struct('d', double('inf'), 'cid', -1), "
        f"(b, c) -> if({dist} < b.d OR ({dist} = b.d AND c.cid < b.cid), "
        f"named_struct('d', {dist}, 'cid', c.cid), b)).cid"
    )


def death_hotspot_clusters(spark: SparkSession, kills: DataFrame, info: DataFrame,
                           k: int = HOTSPOTS, max_iterations: int | None = None) -> DataFrame:
    """K-means fixed point of death positions per map, k = min(8, distinct points).

    Points are weighted distinct positions. Each iteration assigns every
    point to its nearest centroid with an expression over the map's
    centroids (literals, at most ``k`` entries per map) and
    recomputes centroids with one partial aggregate. Iterations stop when
    no cluster's count or sums change: the assignment is then stable and
    every centroid is the mean of its points. An emptied cluster is
    re-seeded at the point farthest from its centroid. Each iteration is one
    scan of the checkpointed points and one partial aggregate; the centroids
    travel inside the expression. A limit given as ``max_iterations`` raises an
    error when it is reached, so unsettled clusters are never returned.
    """
    placed = kills.where(F.col("victim_X").isNotNull() & F.col("victim_Y").isNotNull()).join(
        info.select("demo_key", "map_name"), "demo_key"
    )
    points = materialize(placed.groupBy("map_name", F.col("victim_X").alias("x"), F.col("victim_Y").alias("y")).agg(
        F.count(F.lit(1)).alias("w")
    ), "death-points")
    ranked = points.withColumn(
        "_r", F.row_number().over(Window.partitionBy("map_name").orderBy(F.xxhash64("x", "y"), "x", "y"))
    ).where(F.col("_r") <= k)
    state = {
        (r["map_name"], r["_r"] - 1): (r["x"], r["y"])
        for r in ranked.select("map_name", "_r", "x", "y").collect()
    }
    previous = None
    assigned = None
    for step in count():
        if step == max_iterations:
            raise RuntimeError(f"the hot spots did not settle in {max_iterations} iterations")
        assigned = points.withColumn("cid", _nearest_centroid(state))
        sums = {
            (r["map_name"], r["cid"]): (r["n"], r["sx"], r["sy"])
            for r in assigned.groupBy("map_name", "cid").agg(
                F.sum("w").alias("n"), F.sum(F.col("w") * F.col("x")).alias("sx"),
                F.sum(F.col("w") * F.col("y")).alias("sy"),
            ).collect()
        }
        empty = [key for key in state if key not in sums]
        if empty:
            state = _reseed(assigned, state, sums, empty)
            previous = None
            continue
        if previous is not None and _same(previous, sums):
            break
        previous = sums
        state = {key: (sx / n, sy / n) for key, (n, sx, sy) in sums.items()}
    counts = assigned.groupBy("map_name", "cid").agg(F.sum("w").alias("deaths"))
    result = _centroid_rows(spark, state).join(counts, ["map_name", "cid"]).select(
        "map_name", F.col("cid").cast("int").alias("cluster_id"), "centroid_x", "centroid_y",
        F.col("deaths").cast("bigint").alias("deaths"),
    )
    return result


def _same(a: dict, b: dict, tol: float = 1e-9) -> bool:
    if a.keys() != b.keys():
        return False
    for key, (n, sx, sy) in b.items():
        pn, psx, psy = a[key]
        if n != pn or abs(sx - psx) > tol * max(1.0, abs(psx)) or abs(sy - psy) > tol * max(1.0, abs(psy)):
            return False
    return True


def _reseed(assigned: DataFrame, state: dict, sums: dict, empty: list) -> dict:
    """Move each emptied centroid to the point farthest from its nearest live centroid."""
    state = dict(state)
    for key, (n, sx, sy) in sums.items():
        state[key] = (sx / n, sy / n)
    for map_name, cid in empty:
        live = [xy for (m, c), xy in state.items() if m == map_name and (m, c) not in empty]
        dist = F.least(*[
            (F.col("x") - cx) * (F.col("x") - cx) + (F.col("y") - cy) * (F.col("y") - cy) for cx, cy in live
        ]) if len(live) > 1 else (
            (F.col("x") - live[0][0]) * (F.col("x") - live[0][0]) + (F.col("y") - live[0][1]) * (F.col("y") - live[0][1])
        )
        row = (
            assigned.where(F.col("map_name") == map_name)
            .select("x", "y", dist.alias("_d"))
            .orderBy(F.col("_d").desc(), "x", "y")
            .first()
        )
        state[(map_name, cid)] = (row["x"], row["y"])
    return state


def _centroid_rows(spark: SparkSession, state: dict) -> DataFrame:
    """The centroids as a frame of literals (at most k per map)."""
    rows = [F.struct(F.lit(m).alias("map_name"), F.lit(c).alias("cid"),
                     F.lit(float(x)).alias("centroid_x"), F.lit(float(y)).alias("centroid_y"))
            for (m, c), (x, y) in sorted(state.items())]
    return spark.range(1).select(F.inline(F.array(*rows)))
