"""What each player's presence adds to their side's chance to win a round.

A round's result is modelled as a constant plus the values of the players on CT minus those
on T. Ridge regression finds the values: it tells players apart who mostly
play together, and keeps those with few rounds near zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylens.functions.columns import SIDES
from replaylens.session import materialize

PENALTY, ERROR = 100.0, 1e-7


def player_plus_minus(rounds: DataFrame, ticks: DataFrame, penalty: float = PENALTY, error: float = ERROR) -> DataFrame:
    """(steamid, rounds, plus_minus) of every player seen at the freeze end of a round that has a winner.

    ``rounds`` has one row for each round. Someone seen on both sides in a round plays it for neither.

    The equations are solved by conjugate gradients, with one row for each player. Rounds between the same
    players count as one row with a weight. ``penalty`` bounds how far a value can be off, given how
    far the equations still are from holding, and the steps go on until that is below ``error``.
    """
    won = rounds.where(F.col("winner").isin(*SIDES)).select("demo_key", "round_num", F.col("freeze_end").alias("tick"), (F.col("winner") == "ct").cast("int").alias("won"))
    sides = ticks.where(F.col("side").isin(*SIDES) & F.col("steamid").isNotNull()).join(won, ["demo_key", "round_num", "tick"]).groupBy(
        "demo_key", "round_num", "won", "steamid").agg((F.max((F.col("side") == "ct").cast("int")) - F.max((F.col("side") == "t").cast("int"))).alias("x"))
    played = sides.groupBy("demo_key", "round_num", "won").agg(F.array_sort(F.collect_list(F.struct("steamid", "x"))).alias("players"))
    lineups = materialize(played.groupBy("players").agg(F.count(F.lit(1)).alias("n"), F.sum("won").alias("won")).withColumn(
        "lineup", F.monotonically_increasing_id()), "lineups")
    total, wins = lineups.agg(F.sum("n"), F.sum("won")).first()
    entries = materialize(lineups.select("lineup", "n", "won", F.inline("players")), "lineup-players")
    if not total:
        return entries.select("steamid", F.col("n").alias("rounds"), F.lit(0.0).alias("plus_minus"))

    # Of each player: rounds, their sum of x, the value b, the residual r, the step p and its image s.
    zero, x = F.lit(0.0), F.col("x")
    state = entries.groupBy("steamid").agg(
        F.sum("n").alias("rounds"), F.sum(F.col("n") * x).cast("double").alias("c"), F.sum(F.col("n") * x * x).cast("double").alias("weight"),
        F.sum(x * (F.col("won") - F.col("n") * F.lit(wins / total))).alias("r")).select("*", zero.alias("b"), zero.alias("p"), zero.alias("s"))
    u = F.col("r") / (F.col("weight") + penalty)
    step = before = None
    while True:
        sums = entries.join(state.select("steamid", u.alias("u")), "steamid").groupBy("lineup", "n").agg(
            F.sum(x * F.col("u")).alias("v"), F.collect_list(F.struct("steamid", "x")).alias("players"))
        image = sums.select(F.inline("players"), (F.col("n") * F.col("v")).alias("v")).groupBy("steamid").agg(F.sum(x * F.col("v")).alias("image"))
        state = materialize(state.join(image, "steamid").withColumn("u", u), "plus-minus")
        left, ru, cu, uu, ui = state.agg(*[F.sum(F.col(a) * F.col(b)) for a, b in (("r", "r"), ("r", "u"), ("c", "u"), ("u", "u"), ("u", "image"))]).first()
        if left ** 0.5 <= error * penalty:
            return state.select("steamid", "rounds", F.col("b").alias("plus_minus"))
        # The constant takes up the mean of all rounds, which lowers each image by its share.
        curve = ui - cu * cu / total + penalty * uu
        turn = ru / before if before else 0.0
        step = ru / (curve - turn * ru / step) if before else ru / curve
        before = ru
        moved = state.withColumn("p", F.col("u") + turn * F.col("p")).withColumn(
            "s", F.col("image") - F.col("c") * (cu / total) + penalty * F.col("u") + turn * F.col("s"))
        state = moved.select("steamid", "rounds", "c", "weight", (F.col("r") - step * F.col("s")).alias("r"), (F.col("b") + step * F.col("p")).alias("b"), "p", "s")
