"""Reports on how players affect others: duels, blinding, and the chance to win a round.

Inputs are frames of accepted replays with verbatim repeats already removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaylens.functions.columns import SIDES, opposing
from replaylens.operators.stats import ANALYSIS_CTES
from replaylens.session import materialize

# Share of a player's score that comes from duels, and the relative error allowed for each score.
DUEL_SHARE, ERROR = 0.85, 1e-6
TEAM_SIZE = 5


def player_duel_rank(kills: DataFrame, share: float = DUEL_SHARE, error: float = ERROR) -> DataFrame:
    """(steamid, score, kills, deaths) of every player in a duel with a known enemy; scores sum to 1.

    A player passes ``share`` of the score to their killers, by how often each killed them,
    and all players receive the rest in equal parts. Players who never died pass
    theirs to everybody. Up to a common factor that is ``y = 1 + share * (what victims pass on)``.

    Each pass brings y closer to the solution, by the factor ``share`` at least. So after
    a pass that moved the values by d in total, no value is off by more than
    ``share / (1 - share) * d``. Every value is 1 or more, which turns this bound
    into one on relative errors, and the passes go on until it is below ``error``.
    """
    killer, victim = F.col("attacker_steamid"), F.col("victim_steamid")
    duels = kills.where(opposing(killer, victim) & opposing("attacker_side", "victim_side")).groupBy(
        killer.alias("killer"), victim.alias("victim")).agg(F.count(F.lit(1)).alias("n"))
    duels = materialize(duels, "duels")
    players = materialize(duels.select(F.inline(F.array(
        F.struct(F.col("killer").alias("steamid"), F.col("n").alias("kills"), F.lit(0).cast("bigint").alias("deaths")),
        F.struct(F.col("victim").alias("steamid"), F.lit(0).cast("bigint").alias("kills"), F.col("n").alias("deaths"))))).groupBy("steamid").agg(
        F.sum("kills").alias("kills"), F.sum("deaths").alias("deaths")), "players")
    passed = materialize(duels.join(players.select(F.col("steamid").alias("victim"), "deaths"), "victim").select(
        "killer", "victim", (share * F.col("n") / F.col("deaths")).alias("part")), "passed")

    scores, moved = players.select("steamid", F.lit(1.0).alias("y")), 1.0
    while moved * 2 * share / (1 - share) > error:
        for _ in range(4):  # passes in one job
            received = passed.join(scores.select(F.col("steamid").alias("victim"), "y"), "victim").groupBy(F.col("killer").alias("steamid")).agg(
                F.sum(F.col("part") * F.col("y")).alias("received"))
            scores = scores.select("steamid", F.col("y").alias("before")).join(received, "steamid", "left").select(
                "steamid", "before", (1 + F.coalesce("received", F.lit(0.0))).alias("y"))
        scores = materialize(scores, "duel-scores")
        moved, total = scores.agg(F.coalesce(F.sum(F.abs(F.col("y") - F.col("before"))), F.lit(0.0)), F.sum("y")).first()
    return players.join(scores, "steamid").select("steamid", (F.col("y") / F.lit(total)).alias("score"), "kills", "deaths")


def flash_effects(events: DataFrame, state: DataFrame, ticks: DataFrame) -> DataFrame:
    """Flashbangs per thrower, with the enemies and team-mates who were blind as they went off.

    A player's side at a flash is that of their last tick row up to then. One window over a
    player's rows of a match, tick rows and flashes together, finds it for all flashes.
    """
    flashes = events.where((F.col("event_name") == "flashbang_detonate") & F.col("user_steamid").isNotNull()).groupBy(
        "demo_key", "tick", F.col("user_steamid").alias("thrower")).agg(F.count(F.lit(1)).alias("flashes"))
    blind = state.where((F.col("flash_duration") > 0) & F.col("steamid").isNotNull()).join(flashes, ["demo_key", "tick"], "left_semi").groupBy(
        "demo_key", "tick", "steamid").agg(F.max("flash_duration").alias("duration"))

    seen = ticks.where(F.col("steamid").isNotNull()).select("demo_key", "steamid", "tick", "seq", F.struct("side").alias("seen"))
    asked = blind.select("demo_key", "steamid", "tick").unionByName(flashes.select("demo_key", F.col("thrower").alias("steamid"), "tick")).distinct()
    # A flash stands after all tick rows of its tick.
    order = Window.partitionBy("demo_key", "steamid").orderBy("tick", F.col("seen").isNull(), "seq")
    sides = seen.unionByName(asked, allowMissingColumns=True).withColumn("side", F.last("seen", ignorenulls=True).over(order)["side"]).where(
        F.col("seen").isNull()).select("demo_key", "steamid", "tick", "side")

    thrown = flashes.join(sides.select("demo_key", "tick", F.col("steamid").alias("thrower"), F.col("side").alias("thrower_side")), ["demo_key", "tick", "thrower"])
    hit = thrown.join(blind.join(sides, ["demo_key", "tick", "steamid"]), ["demo_key", "tick"])
    enemy = opposing("side", "thrower_side")
    mate = (F.col("side") == F.col("thrower_side")) & (F.col("steamid") != F.col("thrower"))
    none, rows = F.lit(0).cast("bigint"), [F.col("thrower").alias("steamid")]
    counted = thrown.select(*rows, "flashes", none.alias("enemies"), none.alias("mates"), F.lit(0.0).alias("time")).unionByName(hit.select(
        *rows, none.alias("flashes"), F.when(enemy, F.col("flashes")).otherwise(none).alias("enemies"), F.when(mate, F.col("flashes")).otherwise(none).alias("mates"),
        F.when(enemy, F.col("flashes") * F.col("duration")).otherwise(0.0).alias("time")))
    return counted.groupBy("steamid").agg(F.sum("flashes").alias("flashes"), F.sum("enemies").alias("enemies_blind"),
                                          F.sum("mates").alias("mates_blind"), F.sum("time").alias("enemy_blind_time"))


def player_win_impact(rounds: DataFrame, kills: DataFrame, team_size: int = TEAM_SIZE) -> DataFrame:
    """(steamid, kill_impact, death_impact): how kills and deaths moved a side's chance to win, summed up.

    The chance in a state (players alive on each side) is the share of rounds through
    that state that CT won. ``rounds`` has one row for each counted round.
    """
    won = rounds.where(F.col("winner").isin(*SIDES)).select("demo_key", "round_num", (F.col("winner") == "ct").cast("double").alias("won"))
    order = Window.partitionBy("demo_key", "round_num").orderBy("tick", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.struct(*[(F.lit(team_size) - F.count(F.when(F.col("victim_side") == side, 1)).over(order)).alias(side) for side in SIDES])
    start = F.struct(*[F.lit(team_size).cast("bigint").alias(side) for side in SIDES])
    states = kills.join(won, ["demo_key", "round_num"]).withColumn("after", after)
    states = states.withColumn("before", F.struct(*[(F.col(f"after.{side}") + F.coalesce((F.col("victim_side") == side).cast("bigint"), F.lit(0))).alias(side) for side in SIDES]))
    reached = won.select("demo_key", "round_num", "won", start.alias("state")).unionByName(
        states.select("demo_key", "round_num", "won", F.col("after").alias("state"))).distinct()
    # A state for each number of deaths that a round can have on either side: a small table.
    chances = F.broadcast(reached.groupBy("state").agg(F.avg("won").alias("chance")))
    value = lambda name: chances.select(F.col("state").alias(name), F.col("chance").alias(f"chance_{name}"))
    valued = states.join(value("before"), "before").join(value("after"), "after")
    gain = F.col("chance_after") - F.col("chance_before")
    for_side = lambda side: F.when(F.col(side) == "ct", gain).when(F.col(side) == "t", -gain).otherwise(0.0)
    return valued.select(F.inline(F.array(
        F.struct(F.when(opposing("attacker_side", "victim_side"), F.col("attacker_steamid")).alias("steamid"), for_side("attacker_side").alias("kill"), F.lit(0.0).alias("death")),
        F.struct(F.col("victim_steamid").alias("steamid"), F.lit(0.0).alias("kill"), for_side("victim_side").alias("death"))))).where(
        F.col("steamid").isNotNull()).groupBy("steamid").agg(F.sum("kill").alias("kill_impact"), F.sum("death").alias("death_impact"))


def lineup_results(rounds: DataFrame, ticks: DataFrame) -> DataFrame:
    """Rounds played and won by each set of players that stood on one side at freeze end."""
    counted = rounds.where(F.col("winner").isin(*SIDES)).select("demo_key", "round_num", F.col("freeze_end").alias("tick"), "winner")
    present = ticks.where(F.col("side").isin(*SIDES) & F.col("steamid").isNotNull()).select("demo_key", "round_num", "tick", "side", "steamid")
    sides = present.join(counted, ["demo_key", "round_num", "tick"]).groupBy("demo_key", "round_num", "side", "winner").agg(
        F.array_sort(F.collect_set("steamid")).alias("ids"))
    played = sides.groupBy("demo_key", "ids").agg(F.count(F.lit(1)).alias("rounds"), F.count_if(F.col("side") == F.col("winner")).alias("won"))
    return played.groupBy("ids").agg(F.count(F.lit(1)).alias("matches"), F.sum("rounds").alias("rounds"), F.sum("won").alias("rounds_won")).select(
        F.array_join("ids", ",").alias("lineup"), F.size("ids").alias("players"), "matches", "rounds", "rounds_won",
        (F.col("rounds_won") / F.col("rounds")).alias("win_share"))


FLASH_EFFECTS_SQL = f"""WITH {ANALYSIS_CTES},
flashes AS (SELECT demo_key, seq, tick, user_steamid AS thrower FROM acc_game_events
  WHERE event_name = 'flashbang_detonate' AND user_steamid IS NOT NULL),
blind AS (SELECT demo_key, tick, steamid, max(flash_duration) AS duration FROM acc_player_state
  WHERE flash_duration > 0 AND steamid IS NOT NULL GROUP BY 1, 2, 3),
asked AS (SELECT DISTINCT demo_key, tick, thrower AS steamid FROM flashes
  UNION SELECT demo_key, tick, steamid FROM blind WHERE (demo_key, tick) IN (SELECT (demo_key, tick) FROM flashes)),
sides AS (SELECT a.demo_key, a.tick, a.steamid, (SELECT arg_max(struct_pack(side := t.side), (t.tick, t.seq)).side FROM acc_ticks t
    WHERE t.demo_key = a.demo_key AND t.steamid = a.steamid AND t.tick <= a.tick) AS side FROM asked a),
hit AS (SELECT f.thrower, s.side AS own, o.side AS other, b.steamid, b.duration
  FROM flashes f LEFT JOIN sides s ON s.demo_key = f.demo_key AND s.tick = f.tick AND s.steamid = f.thrower
  LEFT JOIN blind b ON b.demo_key = f.demo_key AND b.tick = f.tick
  LEFT JOIN sides o ON o.demo_key = f.demo_key AND o.tick = f.tick AND o.steamid = b.steamid)
SELECT thrower AS steamid, (SELECT count(*) FROM flashes f WHERE f.thrower = h.thrower) AS flashes,
       count(*) FILTER (WHERE own <> other) AS enemies_blind,
       count(*) FILTER (WHERE own = other AND steamid <> thrower) AS mates_blind,
       coalesce(sum(duration) FILTER (WHERE own <> other), 0) AS enemy_blind_time
FROM hit h GROUP BY thrower"""

PLAYER_WIN_IMPACT_SQL = f"""WITH {ANALYSIS_CTES},
won AS (SELECT demo_key, round_num, (winner = 'ct')::INT AS won FROM last_rounds WHERE winner IN ('ct', 't')),
steps AS (SELECT k.*, won, 5 - count(*) FILTER (WHERE victim_side = 'ct') OVER w AS ct, 5 - count(*) FILTER (WHERE victim_side = 't') OVER w AS t
  FROM acc_kills k JOIN won USING (demo_key, round_num) WINDOW w AS (PARTITION BY demo_key, round_num ORDER BY tick, seq ROWS UNBOUNDED PRECEDING)),
chances AS (SELECT ct, t, avg(won) AS p FROM (SELECT DISTINCT demo_key, round_num, won, ct, t FROM steps
  UNION SELECT demo_key, round_num, won, 5, 5 FROM won) GROUP BY 1, 2),
gains AS (SELECT s.*, a.p - b.p AS gain FROM steps s JOIN chances a ON a.ct = s.ct AND a.t = s.t
  JOIN chances b ON b.ct = s.ct + (s.victim_side IS NOT DISTINCT FROM 'ct')::INT AND b.t = s.t + (s.victim_side IS NOT DISTINCT FROM 't')::INT),
parts AS (SELECT attacker_steamid AS steamid, CASE attacker_side WHEN 'ct' THEN gain WHEN 't' THEN -gain ELSE 0 END AS kill, 0 AS death
  FROM gains WHERE attacker_side <> victim_side
  UNION ALL SELECT victim_steamid, 0, CASE victim_side WHEN 'ct' THEN gain WHEN 't' THEN -gain ELSE 0 END FROM gains)
SELECT steamid, sum(kill) AS kill_impact, sum(death) AS death_impact FROM parts WHERE steamid IS NOT NULL GROUP BY 1"""

LINEUP_RESULTS_SQL = f"""WITH {ANALYSIS_CTES},
sides AS (SELECT demo_key, round_num, side, winner, list_sort(list(DISTINCT steamid)) AS ids
  FROM last_rounds r JOIN raw_ticks t USING (demo_key, round_num)
  WHERE t.tick = r.freeze_end AND side IN ('ct', 't') AND winner IN ('ct', 't') AND steamid IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT array_to_string(ids, ',') AS lineup, len(ids)::INT AS players, count(DISTINCT demo_key) AS matches, count(*) AS rounds,
       count(*) FILTER (WHERE side = winner) AS rounds_won, count(*) FILTER (WHERE side = winner) / count(*) AS win_share
FROM sides GROUP BY ids"""
