"""Round enrichment: winning clan, equipment at freeze end, true bomb site.

Each enrichment is computed per key (replay, or replay and round) and then
joined onto the round rows, so restored or repeated round rows never
multiply one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaylens.operators.matches import freeze_end_bits, near_freeze_end

HALF_ROUNDS = 12


def opening_rows(ticks: DataFrame, n: int) -> DataFrame:
    """The first ``n`` tick rows of each replay by ``seq``, and few others.

    The rows of a replay are dealt into ``2 * n`` parts. At least ``n`` rows come no
    later than the ``n``-th smallest of the parts' first ``seq``, so all rows after
    it can go. That takes one small row per replay and no sorting of ticks.
    """
    part = F.pmod(F.xxhash64("seq"), F.lit(2 * n))
    firsts = ticks.groupBy("demo_key", part.alias("part")).agg(F.min("seq").alias("first"))
    return ticks.join(F.broadcast(opening_ends(firsts, n)), (F.col("demo_key") == F.col("_key")) & (F.col("seq") > F.col("_last")), "left_anti")


def opening_ends(firsts: DataFrame, n: int) -> DataFrame:
    """(_key, _last) of each replay: the ``n``-th smallest ``first`` of its parts, null if it has fewer."""
    return firsts.groupBy(F.col("demo_key").alias("_key")).agg(F.get(F.sort_array(F.collect_list("first")), F.lit(n - 1)).alias("_last"))


def starting_ticks(ticks: DataFrame, rounds: DataFrame, parts: DataFrame, n: int = 8) -> DataFrame:
    """Tick rows that show how a replay or one of its rounds started, and few others.

    These are the first ``n`` rows of each replay and all rows on a freeze-end tick, found
    in one reading of the ticks. ``parts`` comes from ``matches.tick_parts``. Anchors,
    equipment and rosters are the same from these rows as from all.
    """
    firsts = parts.groupBy("demo_key", "part").agg(F.min("first_seq").alias("first"))
    table, word, near = freeze_end_bits(rounds)
    kept = ("demo_key", "seq", "tick", "round_num", "side", "team_clan_name", "current_equip_value")
    marked = ticks.select(*kept).join(F.broadcast(table), word == F.col("_word"), "left").join(
        F.broadcast(opening_ends(firsts, n)), F.col("demo_key") == F.col("_key"), "left")
    later = F.coalesce(F.col("seq") > F.col("_last"), F.lit(False))
    return marked.where(F.coalesce(near, F.lit(False)) | ~later).select(*kept)


def winner_anchors(ticks: DataFrame) -> DataFrame:
    """Per replay: side and clan of its first tick row, clan of its eighth.

    Rows are ordered by ``seq``. Only the rows that ``opening_rows`` leaves are
    sorted to find them.
    """
    order = Window.partitionBy("demo_key").orderBy("seq")
    first8 = opening_rows(ticks, 8).select("demo_key", "seq", "side", "team_clan_name").withColumn(
        "pos", F.row_number().over(order)
    ).where(F.col("pos") <= 8)
    return first8.groupBy("demo_key").agg(
        F.max(F.when(F.col("pos") == 1, F.col("side"))).alias("side1"),
        F.max(F.when(F.col("pos") == 1, F.col("team_clan_name"))).alias("clan1"),
        F.max(F.when(F.col("pos") == 8, F.col("team_clan_name"))).alias("clan2"),
    )


def winner_team_name(half_rounds: int = HALF_ROUNDS):
    """Winning clan from the winning side, with one side swap after ``half_rounds``.

    Kept as two separate comparisons: a null winner is never true, so it
    yields ``clan2`` in both halves.
    """
    winner, side1 = F.col("winner"), F.col("side1")
    return F.when(
        F.col("round_num") <= half_rounds,
        F.when(winner == side1, F.col("clan1")).otherwise(F.col("clan2")),
    ).otherwise(F.when(winner != side1, F.col("clan1")).otherwise(F.col("clan2")))


def round_winner(rounds: DataFrame, anchors: DataFrame, half_rounds: int = HALF_ROUNDS) -> DataFrame:
    """Per round row: the winning side as given and the winning clan."""
    return rounds.join(anchors, "demo_key", "left").select(
        "demo_key", "seq", "round_num", "winner",
        winner_team_name(half_rounds).alias("winner_team_name"),
    )


def roster_winners(rounds: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per (replay, freeze_end, winner): the clan most often on the winning side then.

    Only non-null, non-empty clans count; ties go to the smallest name.
    """
    keys = (
        rounds.select("demo_key", F.col("freeze_end").alias("tick"), F.col("winner").alias("side"))
        .where(F.col("tick").isNotNull() & F.col("side").isNotNull())
        .distinct()
    )
    clan = F.col("team_clan_name")
    # Count first (partial, map-side), then keep the counts of freeze-end
    # ticks: the join moves one row per clan and side instead of per player.
    # A semi join would be planned before the count.
    counts = (
        near_freeze_end(ticks, rounds).where(clan.isNotNull() & (clan != ""))
        .groupBy("demo_key", "tick", "side", "team_clan_name").count()
        .join(keys, ["demo_key", "tick", "side"])
    )
    best = counts.groupBy("demo_key", "tick", "side").agg(
        F.min(F.struct(-F.col("count"), clan)).alias("best")
    )
    return best.select(
        "demo_key",
        F.col("tick").alias("freeze_end"),
        F.col("side").alias("winner"),
        F.col("best.team_clan_name").alias("winner_team_name"),
    )


def round_winner_roster(rounds: DataFrame, ticks: DataFrame) -> DataFrame:
    """Winning clan from who stood on the winning side at that round's freeze end.

    Holds through any number of side swaps, overtime included.
    """
    names = roster_winners(rounds, ticks)
    return rounds.join(names, ["demo_key", "freeze_end", "winner"], "left").select(
        "demo_key", "seq", "round_num", "winner", "winner_team_name"
    )


def round_equipment(rounds: DataFrame, equipment: DataFrame) -> DataFrame:
    """Each side's equipment total at freeze end, per round row."""
    return rounds.select("demo_key", "seq", "round_num").join(
        equipment, ["demo_key", "round_num"], "left"
    ).select("demo_key", "seq", "round_num", "ct_equip_value", "t_equip_value")


def plant_sites(rounds: DataFrame, plants: DataFrame) -> DataFrame:
    """Per (replay, round): where terrorists stood on the plant tick, by majority.

    Each (plant event, round row) pair counts once; a null place is a value;
    ties go to the smallest place name, null last.
    """
    planted = rounds.select("demo_key", "round_num", F.col("bomb_plant").alias("tick")).where(
        F.col("round_num").isNotNull() & F.col("tick").isNotNull()
    )
    candidates = (
        plants.where(F.col("user_side") == "t")
        .select("demo_key", "tick", "user_place")
        .join(planted, ["demo_key", "tick"])
    )
    counts = candidates.groupBy("demo_key", "round_num", "user_place").count()
    place = F.col("user_place")
    best = counts.groupBy("demo_key", "round_num").agg(
        F.min(F.struct(-F.col("count"), place.isNull(), place)).alias("best")
    )
    return best.select("demo_key", "round_num", F.col("best.user_place").alias("bomb_site"))


def round_bomb_site(rounds: DataFrame, plants: DataFrame) -> DataFrame:
    """Per round row, the true bomb site (the stale raw value is discarded)."""
    return rounds.select("demo_key", "seq", "round_num").join(
        plant_sites(rounds, plants), ["demo_key", "round_num"], "left"
    ).select("demo_key", "seq", "round_num", "bomb_site")


def enriched_rounds(
    rounds: DataFrame,
    anchors: DataFrame,
    equipment: DataFrame,
    plants: DataFrame,
    half_rounds: int = HALF_ROUNDS,
    method: str = "positions",
    ticks: DataFrame | None = None,
) -> DataFrame:
    """Raw rounds plus winning clan, both sides' equipment and the true bomb site.

    One row per raw round row; decoder columns other than ``seq`` and the
    stale ``bomb_site`` pass through in their order. ``method`` picks how
    the winning clan is named: ``"positions"`` (first and eighth tick rows,
    one side swap after ``half_rounds``) or ``"roster"`` (the clan standing
    on the winning side at the round's freeze end, which needs ``ticks``
    and holds through any number of swaps).
    """
    if method not in ("positions", "roster"):
        raise ValueError(f"unknown method {method!r}")
    kept = [c for c in rounds.columns if c not in ("seq", "bomb_site")]
    sites = plant_sites(rounds, plants)
    base = rounds.select(*[F.col(f"`{c}`") for c in kept])
    if method == "positions":
        named = base.join(anchors, "demo_key", "left").select(
            *[F.col(f"`{c}`") for c in kept], winner_team_name(half_rounds).alias("winner_team_name")
        )
    else:
        if ticks is None:
            raise ValueError("the roster method needs the tick rows")
        named = base.join(roster_winners(rounds, ticks), ["demo_key", "freeze_end", "winner"], "left").select(
            *[F.col(f"`{c}`") for c in kept], "winner_team_name"
        )
    return (
        named.join(equipment, ["demo_key", "round_num"], "left")
        .join(sites, ["demo_key", "round_num"], "left")
        .select(
            *[F.col(f"`{c}`") for c in kept],
            "winner_team_name",
            "ct_equip_value",
            "t_equip_value",
            "bomb_site",
        )
    )


# Expected-result SQL (DuckDB) for the round queries, over the raw tables.
ROUND_CTES = r"""
positioned AS (
  SELECT demo_key, side, team_clan_name,
         row_number() OVER (PARTITION BY demo_key ORDER BY seq) AS pos
  FROM raw_ticks
),
anchors AS (
  SELECT demo_key,
         max(CASE WHEN pos = 1 THEN side END) AS side1,
         max(CASE WHEN pos = 1 THEN team_clan_name END) AS clan1,
         max(CASE WHEN pos = 8 THEN team_clan_name END) AS clan2
  FROM positioned WHERE pos <= 8 GROUP BY 1
),
winners AS (
  SELECT r.*,
         CASE WHEN r.round_num <= 12
              THEN CASE WHEN r.winner = a.side1 THEN a.clan1 ELSE a.clan2 END
              ELSE CASE WHEN r.winner <> a.side1 THEN a.clan1 ELSE a.clan2 END
         END AS winner_team_name
  FROM raw_rounds r LEFT JOIN anchors a USING (demo_key)
),
freeze_rows AS (
  SELECT t.* FROM raw_ticks t
  WHERE EXISTS (SELECT 1 FROM raw_rounds r
                WHERE r.demo_key = t.demo_key AND r.freeze_end = t.tick)
),
equipment AS (
  SELECT demo_key, round_num,
         CAST(sum(CASE WHEN side = 'ct' THEN coalesce(current_equip_value, 0) END) AS BIGINT) AS ct_equip_value,
         CAST(sum(CASE WHEN side = 't' THEN coalesce(current_equip_value, 0) END) AS BIGINT) AS t_equip_value
  FROM freeze_rows GROUP BY 1, 2
),
plant_counts AS (
  SELECT r.demo_key, r.round_num, e.user_place, count(*) AS n
  FROM raw_game_events e
  JOIN raw_rounds r ON e.demo_key = r.demo_key AND e.tick = r.bomb_plant
  WHERE e.event_name = 'bomb_planted' AND e.user_side = 't' AND r.round_num IS NOT NULL
  GROUP BY 1, 2, 3
),
sites AS (
  SELECT demo_key, round_num, user_place AS bomb_site FROM (
    SELECT *, row_number() OVER (PARTITION BY demo_key, round_num
                                 ORDER BY n DESC, user_place ASC NULLS LAST) AS pos
    FROM plant_counts) WHERE pos = 1
)
"""

ROUND_WINNER_SQL = f"WITH {ROUND_CTES} SELECT demo_key, seq, round_num, winner, winner_team_name FROM winners"
ROUND_EQUIPMENT_SQL = f"""WITH {ROUND_CTES}
SELECT r.demo_key, r.seq, r.round_num, e.ct_equip_value, e.t_equip_value
FROM raw_rounds r LEFT JOIN equipment e ON r.demo_key = e.demo_key AND r.round_num = e.round_num"""
ROUND_BOMB_SITE_SQL = f"""WITH {ROUND_CTES}
SELECT r.demo_key, r.seq, r.round_num, s.bomb_site
FROM raw_rounds r LEFT JOIN sites s ON r.demo_key = s.demo_key AND r.round_num = s.round_num"""
ENRICHED_ROUNDS_SQL = f"""WITH {ROUND_CTES}
SELECT w.demo_key, w.round_num, w.start, w.freeze_end, w."end", w.official_end, w.winner, w.reason,
       w.bomb_plant, w.winner_team_name, e.ct_equip_value, e.t_equip_value, s.bomb_site
FROM winners w
LEFT JOIN equipment e ON w.demo_key = e.demo_key AND w.round_num = e.round_num
LEFT JOIN sites s ON w.demo_key = s.demo_key AND w.round_num = s.round_num"""
ROUND_WINNER_ROSTER_SQL = """
WITH counts AS (
  SELECT r.demo_key, r.seq, t.team_clan_name, count(*) AS n
  FROM raw_rounds r JOIN raw_ticks t
    ON t.demo_key = r.demo_key AND t.tick = r.freeze_end AND t.side = r.winner
  WHERE t.team_clan_name IS NOT NULL AND t.team_clan_name <> ''
  GROUP BY r.demo_key, r.seq, r.round_num, r.freeze_end, r.winner, t.team_clan_name
),
best AS (
  SELECT DISTINCT demo_key, seq, first(team_clan_name ORDER BY n DESC, team_clan_name) OVER (PARTITION BY demo_key, seq) AS name
  FROM counts
)
SELECT r.demo_key, r.seq, r.round_num, r.winner, b.name AS winner_team_name
FROM raw_rounds r LEFT JOIN best b ON r.demo_key = b.demo_key AND r.seq = b.seq
"""
ROUND_WINNER_ROSTER_ROUNDS_SQL = f"""WITH named AS ({ROUND_WINNER_ROSTER_SQL}), {ROUND_CTES}
SELECT r.demo_key, r.round_num, r.start, r.freeze_end, r."end", r.official_end, r.winner, r.reason,
       r.bomb_plant, n.winner_team_name, e.ct_equip_value, e.t_equip_value, s.bomb_site
FROM raw_rounds r
LEFT JOIN (SELECT DISTINCT demo_key, seq, winner_team_name FROM named) n ON n.demo_key = r.demo_key AND n.seq = r.seq
LEFT JOIN equipment e ON r.demo_key = e.demo_key AND r.round_num = e.round_num
LEFT JOIN sites s ON r.demo_key = s.demo_key AND r.round_num = s.round_num"""
