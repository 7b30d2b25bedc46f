"""Analysis reports over accepted matches: players, teams, maps and rounds.

Inputs are frames of accepted replays, usually with verbatim repeats
already removed (see ``ReplayBatch.accepted``). Reports that combine
several event kinds per player stack them into one frame of counters and
aggregate once, so each report shuffles its rows a single time on its key;
aggregates are partial (map-side) first, so a clan or player that holds a
large share of the rows never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaylens.functions.columns import SIDES, count_if, opposing, ratio
from replaylens.operators.combat import opening_kills

GRID_UNITS = 250
TRADE_WINDOW_TICKS = 320
BAND_WIDTH = 5000
PISTOL_ROUNDS = (1, 13)


def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _with_map(df: DataFrame, info: DataFrame) -> DataFrame:
    return df.join(info.select("demo_key", "map_name"), "demo_key")


def _decided(col: str = "winner") -> F.Column:
    return F.col(col).isin(*SIDES)


# -- per map ---------------------------------------------------------------
def side_win_rates(last_rounds: DataFrame, info: DataFrame) -> DataFrame:
    """Share of decided rounds won by each side on each map."""
    rounds = _with_map(last_rounds.where(_decided()), info)
    return rounds.groupBy("map_name").agg(
        F.count(F.lit(1)).alias("rounds"),
        count_if(F.col("winner") == "ct").alias("ct_wins"),
        count_if(F.col("winner") == "t").alias("t_wins"),
    ).withColumn("ct_share", ratio(F.col("ct_wins"), F.col("rounds")))


def round_duration_stats(last_rounds: DataFrame, info: DataFrame) -> DataFrame:
    """Play length after freeze end, per map."""
    played = last_rounds.where(F.col("end").isNotNull() & F.col("freeze_end").isNotNull()).withColumn(
        "length", (F.col("end") - F.col("freeze_end")).cast("bigint")
    )
    return _with_map(played, info).groupBy("map_name").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.min("length").alias("min_ticks"),
        F.max("length").alias("max_ticks"),
        F.avg("length").alias("avg_ticks"),
    )


def daily_match_counts(matches: DataFrame) -> DataFrame:
    """Accepted matches per calendar day (UTC) and map."""
    return matches.groupBy(F.to_date("date").alias("day"), "map_name").agg(
        F.count(F.lit(1)).alias("matches")
    )


def damage_by_hitgroup(damages: DataFrame) -> DataFrame:
    """Hits and damage per weapon and body part."""
    return damages.groupBy("weapon", "hitgroup").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("dmg_health").cast("bigint").alias("damage"),
    ).withColumn("avg_damage", ratio(F.col("damage"), F.col("hits")))


def weapon_kill_counts(kills: DataFrame, info: DataFrame) -> DataFrame:
    """Kills, enemy kills and enemy headshots per map and weapon."""
    enemy = opposing("attacker_side", "victim_side")
    return _with_map(kills, info).groupBy("map_name", "weapon").agg(
        F.count(F.lit(1)).alias("kills"),
        count_if(enemy).alias("enemy_kills"),
        count_if(enemy & F.col("headshot")).alias("headshots"),
    )


def kill_position_grid(kills: DataFrame, info: DataFrame, units: int = GRID_UNITS) -> DataFrame:
    """Deaths and headshots per grid cell of each map."""
    placed = kills.where(F.col("victim_X").isNotNull() & F.col("victim_Y").isNotNull())
    return _with_map(placed, info).groupBy(
        "map_name",
        F.floor(F.col("victim_X") / units).cast("bigint").alias("cell_x"),
        F.floor(F.col("victim_Y") / units).cast("bigint").alias("cell_y"),
    ).agg(
        F.count(F.lit(1)).alias("deaths"),
        count_if(F.col("headshot")).alias("headshots"),
    )


# -- per player and match ----------------------------------------------------
def friendly_fire(damages: DataFrame, kills: DataFrame) -> DataFrame:
    """Damage and kills each player dealt to teammates, per match."""

    def teammate(df: DataFrame) -> DataFrame:
        same_side = F.col("attacker_side").isNotNull() & F.col("victim_side").isNotNull() & (
            F.col("attacker_side") == F.col("victim_side")
        )
        other_player = F.col("attacker_steamid").isNotNull() & (F.col("attacker_steamid") != F.col("victim_steamid"))
        return df.where(same_side & other_player)

    hits = teammate(damages).select(
        "demo_key", "attacker_steamid", F.lit(1).cast("bigint").alias("hits"),
        F.col("dmg_health").cast("bigint").alias("damage"), _zero().alias("team_kills"),
    )
    team_kills = teammate(kills).select(
        "demo_key", "attacker_steamid", _zero().alias("hits"), _zero().alias("damage"),
        F.lit(1).cast("bigint").alias("team_kills"),
    )
    return hits.unionByName(team_kills).groupBy("demo_key", "attacker_steamid").agg(
        F.sum("hits").alias("hits"),
        F.coalesce(F.sum("damage"), _zero()).alias("damage"),
        F.sum("team_kills").alias("team_kills"),
    )


def multi_kill_rounds(kills: DataFrame, minimum: int = 3) -> DataFrame:
    """Rounds in which one player killed ``minimum`` or more enemies."""
    enemy = kills.where(F.col("attacker_steamid").isNotNull() & opposing("attacker_side", "victim_side"))
    return enemy.groupBy("demo_key", "round_num", "attacker_steamid").agg(
        F.count(F.lit(1)).alias("kills"),
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
    ).where(F.col("kills") >= minimum)


def rounds_per_replay(rounds: DataFrame) -> DataFrame:
    """Distinct non-null round numbers per replay."""
    return rounds.where(F.col("round_num").isNotNull()).groupBy("demo_key").agg(
        F.countDistinct("round_num").alias("rounds")
    )


def player_match_stats(ticks: DataFrame, kills: DataFrame, damages: DataFrame, rounds: DataFrame) -> DataFrame:
    """Kills, deaths, assists, damage and damage per round for each player and match.

    Players are the non-null names seen in the tick rows; names compare exactly.
    """
    players = ticks.where(F.col("name").isNotNull()).select("demo_key", "name").distinct()

    def counters(df, name_col, kills=0, deaths=0, assists=0, damage=None):
        return df.select(
            "demo_key",
            F.col(name_col).alias("name"),
            F.lit(kills).cast("bigint").alias("kills"),
            F.lit(deaths).cast("bigint").alias("deaths"),
            F.lit(assists).cast("bigint").alias("assists"),
            (damage if damage is not None else _zero()).alias("damage"),
        ).where(F.col("name").isNotNull())

    parts = _stack([
        counters(kills.where(opposing("attacker_side", "victim_side")), "attacker_name", kills=1),
        counters(kills, "victim_name", deaths=1),
        counters(kills.where(opposing("assister_side", "victim_side")), "assister_name", assists=1),
        counters(damages.where(opposing("attacker_side", "victim_side")), "attacker_name",
                 damage=F.col("dmg_health").cast("bigint")),
    ])
    totals = parts.groupBy("demo_key", "name").agg(
        *[F.sum(c).alias(c) for c in ("kills", "deaths", "assists")],
        F.coalesce(F.sum("damage"), _zero()).alias("damage"),
    )
    return (
        players.join(totals, ["demo_key", "name"], "left")
        .join(rounds_per_replay(rounds), "demo_key", "left")
        .select(
            "demo_key", "name",
            *[F.coalesce(F.col(c), _zero()).alias(c) for c in ("kills", "deaths", "assists", "damage")],
            F.coalesce(F.col("rounds"), _zero()).alias("rounds"),
        )
        .withColumn("adr", ratio(F.col("damage"), F.col("rounds")))
    )


def player_career_stats(ticks: DataFrame, kills: DataFrame, damages: DataFrame, rounds: DataFrame) -> DataFrame:
    """Career totals per player id over all accepted matches."""
    appearances = ticks.where(F.col("steamid").isNotNull()).select("steamid", "demo_key").distinct()
    careers = appearances.join(rounds_per_replay(rounds), "demo_key", "left").groupBy("steamid").agg(
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("rounds"), _zero()).cast("bigint").alias("rounds"),
    )
    enemy = opposing("attacker_side", "victim_side")
    parts = _stack([
        kills.where(enemy).select(
            F.col("attacker_steamid").alias("steamid"), F.lit(1).cast("bigint").alias("kills"),
            F.when(F.col("headshot"), 1).otherwise(0).cast("bigint").alias("headshot_kills"),
            _zero().alias("deaths"), _zero().alias("damage"),
        ),
        kills.select(
            F.col("victim_steamid").alias("steamid"), _zero().alias("kills"), _zero().alias("headshot_kills"),
            F.lit(1).cast("bigint").alias("deaths"), _zero().alias("damage"),
        ),
        damages.where(enemy).select(
            F.col("attacker_steamid").alias("steamid"), _zero().alias("kills"), _zero().alias("headshot_kills"),
            _zero().alias("deaths"), F.col("dmg_health").cast("bigint").alias("damage"),
        ),
    ]).where(F.col("steamid").isNotNull())
    totals = parts.groupBy("steamid").agg(
        *[F.sum(c).alias(c) for c in ("kills", "headshot_kills", "deaths")],
        F.coalesce(F.sum("damage"), _zero()).alias("damage"),
    )
    out = careers.join(totals, "steamid", "left").select(
        "steamid", "matches", "rounds",
        *[F.coalesce(F.col(c), _zero()).alias(c) for c in ("kills", "headshot_kills", "deaths", "damage")],
    )
    return out.withColumn("adr", ratio(F.col("damage"), F.col("rounds"))).withColumn(
        "kd", ratio(F.col("kills"), F.col("deaths"))
    )


def opening_duels(kills: DataFrame) -> DataFrame:
    """Per player and match: rounds opened with a kill, and rounds died first."""
    first = opening_kills(kills)
    roles = _stack([
        first.select(
            "demo_key", F.col("attacker_name").alias("player"),
            F.when(F.col("victim_name") != F.col("attacker_name"), 1).otherwise(0).cast("bigint").alias("opening_kills"),
            _zero().alias("opening_deaths"),
        ),
        first.select(
            "demo_key", F.col("victim_name").alias("player"), _zero().alias("opening_kills"),
            F.lit(1).cast("bigint").alias("opening_deaths"),
        ),
    ]).where(F.col("player").isNotNull())
    return roles.groupBy("demo_key", "player").agg(
        F.sum("opening_kills").alias("opening_kills"),
        F.sum("opening_deaths").alias("opening_deaths"),
    )


def entry_kill_conversion(kills: DataFrame, round_winners: DataFrame) -> DataFrame:
    """How often the clan that draws first blood wins the round.

    ``round_winners`` holds (demo_key, round_num, winner_team_name) of the
    counted round row of each round.
    """
    first = opening_kills(kills)
    attacker, victim = F.col("attacker_team_clan_name"), F.col("victim_team_clan_name")
    counted = first.where(attacker.isNotNull() & (victim.isNull() | (attacker != victim)))
    joined = counted.join(round_winners, ["demo_key", "round_num"], "left").withColumn("team", attacker)
    return joined.groupBy("team").agg(
        F.count(F.lit(1)).alias("entry_rounds"),
        count_if(F.col("winner_team_name") == F.col("team")).alias("entry_rounds_won"),
    ).withColumn("win_share", ratio(F.col("entry_rounds_won"), F.col("entry_rounds")))


def tournament_summary(status: DataFrame, rounds: DataFrame, kills: DataFrame) -> DataFrame:
    """Files listed, accepted and rejected per tournament, with rounds and kills loaded.

    ``rounds`` and ``kills`` hold rows of accepted replays only.
    """
    loaded_rounds = rounds.where(F.col("round_num").isNotNull()).select("demo_key", "round_num").distinct() \
        .groupBy("demo_key").agg(F.count(F.lit(1)).alias("rounds"))
    loaded_kills = kills.groupBy("demo_key").agg(F.count(F.lit(1)).alias("kills"))
    per_replay = status.select("demo_key", "tournament_id", "accepted") \
        .join(loaded_rounds, "demo_key", "left").join(loaded_kills, "demo_key", "left")
    return per_replay.groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("listed"),
        count_if(F.col("accepted")).alias("accepted"),
        F.coalesce(F.sum("rounds"), _zero()).cast("bigint").alias("rounds"),
        F.coalesce(F.sum("kills"), _zero()).cast("bigint").alias("kills"),
    ).select(
        "tournament_id", "listed", "accepted",
        (F.col("listed") - F.col("accepted")).alias("rejected"), "rounds", "kills",
    )


# -- teams ---------------------------------------------------------------------
def match_scores(matches_info: DataFrame, round_winners: DataFrame) -> DataFrame:
    """Rounds won by each clan per match, and the winner (null on a tie).

    ``matches_info`` holds (demo_key, match_id, team1, team2);
    ``round_winners`` one (demo_key, round_num, winner_team_name) per round.
    """
    joined = matches_info.join(round_winners, "demo_key", "left")
    won = F.col("winner_team_name")
    scores = joined.groupBy("match_id", "team1", "team2").agg(
        count_if(won == F.col("team1")).alias("team1_rounds"),
        count_if(won == F.col("team2")).alias("team2_rounds"),
        F.count("round_num").alias("rounds"),
    )
    return scores.withColumn(
        "winner_team",
        F.when(F.col("team1_rounds") > F.col("team2_rounds"), F.col("team1"))
        .when(F.col("team2_rounds") > F.col("team1_rounds"), F.col("team2")),
    )


def team_map_results(scores: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches played, won, lost and tied per clan and map."""
    played = scores.join(matches.select("match_id", "map_name"), "match_id")
    sides = _stack([
        played.select(F.col("team1").alias("team"), "map_name", "winner_team"),
        played.select(F.col("team2").alias("team"), "map_name", "winner_team"),
    ])
    out = sides.groupBy("team", "map_name").agg(
        F.count(F.lit(1)).alias("played"),
        count_if(F.col("winner_team") == F.col("team")).alias("won"),
        count_if(F.col("winner_team").isNull()).alias("tied"),
    )
    return out.select(
        "team", "map_name", "played", "won",
        (F.col("played") - F.col("won") - F.col("tied")).alias("lost"), "tied",
    )


def _clan_rows(ticks: DataFrame) -> DataFrame:
    clan = F.col("team_clan_name")
    return ticks.where(clan.isNotNull() & (clan != ""))


def team_rosters(ticks: DataFrame, info: DataFrame) -> DataFrame:
    """Players each clan fielded in each tournament.

    Tick rows are first reduced to distinct (replay, clan, player), so the
    per-clan sets collected afterwards hold one entry per player.
    """
    seen = _clan_rows(ticks).select("demo_key", "team_clan_name", "steamid").distinct()
    seen = seen.join(info.select("demo_key", "tournament_id"), "demo_key")
    return seen.groupBy("tournament_id", F.col("team_clan_name").alias("team")).agg(
        F.array_sort(F.collect_set("steamid")).alias("players"),
        F.countDistinct("steamid").alias("n_players"),
        F.countDistinct("demo_key").alias("matches"),
    )


def player_identity(ticks: DataFrame, info: DataFrame) -> DataFrame:
    """Names and clans each player id used, and when it was seen."""
    seen = ticks.where(F.col("steamid").isNotNull()).select("steamid", "demo_key", "name", "team_clan_name").distinct()
    seen = seen.join(info.select("demo_key", "date"), "demo_key")
    clan = F.col("team_clan_name")
    return seen.groupBy("steamid").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set(F.when(clan != "", clan))).alias("teams"),
        F.countDistinct("demo_key").alias("matches"),
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
    )


# -- rounds ----------------------------------------------------------------------
def economy_round_outcomes(last_rounds: DataFrame, equipment: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """CT win share per band of the equipment gap at freeze end."""
    rounds = last_rounds.where(_decided()).join(equipment, ["demo_key", "round_num"]).where(
        F.col("ct_equip_value").isNotNull() & F.col("t_equip_value").isNotNull()
    )
    band = (F.floor((F.col("ct_equip_value") - F.col("t_equip_value")) / width) * width).cast("bigint")
    return rounds.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rounds"),
        count_if(F.col("winner") == "ct").alias("ct_wins"),
    ).withColumn("ct_win_share", ratio(F.col("ct_wins"), F.col("rounds")))


def bomb_site_preference(last_rounds: DataFrame, sites: DataFrame, info: DataFrame) -> DataFrame:
    """Plants per map and site, and how often they led to a terrorist win."""
    planted = last_rounds.drop("bomb_site").join(sites, ["demo_key", "round_num"]).where(
        F.col("bomb_site").isNotNull()
    )
    return _with_map(planted, info).groupBy("map_name", "bomb_site").agg(
        F.count(F.lit(1)).alias("plants"),
        count_if(F.col("winner") == "t").alias("t_wins"),
    ).withColumn("t_win_share", ratio(F.col("t_wins"), F.col("plants")))


def pistol_round_conversion(round_winners: DataFrame, pistols=PISTOL_ROUNDS) -> DataFrame:
    """Whether each pistol round's winner also took the next two rounds."""
    won = round_winners.select("demo_key", "round_num", "winner_team_name")
    pistol = won.where(F.col("round_num").isin(*pistols) & F.col("winner_team_name").isNotNull())

    def following(step: int, name: str) -> DataFrame:
        return won.select(
            "demo_key", (F.col("round_num") - step).alias("round_num"),
            F.lit(True).alias(f"{name}_exists"), F.col("winner_team_name").alias(name),
        )

    joined = pistol.join(following(1, "w1"), ["demo_key", "round_num"], "left").join(
        following(2, "w2"), ["demo_key", "round_num"], "left"
    )
    both = F.col("w1_exists").isNotNull() & F.col("w2_exists").isNotNull()
    same = F.coalesce(F.col("w1") == F.col("winner_team_name"), F.lit(False)) & F.coalesce(
        F.col("w2") == F.col("winner_team_name"), F.lit(False)
    )
    return joined.select("demo_key", "round_num", "winner_team_name", F.when(both, same).alias("next_two_won"))


def _first_state(states: DataFrame, cond: F.Column) -> DataFrame:
    """Per round, the earliest kill state (in kill order) meeting ``cond``."""
    order = Window.partitionBy("demo_key", "round_num").orderBy("pos")
    return states.where(cond).withColumn("_first", F.row_number().over(order)).where(F.col("_first") == 1)


def man_advantage_conversion(states: DataFrame, last_rounds: DataFrame) -> DataFrame:
    """How often the side that first gains a numbers advantage wins the round."""
    ct, t = F.col("ct_alive"), F.col("t_alive")
    first = _first_state(states, ct != t).select(
        "demo_key", "round_num",
        F.when(ct > t, F.lit("ct")).otherwise(F.lit("t")).alias("advantage_side"),
        F.abs(ct - t).cast("int").alias("diff"),
    )
    rounds = last_rounds.where(_decided()).select("demo_key", "round_num", "winner")
    return first.join(rounds, ["demo_key", "round_num"]).groupBy("advantage_side", "diff").agg(
        F.count(F.lit(1)).alias("rounds"),
        count_if(F.col("winner") == F.col("advantage_side")).alias("converted"),
    ).withColumn("share", ratio(F.col("converted"), F.col("rounds")))


def clutch_situations(states: DataFrame, last_rounds: DataFrame) -> DataFrame:
    """Rounds where one side was down to one player against two or more."""
    ct, t = F.col("ct_alive"), F.col("t_alive")
    first = _first_state(states, ((ct == 1) & (t >= 2)) | ((t == 1) & (ct >= 2))).select(
        "demo_key", "round_num",
        F.when(ct == 1, F.lit("ct")).otherwise(F.lit("t")).alias("clutch_side"),
        F.when(ct == 1, t).otherwise(ct).cast("int").alias("opponents"),
    )
    rounds = last_rounds.select("demo_key", "round_num", "winner")
    return first.join(rounds, ["demo_key", "round_num"]).select(
        "demo_key", "round_num", "clutch_side", "opponents",
        F.when(_decided(), F.col("winner") == F.col("clutch_side")).alias("won"),
    )


def trade_kills(kills: DataFrame, window_ticks: int = TRADE_WINDOW_TICKS) -> DataFrame:
    """Mark each enemy kill whose killer died to the victim's side soon after.

    The lookup is an equi join on (replay, round, killer id = later victim
    id) with the tick window as a filter, so each kill meets only the deaths
    of its own killer in that round.
    """
    enemy = kills.where(
        F.col("attacker_steamid").isNotNull() & F.col("victim_steamid").isNotNull()
        & opposing("attacker_side", "victim_side")
    )
    k = enemy.select("demo_key", "seq", "round_num", "tick", "attacker_steamid", "victim_steamid", "victim_side")
    revenge = kills.select(
        "demo_key", "round_num",
        F.col("seq").alias("t_seq"), F.col("tick").alias("t_tick"),
        F.col("victim_steamid").alias("attacker_steamid"), F.col("attacker_side").alias("t_side"),
    )
    matched = k.join(revenge, ["demo_key", "round_num", "attacker_steamid"]).where(
        (F.col("t_seq") != F.col("seq"))
        & (F.col("t_side") == F.col("victim_side"))
        & F.col("t_tick").between(F.col("tick"), F.col("tick") + window_ticks)
    ).groupBy("demo_key", "seq").agg(F.min("t_tick").alias("trade_tick"))
    return k.join(matched, ["demo_key", "seq"], "left").select(
        "demo_key", "seq", "round_num", "tick", "attacker_steamid", "victim_steamid",
        F.col("trade_tick").isNotNull().alias("traded"), "trade_tick",
    )


# -- grenades and shots ---------------------------------------------------------------
def smoke_pop_rate(grenades: DataFrame, info: DataFrame) -> DataFrame:
    """Share of explosive grenades that burst inside a live smoke, per map."""
    return _with_map(grenades, info).groupBy("map_name").agg(
        F.count(F.lit(1)).alias("detonations"),
        count_if(F.col("smoke_popped")).alias("popped"),
    ).withColumn("share", ratio(F.col("popped"), F.col("detonations")))


def utility_usage(smokes: DataFrame, infernos: DataFrame, events: DataFrame, grenades: DataFrame) -> DataFrame:
    """Grenades thrown per player and match, with explosive damage and smokes burst."""
    counters = ("smokes", "fires", "he_thrown", "flashes", "he_damage", "popped")

    def part(df: DataFrame, name_col: str, **values) -> DataFrame:
        return df.select(
            "demo_key", F.col(name_col).alias("player"),
            *[(values[c] if c in values else _zero()).cast("bigint").alias(c) for c in counters],
        )

    one = F.lit(1)
    stacked = _stack([
        part(smokes, "thrower_name", smokes=one),
        part(infernos, "thrower_name", fires=one),
        part(events.where(F.col("event_name") == "flashbang_detonate"), "user_name", flashes=one),
        part(grenades, "thrower_name", he_thrown=one, he_damage=F.col("damage_dealt"),
             popped=F.when(F.col("smoke_popped"), 1).otherwise(0)),
    ]).where(F.col("player").isNotNull())
    return stacked.groupBy("demo_key", "player").agg(*[F.sum(c).alias(c) for c in counters])


def shot_profile(shot_rows: DataFrame) -> DataFrame:
    """Per weapon: shots, hits on enemies, airborne and flashed shots, mean accuracy penalty."""
    return shot_rows.groupBy("weapon").agg(
        F.count(F.lit(1)).alias("shots"),
        count_if(F.col("damage_dealt") > 0).alias("hit_shots"),
        count_if(F.col("inair")).alias("airborne_shots"),
        count_if(F.col("flash_duration") > 0).alias("flashed_shots"),
        F.avg("accuracy_penalty").alias("avg_accuracy_penalty"),
    ).withColumn("hit_share", ratio(F.col("hit_shots"), F.col("shots"))).select(
        "weapon", "shots", "hit_shots", "airborne_shots", "flashed_shots", "hit_share", "avg_accuracy_penalty"
    )


def shot_outliers(shot_rows: DataFrame, min_shots: int = 30, threshold: float = 2.5) -> DataFrame:
    """Player-matches whose hit rate lies ``threshold`` deviations above the mean.

    The mean and population deviation are scalar subqueries: each is
    computed once (a partial, then a single final aggregate of one row per
    task) and reaches every row as a value, with no join.
    """
    rates = shot_rows.where(F.col("user_name").isNotNull()).groupBy("demo_key", "user_name").agg(
        F.count(F.lit(1)).alias("shots"),
        count_if(F.col("damage_dealt") > 0).alias("hits"),
    ).where(F.col("shots") >= min_shots).withColumn("hit_rate", F.col("hits") / F.col("shots"))
    mean = rates.agg(F.avg("hit_rate")).scalar()
    spread = rates.agg(F.stddev_pop("hit_rate")).scalar()
    scored = rates.withColumn("m", mean).withColumn("s", spread)
    return scored.where(F.col("s") > 0).withColumn("z", (F.col("hit_rate") - F.col("m")) / F.col("s")).where(
        F.col("z") >= threshold
    ).select("demo_key", "user_name", "shots", "hit_rate", "z")


def match_timeline(kills: DataFrame, events: DataFrame, smokes: DataFrame, infernos: DataFrame) -> DataFrame:
    """One ordered feed per round of kills, plants, grenades, smokes and fires."""
    game_round = (F.col("total_rounds_played") + 1).alias("round_num")
    none = F.lit(None).cast("string")

    def of(name: str, kind: str) -> DataFrame:
        return events.where(F.col("event_name") == name).select(
            "demo_key", game_round, "tick", F.lit(kind).alias("kind"),
            F.col("user_name").alias("actor"), none.alias("target"), "seq",
        )

    feed = _stack([
        kills.select("demo_key", "round_num", "tick", F.lit("kill").alias("kind"),
                     F.col("attacker_name").alias("actor"), F.col("victim_name").alias("target"), "seq"),
        of("bomb_planted", "plant"),
        of("hegrenade_detonate", "he"),
        of("flashbang_detonate", "flash"),
        smokes.select("demo_key", "round_num", F.col("start_tick").alias("tick"), F.lit("smoke").alias("kind"),
                      F.col("thrower_name").alias("actor"), none.alias("target"), "seq"),
        infernos.select("demo_key", "round_num", F.col("start_tick").alias("tick"), F.lit("fire").alias("kind"),
                        F.col("thrower_name").alias("actor"), none.alias("target"), "seq"),
    ])
    order = Window.partitionBy("demo_key", "round_num").orderBy("tick", "kind", "seq")
    return feed.withColumn("position", F.row_number().over(order).cast("bigint")).select(
        "demo_key", "round_num", "position", "tick", "kind", "actor", "target"
    )


# Expected-result SQL (DuckDB) for the reports, over the raw tables registered as
# views. ``ANALYSIS_CTES`` adds accepted, once-counted rows to the shared
# replay and round CTEs; every report below starts from it.
def _analysis_ctes() -> str:
    from replaylens.operators.matches import REPLAY_CTES
    from replaylens.operators.rounds import ROUND_CTES

    def once(table: str, keys: str = "demo_key, seq") -> str:
        return (f"acc_{table.removeprefix('raw_')} AS (SELECT DISTINCT ON ({keys}) * FROM {table} "
                f"WHERE demo_key IN (SELECT demo_key FROM accepted))")

    own = ",\n".join([
        once("raw_kills"), once("raw_damages"), once("raw_ticks"), once("raw_rounds"),
        once("raw_smokes"), once("raw_infernos"), once("raw_player_state"),
        once("raw_game_events", "demo_key, event_name, seq"),
        """enemy_kills AS (SELECT * FROM acc_kills
             WHERE attacker_side IS NOT NULL AND victim_side IS NOT NULL AND attacker_side <> victim_side)""",
        """last_records AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY demo_key, round_num ORDER BY seq DESC) AS rn
             FROM raw_rounds WHERE demo_key IN (SELECT demo_key FROM accepted))
           WHERE rn = 1)""",
        "last_rounds AS (SELECT * FROM last_records WHERE round_num IS NOT NULL)",
        """round_wins AS (SELECT l.demo_key, l.round_num, l.winner,
             CASE WHEN l.round_num <= 12
                  THEN CASE WHEN l.winner = a.side1 THEN a.clan1 ELSE a.clan2 END
                  ELSE CASE WHEN l.winner <> a.side1 THEN a.clan1 ELSE a.clan2 END END AS winner_team_name
           FROM last_rounds l LEFT JOIN anchors a USING (demo_key))""",
        """openings AS (SELECT * EXCLUDE (pos) FROM (
             SELECT *, row_number() OVER (PARTITION BY demo_key, round_num ORDER BY tick, seq) AS pos
             FROM acc_kills) WHERE pos = 1)""",
        """kill_states AS (SELECT demo_key, round_num, tick, seq,
             5 - sum(CASE WHEN victim_side = 'ct' THEN 1 ELSE 0 END) OVER w AS ct,
             5 - sum(CASE WHEN victim_side = 't' THEN 1 ELSE 0 END) OVER w AS t,
             row_number() OVER w AS pos
           FROM raw_kills WHERE demo_key IN (SELECT demo_key FROM accepted)
           WINDOW w AS (PARTITION BY demo_key, round_num ORDER BY tick, seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))""",
        """acc_hurt_damage AS (SELECT demo_key, tick, attacker_name, sum(dmg_health) AS damage
           FROM acc_game_events WHERE event_name = 'player_hurt' AND attacker_team_name IS NOT NULL
             AND user_team_name IS NOT NULL AND attacker_team_name <> user_team_name GROUP BY 1, 2, 3)""",
        """acc_he_damage AS (SELECT demo_key, tick, attacker_name, sum(dmg_health) AS damage
           FROM acc_game_events WHERE event_name = 'player_hurt' AND weapon = 'hegrenade'
             AND attacker_team_name IS NOT NULL AND user_team_name IS NOT NULL
             AND attacker_team_name <> user_team_name GROUP BY 1, 2, 3)""",
        """acc_pops AS (SELECT DISTINCT h.demo_key, h.tick, h.user_name
           FROM acc_game_events h JOIN acc_smokes s ON h.demo_key = s.demo_key
           WHERE h.event_name = 'hegrenade_detonate' AND h.user_name IS NOT NULL AND s.end_tick IS NOT NULL
             AND h.tick BETWEEN s.start_tick AND s.end_tick
             AND (h.x - s.X) * (h.x - s.X) + (h.y - s.Y) * (h.y - s.Y) + (h.z - s.Z) * (h.z - s.Z) < 14400)""",
        """acc_he AS (SELECT h.demo_key, h.user_name AS thrower_name, CAST(coalesce(d.damage, 0) AS BIGINT) AS damage_dealt,
             (p.tick IS NOT NULL) AS smoke_popped
           FROM acc_game_events h
           LEFT JOIN acc_he_damage d ON d.demo_key = h.demo_key AND d.tick = h.tick AND d.attacker_name = h.user_name
           LEFT JOIN acc_pops p ON p.demo_key = h.demo_key AND p.tick = h.tick AND p.user_name = h.user_name
           WHERE h.event_name = 'hegrenade_detonate')""",
        """acc_shots AS (SELECT f.demo_key, f.user_name, f.weapon, s.accuracy_penalty, s.flash_duration,
             s.is_airborne AS inair, coalesce(d.damage, 0) AS damage_dealt
           FROM acc_game_events f
           LEFT JOIN acc_player_state s ON s.demo_key = f.demo_key AND s.tick = f.tick AND s.name = f.user_name
           LEFT JOIN acc_hurt_damage d ON d.demo_key = f.demo_key AND d.tick = f.tick AND d.attacker_name = f.user_name
           WHERE f.event_name = 'weapon_fire')""",
    ])
    return f"{REPLAY_CTES},\n{ROUND_CTES},\n{own}"


ANALYSIS_CTES = _analysis_ctes()


def _report(body: str) -> str:
    return f"WITH {ANALYSIS_CTES}\n{body}"


SIDE_WIN_RATES_SQL = _report("""
SELECT i.map_name, count(*) AS rounds,
       count(*) FILTER (WHERE winner = 'ct') AS ct_wins, count(*) FILTER (WHERE winner = 't') AS t_wins,
       count(*) FILTER (WHERE winner = 'ct') / count(*) AS ct_share
FROM last_records r JOIN replay_info i USING (demo_key) WHERE winner IN ('ct', 't') GROUP BY 1""")

ROUND_DURATION_STATS_SQL = _report("""
SELECT i.map_name, count(*) AS rounds, min("end" - freeze_end) AS min_ticks,
       max("end" - freeze_end) AS max_ticks, avg("end" - freeze_end) AS avg_ticks
FROM last_records r JOIN replay_info i USING (demo_key)
WHERE "end" IS NOT NULL AND freeze_end IS NOT NULL GROUP BY 1""")

DAILY_MATCH_COUNTS_SQL = _report("""
SELECT CAST(date AS DATE) AS day, map_name, count(*) AS matches FROM replay_info GROUP BY 1, 2""")

DAMAGE_BY_HITGROUP_SQL = _report("""
SELECT weapon, hitgroup, count(*) AS hits, CAST(sum(dmg_health) AS BIGINT) AS damage,
       sum(dmg_health) / count(*) AS avg_damage
FROM acc_damages GROUP BY 1, 2""")

WEAPON_KILL_COUNTS_SQL = _report("""
SELECT i.map_name, k.weapon, count(*) AS kills,
       count(*) FILTER (WHERE attacker_side IS NOT NULL AND victim_side IS NOT NULL AND attacker_side <> victim_side) AS enemy_kills,
       count(*) FILTER (WHERE attacker_side IS NOT NULL AND victim_side IS NOT NULL AND attacker_side <> victim_side AND headshot) AS headshots
FROM acc_kills k JOIN replay_info i USING (demo_key) GROUP BY 1, 2""")

KILL_POSITION_GRID_SQL = _report("""
SELECT i.map_name, CAST(floor(victim_X / 250) AS BIGINT) AS cell_x, CAST(floor(victim_Y / 250) AS BIGINT) AS cell_y,
       count(*) AS deaths, count(*) FILTER (WHERE headshot) AS headshots
FROM acc_kills k JOIN replay_info i USING (demo_key)
WHERE victim_X IS NOT NULL AND victim_Y IS NOT NULL GROUP BY 1, 2, 3""")

FRIENDLY_FIRE_SQL = _report("""
, team_hits AS (SELECT demo_key, attacker_steamid, count(*) AS hits, sum(dmg_health) AS damage FROM acc_damages
   WHERE attacker_side = victim_side AND attacker_steamid IS NOT NULL AND attacker_steamid <> victim_steamid GROUP BY 1, 2),
  team_kills AS (SELECT demo_key, attacker_steamid, count(*) AS team_kills FROM acc_kills
   WHERE attacker_side = victim_side AND attacker_steamid IS NOT NULL AND attacker_steamid <> victim_steamid GROUP BY 1, 2)
SELECT demo_key, attacker_steamid, coalesce(hits, 0) AS hits, CAST(coalesce(damage, 0) AS BIGINT) AS damage,
       coalesce(team_kills, 0) AS team_kills
FROM team_hits FULL JOIN team_kills USING (demo_key, attacker_steamid)""")

MULTI_KILL_ROUNDS_SQL = _report("""
SELECT demo_key, round_num, attacker_steamid, count(*) AS kills, min(tick) AS first_tick, max(tick) AS last_tick
FROM enemy_kills WHERE attacker_steamid IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 3""")

_ROUNDS_PER_REPLAY = """(SELECT demo_key, count(DISTINCT round_num) AS rounds FROM acc_rounds
   WHERE round_num IS NOT NULL GROUP BY 1)"""

PLAYER_MATCH_STATS_SQL = _report(f"""
SELECT p.demo_key, p.name,
  (SELECT count(*) FROM enemy_kills k WHERE k.demo_key = p.demo_key AND k.attacker_name = p.name) AS kills,
  (SELECT count(*) FROM acc_kills k WHERE k.demo_key = p.demo_key AND k.victim_name = p.name) AS deaths,
  (SELECT count(*) FROM acc_kills k WHERE k.demo_key = p.demo_key AND k.assister_name = p.name
     AND k.assister_side IS NOT NULL AND k.victim_side IS NOT NULL AND k.assister_side <> k.victim_side) AS assists,
  CAST(coalesce((SELECT sum(dmg_health) FROM acc_damages d WHERE d.demo_key = p.demo_key AND d.attacker_name = p.name
     AND d.attacker_side IS NOT NULL AND d.victim_side IS NOT NULL AND d.attacker_side <> d.victim_side), 0) AS BIGINT) AS damage,
  coalesce(r.rounds, 0) AS rounds,
  CASE WHEN coalesce(r.rounds, 0) > 0 THEN
    coalesce((SELECT sum(dmg_health) FROM acc_damages d WHERE d.demo_key = p.demo_key AND d.attacker_name = p.name
      AND d.attacker_side IS NOT NULL AND d.victim_side IS NOT NULL AND d.attacker_side <> d.victim_side), 0) / r.rounds END AS adr
FROM (SELECT DISTINCT demo_key, name FROM acc_ticks WHERE name IS NOT NULL) p
LEFT JOIN {_ROUNDS_PER_REPLAY} r USING (demo_key)""")

PLAYER_CAREER_STATS_SQL = _report(f"""
, careers AS (
  SELECT a.steamid, count(*) AS matches, CAST(coalesce(sum(r.rounds), 0) AS BIGINT) AS rounds
  FROM (SELECT DISTINCT steamid, demo_key FROM acc_ticks WHERE steamid IS NOT NULL) a
  LEFT JOIN {_ROUNDS_PER_REPLAY} r USING (demo_key) GROUP BY 1),
totals AS (
  SELECT c.*,
    (SELECT count(*) FROM enemy_kills k WHERE k.attacker_steamid = c.steamid) AS kills,
    (SELECT count(*) FROM enemy_kills k WHERE k.attacker_steamid = c.steamid AND k.headshot) AS headshot_kills,
    (SELECT count(*) FROM acc_kills k WHERE k.victim_steamid = c.steamid) AS deaths,
    CAST(coalesce((SELECT sum(dmg_health) FROM acc_damages d WHERE d.attacker_steamid = c.steamid
       AND d.attacker_side IS NOT NULL AND d.victim_side IS NOT NULL AND d.attacker_side <> d.victim_side), 0) AS BIGINT) AS damage
  FROM careers c)
SELECT steamid, matches, rounds, kills, headshot_kills, deaths, damage,
       CASE WHEN rounds > 0 THEN damage / rounds END AS adr, CASE WHEN deaths > 0 THEN kills / deaths END AS kd
FROM totals""")

OPENING_DUELS_SQL = _report("""
, people AS (SELECT demo_key, attacker_name AS player FROM openings WHERE attacker_name IS NOT NULL
           UNION SELECT demo_key, victim_name FROM openings WHERE victim_name IS NOT NULL)
SELECT x.demo_key, x.player,
  (SELECT count(*) FROM openings o WHERE o.demo_key = x.demo_key AND o.attacker_name = x.player AND o.victim_name <> x.player) AS opening_kills,
  (SELECT count(*) FROM openings o WHERE o.demo_key = x.demo_key AND o.victim_name = x.player) AS opening_deaths
FROM people x""")

ENTRY_KILL_CONVERSION_SQL = _report("""
SELECT o.attacker_team_clan_name AS team, count(*) AS entry_rounds,
       count(*) FILTER (WHERE w.winner_team_name = o.attacker_team_clan_name) AS entry_rounds_won,
       count(*) FILTER (WHERE w.winner_team_name = o.attacker_team_clan_name) / count(*) AS win_share
FROM openings o LEFT JOIN round_wins w ON o.demo_key = w.demo_key AND o.round_num = w.round_num
WHERE o.attacker_team_clan_name IS NOT NULL
  AND (o.victim_team_clan_name IS NULL OR o.attacker_team_clan_name <> o.victim_team_clan_name)
GROUP BY 1""")

TOURNAMENT_SUMMARY_SQL = _report("""
, per_t AS (SELECT tournament_id, count(*) AS listed,
              count(*) FILTER (WHERE demo_key IN (SELECT demo_key FROM accepted)) AS accepted FROM listed GROUP BY 1),
  per_r AS (SELECT l.tournament_id, count(*) AS rounds FROM
              (SELECT DISTINCT demo_key, round_num FROM acc_rounds WHERE round_num IS NOT NULL) x
              JOIN listed l USING (demo_key) GROUP BY 1),
  per_k AS (SELECT l.tournament_id, count(*) AS kills FROM acc_kills x JOIN listed l USING (demo_key) GROUP BY 1)
SELECT tournament_id, listed, accepted, listed - accepted AS rejected,
       coalesce(rounds, 0) AS rounds, coalesce(kills, 0) AS kills
FROM per_t LEFT JOIN per_r USING (tournament_id) LEFT JOIN per_k USING (tournament_id)""")

_SCORES = """scores AS (
  SELECT match_id, team1, team2, t1 AS team1_rounds, t2 AS team2_rounds, n AS rounds,
         CASE WHEN t1 > t2 THEN team1 WHEN t2 > t1 THEN team2 END AS winner_team, map_name
  FROM (SELECT i.match_id, i.team1, i.team2, i.map_name,
               count(*) FILTER (WHERE w.winner_team_name = i.team1) AS t1,
               count(*) FILTER (WHERE w.winner_team_name = i.team2) AS t2,
               count(w.round_num) AS n
        FROM replay_info i LEFT JOIN round_wins w USING (demo_key) GROUP BY 1, 2, 3, 4))"""

MATCH_SCORES_SQL = _report(f"""
, {_SCORES}
SELECT match_id, team1, team2, team1_rounds, team2_rounds, rounds, winner_team FROM scores""")

TEAM_MAP_RESULTS_SQL = _report(f"""
, {_SCORES},
  sides AS (SELECT team1 AS team, map_name, winner_team FROM scores
            UNION ALL SELECT team2, map_name, winner_team FROM scores)
SELECT team, map_name, count(*) AS played, count(*) FILTER (WHERE winner_team = team) AS won,
       count(*) - count(*) FILTER (WHERE winner_team = team) - count(*) FILTER (WHERE winner_team IS NULL) AS lost,
       count(*) FILTER (WHERE winner_team IS NULL) AS tied
FROM sides GROUP BY 1, 2""")

TEAM_ROSTERS_SQL = _report("""
SELECT i.tournament_id, t.team_clan_name AS team,
       coalesce(list_sort(list(DISTINCT t.steamid) FILTER (WHERE t.steamid IS NOT NULL)), []) AS players,
       count(DISTINCT t.steamid) AS n_players, count(DISTINCT t.demo_key) AS matches
FROM raw_ticks t JOIN replay_info i USING (demo_key)
WHERE t.team_clan_name IS NOT NULL AND t.team_clan_name <> '' GROUP BY 1, 2""")

PLAYER_IDENTITY_SQL = _report("""
SELECT t.steamid,
       coalesce(list_sort(list(DISTINCT t.name) FILTER (WHERE t.name IS NOT NULL)), []) AS names,
       coalesce(list_sort(list(DISTINCT t.team_clan_name) FILTER (WHERE t.team_clan_name IS NOT NULL AND t.team_clan_name <> '')), []) AS teams,
       count(DISTINCT t.demo_key) AS matches, min(i.date) AS first_seen, max(i.date) AS last_seen
FROM raw_ticks t JOIN replay_info i USING (demo_key) WHERE t.steamid IS NOT NULL GROUP BY 1""")

ECONOMY_ROUND_OUTCOMES_SQL = _report("""
SELECT CAST(floor((e.ct_equip_value - e.t_equip_value) / 5000) * 5000 AS BIGINT) AS band, count(*) AS rounds,
       count(*) FILTER (WHERE l.winner = 'ct') AS ct_wins, count(*) FILTER (WHERE l.winner = 'ct') / count(*) AS ct_win_share
FROM last_rounds l JOIN equipment e USING (demo_key, round_num)
WHERE l.winner IN ('ct', 't') AND e.ct_equip_value IS NOT NULL AND e.t_equip_value IS NOT NULL GROUP BY 1""")

BOMB_SITE_PREFERENCE_SQL = _report("""
SELECT i.map_name, s.bomb_site, count(*) AS plants, count(*) FILTER (WHERE l.winner = 't') AS t_wins,
       count(*) FILTER (WHERE l.winner = 't') / count(*) AS t_win_share
FROM last_rounds l JOIN sites s USING (demo_key, round_num) JOIN replay_info i USING (demo_key)
WHERE s.bomb_site IS NOT NULL GROUP BY 1, 2""")

PISTOL_ROUND_CONVERSION_SQL = _report("""
SELECT p.demo_key, p.round_num, p.winner_team_name,
       CASE WHEN n1.demo_key IS NULL OR n2.demo_key IS NULL THEN NULL
            ELSE coalesce(n1.winner_team_name = p.winner_team_name, false)
             AND coalesce(n2.winner_team_name = p.winner_team_name, false) END AS next_two_won
FROM round_wins p
LEFT JOIN round_wins n1 ON n1.demo_key = p.demo_key AND n1.round_num = p.round_num + 1
LEFT JOIN round_wins n2 ON n2.demo_key = p.demo_key AND n2.round_num = p.round_num + 2
WHERE p.round_num IN (1, 13) AND p.winner_team_name IS NOT NULL""")

MAN_ADVANTAGE_CONVERSION_SQL = _report("""
, firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY demo_key, round_num ORDER BY pos) AS f
                            FROM kill_states WHERE ct <> t) WHERE f = 1),
  sided AS (SELECT f.*, CASE WHEN ct > t THEN 'ct' ELSE 't' END AS advantage_side, l.winner
            FROM firsts f JOIN last_rounds l USING (demo_key, round_num) WHERE l.winner IN ('ct', 't'))
SELECT advantage_side, CAST(abs(ct - t) AS INTEGER) AS diff, count(*) AS rounds,
       count(*) FILTER (WHERE winner = advantage_side) AS converted,
       count(*) FILTER (WHERE winner = advantage_side) / count(*) AS share
FROM sided GROUP BY 1, 2""")

CLUTCH_SITUATIONS_SQL = _report("""
, firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY demo_key, round_num ORDER BY pos) AS f
                            FROM kill_states WHERE (ct = 1 AND t >= 2) OR (t = 1 AND ct >= 2)) WHERE f = 1)
SELECT f.demo_key, f.round_num, CASE WHEN ct = 1 THEN 'ct' ELSE 't' END AS clutch_side,
       CAST(CASE WHEN ct = 1 THEN t ELSE ct END AS INTEGER) AS opponents,
       CASE WHEN l.winner IN ('ct', 't') THEN l.winner = (CASE WHEN ct = 1 THEN 'ct' ELSE 't' END) END AS won
FROM firsts f JOIN last_rounds l USING (demo_key, round_num)""")

TRADE_KILLS_SQL = _report("""
, trades AS (
  SELECT k.demo_key, k.seq, k.round_num, k.tick, k.attacker_steamid, k.victim_steamid,
    (SELECT min(t.tick) FROM acc_kills t WHERE t.demo_key = k.demo_key AND t.round_num = k.round_num
       AND t.victim_steamid = k.attacker_steamid AND t.attacker_side = k.victim_side
       AND t.tick BETWEEN k.tick AND k.tick + 320 AND t.seq <> k.seq) AS trade_tick
  FROM enemy_kills k WHERE k.attacker_steamid IS NOT NULL AND k.victim_steamid IS NOT NULL)
SELECT demo_key, seq, round_num, tick, attacker_steamid, victim_steamid, trade_tick IS NOT NULL AS traded, trade_tick
FROM trades""")

SMOKE_POP_RATE_SQL = _report("""
SELECT i.map_name, count(*) AS detonations, count(*) FILTER (WHERE smoke_popped) AS popped,
       count(*) FILTER (WHERE smoke_popped) / count(*) AS share
FROM acc_he h JOIN replay_info i USING (demo_key) GROUP BY 1""")

UTILITY_USAGE_SQL = _report("""
, parts AS (
  SELECT demo_key, thrower_name AS player, 1 AS smokes, 0 AS fires, 0 AS he_thrown, 0 AS flashes, 0 AS he_damage, 0 AS popped FROM acc_smokes
  UNION ALL SELECT demo_key, thrower_name, 0, 1, 0, 0, 0, 0 FROM acc_infernos
  UNION ALL SELECT demo_key, user_name, 0, 0, 0, 1, 0, 0 FROM acc_game_events WHERE event_name = 'flashbang_detonate'
  UNION ALL SELECT demo_key, thrower_name, 0, 0, 1, 0, damage_dealt, CASE WHEN smoke_popped THEN 1 ELSE 0 END FROM acc_he)
SELECT demo_key, player, CAST(sum(smokes) AS BIGINT) AS smokes, CAST(sum(fires) AS BIGINT) AS fires,
       CAST(sum(he_thrown) AS BIGINT) AS he_thrown, CAST(sum(flashes) AS BIGINT) AS flashes,
       CAST(sum(he_damage) AS BIGINT) AS he_damage, CAST(sum(popped) AS BIGINT) AS popped
FROM parts WHERE player IS NOT NULL GROUP BY 1, 2""")

SHOT_PROFILE_SQL = _report("""
SELECT weapon, count(*) AS shots, count(*) FILTER (WHERE damage_dealt > 0) AS hit_shots,
       count(*) FILTER (WHERE inair) AS airborne_shots, count(*) FILTER (WHERE flash_duration > 0) AS flashed_shots,
       count(*) FILTER (WHERE damage_dealt > 0) / count(*) AS hit_share, avg(accuracy_penalty) AS avg_accuracy_penalty
FROM acc_shots GROUP BY 1""")

SHOT_OUTLIERS_SQL = _report("""
, rates AS (SELECT demo_key, user_name, count(*) AS shots, count(*) FILTER (WHERE damage_dealt > 0) / count(*) AS hit_rate
            FROM acc_shots WHERE user_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 30),
  moments AS (SELECT avg(hit_rate) AS m, stddev_pop(hit_rate) AS s FROM rates)
SELECT demo_key, user_name, shots, hit_rate, (hit_rate - m) / s AS z
FROM rates, moments WHERE s > 0 AND (hit_rate - m) / s >= 2.5""")

MATCH_TIMELINE_SQL = _report("""
, feed AS (
  SELECT demo_key, round_num, tick, 'kill' AS kind, attacker_name AS actor, victim_name AS target, seq FROM acc_kills
  UNION ALL SELECT demo_key, total_rounds_played + 1, tick,
         CASE event_name WHEN 'bomb_planted' THEN 'plant' WHEN 'hegrenade_detonate' THEN 'he' ELSE 'flash' END,
         user_name, NULL, seq
    FROM acc_game_events WHERE event_name IN ('bomb_planted', 'hegrenade_detonate', 'flashbang_detonate')
  UNION ALL SELECT demo_key, round_num, start_tick, 'smoke', thrower_name, NULL, seq FROM acc_smokes
  UNION ALL SELECT demo_key, round_num, start_tick, 'fire', thrower_name, NULL, seq FROM acc_infernos)
SELECT demo_key, round_num,
       row_number() OVER (PARTITION BY demo_key, round_num ORDER BY tick, kind, seq) AS position,
       tick, kind, actor, target
FROM feed""")


# -- reports added beyond the stored tables ---------------------------------------
# Team equipment value at freeze end (sum over five players) separating the
# usual buy types: below ECO_BELOW is an eco round, from FULL_FROM up a full buy,
# anything between a force or half buy.
ECO_BELOW = 10000
FULL_FROM = 20000


def buy_type(col: str) -> F.Column:
    value = F.col(col)
    return F.when(value < ECO_BELOW, F.lit("eco")).when(value < FULL_FROM, F.lit("force")).otherwise(F.lit("full"))


def economy_buy_types(last_rounds: DataFrame, equipment: DataFrame) -> DataFrame:
    """CT win share for each pairing of buy types at freeze end."""
    rounds = last_rounds.where(_decided()).join(equipment, ["demo_key", "round_num"]).where(
        F.col("ct_equip_value").isNotNull() & F.col("t_equip_value").isNotNull()
    )
    return rounds.groupBy(buy_type("ct_equip_value").alias("ct_buy"), buy_type("t_equip_value").alias("t_buy")).agg(
        F.count(F.lit(1)).alias("rounds"),
        count_if(F.col("winner") == "ct").alias("ct_wins"),
    ).withColumn("ct_win_share", ratio(F.col("ct_wins"), F.col("rounds")))


def weapon_engagement_distance(kills: DataFrame) -> DataFrame:
    """Distance between killer and victim for enemy kills, per weapon (3-D, game units)."""
    placed = kills.where(
        opposing("attacker_side", "victim_side")
        & F.col("attacker_X").isNotNull() & F.col("attacker_Y").isNotNull() & F.col("attacker_Z").isNotNull()
        & F.col("victim_X").isNotNull() & F.col("victim_Y").isNotNull() & F.col("victim_Z").isNotNull()
    )
    d = F.sqrt(
        F.pow(F.col("attacker_X") - F.col("victim_X"), 2)
        + F.pow(F.col("attacker_Y") - F.col("victim_Y"), 2)
        + F.pow(F.col("attacker_Z") - F.col("victim_Z"), 2)
    )
    return placed.groupBy("weapon").agg(
        F.count(F.lit(1)).alias("kills"),
        F.avg(d).alias("avg_distance"),
        F.min(d).alias("min_distance"),
        F.max(d).alias("max_distance"),
        count_if(F.col("headshot")).alias("headshots"),
    )


ECONOMY_BUY_TYPES_SQL = _report(f"""
, typed AS (SELECT l.winner,
    CASE WHEN e.ct_equip_value < {ECO_BELOW} THEN 'eco' WHEN e.ct_equip_value < {FULL_FROM} THEN 'force' ELSE 'full' END AS ct_buy,
    CASE WHEN e.t_equip_value < {ECO_BELOW} THEN 'eco' WHEN e.t_equip_value < {FULL_FROM} THEN 'force' ELSE 'full' END AS t_buy
  FROM last_rounds l JOIN equipment e USING (demo_key, round_num)
  WHERE l.winner IN ('ct', 't') AND e.ct_equip_value IS NOT NULL AND e.t_equip_value IS NOT NULL)
SELECT ct_buy, t_buy, count(*) AS rounds, count(*) FILTER (WHERE winner = 'ct') AS ct_wins,
       count(*) FILTER (WHERE winner = 'ct') / count(*) AS ct_win_share
FROM typed GROUP BY 1, 2""")

WEAPON_ENGAGEMENT_DISTANCE_SQL = _report("""
, placed AS (SELECT weapon, headshot,
    sqrt(pow(attacker_X - victim_X, 2) + pow(attacker_Y - victim_Y, 2) + pow(attacker_Z - victim_Z, 2)) AS d
  FROM enemy_kills WHERE attacker_X IS NOT NULL AND attacker_Y IS NOT NULL AND attacker_Z IS NOT NULL
    AND victim_X IS NOT NULL AND victim_Y IS NOT NULL AND victim_Z IS NOT NULL)
SELECT weapon, count(*) AS kills, avg(d) AS avg_distance, min(d) AS min_distance, max(d) AS max_distance,
       count(*) FILTER (WHERE headshot) AS headshots
FROM placed GROUP BY 1""")
