"""Ready-to-run jobs over a folder of decoded replay relations.

Every function takes ``(spark, folder)`` and returns a lazy DataFrame; the
caller decides whether to show, collect or write it. ``folder`` holds one
``<relation>.parquet`` dataset per raw relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replaylens.operators import cleaning as C
from replaylens.operators import combat as K
from replaylens.operators import consistency as CO
from replaylens.operators import executes as E
from replaylens.operators import grenades as G
from replaylens.operators import matches as M
from replaylens.operators import players as P
from replaylens.operators import plus_minus as PM
from replaylens.operators import rounds as R
from replaylens.operators import graph as GR
from replaylens.operators import influence as I
from replaylens.operators import models as ML
from replaylens.operators import sketches as A
from replaylens.operators import stats as T
from replaylens.plans import store as ST
from replaylens.plans.batch import ReplayBatch
from replaylens.session import scratch_folder
from replaylens.sources import schemas as S


def _batch(spark: SparkSession, folder: str) -> ReplayBatch:
    return ReplayBatch(spark, folder)


# -- sources -------------------------------------------------------------
def scan_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Replay files to load, with tournament, file name and file date."""
    return _batch(spark, folder).listed


def duplicate_replays(spark: SparkSession, folder: str) -> DataFrame:
    """The first copy of each replay file, for files stored under several folders."""
    return M.duplicate_replays(_batch(spark, folder).raw("replay_files"))


def first_n_replays(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` replay files by path, for a small trial run."""
    return M.first_n_replays(_batch(spark, folder).listed, n)


def validate_raw_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Required raw columns that are missing or of an unusable type."""
    return S.validate_raw_schemas(spark, _batch(spark, folder).raw_tables())


def select_events(spark: SparkSession, folder: str, name: str = "player_hurt") -> DataFrame:
    """One game-event type from the decoded event log."""
    return K.select_events(_batch(spark, folder).raw("raw_game_events"), name)


def player_state_at_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Player state on ticks where someone fired."""
    b = _batch(spark, folder)
    return K.player_state_at_shots(b.raw("raw_player_state"), b.raw("raw_game_events"))


# -- match identity --------------------------------------------------------
def discover_teams(spark: SparkSession, folder: str) -> DataFrame:
    """The two clan names of each replay, by first appearance."""
    return _batch(spark, folder).teams


def match_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A readable, stable match id per listed replay."""
    return _batch(spark, folder).match_ids


def replay_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """(replay, reason) for each replay that cannot be processed."""
    return _batch(spark, folder).rejects


def matches(spark: SparkSession, folder: str) -> DataFrame:
    """One metadata row per accepted match."""
    return _batch(spark, folder).matches


def normalize_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Tick rows with 16-bit equipment values; overflowing replays left out."""
    b = _batch(spark, folder)
    return M.normalize_ticks(b.raw("raw_ticks"), b.tick_facts)


# -- rounds ------------------------------------------------------------------
def round_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Winning clan per round row, with the side swap after round 12."""
    b = _batch(spark, folder)
    return R.round_winner(b.raw("raw_rounds"), b.anchors)


def round_winner_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Winning clan per round row from who stood on the winning side."""
    b = _batch(spark, folder)
    return R.round_winner_roster(b.raw("raw_rounds"), b.raw("raw_ticks"))


def round_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Each side's equipment total at freeze end, per round row."""
    b = _batch(spark, folder)
    return R.round_equipment(b.raw("raw_rounds"), b.equipment)


def round_bomb_site(spark: SparkSession, folder: str) -> DataFrame:
    """True bomb site per round row."""
    b = _batch(spark, folder)
    plants = K.events_of(b.raw("raw_game_events"), "bomb_planted")
    return R.round_bomb_site(b.raw("raw_rounds"), plants)


def enriched_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """The stored round table: raw rounds plus winner, equipment and site."""
    b = _batch(spark, folder)
    plants = K.events_of(b.raw("raw_game_events"), "bomb_planted")
    return R.enriched_rounds(b.raw("raw_rounds"), b.anchors, b.equipment, plants)


def round_winner_roster_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """The stored round table with winners named from the freeze-end roster, right through overtime side swaps."""
    b = _batch(spark, folder)
    plants = K.events_of(b.raw("raw_game_events"), "bomb_planted")
    return R.enriched_rounds(b.raw("raw_rounds"), None, b.equipment, plants, method="roster", ticks=b.starting_ticks)


# -- derived fact tables -------------------------------------------------------
def game_state(spark: SparkSession, folder: str) -> DataFrame:
    """Players alive per side at every round start and after every death."""
    b = _batch(spark, folder)
    return K.game_state(b.raw("raw_rounds"), b.raw("raw_kills"))


def entry_kills(spark: SparkSession, folder: str) -> DataFrame:
    """First kill of each round and its delay after freeze end."""
    b = _batch(spark, folder)
    return K.entry_kills(b.raw("raw_kills"), b.raw("raw_rounds"))


def shots(spark: SparkSession, folder: str) -> DataFrame:
    """Each shot with shooter state and same-tick enemy damage."""
    b = _batch(spark, folder)
    return K.shots(b.raw("raw_game_events"), b.raw("raw_player_state"))


def smoke_pops(spark: SparkSession, folder: str) -> DataFrame:
    """Explosions inside a live smoke, keyed by tick and thrower."""
    b = _batch(spark, folder)
    return G.smoke_pops(b.raw("raw_game_events"), b.raw("raw_smokes"))


def he_grenades(spark: SparkSession, folder: str) -> DataFrame:
    """Each explosive grenade with enemy damage and its smoke flag."""
    b = _batch(spark, folder)
    return G.he_grenades(b.raw("raw_game_events"), b.raw("raw_smokes"))


def flashbangs(spark: SparkSession, folder: str) -> DataFrame:
    """Each flashbang explosion with round, thrower and position."""
    return G.flashbangs(_batch(spark, folder).raw("raw_game_events"))


# -- cleaned event tables ------------------------------------------------------
def clean_kills(spark: SparkSession, folder: str) -> DataFrame:
    """The stored kill table: raw kills without the 26 columns the analysis never reads."""
    return C.clean_kills(_batch(spark, folder).raw("raw_kills"))


def clean_damages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored damage table: raw damage events without 9 unneeded columns."""
    return C.clean_damages(_batch(spark, folder).raw("raw_damages"))


def clean_infernos(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fire table: raw fires without 4 unneeded columns."""
    return C.clean_infernos(_batch(spark, folder).raw("raw_infernos"))


def clean_smokes(spark: SparkSession, folder: str) -> DataFrame:
    """The stored smoke table: raw smokes without 3 unneeded columns, unfinished ones kept."""
    return C.clean_smokes(_batch(spark, folder).raw("raw_smokes"))


def clean_bomb_events(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bomb event table: raw bomb events unchanged."""
    return C.clean_bomb_events(_batch(spark, folder).raw("raw_bomb"))


# -- analysis reports over accepted matches ----------------------------------
def _round_winners(b: ReplayBatch) -> DataFrame:
    """(demo_key, round_num, winner, winner_team_name) of each counted round row."""
    return R.round_winner(b.last_rounds(), b.anchors).select(
        "demo_key", "round_num", "winner", "winner_team_name"
    )


def _plants(b: ReplayBatch) -> DataFrame:
    return K.events_of(b.raw("raw_game_events"), "bomb_planted")


def _shots_once(b: ReplayBatch) -> DataFrame:
    return K.shots(b.accepted("raw_game_events"), b.accepted("raw_player_state"))


def _grenades_once(b: ReplayBatch) -> DataFrame:
    return G.he_grenades(b.accepted("raw_game_events"), b.accepted("raw_smokes"))


def side_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rounds won by each side on each map."""
    b = _batch(spark, folder)
    return T.side_win_rates(b.last_rounds(numbered=False), b.replay_info)


def round_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """How long rounds last after freeze end on each map."""
    b = _batch(spark, folder)
    return T.round_duration_stats(b.last_rounds(numbered=False), b.replay_info)


def daily_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted matches per day and map."""
    return T.daily_match_counts(_batch(spark, folder).matches)


def damage_by_hitgroup(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and damage per weapon and body part."""
    return T.damage_by_hitgroup(_batch(spark, folder).accepted("raw_damages"))


def weapon_kill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kills and headshots per weapon on each map."""
    b = _batch(spark, folder)
    return T.weapon_kill_counts(b.accepted("raw_kills"), b.replay_info)


def kill_position_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Death counts on a 250-unit grid of each map."""
    b = _batch(spark, folder)
    return T.kill_position_grid(b.accepted("raw_kills"), b.replay_info)


def friendly_fire(spark: SparkSession, folder: str) -> DataFrame:
    """Damage and kills each player dealt to teammates, per match."""
    b = _batch(spark, folder)
    return T.friendly_fire(b.accepted("raw_damages"), b.accepted("raw_kills"))


def multi_kill_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds in which one player killed three or more enemies."""
    return T.multi_kill_rounds(_batch(spark, folder).accepted("raw_kills"))


def player_match_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Kills, deaths, assists, damage and damage per round per player and match."""
    b = _batch(spark, folder)
    return T.player_match_stats(
        b.accepted("raw_ticks"), b.accepted("raw_kills"), b.accepted("raw_damages"), b.accepted("raw_rounds")
    )


def player_career_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Career totals per player id."""
    b = _batch(spark, folder)
    return T.player_career_stats(
        b.accepted("raw_ticks"), b.accepted("raw_kills"), b.accepted("raw_damages"), b.accepted("raw_rounds")
    )


def opening_duels(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds each player opened with a kill or died first in, per match."""
    return T.opening_duels(_batch(spark, folder).accepted("raw_kills"))


def entry_kill_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """How often the clan drawing first blood wins the round."""
    b = _batch(spark, folder)
    return T.entry_kill_conversion(b.accepted("raw_kills"), _round_winners(b))


def tournament_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files listed, accepted and rejected per tournament, with rounds and kills."""
    b = _batch(spark, folder)
    return T.tournament_summary(b.status, b.accepted("raw_rounds"), b.accepted("raw_kills"))


def _scores(b: ReplayBatch) -> DataFrame:
    info = b.replay_info.select("demo_key", "match_id", "team1", "team2")
    return T.match_scores(info, _round_winners(b))


def match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Final score of each match in rounds won by each clan, and the winner."""
    return _scores(_batch(spark, folder))


def team_map_results(spark: SparkSession, folder: str) -> DataFrame:
    """Matches played, won, lost and tied per clan and map."""
    b = _batch(spark, folder)
    return T.team_map_results(_scores(b), b.matches)


def team_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Players each clan fielded in each tournament."""
    b = _batch(spark, folder)
    return T.team_rosters(b.accepted("raw_ticks", once=False), b.replay_info)


def player_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Names and clans per player id, and when it was seen."""
    b = _batch(spark, folder)
    return T.player_identity(b.accepted("raw_ticks", once=False), b.replay_info)


def economy_round_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """CT win share by equipment gap at freeze end."""
    b = _batch(spark, folder)
    return T.economy_round_outcomes(b.last_rounds(), b.equipment)


def bomb_site_preference(spark: SparkSession, folder: str) -> DataFrame:
    """Where bombs get planted per map and how often that wins for terrorists."""
    b = _batch(spark, folder)
    sites = R.plant_sites(b.raw("raw_rounds"), _plants(b))
    return T.bomb_site_preference(b.last_rounds(), sites, b.replay_info)


def pistol_round_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the pistol round winner also takes the next two rounds."""
    return T.pistol_round_conversion(_round_winners(_batch(spark, folder)))


def man_advantage_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """How often the side first up in numbers wins the round."""
    b = _batch(spark, folder)
    states = K.kill_states(b.accepted("raw_kills", once=False))
    return T.man_advantage_conversion(states, b.last_rounds())


def clutch_situations(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds where one side was down to one player against two or more."""
    b = _batch(spark, folder)
    states = K.kill_states(b.accepted("raw_kills", once=False))
    return T.clutch_situations(states, b.last_rounds())


def trade_kills(spark: SparkSession, folder: str) -> DataFrame:
    """Enemy kills whose killer was killed back within five seconds."""
    return T.trade_kills(_batch(spark, folder).accepted("raw_kills"))


def player_kast(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rounds with a kill, an assist, survival or a traded death, per player."""
    b = _batch(spark, folder)
    kills = b.accepted("raw_kills")
    return P.player_kast(b.accepted("raw_ticks", once=False), kills, T.trade_kills(kills))


def death_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """How far the nearest living team-mate was at each death."""
    b = _batch(spark, folder)
    return P.death_isolation(b.accepted("raw_kills"), b.accepted("raw_ticks", once=False))


def player_duel_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Players scored by whom they kill: a strong victim counts for more."""
    return I.player_duel_rank(_batch(spark, folder).accepted("raw_kills"))


def flash_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Flashbangs per player, with the enemies and team-mates they caught blind."""
    b = _batch(spark, folder)
    return I.flash_effects(b.accepted("raw_game_events"), b.accepted("raw_player_state", once=False), b.accepted("raw_ticks", once=False))


def player_win_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How much each player's kills and deaths changed their side's chance to win."""
    b = _batch(spark, folder)
    return I.player_win_impact(b.last_rounds(), b.accepted("raw_kills"))


def lineup_results(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds played and won by each line-up of players, whatever clan name it used."""
    b = _batch(spark, folder)
    return I.lineup_results(b.last_rounds(), b.accepted("raw_ticks", once=False))


def clan_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """One common name for clan names that differ only in case, spacing or Unicode form."""
    return M.clan_aliases(_batch(spark, folder).accepted("raw_ticks", once=False))


def smoke_pop_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of explosive grenades bursting inside a live smoke, per map."""
    b = _batch(spark, folder)
    return T.smoke_pop_rate(_grenades_once(b), b.replay_info)


def utility_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Grenades thrown per player and match, with explosive damage and smokes burst."""
    b = _batch(spark, folder)
    return T.utility_usage(
        b.accepted("raw_smokes"), b.accepted("raw_infernos"), b.accepted("raw_game_events"), _grenades_once(b)
    )


def shot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per weapon: hits, airborne and flashed shots, mean accuracy penalty."""
    return T.shot_profile(_shots_once(_batch(spark, folder)))


def shot_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Player-matches with an unusually high hit rate, as leads for review."""
    return T.shot_outliers(_shots_once(_batch(spark, folder)))


def match_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered feed per round of kills, plants, grenades, smokes and fires."""
    b = _batch(spark, folder)
    return T.match_timeline(
        b.accepted("raw_kills"), b.accepted("raw_game_events"), b.accepted("raw_smokes"), b.accepted("raw_infernos")
    )


# -- approximate, learned and graph reports ------------------------------------
def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct players per tournament."""
    b = _batch(spark, folder)
    return A.approx_distinct_players(b.accepted("raw_ticks", once=False), b.replay_info)


def approx_entry_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of the opening-kill delay per map."""
    b = _batch(spark, folder)
    entries = K.entry_kills(b.accepted("raw_kills", once=False), b.accepted("raw_rounds", once=False))
    return A.approx_entry_delay_quantiles(entries, b.replay_info)


def approx_top_shooters(spark: SparkSession, folder: str) -> DataFrame:
    """The players who fired most often."""
    return A.approx_top_shooters(_batch(spark, folder).accepted("raw_game_events"))


def round_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """P(CT wins) per held-out round from both sides' equipment value."""
    b = _batch(spark, folder)
    examples = ML.round_win_examples(b.last_rounds(), b.equipment, b.accepted_ids)
    return ML.round_win_model(examples)


def death_hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight k-means hot spots of death positions per map."""
    b = _batch(spark, folder)
    return ML.death_hotspot_clusters(spark, b.accepted("raw_kills"), b.replay_info)


def teammate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of players linked by sharing a clan in some match."""
    return GR.teammate_components(_batch(spark, folder).accepted("raw_ticks", once=False))


# -- building and storing the analysis tables ------------------------------------
def _table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    from pyspark.sql import functions as F

    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def build_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each of the twelve analysis tables built for every accepted match."""
    return _table_counts(ST.build_tables(_batch(spark, folder)))


def with_match_id(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (table, match) of the eleven per-match tables after stamping."""
    from pyspark.sql import functions as F

    b = _batch(spark, folder)
    stamped = ST.with_match_id(ST.per_replay_tables(b), b.accepted_ids)
    parts = [df.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "match_id", "rows") for name, df in stamped.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the twelve tables to a new store; rows of each table as read back."""
    store = scratch_folder(spark, "store")
    b = _batch(spark, folder).checkpoint_shared()
    ST.write_tables(ST.with_match_id(ST.per_replay_tables(b), b.accepted_ids), store, ST.match_records(b.status))
    return _table_counts({name: ST.read_stored(spark, store, name) for name in ST.ALL_TABLES})


def run_batch(spark: SparkSession, folder: str) -> DataFrame:
    """All listed replays into a new store; the stored matches table."""
    return ST.run_batch(_batch(spark, folder), scratch_folder(spark, "store"))


def economy_buy_types(spark: SparkSession, folder: str) -> DataFrame:
    """CT win share for each pairing of eco, force and full buys."""
    b = _batch(spark, folder)
    return T.economy_buy_types(b.last_rounds(), b.equipment)


def weapon_engagement_distance(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart killer and victim stand, per weapon."""
    return T.weapon_engagement_distance(_batch(spark, folder).accepted("raw_kills"))


def replay_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Replays whose decoded tables contradict one another, with the kind and number of faults."""
    b = _batch(spark, folder)
    return CO.replay_consistency(b.listed, *[b.raw(f"raw_{name}") for name in ("rounds", "ticks", "kills", "damages", "bomb", "game_events")])


def site_executes(spark: SparkSession, folder: str) -> DataFrame:
    """Grenades that terrorists use before a plant, and how often they then win."""
    b = _batch(spark, folder)
    sites = R.plant_sites(b.raw("raw_rounds"), _plants(b))
    return E.site_executes(b.last_rounds(), sites, b.replay_info, b.accepted("raw_ticks", once=False), b.accepted("raw_smokes"),
                           b.accepted("raw_infernos"), b.accepted("raw_game_events"))


def player_plus_minus(spark: SparkSession, folder: str) -> DataFrame:
    """What each player's presence adds to their side's chance to win a round."""
    b = _batch(spark, folder)
    return PM.player_plus_minus(b.last_rounds(), b.accepted("raw_ticks", once=False))
