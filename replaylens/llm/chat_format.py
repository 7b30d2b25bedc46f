"""Chat transcripts repaired to a legal order of roles at the lowest cost, then rendered.

A legal conversation has an optional system turn first, then user and assistant
turns in alternation, and ends with the assistant. A turn can be merged with the
one before it, get another role, or be preceded by an empty turn; each repair
has a cost. Dynamic programming over the automaton of legal turns finds the
cheapest way through a whole conversation.

No conversation has to fit into one task. Turns are gathered in blocks of bounded
size, and a block is summed up by its lowest cost from each role before it to each
role at its end. Blocks are gathered in the same way until each conversation is
one block; then the roles are handed down from there to the turns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylens.session import materialize

ROLES = ("system", "user", "assistant")
START = len(ROLES)
STATES = START + 1
MERGE, RELABEL, INSERT = 1.0, 1.5, 2.0
# Role that may follow each role without repair; START stands before the first turn.
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
# Cost of ending after each state: an empty assistant turn can follow the user's.
ENDING = np.array([np.inf, INSERT, 0.0, np.inf], np.float32)
TEMPLATE = ("<|", "|>\n", "\n<|end|>\n")
# Turns, or blocks of turns, that one row gathers.
SPAN = 128


def _moves() -> tuple[np.ndarray, np.ndarray]:
    """Cost and repair by state, role of the turn (the last stands for an unknown one) and new state.

    Repair 0 starts a turn, 1 merges with the one before, and 2 + r puts an empty turn of role r in front.
    """
    cost, kind = np.full((STATES,) * 3, np.inf, np.float32), np.zeros((STATES,) * 3, np.int64)
    for state in range(STATES):
        for role in range(STATES):
            for new in range(START):
                relabel = 0.0 if role == new else RELABEL
                options = []
                if new in NEXT[state]:
                    options.append((relabel, 0))
                if new == state:
                    options.append((relabel + MERGE, 1))
                options += [(relabel + INSERT, 2 + between) for between in NEXT[state] if between and new in NEXT[between]]
                if options:
                    cost[state, role, new], kind[state, role, new] = min(options)
    return cost, kind


COST, KIND = _moves()


def _tables(costs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cost tables of all units in a batch of blocks, and each block's first unit and size."""
    sizes = np.diff(costs.offsets.to_numpy())
    tables = costs.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, STATES, STATES)
    return tables, np.cumsum(sizes) - sizes, sizes


def block_costs(costs: pa.Array) -> pa.Array:
    """Lowest cost of each block by state before and after it, less the smallest of them."""
    tables, first, sizes = _tables(costs)
    total = np.tile(np.where(np.eye(STATES, dtype=bool), 0, np.inf).astype(np.float32), (len(sizes), 1, 1))
    for k in range(sizes.max(initial=0)):
        here = np.flatnonzero(sizes > k)
        total[here] = (total[here][:, :, :, None] + tables[first[here] + k][:, None]).min(axis=2)
    total -= total.min(axis=(1, 2), keepdims=True)
    return pa.array(list(total.reshape(len(sizes), -1)), pa.list_(pa.float32()))


def cheapest_path(costs: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
    """States before and after each unit of each block, as before * STATES + after.

    A null ``after`` means that the conversation ends with the block. Equal costs go to the earlier role.
    """
    tables, first, sizes = _tables(costs)
    best = np.full((len(sizes), STATES), np.inf, np.float32)
    best[np.arange(len(sizes)), before.to_numpy(zero_copy_only=False)] = 0
    back = np.zeros((len(tables), STATES), np.int8)
    steps = range(sizes.max(initial=0))
    for k in steps:
        here = np.flatnonzero(sizes > k)
        total = best[here][:, :, None] + tables[first[here] + k]
        back[first[here] + k], best[here] = total.argmin(axis=1), total.min(axis=1)
    state = after.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    state = np.where(state < 0, (best + ENDING).argmin(axis=1), state)
    path = np.zeros(len(tables), np.int32)
    for k in reversed(steps):
        here = np.flatnonzero(sizes > k)
        earlier = back[first[here] + k, state[here]]
        path[first[here] + k] = earlier * np.int32(STATES) + state[here]
        state[here] = earlier
    return pa.ListArray.from_arrays(pa.array(np.append(first, len(tables)), pa.int32()), pa.array(path))


def _states(units: DataFrame) -> DataFrame:
    """(at, before, after, last) of each unit (conv_id, at, costs), ``at`` being its place in the order of all."""
    blocks = materialize(units.groupBy("conv_id", F.expr(f"at div {SPAN}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "costs"))).alias("units")), "turn-blocks")
    if blocks.groupBy("conv_id").count().where("count > 1").isEmpty():
        known = blocks.select("*", F.lit(START).alias("before"), F.lit(None).cast("int").alias("after"), F.lit(True).alias("last"))
    else:
        above = _states(blocks.select("conv_id", F.col("block").alias("at"), F.arrow_udf(block_costs, "array<float>")("units.costs").alias("costs")))
        above = above.withColumnsRenamed({"conv_id": "conversation", "at": "place"})
        known = blocks.join(above, F.col("conv_id").eqNullSafe(F.col("conversation")) & (F.col("block") == F.col("place")))
        # The end of the conversation is chosen once, by the topmost block.
    path = F.arrow_udf(cheapest_path, "array<int>")("units.costs", "before", "after")
    found = known.select("conv_id", "last", F.size("units").alias("n"), F.posexplode(F.arrays_zip(F.col("units.at").alias("at"), path.alias("path"))))
    return found.select("conv_id", F.col("col.at").alias("at"), F.expr(f"int(col.path div {STATES})").alias("before"),
                        F.expr(f"col.path % {STATES}").alias("after"), (F.col("last") & (F.col("pos") == F.col("n") - 1)).alias("last"))


def _in_order(keys: DataFrame) -> DataFrame:
    """``keys`` (conv_id, turn, code, tie, row) with their place ``at`` in the order of these columns, from 0 without gaps."""
    order = ["conv_id", "turn", "code", "tie", "row"]
    placed = materialize(keys.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()), "turn-order")
    # One count for each partition: the upper bits of the id name it, the lower 33 count its rows.
    counts = sorted(placed.groupBy(F.shiftright("id", 33).alias("part")).count().collect())
    starts, total = [], 0
    for part, count in counts:
        starts.append((part, total))
        total += count
    starts = F.broadcast(keys.sparkSession.createDataFrame(starts, "part long, start long"))
    return placed.join(starts, F.shiftright("id", 33) == F.col("part")).withColumn("at", F.expr("start + (id & 8589934591L)"))


def render_conversations(turns: DataFrame, key: str | None = None) -> DataFrame:
    """(conv_id, at, turn, role, repaired, rendered) for each row of ``turns`` (conv_id, turn, role, text).

    ``rendered`` in the order of ``at`` makes up the transcript of a conversation.
    ``repaired`` says whether anything was changed at this turn: its role, a merge
    with the turn before, or an empty turn added beside it.

    Turns with one number follow in the order of their roles, a null number comes
    first. A null text counts as empty; a null or unknown role takes whichever is
    cheapest. Rows without conv_id form one conversation. Other columns are left out.

    ``key`` names a column that tells all rows apart and is the same at every read.
    Without one, the turns are written once with a number for each.
    """
    names = F.array(*map(F.lit, ROLES))
    place = F.coalesce(F.array_position(names, F.lower(F.trim("role"))), F.lit(0))
    code = F.when(place == 0, START).otherwise(place - 1).cast("int")
    row = F.col(key) if key else F.monotonically_increasing_id()
    given = turns.select("conv_id", "turn", code.alias("code"), F.coalesce("text", F.lit("")).alias("text"), row.alias("row"))
    given = given if key else materialize(given, "turns")
    placed = _in_order(given.select("conv_id", "turn", "code", F.xxhash64("text").alias("tie"), "row"))
    costs = F.array(*[F.array(*[F.lit(float(c)) for c in COST[:, role].ravel()]) for role in range(STATES)]).cast("array<array<float>>")
    states = _states(placed.select("conv_id", "at", F.element_at(costs, F.col("code") + 1).alias("costs")))
    repairs = F.array(*[F.lit(int(k)) for k in KIND.ravel()])
    fixed = placed.select("at", "row", "code").join(states.drop("conv_id"), "at").select(
        "at", "row", "before", "after", "last", F.element_at(repairs, (F.col("before") * STATES + F.col("code")) * STATES + F.col("after") + 1).alias("repair"))

    head, middle, end = map(F.lit, TEMPLATE)
    opening = lambda role: F.concat(head, F.element_at(names, role + 1), middle)
    merged, closes = F.col("repair") == 1, F.col("last") & (F.col("after") == 1)
    # The end of a turn is written when the next one begins, since a merged turn goes on with the one before.
    rendered = F.concat(
        F.when(merged, "\n").when(F.col("before") == START, "").otherwise(end),
        F.when(F.col("repair") >= 2, F.concat(opening(F.col("repair") - 2), end)).otherwise(""),
        F.when(merged, "").otherwise(opening(F.col("after"))), "text",
        F.when(F.col("last"), end).otherwise(""), F.when(closes, F.concat(opening(F.lit(2)), end)).otherwise(""))
    return given.join(fixed, "row").select(
        "conv_id", "at", "turn", F.element_at(names, F.col("after") + 1).alias("role"),
        ((F.col("repair") > 0) | (F.col("after") != F.col("code")) | closes).alias("repaired"), rendered.alias("rendered"))


def chat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each turn as rendered in its conversation with repaired roles."""
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    return render_conversations(turns.withColumn("in_file", F.struct("_metadata.file_path", "_metadata.row_index")), key="in_file")
