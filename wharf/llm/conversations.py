"""Conversation repair: the cheapest edits that make the turns of a conversation alternate.

A repaired conversation is empty, or it has an optional system turn and then user and assistant in
turn, ending with the assistant.  A node is a place between two turns together with the role that
stands last in the repaired conversation so far; an edit is an arc to another node.

1. Costs to the end are found for all nodes, from the last turn to the first.  Arcs on a cheapest way
   are optimal.
2. Among equally cheap ways the one whose edits spell the least audit text is taken.  Nodes are ranked by
   the least audit of 1, 2, 4 ... edits that starts there: the rank for twice as many edits follows from
   a node's rank and that of the node its pointer leads to, and pointers double too.
3. At each node the ranks select the next edit, and doubled pointers list all nodes of the way.

All conversations of a block go through these steps together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Cost of each edit: delete a turn, insert an empty one, keep it, give it another role.
DELETE, INSERT, KEEP, REROLE = 4, 3, 0, 3
#: Cost of a cut-off turn that stays.
TRUNCATED = 3
#: Edits by their letters, in the order of the alphabet.
EDITS = np.array(["D", "I", "K", "R"])
FAR = 1 << 40

# What stands last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow, apart from a system turn at the start.
NEXT = np.array([USER, USER, ASSISTANT, USER])
ROLES = np.array(["", "system", "user", "assistant"], object)

OK, TRUNCATED_TURN, REPEATED, BLANK = range(4)
SPACES = r"[\x20\x09-\x0D]"


def _over_inserts(costs: np.ndarray) -> np.ndarray:
    """Cheapest costs when turns may be inserted first."""
    out = costs.copy()
    out[:, USER] = np.minimum(costs[:, USER], INSERT + costs[:, ASSISTANT])
    out[:, ASSISTANT] = np.minimum(costs[:, ASSISTANT], INSERT + costs[:, USER])
    for state in (NOTHING, SYSTEM):
        out[:, state] = np.minimum(costs[:, state], INSERT + out[:, USER])
    return out


@dataclass
class Repairs:
    """Edits in order: their conversation, letter, turn (of deleted, kept and changed ones) and the role they leave."""

    cost: np.ndarray
    conversation: np.ndarray
    letter: np.ndarray
    turn: np.ndarray
    role: np.ndarray


def cheapest_edits(lengths: np.ndarray, role: np.ndarray, fault: np.ndarray) -> Repairs:
    """Repair conversations whose turns follow each other; ``role`` is one of the states above or -1."""
    bounds = np.cumsum(np.append(0, lengths))
    conversation = np.repeat(np.arange(len(lengths)), lengths)
    # Each conversation has one place more than it has turns.
    place = np.arange(len(role)) + conversation
    end = bounds[1:] + np.arange(len(lengths))
    n_places = len(role) + len(lengths)

    states = np.arange(4)
    delete = np.full((len(role), 4), DELETE)
    stays = np.where(fault >= REPEATED, FAR, np.where(fault == TRUNCATED_TURN, TRUNCATED, 0))[:, None]
    fits = (role[:, None] == NEXT) | ((role[:, None] == SYSTEM) & (states == NOTHING))
    keep = np.where(fits, KEEP + stays, FAR)
    kept_state = np.broadcast_to(np.maximum(role, 0)[:, None], keep.shape)
    rerole = np.where(role[:, None] != NEXT, REROLE + stays, FAR)

    costs = np.full((n_places, 4), FAR, np.int64)
    costs[end] = _over_inserts(np.tile(np.array([0, FAR, FAR, 0]), (len(end), 1)))
    from_end = end[conversation] - place
    order = np.argsort(from_end, kind="stable")
    steps = np.searchsorted(from_end[order], np.arange(1, (lengths.max() if len(lengths) else 0) + 2))
    for first, last in zip(steps[:-1], steps[1:]):
        t = order[first:last]
        after = costs[place[t] + 1]
        ways = [delete[t] + after, keep[t] + np.take_along_axis(after, kept_state[t], 1), rerole[t] + after[:, NEXT]]
        costs[place[t]] = _over_inserts(np.minimum.reduce(ways))

    # Arcs by edit, in the order of the letters: their costs and the nodes they lead to.
    node = np.arange(n_places * 4).reshape(n_places, 4)
    cost, target = np.full((4, n_places, 4), FAR, np.int64), np.tile(node, (4, 1, 1))
    cost[0, place], target[0, place] = delete, node[place + 1]
    cost[1], target[1] = INSERT, node[:, NEXT]
    cost[2, place], target[2, place] = keep, np.take_along_axis(node[place + 1], kept_state, 1)
    cost[3, place], target[3, place] = rerole, node[place + 1][:, NEXT]
    cost, target, flat = cost.reshape(4, -1), target.reshape(4, -1), costs.ravel()
    optimal = (cost + flat[target] == flat) & (flat < FAR)
    done = np.zeros((n_places, 4), bool)
    done[end] = [True, False, False, True]
    optimal[:, done.ravel()] = False

    # Ranks of the least audits of 1, 2, 4 ... edits; an audit that has ended comes first.
    here = np.arange(n_places * 4)
    some = optimal.any(axis=0)
    first = np.argmax(optimal, axis=0)
    rank, pointer = np.where(some, first + 1, 0), np.where(some, target[first, here], here)
    while (pointer[pointer] != pointer).any():
        pair = rank * (rank.max() + 1) + rank[pointer]
        rank, pointer = np.unique(pair, return_inverse=True)[1], pointer[pointer]
    choice = np.argmin(np.where(optimal, np.arange(4)[:, None] * (rank.max() + 1) + rank[target], np.iinfo(np.int64).max), axis=0)

    jump = np.where(some, target[choice, here], here)
    start = (bounds[:-1] + np.arange(len(lengths))) * 4 + NOTHING
    way, depth, owner, reach = start, np.zeros(len(start), np.int64), np.arange(len(start)), 1
    # ``way`` has all nodes less than ``reach`` edits from the start.
    while some[jump[start]].any():
        way, depth, owner = np.append(way, jump[way]), np.append(depth, depth + reach), np.append(owner, owner)
        stands = some[way]
        way, depth, owner = way[stands], depth[stands], owner[stands]
        jump, reach = jump[jump], 2 * reach
    edits = some[way]
    way, depth, owner = way[edits], depth[edits], owner[edits]
    sorted_ = np.lexsort((depth, owner))
    way, owner = way[sorted_], owner[sorted_]
    letter = choice[way]
    role_left = np.where(letter == 0, NOTHING, target[letter, way] % 4)
    return Repairs(flat[start], owner, letter, way // 4 - owner, role_left)


RESULT = (
    "key string, turns long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


def _repaired(turns: pd.DataFrame) -> pd.DataFrame:
    """Repair whole conversations; their rows are in order."""
    key = turns["key"].to_numpy()
    new = np.append(True, key[1:] != key[:-1])
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(key)))
    conversation = np.repeat(np.arange(len(starts)), lengths)
    seen = pd.DataFrame({"c": conversation, "r": turns["role"], "t": turns["text"]}).duplicated().to_numpy()
    fault = np.where(turns["blank"], BLANK, np.where(seen, REPEATED, np.where(turns["cut_off"], TRUNCATED_TURN, OK)))
    initial = turns["role"].str[:1]
    role = initial.map({"s": SYSTEM, "u": USER, "a": ASSISTANT}).fillna(-1).astype(int).to_numpy()
    legal = np.isin(role[:-1] * 4 + role[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER]) & (role[:-1] > 0) & (role[1:] > 0)
    illegal = np.append(~legal & ~new[1:], False)
    found = cheapest_edits(lengths, role, fault)

    def per_conversation(flags: np.ndarray) -> np.ndarray:
        return np.bincount(conversation, flags, len(starts)).astype(np.int64)

    own_role, text = turns["role"].to_numpy(), turns["text"].to_numpy()
    letters = EDITS[found.letter]
    cuts = np.searchsorted(found.conversation, np.arange(len(starts) + 1))
    repaired = []
    for first, last in zip(cuts[:-1], cuts[1:]):
        rows = []
        for i in range(first, last):
            if letters[i] == "K":
                rows.append({"role": own_role[found.turn[i]], "text": text[found.turn[i]]})
            elif letters[i] != "D":
                rows.append({"role": ROLES[found.role[i]], "text": text[found.turn[i]] if letters[i] == "R" else ""})
        repaired.append(rows)
    return pd.DataFrame(
        {
            "key": key[starts],
            "turns": lengths,
            "blank": per_conversation(fault == BLANK),
            "duplicate": per_conversation(fault == REPEATED),
            "truncated": per_conversation(fault == TRUNCATED_TURN),
            "illegal": per_conversation(illegal),
            "cost": found.cost,
            "audit": ["".join(letters[a:b]) for a, b in zip(cuts[:-1], cuts[1:])],
            "repaired": repaired,
        }
    )


def _whole_conversations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repair each batch of sorted rows; a conversation that goes on in the next batch waits for it."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = frame["key"].to_numpy() == frame["key"].iloc[-1]
        if not (held and last.all() and held[0]["key"].iloc[0] == frame["key"].iloc[-1]):
            ended = pd.concat([*held, frame[~last]], ignore_index=True)
            if len(ended):
                yield _repaired(ended)
            held = []
        held.append(frame[last])
    if held:
        yield _repaired(pd.concat(held, ignore_index=True))


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each conversation: what was wrong with its turns, the cheapest repair and its result.

    Turns are taken by number, those without one first; turns of the same number by role and text.  A turn
    without visible characters is ``blank``, one whose role and text came before is ``duplicate``, and one that ends without
    ``. ! ?`` is ``truncated``; the first of these counts.  Blank and repeated turns must go.  ``illegal``
    counts neighbours whose roles may not follow each other, and ``gaps`` the missing turn numbers.

    ``audit`` spells the edits: (D)elete, (I)nsert, (K)eep, (R)erole.  ``repaired`` has the roles and texts
    that result.  NULL roles and texts count as a single space.  Repeated rows are duplicates.  Rows
    without a conversation id make one conversation.  Other columns are ignored.
    """
    id_, number = F.col(f"`{conv_id}`"), F.col(f"`{turn}`")
    rows = turns.select(
        F.coalesce(F.concat(F.lit("="), id_.cast("string")), F.lit("")).alias("key"),
        number.alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit(" ")).alias("text"),
    )
    gaps = rows.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    visible = F.regexp_replace("text", f"{SPACES}+$", "")
    judged = rows.withColumns({"blank": visible == "", "cut_off": ~visible.rlike(r"[.!?]\z")})
    ordered = judged.repartition("key").sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text")
    found = ordered.drop("turn").mapInPandas(_whole_conversations, RESULT).join(gaps, "key")
    id_type = turns.schema[conv_id].dataType
    original = F.when(F.col("key") != "", F.substring("key", 2, 1 << 30))
    return found.select(
        (original if isinstance(id_type, T.StringType) else original.cast(id_type)).alias(conv_id),
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired",
    )
