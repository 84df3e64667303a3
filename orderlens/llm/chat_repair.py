"""Repair of the order of roles in conversations, at least cost.

A legal conversation may open with the system and then alternates between user
and assistant, the user first. Turns that break this can be merged with the one
before, get another role, or have an empty turn put before them. A dynamic
program over the states of this automaton finds the cheapest repair.

Long conversations are cut into stretches of turns. A stretch is solved for every
state it may begin in, which leaves a small table of costs; the tables of one
conversation are joined end to end, and then each stretch is rendered on its
own. So a conversation of any length is repaired by many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import materialise
from orderlens.operators.rank import global_rank

ROLES = ("system", "user", "assistant")
START = 3  # the state before the first turn; the others are the last turn's role
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, RELABEL, INSERT = 1, 2, 3
NEVER = 10**15


def _choices() -> dict[tuple[int, int], list[tuple[int, int, tuple[int, ...], bool]]]:
    """By state and role of a turn (3: none of the roles), the ways to take the
    turn: cost, role it gets, empty turns before it, and whether it is merged."""
    out = {}
    for state in range(4):
        for role in range(4):
            change = lambda new: RELABEL * (new != role)
            ways = [(change(new), new, (), False) for new in NEXT[state]]
            if state != START:
                ways.append((MERGE + change(state), state, (), True))
            ways += [(INSERT + change(new), new, (empty,), False) for empty in NEXT[state] for new in NEXT[empty]]
            out[state, role] = sorted(ways, key=lambda w: (w[0], w[3], len(w[2]), w[1]))
    return out


CHOICES = _choices()


def solve(roles: list[int], start: int) -> tuple[list[int], list[list[tuple[int, tuple]]]]:
    """Least cost to be in each state after all turns, and how each was reached:
    the state before and the way taken, for every turn."""
    cost, steps = [NEVER] * 4, []
    cost[start] = 0
    for role in roles:
        new, how = [NEVER] * 4, [None] * 4
        for state in range(4):
            if cost[state] < NEVER:
                for way in CHOICES[state, role]:
                    if cost[state] + way[0] < new[way[1]]:
                        new[way[1]], how[way[1]] = cost[state] + way[0], (state, way)
        cost = new
        steps.append(how)
    return cost, steps


def _stretches(batch: pa.Table):
    """Runs of rows of one conversation."""
    numbers = batch["conversation"].to_numpy()
    edges = np.flatnonzero(np.diff(numbers, prepend=-1, append=-1))
    return zip(edges.tolist(), edges[1:].tolist())


def _costs(table: pa.Table) -> pa.Table:
    table = table.sort_by("rank")
    roles, rows = table["role"].to_pylist(), []
    for a, b in _stretches(table):
        rows.append((table["conversation"][a].as_py(), table["stretch"][a].as_py(),
                     [c for start in range(4) for c in solve(roles[a:b], start)[0]]))
    return pa.table(dict(zip(("conversation", "stretch", "costs"), map(list, zip(*rows)))))


def _joined(table: pa.Table) -> pa.Table:
    """The states in which each stretch of a conversation begins and ends on the
    cheapest way through all of them. System turns alone are no conversation, so
    the last state is the user's or the assistant's if that can be."""
    table = table.sort_by([("conversation", "ascending"), ("stretch", "ascending")])
    costs, first, last = table["costs"].to_pylist(), [0] * len(table), [0] * len(table)
    for a, b in _stretches(table):
        total, came = [NEVER, NEVER, NEVER, 0], []
        for k in range(a, b):
            way = [min((total[s] + costs[k][4 * s + e], s) for s in range(4)) for e in range(4)]
            total, before = [min(c, NEVER) for c, _ in way], [s for _, s in way]
            came.append(before)
        state = min((total[e] + INSERT * (e == 0), e) for e in range(3))[1]
        for k in range(b - 1, a - 1, -1):
            last[k], state = state, came[k - a][state]
            first[k] = state
    return pa.table({"conversation": table["conversation"], "stretch": table["stretch"], "first": first, "last": last})


def _render(table: pa.Table) -> pa.Table:
    table = table.sort_by("rank")
    roles, texts, first, last = (table[c].to_pylist() for c in ("role", "text", "first", "last"))
    head = lambda role: f"<|{ROLES[role]}|>\n"
    rows = []
    for a, b in _stretches(table):
        cost, steps = solve(roles[a:b], first[a])
        state, ways = last[a], []
        for how in reversed(steps):
            state, way = how[state]
            ways.append(way)
        out, turns = [], 0
        for (_, role, empty, merged), text in zip(reversed(ways), texts[a:b]):
            out += [head(r) + "\n" for r in empty]
            # A text must not look like the start of a turn.
            out.append(("" if merged else head(role)) + (text or "").replace("<|", "< |") + "\n")
            turns += len(empty) + (not merged)
        rows.append((table["conversation"][a].as_py(), table["stretch"][a].as_py(), b - a, turns, cost[last[a]], "".join(out)))
    return pa.table(dict(zip(("conversation", "stretch", "n_turns", "n_repaired", "cost", "rendered"), map(list, zip(*rows)))))


def repair_conversations(turns: DataFrame, stretch: int = 1000, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, part, n_turns, n_repaired (turns after
    the repair), cost and rendered, its text with a line before each turn that
    names the role. Only a conversation of more than ``stretch`` turns has several
    rows, one for each stretch; its rendered parts, joined in the order of
    ``part``, are the whole text.

    Turns with one number are ordered by role and text, those without a number
    come first. A null or unknown role has to be replaced, at the price of any
    other change. A null text is an empty turn. Turns without a conversation id
    form one conversation. Other columns are ignored.
    """
    role = F.lower(F.trim("role"))
    number = F.coalesce(*[F.when(role == name, i) for i, name in enumerate(ROLES)], F.lit(len(ROLES)))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text"))
    # Equal rows are interchangeable, so the order need not tell them apart.
    ranked = global_rank(rows.withColumn("key", F.struct("turn", "role", "text")), "id", "key").drop("key")
    firsts = ranked.groupBy(F.col("id").alias("of_id")).agg(F.min("rank").alias("conversation"))
    dealt = materialise(ranked.join(firsts, F.col("id").eqNullSafe(F.col("of_id"))).select(
        "id", "conversation", "rank", number.cast("long").alias("role"), "text",
        F.floor((F.col("conversation") - 1) / stretch + F.floor((F.col("rank") - F.col("conversation")) / stretch)).alias("stretch")))
    by_stretch = dealt.select("conversation", "stretch", "rank", "role").groupBy("stretch")
    costs = by_stretch.applyInArrow(_costs, "conversation long, stretch long, costs array<long>")
    groups = F.pmod(F.xxhash64("conversation"), F.floor(F.lit(1) + F.lit(dealt.count() / stretch)))
    states = costs.groupBy(groups.alias("group")).applyInArrow(_joined, "conversation long, stretch long, first long, last long")
    rendered = (dealt.drop("id").join(states, ["conversation", "stretch"]).groupBy("stretch")
                .applyInArrow(_render, "conversation long, stretch long, n_turns long, n_repaired long, cost long, rendered string"))
    return (rendered.join(materialise(firsts), "conversation")
            .select(F.col("of_id").alias(id_col), (F.col("stretch") - F.floor((F.col("conversation") - 1) / stretch)).alias("part"),
                    "n_turns", "n_repaired", "cost", "rendered"))
