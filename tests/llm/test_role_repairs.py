"""Repairs of short conversations against every possible one. All turns are made up."""

from itertools import product

from orderlens.llm.chat_repair import repair_conversations

ROLES = ("system", "user", "assistant")


def legal(roles):
    rest = roles[1:] if roles[:1] == ("system",) else roles
    return bool(rest) and all(r == ROLES[1 + i % 2] for i, r in enumerate(rest))


def least_cost(roles):
    """The cheapest of all ways to relabel turns (2), merge them with the one before (1),
    or put an empty turn before them (3) that leave a legal conversation."""
    best = None
    for new in product(ROLES, repeat=len(roles)):
        for action in product(("keep", "merge", *ROLES), repeat=len(roles)):
            out, cost = [], sum(2 for a, b in zip(roles, new) if a != b)
            for role, what in zip(new, action):
                if what == "merge":
                    if not out or out[-1] != role:
                        break
                    cost += 1
                    continue
                if what != "keep":
                    out.append(what)
                    cost += 3
                out.append(role)
            else:
                options = [(cost, tuple(out))] + ([(cost + 3, (*out, "user"))] if out == ["system"] else [])
                for total, result in options:
                    if legal(result) and (best is None or total < best):
                        best = total
    return best


def test_repairs_cost_least(spark):
    cases = [roles for n in (1, 2, 3) for roles in product((*ROLES, None), repeat=n)]
    rows = [(i, t, role, f"t{t}") for i, roles in enumerate(cases) for t, role in enumerate(roles)]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert {i: got[i].cost for i in got} == {i: least_cost(roles) for i, roles in enumerate(cases)}


def test_only_long_conversations_have_parts(spark):
    sizes = [3, 5, 2, 23, 4, 1, 5, 11]
    rows = [(f"c{i}", t, ROLES[1 + t % 2], f"{t}.", "x", 1) for i, size in enumerate(sizes) for t in range(size)]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, stretch string, rank int")
    parts = {}
    for r in repair_conversations(turns, stretch=5).orderBy("conv_id", "part").collect():
        parts.setdefault(r.conv_id, []).append(r)
    assert {c: len(p) for c, p in parts.items()} == {f"c{i}": -(-size // 5) for i, size in enumerate(sizes)}
    assert all([r.part for r in p] == list(range(len(p))) for p in parts.values())
    whole = {r.conv_id: r.rendered for r in repair_conversations(turns).collect()}
    assert {c: "".join(r.rendered for r in p) for c, p in parts.items()} == whole
    assert repair_conversations(turns.limit(0)).count() == 0
