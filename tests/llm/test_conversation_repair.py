import hashlib
import re
from functools import cache
from itertools import product
from random import Random

import pytest

from tallyspark.llm.conversation_repair import repair_report, repaired_turns
from tests.llm.rows import with_clashes

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """Try every edit of every turn; (cost, audit, repaired lines)."""
    seen, faults = set(), []
    for role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, roles, room):
        # All that matters of the roles so far is what may follow them.
        found = [(0, "", ())] if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles) else []

        def then(cost, edit, lines, roles, i, room):
            if re.fullmatch("s?(ua)*u?", roles):
                roles = roles if len(roles) < 4 else roles[:-2]
                if (rest := best(i, roles, room)) is not None:
                    found.append((cost + rest[0], edit + rest[1], lines + rest[2]))

        for role in ("user", "assistant") if room else ():
            then(2, "I", (f"{role}:",), roles + role[0], i, room - 1)
        if i < len(rows):
            role, text = rows[i]
            then(3, "D", (), roles, i + 1, 3)
            if faults[i] not in ("blank", "duplicate"):
                extra = int(faults[i] == "truncated")
                then(extra, "K", (f"{role}:{text}",), roles + (role[:1] or "-"), i + 1, 3)
                for other in ("user", "assistant"):
                    then(2 + extra, "R", (f"{other}:{text}",), roles + other[0], i + 1, 3)
        return min(found, default=None)

    return *best(0, "", 3), [faults.count(x) for x in ("blank", "duplicate", "truncated")]


def check(spark, talks):
    """``talks``: a list of turns (role, text) for each conversation."""
    rows = [(k, i, *turn) for k, talk in enumerate(talks) for i, turn in enumerate(talk)]
    Random(1).shuffle(rows)
    turns = with_clashes(spark.createDataFrame(rows, TURNS))
    reports = {r.conv_id: r for r in repair_report(turns).collect()}
    lines = {}
    for r in sorted(repaired_turns(turns).collect(), key=lambda r: (r.conv_id, r.place)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for k, talk in enumerate(talks):
        if talk:
            cost, audit, repaired, faults = cheapest(talk)
            r = reports[k]
            assert (r.cost, r.audit, [r.blank, r.duplicate, r.truncated]) == (cost, audit, faults), talk
            assert lines.get(k, []) == list(repaired)
            assert r.repaired_sha256 == hashlib.sha256("\n".join(repaired).encode()).hexdigest()
            pairs = [a[0][:1] + b[0][:1] for a, b in zip(talk, talk[1:])]
            assert r.illegal == sum(x not in ("su", "ua", "au") for x in pairs)


def test_equals_trying_every_edit(spark):
    roles = ["system", "user", "assistant", "tool"]
    # Turns made up for this test: all role orders of up to four turns.
    talks = [[(role, f"t{i}.") for i, role in enumerate(order)] for n in range(1, 5) for order in product(roles, repeat=n)]
    check(spark, talks)


@pytest.mark.parametrize("seed", range(3))
def test_equals_trying_every_edit_on_broken_turns(spark, seed):
    pick = Random(seed)
    # Made-up turns with blank, repeated and cut texts.
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", "a. ", "Fine.\n", "…", "é."]
    talks = [[(pick.choice(["system", "user", "user", "assistant", "assistant", "", " ", "User"]), pick.choice(texts))
              for _ in range(pick.randrange(1, 14))] for _ in range(150)]
    check(spark, talks)


def test_numbers_nulls_and_empty_tables(spark):
    turns = spark.createDataFrame([
        (1, 3, "user", "Hello."), (1, 9, "assistant", "Hi."), (1, 9, "assistant", "Hi."), (1, None, "system", "Be kind."),
        (2, None, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."), (3, 5, "user", "One\ntwo.")], TURNS)
    found = {r.conv_id: r for r in repair_report(turns).collect()}
    assert {k: (r.gaps, r.cost, r.audit) for k, r in found.items()} == {
        1: (5, 3, "KKKD"), 2: (0, 3, "D"), None: (0, 0, "KK"), 3: (0, 2, "KI")}
    assert found[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert [r.edit for r in repaired_turns(turns).where("conv_id = 3").collect()] == ["K", "I"]
    assert repair_report(turns.where("false")).count() == 0


def test_a_long_conversation(spark):
    turns = spark.range(30_000).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
                                           "concat('turn ', id, '.') AS text").where("turn != 20001")
    r = repair_report(turns).first()
    assert (r.gaps, r.cost, r.illegal, len(r.audit)) == (1, 2, 1, 30_000)
    assert r.audit.count("I") == 1
