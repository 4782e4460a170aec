"""Repair of conversations against a search of all edits, on made-up turns."""

import hashlib
import random
import re
from functools import cache

import pytest

from emporia.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, place string, fault string"


def plain_repair(rows):
    """Report of one conversation, found by trying every edit at every place."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")
        faults.append("blank" if not bare else "duplicate" if (role or "", text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role or "", text))

    @cache
    def best(i, last, inserted):
        """Cost, audit and lines from row ``i`` on after a turn of role ``last``."""
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        turn = "user" if last != "u" else "assistant"
        if inserted < 3:
            c, audit, lines = best(i, turn[0], inserted + 1)
            found.append((c + 3, "I" + audit, (turn + ":", *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            c, audit, lines = best(i + 1, last, 0)
            found.append((c + 4, "D" + audit, lines))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                c, audit, lines = best(i + 1, turn[0], 0)
                found.append((c + 3 + more, "R" + audit, (f"{turn}:{text}", *lines)))
                initial = (role or "")[:1]
                if initial == turn[0] or (initial == "s" and last == ""):
                    c, audit, lines = best(i + 1, initial, 0)
                    found.append((c + more, "K" + audit, (f"{role}:{text}", *lines)))
        return min(found, default=(1 << 20, "", ()))

    for i in range(len(rows), 0, -1):
        for last in ("", "s", "u", "a"):
            best(i, last, 0)
    cost, audit, lines = best(0, "", 0)
    turns = [r[0] for r in rows if r[0] is not None]
    initials = [(r[1] or "")[:1] for r in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng, turns):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    return [(rng.choice([None, *range(turns)]) if rng.random() < 0.3 else i, rng.choice(roles) if rng.random() < 0.4 else roles[i % 2],
             rng.choice(["Yes.", "No", " \n", None, f"Text {i}. ", f"Text {i}", "ends well!\v"])) for i in range(turns)]


@pytest.mark.parametrize("tasks", [1, 7])
def test_equals_a_search_of_all_edits(spark, tasks):
    rng = random.Random(3)
    convs = {i: made_up(rng, rng.randint(1, 9)) for i in range(300)}
    # One conversation holds a third of all rows and so reaches over several tasks, one repeats a single row.
    convs[150] = made_up(rng, 700)
    convs[151] = [(1, "user", "Same row.")] * 150
    convs[None] = made_up(rng, 5)
    df = spark.createDataFrame([(i, *r, "a", "b") for i, rows in convs.items() for r in rows], SCHEMA).repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        edits = conversations.repair(df)
        got = {r[0]: tuple(r[1:]) for r in conversations.repair_reports(edits).collect()}
        if tasks > 1:
            assert edits.filter("conv_id = 150").select("task").distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert set(got) == set(convs)
    for i, rows in convs.items():
        assert got[i] == plain_repair(rows), (i, rows)


def test_whole_conversations_stay(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!")]
    got = conversations.repair(spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA)).orderBy("task", "place").collect()
    assert [(r.edit, r.role, r.text) for r in got] == [("K", role, text) for _, _, role, text in rows]


def test_very_long_texts_and_empty_table(spark):
    texts = [c * 2_000_000 for c in (" ", "\n", "7", ".")]
    got = conversations.repair_reports(conversations.repair(spark.createDataFrame([(1, i, "user", t, "a", "b") for i, t in enumerate(texts)], SCHEMA))).first()
    assert (got.blank, got.truncated) == (2, 1)
    assert conversations.repair_reports(conversations.repair(spark.createDataFrame([], SCHEMA))).count() == 0
