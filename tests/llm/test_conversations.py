"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from anchorline.llm import conversations


def search(signature: str) -> tuple[int, str]:
    """Cheapest edits by cost, then by letters."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, i, place = heapq.heappop(heap)
        if (i, place) in done:
            continue
        done.add((i, place))
        if i == len(signature) and place in (0, 3):
            return cost, audit
        then = 3 if place == 2 else 2
        heapq.heappush(heap, (cost + 3, audit + "I", i, then))
        if i == len(signature):
            continue
        letter = signature[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, place))
        if letter != "x":
            extra = 3 * letter.isupper()
            heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, then))
            if letter.lower() == "ua"[place == 2]:
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, then))
            if letter.lower() == "s" and place == 0:
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, 1))


def test_repairs_are_the_cheapest_of_all():
    rng = random.Random(1)
    endings = conversations.Endings()
    for _ in range(2_000):
        signature = "".join(rng.choices("suaoSUAOx", k=rng.randrange(9)))
        cost, edits = endings.repair(signature)
        assert (cost, "".join(e for e, _ in edits)) == search(signature), signature


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 5, "user", "Bye"),
        (2, None, None, "?"), (2, 3, "system", None), (2, 4, "tool", " \n"),
        (None, 7, "assistant", "Well."), (3, 0, "system", "Be kind. "), (3, 1, "user", "Yes?\n"), (3, 2, "assistant", "No."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn int, role string, text string, cost string")
    got = {r["conv_id"]: r for r in conversations.repair_conversations(turns).collect()}
    counts = {k: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")) for k, r in got.items()}
    # Deleting the last turn costs 4, keeping it with an answer 6.
    assert counts[1] == (3, 0, 1, 1, 1, 8) and got[1]["audit"] == "KKDD"
    assert counts[2] == (0, 2, 0, 0, 2, 12) and got[2]["audit"] == "DDD" and got[2]["repaired"] == []
    assert counts[None] == (0, 0, 0, 0, 0, 3) and [tuple(t) for t in got[None]["repaired"]] == [("user", ""), ("assistant", "Well.")]
    assert counts[3] == (0, 0, 0, 0, 0, 0) and got[3]["audit"] == "KKK"
    report = {r["conv_id"]: r["repaired_sha256"] for r in conversations.repair_report(turns).collect()}
    assert report[1] == hashlib.sha256(b"user:Hi.\nassistant:Hello!").hexdigest()
    assert conversations.repair_conversations(turns.limit(0)).count() == 0
