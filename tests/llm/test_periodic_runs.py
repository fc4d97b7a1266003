"""Periodic runs against a scan over all periods.  All texts are made up for the tests."""

from __future__ import annotations

import random

from anchorline.llm import periodic_runs


def scan(words: list[bytes]) -> list[list[int]]:
    found: dict = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted([[start, length, q] for (start, length), q in found.items()], key=lambda r: (r[0], r[2]))


def looping_text(rng: random.Random) -> list[bytes]:
    kinds = rng.choice([1, 2, 3, 30])
    words = [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(60))]
    loop = [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(1, 7))]
    at = rng.randrange(len(words) + 1)
    return words[:at] + loop * rng.randrange(9) + loop[: rng.randrange(len(loop))] + words[at:]


def test_runs_match_a_scan_over_all_periods():
    rng = random.Random(1)
    for _ in range(200):
        texts = [looping_text(rng) for _ in range(rng.randrange(1, 8))]
        assert [r.tolist() for r in periodic_runs.runs_of(texts)] == [scan(t) for t in texts]


def test_runs_are_collapsed_to_one_period(spark):
    texts = ["x " + "a b c " * 5 + "y", "go " * 50_000, None, " \n", "a a a a a", "é\t" * 6 + "é"]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "one", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert [tuple(r) for r in got[0]["runs"]] == [(1, 15, 3)] and got[0]["collapsed"] == "x a b c y"
    assert [tuple(r) for r in got[1]["runs"]] == [(0, 50_000, 1)] and got[1]["collapsed"] == "go"
    assert [(got[i]["n_words"], got[i]["collapsed"]) for i in (2, 3, 4, 5, None)] == [(0, ""), (0, ""), (5, "a a a a a"), (7, "é"), (1, "one")]
    report = {r["doc_id"]: r for r in periodic_runs.run_report(docs).collect()}
    assert tuple(report[0])[1:6] == (1, 1, 15, 3, 5000) and tuple(report[2])[1:6] == (0, None, None, None, None)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
