"""Model selection, the backtest and the forecast of buyer value."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import functions as F

from anchorline.config import DEFAULT
from anchorline.jobs import reports
from anchorline.operators import buyer_value, propensity
from anchorline.plans import backfill, model_checks
from anchorline.plans import features as plans
from anchorline.session import stash, subfolders
from anchorline.sources import Sources, read_table
from tests.conftest import data_dir, duck
from tests.user_features import Loyalty

CANDIDATES = (
    model_checks.Candidate(LogisticRegression, (("regParam", 0.01), ("maxIter", 100))),
    model_checks.Candidate(RandomForestClassifier, (("numTrees", 3), ("maxDepth", 2), ("seed", 1))),
)


def area(pairs: list[tuple[float, int]]) -> float:
    """Share of pairs of a positive and a negative in which the positive scores higher; ties count half."""
    good, bad = [s for s, y in pairs if y], [s for s, y in pairs if not y]
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_selection_scores_every_fold_by_the_others(spark, tmp_path):
    matrix = stash(plans.training_set(Sources.load(spark, data_dir("sf0.01"))), "test-matrix")
    rows = {r.candidate: r for r in model_checks.select_model(matrix, str(tmp_path), CANDIDATES).collect()}
    assert {r.scored_users for r in rows.values()} == {matrix.count()} and len(rows) == 2
    best = max(rows.values(), key=lambda r: r.auc)
    assert [r.candidate for r in rows.values() if r.chosen] == [best.candidate]
    areas = []
    for k in range(5):
        mine = F.col("user_id") % 5 == k
        scored = propensity.fit(matrix.where(~mine)).score(matrix.where(mine))
        areas.append(area([(r.score, r.label) for r in scored.select("score", "label").collect()]))
    assert rows[CANDIDATES[0].name].auc == pytest.approx(sum(areas) / 5, abs=1e-3)
    version, model = propensity.load_latest(spark, str(tmp_path))
    assert "settings" in subfolders(spark, f"{tmp_path}/{version}")
    assert json.loads(spark.read.text(f"{tmp_path}/{version}/settings").first()[0])["candidate"] == best.candidate
    assert all(0 <= r.score <= 1 for r in model.score(matrix).collect())


def test_selection_without_two_classes_takes_the_first_name(spark, tmp_path):
    matrix = plans.training_set(Sources.load(spark, data_dir("sf0.001"))).where("label = 0")
    rows = model_checks.select_model(matrix, str(tmp_path), CANDIDATES).collect()
    assert [(r.auc, r.chosen) for r in sorted(rows)] == [(None, 1), (None, 0)]


def test_backtest_counts_match_the_user_by_user_computation(spark):
    root = data_dir("sf0.001")
    facts = Loyalty(root)
    firsts = "SELECT TRY_CAST(substr(user_key, 10) AS BIGINT) AS u, min(CAST(ts AS DATE)) AS d FROM app_activity WHERE ts IS NOT NULL GROUP BY 1"
    activated = dict(duck(root).execute(firsts).fetchall())
    rows = model_checks.backtest(Sources.load(spark, root)).collect()
    assert [r.as_of for r in rows] == list(backfill.SCORING_AS_OF)
    for r in rows:
        train, scored = facts.training_set(r.as_of), facts.scoring_set(r.as_of)
        waits = [(activated[s["user_id"]] - r.as_of).days for s in scored if activated.get(s["user_id"])]
        positives = sum(1 <= w <= 7 for w in waits)
        assert (r.train_rows, r.scored_users, r.positives) == (len(train), len(scored), positives)
        both = len({t["label"] for t in train}) == 2 and 0 < positives < len(scored)
        assert (r.auc is not None) == both and (not both or 0 <= r.auc <= 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_buyer_value_beats_the_last_quarter(spark, scale):
    root = data_dir(scale)
    rows = {r.user_id: r for r in reports.buyer_value_forecast(spark, root).collect()}
    con = duck(root)
    con.execute(
        "CREATE TABLE bought AS SELECT TRY_CAST(substr(user_key, 10) AS BIGINT) AS u, tx_date, amount FROM (SELECT DISTINCT * FROM tx_headers "
        "WHERE business IN ('FUEL', 'KIOSK', 'SHOP') AND channel IN ('CAJA', 'POSES', 'APPPERSONAS') AND authorizer = 'PERSONAS')"
    )

    def spent(first: str, last: str) -> dict:
        sums = f"SELECT u, coalesce(sum(amount), 0) FROM bought WHERE u IS NOT NULL AND tx_date BETWEEN '{first}' AND '{last}' GROUP BY u"
        return dict(con.execute(sums).fetchall())

    actual, naive = spent("2025-08-01", "2025-10-31"), spent("2025-05-01", "2025-07-31")
    assert {u: r.actual for u, r in rows.items()} == {u: actual.get(u, 0) for u in spent("2024-08-01", "2025-07-31")}
    assert all(r.forecast >= 0 for r in rows.values())
    assert sum(abs(r.forecast - r.actual) for r in rows.values()) < sum(abs(naive.get(u, 0) - r.actual) for u, r in rows.items())
    # What happens after the history ends changes no forecast.
    past = read_table(spark, root, "tx_headers").where(F.col("tx_date") <= F.lit(dt.date(2025, 7, 31)))
    cut = buyer_value.buyer_value_forecast(past, DEFAULT.vocabulary).collect()
    assert {r.user_id: r.forecast for r in cut} == {u: r.forecast for u, r in rows.items()}
