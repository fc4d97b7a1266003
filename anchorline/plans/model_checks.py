"""Choosing the propensity model, and testing it on past month ends."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorline.config import DEFAULT, LabelParams, Settings
from anchorline.operators import activation, propensity
from anchorline.plans import backfill
from anchorline.session import stash
from anchorline.sources import Sources

FOLDS = 5


@dataclass(frozen=True)
class Candidate:
    """A kind of classifier with its settings."""

    kind: type[Estimator]
    settings: tuple[tuple[str, float], ...]

    @property
    def name(self) -> str:
        return f"{self.kind.__name__}({', '.join(f'{k}={v}' for k, v in self.settings)})"

    def build(self) -> Estimator:
        return self.kind(**dict(self.settings))


CANDIDATES = (
    *(Candidate(LogisticRegression, (("regParam", r), ("maxIter", 100))) for r in (0.001, 0.01, 0.1)),
    *(Candidate(RandomForestClassifier, (("numTrees", 40), ("maxDepth", d), ("seed", 1))) for d in (4, 7)),
)


def cross_validate(matrix: DataFrame, candidates: tuple[Candidate, ...] = CANDIDATES) -> dict[str, float | None]:
    """Mean area under the ROC curve of each candidate over the folds, to six places.

    Users form folds by the remainder of their id.  Everything learnt, the
    encoding of inputs included, comes from the other folds.  Folds with a
    single class are left out; without any other there is no value.
    """
    numeric = propensity.numeric_inputs(matrix)
    fold = F.pmod(F.col("user_id"), F.lit(FOLDS))
    counts = matrix.groupBy(fold.alias("fold"), "label").count().collect()
    found: dict[str, list[float]] = {c.name: [] for c in candidates}
    for k in range(FOLDS):
        if len({r["label"] for r in counts if r["fold"] == k}) < 2:
            continue
        if len({r["label"] for r in counts if r["fold"] != k}) < 2:
            # Nothing to tell apart: every user gets the same score.
            for values in found.values():
                values.append(0.5)
            continue
        rows = propensity.labelled(matrix, numeric).withColumn("_fold", fold)
        encoder = Pipeline(stages=propensity.encoding(numeric)).fit(rows.where(F.col("_fold") != k))
        vectors = stash(encoder.transform(rows).select("_fold", "label", "features"), "fold-vectors")
        train, test = vectors.where(F.col("_fold") != k), vectors.where(F.col("_fold") == k)
        for candidate in candidates:
            scored = candidate.build().fit(train).transform(test)
            found[candidate.name].append(propensity.auc(scored.select("label", propensity.positive_chance().alias("score"))))
    return {name: round(sum(values) / len(values), 6) if values else None for name, values in found.items()}


def select_model(matrix: DataFrame, store: str, candidates: tuple[Candidate, ...] = CANDIDATES) -> DataFrame:
    """``(candidate, scored_users, auc, chosen)``; the best candidate is fitted on all rows and saved under ``store``.

    Ties go to the smallest name.
    """
    # Random forests draw rows by position, so rows are put in a fixed order for reruns to agree.
    spark = matrix.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    matrix = stash(matrix.repartition(partitions, "user_id").sortWithinPartitions("user_id"), "model-matrix")
    users = matrix.count()
    quality = cross_validate(matrix, candidates)
    best = min(candidates, key=lambda c: (quality[c.name] is None, -(quality[c.name] or 0.0), c.name))
    if users:
        settings = {"candidate": best.name, "kind": best.kind.__name__, **dict(best.settings)}
        propensity.save_version(propensity.fit(matrix, best.build()), spark, store, settings)
    rows = [(c.name, users, quality[c.name], int(c is best)) for c in candidates]
    return spark.createDataFrame(rows, "candidate string, scored_users bigint, auc double, chosen int")


def backtest(src: Sources, dates=backfill.SCORING_AS_OF, settings: Settings = DEFAULT) -> DataFrame:
    """``(as_of, train_rows, scored_users, positives, auc)``: the model as it would have been fitted on each date.

    It learns from the training set with that date as cutoff and scores the
    scoring set of that date.  Users count as positive when they activate
    within the outcome window, which starts on the next day.  ``auc`` is NULL
    where the rows to learn from or the scored ones hold a single class.
    """
    training = stash(backfill.training_set_backfill(src, dates, settings), "backtest-training")
    scoring = backfill.scoring_set_backfill(src, dates, settings).drop("label")
    firsts = activation.first_activation(src.app_activity)
    wait = F.datediff("activated_on", "as_of")
    positive = F.coalesce(wait.between(1, outcome_days(settings.labels)), F.lit(False)).cast("int")
    scoring = stash(scoring.join(firsts, "user_id", "left").withColumn("outcome", positive).drop("activated_on"), "backtest-scoring")
    rows = []
    for day in dates:
        train = training.where(F.col("cutoff") == F.lit(day)).drop("cutoff")
        test = scoring.where(F.col("as_of") == F.lit(day)).drop("as_of")
        learnt = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
        seen = {r["outcome"]: r["count"] for r in test.groupBy("outcome").count().collect()}
        both = len(learnt) == len(seen) == 2
        quality = propensity.auc(propensity.fit(train).score(test), label="outcome") if both else None
        rows.append((day, sum(learnt.values()), sum(seen.values()), seen.get(1, 0), quality))
    return src.users.sparkSession.createDataFrame(
        rows, "as_of date, train_rows bigint, scored_users bigint, positives bigint, auc double"
    )


def outcome_days(window: LabelParams) -> int:
    """Length of the outcome window in days."""
    return (window.end - window.start).days + 1
