"""Activation-propensity model: fit, score and evaluate with Spark ML.

The model is a logistic regression over the feature matrix.  NULL features
are kept: each nullable numeric column becomes its value (0 when NULL) plus
a missing-value indicator, and the preferred tender is one-hot encoded with
NULL as a category of its own.  ``t0`` is never an input: in training it
equals the cutoff exactly when the label is 0.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorline.operators.ranking import rank_by
from anchorline.session import stash, subfolders

EXCLUDED = ("user_id", "label", "t0")
CATEGORICAL = "preferred_payment"
NULL_CATEGORY = "<none>"


def numeric_inputs(matrix: DataFrame) -> list[str]:
    return [c for c in matrix.columns if c not in EXCLUDED and c != CATEGORICAL]


def prepare(matrix: DataFrame, numeric: list[str]) -> DataFrame:
    """Adds filled values and missing indicators for every numeric input."""
    cols = [F.col(c) for c in matrix.columns]
    for c in numeric:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"{c}__v"))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}__missing"))
    cols.append(F.coalesce(F.col(CATEGORICAL), F.lit(NULL_CATEGORY)).alias(f"{CATEGORICAL}__cat"))
    return matrix.select(*cols)


def positive_chance() -> Column:
    """The probability of label 1 in a classifier's output."""
    return vector_to_array("probability")[1]


@dataclass
class PropensityModel:
    pipeline: PipelineModel
    numeric: list[str]

    @property
    def feature_list(self) -> list[str]:
        return [*self.numeric, CATEGORICAL]

    def score(self, matrix: DataFrame) -> DataFrame:
        """``matrix`` with ``score``: the estimated probability of label 1.

        Fails when an input is missing.
        """
        absent = sorted({*self.feature_list} - {*matrix.columns})
        if absent:
            raise ValueError(f"the model needs columns that are missing: {', '.join(absent)}")
        out = self.pipeline.transform(prepare(matrix, self.numeric))
        return out.withColumn("score", positive_chance())

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)


def save_version(model: PropensityModel, spark: SparkSession, store: str, settings: dict | None = None) -> str:
    """Saves the model as a new version under ``store`` and returns the version's name.

    ``settings`` are kept next to it.  The list of inputs is written last: a
    version without it was never finished.
    """
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"
    model.pipeline.write().save(os.path.join(store, version, "pipeline"))
    if settings is not None:
        notes = spark.createDataFrame([(json.dumps(settings),)], "value string")
        notes.coalesce(1).write.text(os.path.join(store, version, "settings"))
    inputs = spark.createDataFrame([(json.dumps(model.numeric),)], "value string")
    inputs.coalesce(1).write.text(os.path.join(store, version, "inputs"))
    return version


def load_latest(spark: SparkSession, store: str) -> tuple[str, PropensityModel] | None:
    """The newest finished version under ``store`` with its name, or None."""
    for version in sorted(subfolders(spark, store), reverse=True):
        folder = os.path.join(store, version)
        if subfolders(spark, folder).get("inputs"):
            numeric = json.loads(spark.read.text(os.path.join(folder, "inputs")).first()[0])
            return version, PropensityModel(PipelineModel.load(os.path.join(folder, "pipeline")), numeric)
    return None


def encoding(numeric: list[str]) -> list[Estimator | Transformer]:
    """The stages that turn prepared inputs into the vector ``features``."""
    inputs = [f"{c}__v" for c in numeric] + [f"{c}__missing" for c in numeric]
    return [
        StringIndexer(inputCol=f"{CATEGORICAL}__cat", outputCol="_tender_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_tender_idx"], outputCols=["_tender_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*inputs, "_tender_vec"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True),
    ]


def labelled(matrix: DataFrame, numeric: list[str]) -> DataFrame:
    """``prepare`` with the label as the number that classifiers ask for."""
    return prepare(matrix, numeric).withColumn("label", F.col("label").cast("double"))


def fit(matrix: DataFrame, classifier: Estimator | None = None) -> PropensityModel:
    """Fits the model on a labelled feature matrix, by default as a logistic regression."""
    numeric = numeric_inputs(matrix)
    stages = [*encoding(numeric), classifier or LogisticRegression(regParam=0.01, maxIter=100)]
    # Every stage's fit and each optimizer pass reads the data: materialize
    # it once in the shared checkpoint folder instead of recomputing the
    # feature matrix per pass.
    return PropensityModel(Pipeline(stages=stages).fit(stash(labelled(matrix, numeric), "model-input")), numeric)


def auc(scored: DataFrame, score: str = "score", label: str = "label") -> float:
    """Area under the ROC curve; equal scores form one threshold (ties count half).

    ``numBins=0`` keeps every distinct score as a threshold of its own.
    """
    data = scored.select(F.col(score).alias("s"), F.col(label).cast("double").alias("y"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(data)


def holdout_report(matrix: DataFrame, holdout: F.Column) -> tuple[DataFrame, PropensityModel]:
    """Fits on the rows outside ``holdout`` and reports quality on the rows inside."""
    matrix = stash(matrix, "model-matrix")
    train = matrix.where(~holdout)
    test = matrix.where(holdout)
    model = fit(train)
    scored = model.score(test)
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("pos")).first()
    value = auc(scored) if 0 < counts.pos < counts.n else None
    spark = matrix.sparkSession
    row = [(train.count(), counts.n, int(counts.pos), value)]
    schema = "train_rows bigint, holdout_rows bigint, holdout_positives bigint, holdout_auc double"
    return spark.createDataFrame(row, schema), model


def scores(model: PropensityModel, matrix: DataFrame) -> DataFrame:
    """``(user_id, score, rank)``: rank 1 is the highest score, ties by user id."""
    scored = stash(model.score(matrix).select("user_id", "score"), "scores")
    ranked = rank_by(scored, F.struct((-F.col("score")).alias("s"), F.col("user_id").alias("u")), "rank")
    return ranked.select("user_id", "score", F.col("rank").cast("int").alias("rank"))


def evaluate(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Users, positives, AUC and top-decile lift of scores against outcomes."""
    joined = scored.join(outcomes, "user_id")
    stats = joined.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("outcome"), F.lit(0)).alias("positives")).first()
    n, pos = stats.users, int(stats.positives)
    value = auc(joined, "score", "outcome") if 0 < pos < n else None
    lift = None
    if pos > 0:
        top = -(-n // 10)
        top_pos = joined.where(F.col("rank") <= top).agg(F.coalesce(F.sum("outcome"), F.lit(0))).first()[0]
        lift = (top_pos / top) / (pos / n)
    return scored.sparkSession.createDataFrame(
        [(n, pos, value, lift)], "users bigint, positives bigint, auc double, top_decile_lift double"
    )


def input_names(model: PropensityModel) -> list[str]:
    """Names of the model's input slots, in the order of its coefficients.

    Numeric values, then their missing indicators, then one slot per tender
    category known to the indexer (unseen tenders take the slot after them).
    """
    labels = list(model.pipeline.stages[0].labels)
    width = model.pipeline.stages[-1].numFeatures - 2 * len(model.numeric)
    categories = labels + ["<unseen>"] * max(0, width - len(labels))
    tenders = [f"{CATEGORICAL}={c}" for c in categories[:width]]
    return [*model.numeric, *[f"{c} missing" for c in model.numeric], *tenders]


def explanations(model: PropensityModel, matrix: DataFrame, top: int = 3) -> DataFrame:
    """``(user_id, score, feature_1..top)``: inputs with the largest |coefficient x scaled value|.

    The coefficient vector has one entry per input slot (a few dozen), so it
    travels as a literal array; the ranking runs per row in the JVM.
    Ties go to the smaller name.
    """
    names = input_names(model)
    coefficients = model.pipeline.stages[-1].coefficients.toArray().tolist()
    if len(names) != len(coefficients):
        raise ValueError("model inputs and coefficients disagree")
    scored = model.score(matrix)
    slots = F.arrays_zip(
        vector_to_array("features").alias("x"),
        F.array(*[F.lit(float(c)) for c in coefficients]).alias("c"),
        F.array(*[F.lit(n) for n in names]).alias("n"),
    )
    weighted = F.transform(slots, lambda s: F.struct((-F.abs(s["x"] * s["c"])).alias("w"), s["n"].alias("n")))
    ranked = F.array_sort(weighted)
    return scored.select(
        "user_id",
        "score",
        *[ranked[i]["n"].alias(f"feature_{i + 1}") for i in range(top)],
    )
