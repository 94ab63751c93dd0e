"""The delay classifier: feature selection, split, fit, scoring and metrics.

The model is an L2-regularised logistic regression on five unscaled features.
The objective is ``C * sum(log-loss) + |w|^2 / 2`` with an unpenalised
intercept; MLlib minimises ``mean(log-loss) + regParam * |w|^2 / 2``, so
``regParam = 1 / (C * n)`` and ``standardization=False`` give the same minimiser.
Metrics are computed from a confusion table of at most (classes x classes) rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.keys import ranked_rows, stored_row_position
from flightmart.schemas import MODEL_FEATURES, MODEL_LABEL

FEATURES = MODEL_FEATURES
LABEL = MODEL_LABEL


def feature_select(features: DataFrame, columns=FEATURES) -> DataFrame:
    """``flight_id``, the model's features and its label, values unchanged."""
    return features.select("flight_id", *columns, LABEL)


def fill_missing(df: DataFrame, columns=FEATURES) -> DataFrame:
    """Replace NULL (and NaN) feature values with 0."""
    return df.fillna(0, subset=list(columns))


def train_test_split(
    df: DataFrame, staging_path: str, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(test_fraction * n)`` rows, else 'train'.

    Rows are ranked by a seeded hash of their values other than the label, so the
    split is unstratified and repeatable whatever the partitioning or row order. The ranking stages the rows at ``staging_path``.
    """
    hashed = df.withColumn("_fm_h", F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns if c != LABEL]))
    salt = None
    position = stored_row_position(hashed)
    if position is not None:
        # Spreads a large group of identical rows; their split is the same either way.
        hashed = hashed.withColumn("_fm_salt", position)
        salt = "_fm_salt"
    ranked, n = ranked_rows(hashed, "_fm_rank", ["_fm_h"], staging_path, salt=salt)
    n_test = math.ceil(test_fraction * n)
    return ranked.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.when(F.col("_fm_rank") <= F.lit(n_test), F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def _check_two_classes(df: DataFrame, label: str) -> int:
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(label).alias("lo"), F.max(label).alias("hi")).first()
    if not stats["n"]:
        raise ValueError("no training rows")
    if stats["lo"] == stats["hi"]:
        raise ValueError(f"training rows hold only one class of {label} ({stats['lo']}); cannot fit")
    return int(stats["n"])


def fit_delay_model(
    train: DataFrame,
    features=FEATURES,
    label: str = LABEL,
    C: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-10,
) -> LogisticRegressionModel:
    """Fit the L2 logistic regression; fails when every label is equal."""
    n = _check_two_classes(train, label)
    assembled = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error").transform(
        train.select(*[F.col(c).cast("double") for c in features], F.col(label).cast("double").alias("label"))
    )
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=1.0 / (C * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    return lr.fit(assembled)


def model_terms(model: LogisticRegressionModel, features=FEATURES) -> list[tuple[str, float]]:
    """``(term, coefficient)`` pairs: one per feature, then the intercept."""
    return [*zip(features, map(float, model.coefficients)), ("intercept", float(model.intercept))]


def predict(model: LogisticRegressionModel, df: DataFrame, features=FEATURES) -> DataFrame:
    """``df`` plus ``probability`` of delay and a 0/1 ``prediction`` (probability > 0.5).

    The fitted model is six numbers, so scoring is a plain column expression
    ``1 / (1 + exp(-(w.x + b)))``: it runs inside whole-stage codegen and ships
    no model object to the executors.
    """
    weights = [float(w) for w in model.coefficients]
    margin = F.lit(float(model.intercept))
    for name, weight in zip(features, weights):
        margin = margin + F.lit(weight) * F.col(name).cast("double")
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return df.select(
        *[F.col(f"`{c}`") for c in df.columns],
        probability.alias("probability"),
    ).withColumn("prediction", F.when(F.col("probability") > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)))


def accuracy(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: scored ``rows`` and the share whose prediction equals the label."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
    )


def confusion_matrix(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Counts per (true, predicted) class over classes seen in either column, zero cells included."""
    cells = df.groupBy(F.col(label).alias("true_label"), F.col(prediction).alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("count")
    )
    classes = cells.agg(
        F.array_sort(F.array_union(F.collect_set("true_label"), F.collect_set("predicted_label"))).alias("c")
    )
    grid = classes.select(F.explode("c").alias("true_label"), F.col("c")).select(
        "true_label", F.explode("c").alias("predicted_label")
    )
    return (
        grid.join(cells, ["true_label", "predicted_label"], "left")
        .select(
            F.col("true_label").cast("int").alias("true_label"),
            F.col("predicted_label").cast("int").alias("predicted_label"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("true_label", "predicted_label")
    )


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def classification_report(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted averages.

    A zero denominator gives 0. The accuracy row has NULL precision and recall
    and the accuracy as its F1; summary rows carry the total row count.
    """
    matrix = confusion_matrix(df, label, prediction)
    by_true = matrix.groupBy(F.col("true_label").alias("c")).agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("true_label") == F.col("predicted_label"), F.col("count")).otherwise(0)).alias("tp"),
    )
    by_pred = matrix.groupBy(F.col("predicted_label").alias("c")).agg(F.sum("count").alias("predicted"))
    per_class = (
        by_true.join(by_pred, "c")
        .withColumn("precision", _safe_div(F.col("tp").cast("double"), F.col("predicted").cast("double")))
        .withColumn("recall", _safe_div(F.col("tp").cast("double"), F.col("support").cast("double")))
        .withColumn(
            "f1_score",
            _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        )
    )
    classes = per_class.select(
        F.col("c").cast("string").alias("label"),
        "precision",
        "recall",
        "f1_score",
        F.col("support").cast("bigint").alias("support"),
    )
    totals = per_class.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1_score").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1_score") * F.col("support")).alias("wf"),
    )
    n = F.col("n").cast("double")
    acc = totals.select(
        F.lit("accuracy").alias("label"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        _safe_div(F.col("tp").cast("double"), n).alias("f1_score"),
        F.col("n").cast("bigint").alias("support"),
    )
    macro = totals.select(
        F.lit("macro avg").alias("label"),
        F.col("mp").alias("precision"),
        F.col("mr").alias("recall"),
        F.col("mf").alias("f1_score"),
        F.col("n").cast("bigint").alias("support"),
    )
    weighted = totals.select(
        F.lit("weighted avg").alias("label"),
        _safe_div(F.col("wp"), n).alias("precision"),
        _safe_div(F.col("wr"), n).alias("recall"),
        _safe_div(F.col("wf"), n).alias("f1_score"),
        F.col("n").cast("bigint").alias("support"),
    )
    return classes.unionByName(acc).unionByName(macro).unionByName(weighted)


@dataclass
class ModelEvaluation:
    """Held-out evaluation: summary row, per-class report and confusion matrix."""

    summary: DataFrame
    report: DataFrame
    confusion: DataFrame
    model: LogisticRegressionModel


def evaluate_delay_model(model_rows: DataFrame, staging_path: str, seed: int = 42) -> ModelEvaluation:
    """Split 80/20, fit on the training rows, score the held-out rows.

    Fails when the training rows hold only one class.
    """
    split = train_test_split(model_rows, staging_path, seed=seed)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = fit_delay_model(train)
    scored = predict(model, test)
    counts = split.groupBy().agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint").alias("train_rows"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("bigint").alias("test_rows"),
    )
    acc = accuracy(scored).select("accuracy")
    summary = _one_row(counts, acc)
    return ModelEvaluation(summary, classification_report(scored), confusion_matrix(scored), model)


def _one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row frames side by side (joined on a constant key)."""
    return left.withColumn("_fm_k", F.lit(1)).join(right.withColumn("_fm_k", F.lit(1)), "_fm_k").drop("_fm_k")
