"""Late-payment risk model on the installment book (Spark ML, trained and scored in parallel).

Features come from the installment, its plan's terms, the order, the
customer's credit standing and the merchant's vertical.  Settled
installments (completed or late) are the training set, labelled late = 1;
open installments (active) are scored with the probability of going late.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ("duration_months", "interest_rate", "monthly_payment_amount", "order_amount", "credit_limit",
           "exposure", "installment_no")
CATEGORICAL = ("category",)


def installment_features(installments: DataFrame, plans: DataFrame, purchases: DataFrame,
                         customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per installment: status plus model features.

    An installment without a plan or order keeps its row; the model fills the
    features it lacks.  Plans meet their orders first, so installments are
    shuffled by plan once, and a plan with very many installments can be split.
    """
    orders = purchases.select("order_id", "customer_id", "merchant_id", F.col("total_amount").alias("order_amount"),
                              "order_date")
    terms = plans.select("plan_id", "order_id", "duration_months", "interest_rate").join(orders, "order_id", "left")
    rows = (installments.join(terms, "plan_id", "left")
            .join(customers.select("customer_id", "credit_limit"), "customer_id", "left")
            .join(merchants.select("merchant_id", "category"), "merchant_id", "left"))
    months = F.round(F.datediff("due_date", "order_date") / F.lit(30.0))
    return rows.select(
        "installment_id", "installment_status", "customer_id", "merchant_id", "due_date",
        F.col("monthly_payment_amount").alias("amount_due"),
        *[F.col(c).cast("double").alias(c) for c in ("duration_months", "interest_rate", "monthly_payment_amount",
                                                      "order_amount", "credit_limit")],
        (F.col("order_amount").cast("double") / F.nullif(F.col("credit_limit").cast("double"), F.lit(0.0)))
        .alias("exposure"),
        months.cast("double").alias("installment_no"),
        F.coalesce(F.lower(F.trim("category")), F.lit("unknown")).alias("category"))


def settled(features: DataFrame) -> DataFrame:
    """Settled installments (completed or late) labelled late = 1."""
    return (features.where(F.col("installment_status").isin("completed", "late"))
            .withColumn("label", (F.col("installment_status") == "late").cast("double")))


def open_installments(features: DataFrame) -> DataFrame:
    """Installments still open (active): the ones to score."""
    return features.where(F.col("installment_status") == "active")


def late_model_stages() -> Pipeline:
    """Imputation, category encoding, scaling and logistic regression."""
    imputed = [f"{c}_f" for c in NUMERIC]
    return Pipeline(stages=[
        Imputer(inputCols=list(NUMERIC), outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_i" for c in CATEGORICAL],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + [f"{c}_v" for c in CATEGORICAL], outputCol="raw_features",
                        handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def fit_late_model(training: DataFrame) -> PipelineModel:
    """Fits the pipeline on labelled settled installments."""
    return late_model_stages().fit(training)


def score_open(fitted: PipelineModel, rows: DataFrame) -> DataFrame:
    """Late probability of each given installment."""
    scored = fitted.transform(rows)
    p = vector_to_array("probability")[1]
    band = F.when(p >= 0.5, "high").when(p >= 0.2, "medium").otherwise("low")
    return scored.select("installment_id", "customer_id", "merchant_id", "due_date", "amount_due",
                         p.alias("late_probability"), band.alias("risk_band"))


def holdout_auc(features: DataFrame, seed: int = 7, train_share: float = 0.8) -> float:
    """Area under the ROC curve on a held-out share of settled installments."""
    data = settled(features)
    train, test = data.randomSplit([train_share, 1 - train_share], seed=seed)
    fitted = fit_late_model(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(fitted.transform(test))
