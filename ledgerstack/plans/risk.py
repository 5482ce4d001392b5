"""Overdue risk score: learn from older loans which new loans go 30+ days overdue.

Training and scoring run on Spark ML (distributed logistic regression over
features assembled by Spark), using only what was known at application time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.credit import REPORT_DATE
from ..functions.text import trim_ws
from ..session import checkpoint_dir
from ..sources.files import read_table
from .common import current_applications
from .credit import bad_from_dates
from .dimensions import age_on

TRAIN_BEFORE = _dt.date(2024, 1, 1)
SCORE_FROM, SCORE_TO = _dt.date(2024, 1, 1), _dt.date(2024, 3, 31)

CATEGORICAL = ["product_code", "channel", "city", "education", "gender"]
NUMERIC = ["apply_amount", "apply_term", "has_manager", "monthly_income", "age", "amount_to_income"]


def loan_features(loans: DataFrame, applications: DataFrame, users: DataFrame) -> DataFrame:
    """Application-time features per loan: application terms, channel, place and borrower fields."""
    apps = applications.select(F.col("id").alias("apply_id"), "apply_amount", "apply_term",
                               F.col("channel_id").cast("string").alias("channel"),
                               F.col("manager_id").isNotNull().cast("double").alias("has_manager"),
                               F.col("city_code").cast("string").alias("city"),
                               F.to_date("apply_time").alias("applied_on"))
    people = users.select("user_id", F.col("monthly_income").cast("double").alias("monthly_income"),
                          F.col("birth_date"),
                          F.upper(trim_ws("gender")).alias("gender"), F.col("education"))
    f = (loans.select(F.col("id").alias("loan_id"), "apply_id", "user_id", "product_code", "lend_time")
         .join(apps, "apply_id", "left").join(people, "user_id", "left"))
    return (f.withColumn("age", age_on("birth_date", F.coalesce("applied_on", F.to_date("lend_time"))).cast("double"))
            .withColumn("apply_amount", F.col("apply_amount").cast("double"))
            .withColumn("apply_term", F.col("apply_term").cast("double"))
            .withColumn("amount_to_income", F.col("apply_amount") / F.greatest(F.col("monthly_income"), F.lit(1.0)))
            .fillna("unknown", subset=CATEGORICAL))


def loan_labels(loans: DataFrame, items: DataFrame, as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """1.0 when a loan had an instalment not fully repaid 30 days after its due date by ``as_of``."""
    bad = bad_from_dates(items)
    return (loans.select(F.col("id").alias("loan_id")).join(bad, "loan_id", "left")
            .select("loan_id", F.when(F.col("bad_from") <= F.lit(as_of), 1.0).otherwise(0.0).alias("label")))


def risk_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    imp = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_n" for c in NUMERIC], strategy="median")
    num = VectorAssembler(inputCols=[f"{c}_n" for c in NUMERIC], outputCol="num_raw")
    scale = StandardScaler(inputCol="num_raw", outputCol="num", withMean=True, withStd=True)
    feats = VectorAssembler(inputCols=["num"] + [f"{c}_v" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                            elasticNetParam=0.0)
    return Pipeline(stages=[idx, ohe, imp, num, scale, feats, lr])


def score_loans(loans: DataFrame, applications: DataFrame, users: DataFrame, items: DataFrame,
                train_before: _dt.date = TRAIN_BEFORE, score_from: _dt.date = SCORE_FROM,
                score_to: _dt.date = SCORE_TO) -> DataFrame:
    """Fit on loans lent before ``train_before`` and score loans lent in [score_from, score_to].

    Scored loans' labels are never read: labels are joined to the training rows only.
    """
    checkpoint_dir(loans.sparkSession)
    day = F.to_date("lend_time")
    feats = loan_features(loans, applications, users)
    # Fitting makes several passes (indexers, imputer, scaler, optimiser); the
    # labelled training rows are checkpointed once so neither the feature joins
    # nor the label aggregation over the instalments is redone per pass.
    train = (feats.where(day < F.lit(train_before))
             .join(loan_labels(loans.where(day < F.lit(train_before)), items), "loan_id")
             .checkpoint(eager=True))
    model = risk_pipeline().fit(train)
    scoring = feats.where((day >= F.lit(score_from)) & (day <= F.lit(score_to)))
    return model.transform(scoring).select(
        "loan_id", vector_to_array("probability")[1].cast("double").alias("score"))


def overdue_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    return score_loans(read_table(spark, folder, "loan_credit"),
                       current_applications(read_table(spark, folder, "loan_apply")),
                       read_table(spark, folder, "user_det"), read_table(spark, folder, "repay_plan_item"))
