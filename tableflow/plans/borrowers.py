"""Credit applications: cast, de-duplicate, categorise, impute, profile and model default risk.

The extract arrives as text. Numbers are parsed strictly (see :mod:`tableflow.functions.numbers`),
exact repeats are dropped after the casts, the loan purpose is labelled by ordered keyword rules, and
missing income is imputed with the mean of the applicant's income type.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.numbers import decimal_text_to_double, decimal_text_to_int, is_decimal_text
from tableflow.functions.text import categorize
from tableflow.operators.clean import first_failure, impute_mean
from tableflow.operators.profile import infer_types, null_counts, null_report
from tableflow.sources.sinks import write_table
from tableflow.sources.tables import read_table, run_dir
from tableflow.sources.targets import Target, load

log = logging.getLogger(__name__)

# Loan-purpose rules, checked in order on case-sensitive substrings of the purpose text:
# car deals, real estate / housing, weddings, education.
PURPOSE_RULES = [
    (("авто",), "операции с автомобилем"),
    (("недвиж", "жиль"), "операции с недвижимостью"),
    (("свадьб",), "проведение свадьбы"),
    (("образован",), "получение образования"),
]
PURPOSE_DEFAULT = "Unknown"

RAW_COLUMNS = ["children", "days_employed", "dob_years", "education", "family_status", "gender",
               "income_type", "debt", "total_income", "purpose"]
NUMERIC_FIELDS = ["children", "days_employed", "total_income"]


def clean_borrowers(raw: DataFrame) -> DataFrame:
    """Typed, de-duplicated applications with ``purpose_category`` and imputed ``total_income2``."""
    typed = raw.select(
        decimal_text_to_int("children").alias("children"),
        decimal_text_to_double("days_employed").alias("days_employed"),
        "dob_years", "education", "family_status", "gender", "income_type", "debt",
        decimal_text_to_double("total_income").alias("total_income"),
        "purpose",
    ).dropDuplicates()
    labelled = typed.withColumn("purpose_category", categorize("purpose", PURPOSE_RULES, PURPOSE_DEFAULT))
    return impute_mean(labelled, "total_income", ["income_type"], "total_income2")


def _borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "borrowers")


def cleanse_borrowers_clean(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Job: clean the borrower extract and replace the cleaned table."""
    return load(clean_borrowers(_borrowers(spark, data_dir)), "cleanse_borrowers_clean", target)


def cleanse_borrowers_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: null count of every column of the cleaned table, written as a report table."""
    out = run_dir(spark, "cleanse_borrowers_null_report")
    report = null_report(clean_borrowers(_borrowers(spark, data_dir)))
    return write_table(report, f"{out}/borrowers_null_report")


def borrowers_profile_nulls_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-row null profile of the raw extract, one column per input column."""
    return null_counts(_borrowers(spark, data_dir), RAW_COLUMNS)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest type fitting every value of each text column of the raw extract."""
    return infer_types(_borrowers(spark, data_dir), RAW_COLUMNS)


def borrower_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: quarantine rows whose numeric fields hold non-empty text that is not a number."""
    raw = _borrowers(spark, data_dir)
    checks = [(c, F.col(c).isNotNull() & (F.col(c) != "") & ~is_decimal_text(c)) for c in NUMERIC_FIELDS]
    rejects = raw.withColumn("reason", first_failure(checks)).where(F.col("reason").isNotNull())
    return write_table(rejects, f"{run_dir(spark, 'borrower_cast_rejects')}/borrowers_quarantine")


def borrower_purpose_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, known debt flags, defaults and default rate per purpose category."""
    clean = clean_borrowers(_borrowers(spark, data_dir))
    flagged = F.col("debt").isin("0", "1")
    agg = clean.groupBy("purpose_category").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(flagged).alias("with_debt_flag"),
        F.count_if(F.col("debt") == "1").alias("defaults"))
    return agg.withColumn("default_rate", F.when(F.col("with_debt_flag") > 0,
                                                 F.col("defaults") / F.col("with_debt_flag")))


def borrower_income_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and income statistics per income type (null type is its own group)."""
    clean = clean_borrowers(_borrowers(spark, data_dir))
    return clean.groupBy("income_type").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count("total_income").alias("income_known"),
        F.avg("total_income").alias("mean_income"),
        F.min("total_income").alias("min_income"),
        F.max("total_income").alias("max_income"))


def borrower_income_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of known income per income type (mergeable sketches)."""
    clean = clean_borrowers(_borrowers(spark, data_dir)).where(F.col("total_income").isNotNull())
    q = F.percentile_approx("total_income", [0.5, 0.9], accuracy)
    return (clean.groupBy("income_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("income_type", "n", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90")))


# ------------------------------------------------------------------------------- default model

CATEGORICAL_FEATURES = ["education", "family_status", "gender", "income_type", "purpose_category"]
NUMERIC_FEATURES = ["children", "days_employed", "dob_years", "total_income2"]


def _model_frame(clean: DataFrame) -> DataFrame:
    feats = {
        "_education": F.lower(F.trim("education")),
        "_family_status": F.lower(F.trim("family_status")),
        "_gender": F.col("gender"),
        "_income_type": F.lower(F.trim("income_type")),
        "_purpose_category": F.col("purpose_category"),
        "_children": F.col("children").cast("double"),
        "_days_employed": F.col("days_employed"),
        "_dob_years": decimal_text_to_double("dob_years"),
        "_total_income2": F.col("total_income2"),
    }
    out = clean.withColumns(feats)
    out = out.withColumns({f"_{c}": F.coalesce(F.col(f"_{c}"), F.lit("(missing)"))
                           for c in CATEGORICAL_FEATURES})
    out = out.withColumns({f"_{c}_null": F.col(f"_{c}").isNull().cast("double") for c in NUMERIC_FEATURES})
    return out.withColumns({f"_{c}": F.coalesce(F.col(f"_{c}"), F.lit(0.0)) for c in NUMERIC_FEATURES})


def fit_default_model(clean: DataFrame, model_path: str | None = None):
    """Fit a regularised logistic regression of default (debt '1') on the cleaned fields.

    Categorical fields are one-hot encoded, numeric ones standardised with null indicators; the
    pipeline is fitted on rows whose debt flag is known and saved to ``model_path`` when given.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    frame = _model_frame(clean)
    train = frame.where(F.col("debt").isin("0", "1")).withColumn("_label", F.col("debt").cast("double"))
    cats = [f"_{c}" for c in CATEGORICAL_FEATURES]
    nums = [f"_{c}" for c in NUMERIC_FEATURES] + [f"_{c}_null" for c in NUMERIC_FEATURES]
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=nums, outputCol="_num"),
        StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True),
        VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["_num_s"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01,
                           elasticNetParam=0.0, maxIter=100, probabilityCol="_prob"),
    ]
    model = Pipeline(stages=stages).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_defaults(model, clean: DataFrame) -> DataFrame:
    """Every cleaned row with ``default_score``, the modelled chance of default in [0, 1]."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_model_frame(clean))
    return scored.select(*clean.columns, vector_to_array("_prob")[1].alias("default_score"))


def borrower_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: fit and save the default model on the cleaned applications, then score all of them."""
    out = run_dir(spark, "borrower_default_model")
    clean = write_table(clean_borrowers(_borrowers(spark, data_dir)), f"{out}/borrowers_clean")
    model = fit_default_model(clean, f"{out}/model")
    return score_defaults(model, clean)
