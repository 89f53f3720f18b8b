"""Expected risk score of an application, from what is known before the loan.

A ridge regression over hashed register columns learns the scores of listed
loans. A loan's own prediction comes from a model fitted without any of its
rows, so the predictions also show how well new applications are judged.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from loanscope.functions.parsing import to_timestamp_ntz
from loanscope.operators.register import BIRTH_DATE, REGISTER_KEY
from loanscope.operators.register_cleaning import clean_levels
from loanscope.sources.tables import materialize

LEVELS = ("genero", "estadoCivil", "nivelEducativo", "ocupacion", "tipoVivienda", "ciudad", "departamento", "marcaMoto", "canalVenta", "concesionario", "licenciaConduccion", "clienteNuevo")
# Numbers and their units, chosen so that one unit matters about as much as a level.
UNITS = {"personasACargo": 1, "puntajeBuro": 100, "plazoMeses": 12, "tasaMensual": 0.01, "cilindraje": 50}
# Pesos span several powers of ten and enter as logarithms.
PESOS = ("ingresosMensuales", "montoFinanciado", "cuotaInicial")
HASHED_FEATURES = 1024
# Weights are penalised as they stand, so rare levels stay near the mean.
PENALTY = 0.003
FOLDS = 5
NO_EVIDENCE = 0.5


def application_features(register: DataFrame) -> DataFrame:
    """``register`` with the columns that the model reads, each named ``x_...``.

    A missing number is 0 beside a level that marks it as missing, so the model
    fits its effect; missing levels are a level of their own.
    """
    numbers = {c: F.col(c).cast("double") / unit for c, unit in UNITS.items()}
    numbers |= {c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in PESOS}
    numbers["birth_decade"] = (F.year(to_timestamp_ntz(BIRTH_DATE, register.schema[BIRTH_DATE].dataType)) - 1990) / 10
    known = {c: F.when(~F.isnan(v), v) for c, v in numbers.items()}

    def level(c):
        text = F.col(c).cast("string") if isinstance(register.schema[c].dataType, BooleanType) else clean_levels(F.col(c))
        return F.coalesce(text, F.lit("missing"))

    return register.select(
        "*",
        *[F.coalesce(v, F.lit(0.0)).alias(f"x_{c}") for c, v in known.items()],
        *[v.isNull().cast("string").alias(f"x_{c}_missing") for c, v in known.items()],
        *[level(c).alias(f"x_{c}") for c in LEVELS],
    )


def fit(rows: DataFrame) -> PipelineModel | None:
    """The model of ``risk_score`` over rows of :func:`application_features`; None without a score."""
    scored = rows.where("risk_score IS NOT NULL")
    if scored.isEmpty():
        return None
    hasher = FeatureHasher(inputCols=[c for c in rows.columns if c.startswith("x_")], outputCol="features", numFeatures=HASHED_FEATURES)
    ridge = LinearRegression(labelCol="risk_score", predictionCol="predicted", regParam=PENALTY, standardization=False, solver="normal")
    return Pipeline(stages=[hasher, ridge]).fit(scored)


def predict(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_score`` between 0 and 1, the middle where there is no model."""
    if model is None:
        return rows.withColumn("predicted_score", F.lit(NO_EVIDENCE))
    inside = F.least(F.greatest(F.col("predicted"), F.lit(0.0)), F.lit(1.0))
    return model.transform(rows).withColumn("predicted_score", inside).drop("features", "predicted")


def predict_register(register: DataFrame, scores: DataFrame) -> tuple[DataFrame, PipelineModel | None]:
    """Every register row with ``risk_score`` and ``predicted_score``, and the model of all scored loans.

    Scored loans are divided into folds by id, each predicted by a model of the
    other folds; rows without a score are predicted by the model of all.
    """
    score = scores.select(F.col("credito").alias("_scored"), "risk_score")
    listed = application_features(register).join(score, F.col(REGISTER_KEY) == F.col("_scored"), "left").drop("_scored")
    fold = F.when(F.col("risk_score").isNotNull(), F.crc32(F.col(REGISTER_KEY).cast("binary")) % FOLDS)
    rows = materialize(listed.withColumn("_fold", fold))
    final = fit(rows)
    predicted = predict(final, rows.where("_fold IS NULL"))
    for k in range(FOLDS):
        predicted = predicted.unionByName(predict(fit(rows.where(F.col("_fold") != k)), rows.where(F.col("_fold") == k)))
    return predicted.select(*register.columns, "risk_score", "predicted_score"), final


def prediction_error(predicted: DataFrame) -> DataFrame:
    """Mean squared error on unseen loans, beside that of always predicting the mean score."""
    scored = predicted.where("risk_score IS NOT NULL")
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.pow(F.col("predicted_score") - F.col("risk_score"), 2)).alias("model_error"),
        F.var_pop("risk_score").alias("mean_error"),
    )
