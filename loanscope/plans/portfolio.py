"""Portfolio reports, the clean register and predictions for applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import applicant_model, backtest, borrowers, dealers, history, instalments, office_delays
from loanscope.operators import register_cleaning as cleaning
from loanscope.plans.common import AS_OF, ledger, register_table, scores
from loanscope.sources.sinks import write_table
from loanscope.sources.tables import ARRIVALS, UPLOADS, new_run_dir, read_table


def arrears_worklist(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Motorcycle loans with unpaid instalments past due, for collections."""
    return instalments.arrears(ledger(spark, data_dir), scores(spark, data_dir), as_of)


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of late instalments by month of disbursement and months on book."""
    return instalments.vintage_curves(ledger(spark, data_dir))


def collection_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often loans move from one collection stage to another."""
    return instalments.stage_transitions(ledger(spark, data_dir))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan's score as it was known at the end of each month."""
    return history.score_history(ledger(spark, data_dir), read_table(spark, data_dir, ARRIVALS))


def clean_register(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the clean register and the rows set aside; returns the written clean register."""
    path = output_path or new_run_dir(spark, "clean_register")
    clean, quarantine = cleaning.clean_register(register_table(spark, data_dir), read_table(spark, data_dir, UPLOADS))
    write_table(quarantine, f"{path}/quarantine")
    return spark.read.parquet(write_table(clean, f"{path}/clean"))


def applicant_risk_predictions(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Expected score of every listed loan and application.

    Writes the ``predictions``, the fitted ``model`` for later applications and
    its ``error`` on loans it did not see; returns the written predictions.
    """
    path = output_path or new_run_dir(spark, "applicant_risk")
    predicted, model = applicant_model.predict_register(register_table(spark, data_dir), scores(spark, data_dir))
    write_table(predicted.select("numeroCredito", "source_file", "risk_score", "predicted_score"), f"{path}/predictions")
    if model is not None:
        model.save(f"{path}/model")
    written = spark.read.parquet(f"{path}/predictions")
    write_table(applicant_model.prediction_error(written), f"{path}/error")
    return written


def arrears_survival(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Share of loans that never missed an instalment up to an age, by sales channel."""
    loans = cleaning.clean_register(register_table(spark, data_dir), read_table(spark, data_dir, UPLOADS))[0].withColumnRenamed("numeroCredito", "credito")
    return instalments.arrears_survival(ledger(spark, data_dir), loans, "canalVenta", as_of)


def portfolio_at_risk(spark: SparkSession, data_dir: str, until: str = AS_OF[:10]) -> DataFrame:
    """Outstanding principal in loans with an instalment unpaid for more than 30 days, by month."""
    return instalments.portfolio_at_risk(ledger(spark, data_dir), until)


def score_backtest(spark: SparkSession, data_dir: str, cutoff: str = "2024-12-01", end: str = "2025-06-01") -> DataFrame:
    """Scores known at the cutoff against the instalments missed in the six months after it."""
    return backtest.score_backtest(ledger(spark, data_dir), read_table(spark, data_dir, ARRIVALS), cutoff, end, AS_OF)


def dealer_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment record of each application's dealer, as known when it came in."""
    return dealers.dealer_track_record(register_table(spark, data_dir), ledger(spark, data_dir), read_table(spark, data_dir, ARRIVALS))


def office_delay_quantiles(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write one summary of payment delays per office, and compare offices from these alone."""
    path = output_path or new_run_dir(spark, "office_delays")
    write_table(office_delays.delay_summaries(ledger(spark, data_dir), read_table(spark, data_dir, UPLOADS)), path)
    return office_delays.compare_offices(spark.read.parquet(path))


def borrower_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each borrower owes over all loans, with small differences in names overlooked."""
    clean, _ = cleaning.clean_register(register_table(spark, data_dir), read_table(spark, data_dir, UPLOADS))
    return borrowers.borrower_exposure(clean, ledger(spark, data_dir), scores(spark, data_dir))
