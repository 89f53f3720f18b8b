import os

from loanscope.sources.sinks import read_outlier_details, write_outlier_details, write_scores


def test_outlier_details_one_output_per_side(spark, tmp_dir):
    df = spark.createDataFrame([("high", "a", 0.9), ("high", "b", 0.95), ("low", "c", 0.01)], "side string, numeroCredito string, risk_score double")
    path = os.path.join(tmp_dir, "d")
    write_outlier_details(df, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("side=")) == ["side=high", "side=low"]
    back = read_outlier_details(spark, path, schema=df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_missing_side_writes_no_output(spark, tmp_dir):
    df = spark.createDataFrame([("high", "a", 0.9)], "side string, numeroCredito string, risk_score double")
    path = os.path.join(tmp_dir, "d")
    write_outlier_details(df, path)
    assert [d for d in os.listdir(path) if d.startswith("side=")] == ["side=high"]
    empty = df.where("side = 'none'")
    path2 = os.path.join(tmp_dir, "e")
    write_outlier_details(empty, path2)
    assert [d for d in os.listdir(path2) if d.startswith("side=")] == []
    assert read_outlier_details(spark, path2, schema=df.schema).count() == 0


def test_scores_round_trip_unrounded(spark, tmp_dir):
    df = spark.createDataFrame(
        [("1", 0.123456789012345, 1 / 3, 1.0, 0.5, 2)],
        "credito string, risk_score double, late_payment_ratio double, payment_coverage_ratio double, outstanding_balance_ratio double, collection_activity_count bigint",
    )
    path = os.path.join(tmp_dir, "s")
    write_scores(df, path)
    assert spark.read.parquet(path).collect() == df.collect()
