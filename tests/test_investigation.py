"""The fraud model and the erasure of accounts."""

import re

import pandas as pd
from pyspark.sql import functions as F

from compare import spark_rows
from paylens.operators import fraud_model
from paylens.plans import runs
from paylens.workspace import Workspace


def test_fraud_model_ranks_fraud_without_its_label(spark, data_root):
    scored = runs.fraud_model_scores(spark, f"{data_root}/sf0.1").persist()
    later = runs.clean_silver(spark, f"{data_root}/sf0.1").where("event_time >= '2025-06-24'")
    assert scored.count() == later.count()
    assert scored.where("fraud_probability IS NULL OR fraud_probability NOT BETWEEN 0 AND 1").count() == 0
    assert fraud_model.area_under_curve(scored) >= 0.95
    scored.unpersist()


def test_scores_ignore_the_label(spark, sf01):
    silver = runs.clean_silver(spark, sf01)
    path = Workspace(spark).path("models", "fraud")
    fraud_model.train(silver, path, trees=3)
    shown = ["nameOrig", "event_time", "amount", "fraud_probability"]
    blank = silver.withColumn("isFraud", F.lit(None).cast("int"))
    assert spark_rows(fraud_model.score(silver, path), shown)[0] == spark_rows(fraud_model.score(blank, path), shown)[0]


def test_training_rows_lie_in_small_partitions(spark):
    rows = spark.range(1000, numPartitions=2)
    dealt = fraud_model.in_small_partitions(rows, most=100)
    assert dealt.rdd.getNumPartitions() == 10 and max(map(len, dealt.rdd.glom().collect())) <= 110
    assert sorted(r[0] for r in dealt.collect()) == list(range(1000))
    assert fraud_model.in_small_partitions(rows, most=500).rdd.getNumPartitions() == 2
