"""A fraud model: boosted trees over what a transaction says about itself.

The label is only read while training, so scores don't depend on it.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.schema import TRANSACTION_TYPES

#: The most rows that training keeps in one partition. It reads them whole from the cache for every level of a tree.
TRAINING_ROWS = 200_000

_MISSING = -1e9  # a value of its own, which trees can split off


def _features() -> dict[str, Column]:
    """Amount, balances relative to the amount, bank flag and type."""
    amount = F.col("amount")
    paid_out, paid_in = F.col("oldbalanceOrg") - amount, F.col("oldbalanceDest") + amount
    numbers = {
        "log_amount": F.log1p(amount),
        "sender_had": F.col("oldbalanceOrg") / amount,
        "sender_keeps": F.col("newbalanceOrig") / amount,
        "sender_emptied": F.abs(paid_out) / amount,
        "sender_gap": (F.col("newbalanceOrig") - paid_out) / amount,
        "recipient_had": F.col("oldbalanceDest") / amount,
        "recipient_gap": (F.col("newbalanceDest") - paid_in) / amount,
        "bank_flag": F.col("isFlaggedFraud").cast("double"),
    }
    known = {name: F.coalesce(value, F.lit(_MISSING)) for name, value in numbers.items()}
    return known | {f"is_{t.lower()}": (F.col("type") == t).cast("double") for t in TRANSACTION_TYPES}


def _with_features(silver: DataFrame) -> DataFrame:
    columns = {f"__{name}": value for name, value in _features().items()}
    assembler = VectorAssembler(inputCols=list(columns), outputCol="__features", handleInvalid="keep")
    return assembler.transform(silver.withColumns(columns)).drop(*columns)


def in_small_partitions(rows: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """The rows, dealt anew if partitions would hold more than about ``most`` of them.

    A partition of a large file holds as many rows as compress to its size.
    """
    needed = math.ceil(rows.count() / most)
    return rows.repartition(needed) if needed > rows.rdd.getNumPartitions() else rows


def train(silver: DataFrame, path: str, trees: int = 30, depth: int = 5, seed: int = 7) -> None:
    """Learns from the rows labelled 0 or 1 and stores the model under ``path``."""
    rows = _with_features(silver.where("isFraud IN (0, 1)")).select("__features", F.col("isFraud").cast("double").alias("label"))
    learner = GBTClassifier(featuresCol="__features", labelCol="label", maxIter=trees, maxDepth=depth, seed=seed)
    learner.fit(in_small_partitions(rows)).write().overwrite().save(path)


def score(silver: DataFrame, path: str) -> DataFrame:
    """The rows with ``fraud_probability`` by the model stored under ``path``."""
    model = GBTClassificationModel.load(path).setFeaturesCol("__features").setProbabilityCol("__probability")
    model = model.setPredictionCol("").setRawPredictionCol("__raw")
    scored = model.transform(_with_features(silver))
    return scored.withColumn("fraud_probability", vector_to_array("__probability")[1]).drop("__features", "__probability", "__raw")


def area_under_curve(scored: DataFrame) -> float:
    """Area under the ROC curve over the rows labelled 0 or 1."""
    rows = scored.where("isFraud IN (0, 1)").select("fraud_probability", F.col("isFraud").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", labelCol="label", numBins=0).evaluate(rows)
