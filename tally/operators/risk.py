"""Mismatch risk: learn from past verdicts which ERP orders tend to be settled differently.

Features use only what the ERP export holds, so a new batch can be scored before its
settlement arrives: the sales channel and marketplace, the order size and freight share, how
many lines the invoice has and how many of them repeat, and how many order rows share the order
key in the batch (fan-out). The label says whether a settled order was settled differently.

Training is a distributed logistic regression (Spark ML); the split is by time: the older
batches train, the newest ones are scored and measured (area under the ROC curve).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions import channel_of, money_sum, order_key_of
from tally.operators.erp import parsed_erp_lines

ORDER_KEYS = ["report_date", "cod_pedido_comprador", "nota_fiscal", "dt_abertura"]
NUMERIC = ["log_total", "freight_share", "lines", "repeated_lines", "key_rows"]


def order_features(erp_lines: DataFrame, channels: dict[str, tuple[str, ...]]) -> DataFrame:
    """Every ERP order of the given marketplaces (name -> sales channels), once, with its features."""
    code = F.col("cod_pedido_comprador")
    owner = F.coalesce(*[F.when(F.col("channel").isin(*own), F.lit(m)) for m, own in channels.items()])
    orders = parsed_erp_lines(erp_lines).groupBy(*ORDER_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("total_com_ipi", "frete").alias("different_lines"),
        money_sum(F.col("total_com_ipi")).cast("double").alias("goods"),
        money_sum(F.col("frete")).cast("double").alias("freight"),
    ).withColumns({"channel": channel_of(code), "order_key": order_key_of(code)}).withColumn("marketplace", owner)
    owned = orders.where(F.col("marketplace").isNotNull())
    key = ["marketplace", "report_date", "order_key"]
    total = F.col("goods") + F.col("freight")
    return owned.join(owned.groupBy(*key).agg(F.count(F.lit(1)).alias("key_rows")), key).select(
        *key, "cod_pedido_comprador", "nota_fiscal", "dt_abertura", "channel",
        F.log1p(F.abs(total)).alias("log_total"),
        F.when(total != 0, F.col("freight") / total).otherwise(F.lit(0.0)).alias("freight_share"),
        F.col("lines").cast("double").alias("lines"),
        (F.col("lines") - F.col("different_lines")).cast("double").alias("repeated_lines"),
        F.col("key_rows").cast("double").alias("key_rows"),
    )


def with_verdicts(orders: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Orders with ``has_settlement`` and ``label``: 1 if settled, but by no settlement of its amount."""
    key = ["marketplace", *ORDER_KEYS]
    verdicts = reconciled.where(F.col("has_erp") & F.col("has_settlement")).groupBy(*key).agg(
        F.max("total_igual").alias("agrees")
    )
    return orders.join(verdicts, key, "left").select(
        *orders.columns, F.col("agrees").isNotNull().alias("has_settlement"),
        (~F.coalesce("agrees", F.lit(True))).cast("double").alias("label"),
    )


def fit_and_score(rows: DataFrame, holdout_fraction: float = 0.2, threshold: float = 0.5) -> DataFrame:
    """Train on older batches, score the newest ones; adds risk, flagged and holdout_auc."""
    dated = rows.withColumn("_day", F.to_date("report_date"))
    cut = dated.select(F.percentile_approx(F.unix_date("_day"), 1 - holdout_fraction).alias("c")).first().c
    labelled = dated.where(F.col("has_settlement"))
    train = labelled.where(F.unix_date("_day") < cut)
    score = dated.where(F.unix_date("_day") >= cut)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["channel", "marketplace"], outputCols=["_ch", "_mp"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_ch", "_mp"], outputCols=["_ch_v", "_mp_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_ch_v", "_mp_v", *NUMERIC], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(score)
    evaluated = scored.where(F.col("has_settlement"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(evaluated)
    risk = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "marketplace", "report_date", "cod_pedido_comprador", "nota_fiscal", "dt_abertura", "order_key",
        "channel", risk.alias("risk"), (risk >= threshold).alias("flagged"),
        F.when(F.col("has_settlement"), F.col("label") == 1).alias("settled_differently"),
        F.lit(float(auc)).alias("holdout_auc"),
    )
