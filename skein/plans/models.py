"""Learning jobs with Spark ML: junk-mail scoring, purchase propensity and session segments.

Features are built with DataFrame expressions and Spark ML transformers, and the models are
fit by Spark's distributed optimisers, so training data never passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.event_time import is_purchase
from skein.operators import activity as act
from skein.operators import mail as mail_ops
from skein.plans.activity import _events
from skein.plans.mail import _inputs

HOLD_OUT_MODULUS = 5


def _positive_score(predictions: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


# ---------------------------------------------------------------- junk mail


def labelled_mail(raw_mail: DataFrame, folders: DataFrame) -> DataFrame:
    """Messages of each account's junk folder (label 1) and INBOX (label 0), one row each."""
    junk = mail_ops.junk_folder(folders).withColumn("label", F.lit(1))
    inbox = folders.select("account_id").distinct().withColumn("folder", F.lit("INBOX")).withColumn("label", F.lit(0))
    targets = junk.unionByName(inbox).dropDuplicates(["account_id", "folder"])
    return mail_ops.distinct_messages(raw_mail.join(targets, ["account_id", "folder"], "inner"))


def message_text(raw: F.Column) -> F.Column:
    """Model text of a message: sender and return-path domains as tokens, raw subject, whole body.

    Each byte is read as one character, so any charset yields stable tokens.
    """
    text = F.decode(raw, "ISO-8859-1")
    headers = F.substring_index(text, "\r\n\r\n", 1)
    body = F.substring(text, F.length(headers) + 5, 1 << 30)
    from_domain = F.lower(F.regexp_extract(headers, r"(?im)^From:.*@([A-Za-z0-9.-]+)", 1))
    return_domain = F.lower(F.regexp_extract(headers, r"(?im)^Return-Path:.*@([A-Za-z0-9.-]+)", 1))
    subject = F.regexp_extract(headers, r"(?im)^Subject:(.*)$", 1)
    return F.concat_ws(
        " ", F.concat(F.lit("fromdom_"), from_domain), F.concat(F.lit("rpdom_"), return_domain), subject, body
    )


def junk_mail_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score held-out labelled messages (``message_id % 5 == 0``) with a model fit on the rest.

    Features are hashed tokens of :func:`message_text` with IDF weights; the model is a
    regularised logistic regression.
    """
    folders, raw = _inputs(spark, tables_dir)
    data = labelled_mail(raw, folders).select(
        *mail_ops.MESSAGE_KEYS,
        F.col("label").cast("int").alias("label"),
        message_text(F.col("raw")).alias("text"),
        (F.col("message_id") % HOLD_OUT_MODULUS == 0).alias("held_out"),
    )
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}@._-]+", minTokenLength=2),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 18),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.1),
        ]
    )
    model = pipeline.fit(data.where(~F.col("held_out")).withColumn("label", F.col("label").cast("double")))
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select(*mail_ops.MESSAGE_KEYS, "label", _positive_score(scored).alias("score"))


# ---------------------------------------------------------------- purchase propensity

PROPENSITY_CUTOFF = "2024-03-01 00:00:00"
_TYPES = ("view", "click", "search", "add_to_cart", "purchase", "login", "logout")


def user_features(events: DataFrame, cutoff: str = PROPENSITY_CUTOFF) -> DataFrame:
    """Per-user activity before ``cutoff`` and whether the user purchases from it on."""
    t = F.col("event_time")
    before = t < F.to_timestamp(F.lit(cutoff))
    after = t >= F.to_timestamp(F.lit(cutoff))
    et = F.lower(F.trim(F.col("event_type")))
    aggs = [
        F.count(F.when(before, F.lit(1))).alias("events"),
        F.count_distinct(F.when(before, F.col("session_id"))).alias("sessions"),
        F.coalesce(F.sum(F.when(before & is_purchase("event_type"), F.col("amount"))), F.lit(0.0)).alias("spend"),
        F.count_distinct(F.when(before, F.to_date(t))).alias("active_days"),
        F.coalesce(
            F.datediff(F.to_timestamp(F.lit(cutoff)), F.max(F.when(before, t))), F.lit(999)
        ).alias("days_since_last"),
        F.max(F.when(after & is_purchase("event_type"), F.lit(1)).otherwise(F.lit(0))).alias("label"),
    ]
    aggs += [F.count(F.when(before & (et == F.lit(k)), F.lit(1))).alias(f"n_{k}") for k in _TYPES]
    return events.where(F.col("user_id").isNotNull() & t.isNotNull()).groupBy("user_id").agg(*aggs)


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each user purchases on or after the cutoff, from activity before it.

    Users whose id is a multiple of 5 are held out of training; every user is scored and
    ``held_out`` marks the ones the model did not see.
    """
    # Users first seen after the cutoff have nothing to predict from.
    feats = user_features(_events(spark, tables_dir)).where("events > 0")
    cols = ["events", "sessions", "spend", "active_days", "days_since_last", *[f"n_{k}" for k in _TYPES]]
    logged = feats.select("user_id", "label", *[F.log1p(F.col(c).cast("double")).alias(c) for c in cols])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    data = logged.withColumn("held_out", F.col("user_id") % HOLD_OUT_MODULUS == 0).withColumn(
        "label", F.col("label").cast("double")
    )
    model = pipeline.fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select("user_id", F.col("label").cast("int").alias("label"), _positive_score(scored).alias("score"), "held_out")


# ---------------------------------------------------------------- session segments


def session_segments(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster sessions by length, duration, event mix and spend with k-means on scaled features."""
    events = _events(spark, tables_dir)
    et = F.lower(F.trim(F.col("event_type")))
    sessions = (
        events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy(*act.SESSION_KEYS)
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(act.duration_seconds(F.min("event_time"), F.max("event_time")), F.lit(0)).alias("duration_seconds"),
            F.count(F.when(is_purchase("event_type"), F.lit(1))).alias("purchases"),
            F.coalesce(act.money_sum(F.when(is_purchase("event_type"), F.col("amount"))), F.lit(0.0)).alias("revenue"),
            F.avg(F.coalesce(et == "view", F.lit(False)).cast("double")).alias("view_share"),
            F.avg(F.coalesce(et == "click", F.lit(False)).cast("double")).alias("click_share"),
            F.avg(F.coalesce(et == "search", F.lit(False)).cast("double")).alias("search_share"),
            F.avg(F.coalesce(et == "add_to_cart", F.lit(False)).cast("double")).alias("cart_share"),
        )
    )
    features = sessions.select(
        "*",
        F.log1p("events").alias("f_events"),
        F.log1p("duration_seconds").alias("f_duration"),
        F.log1p("revenue").alias("f_revenue"),
        (F.col("purchases") / F.col("events")).alias("f_purchase_share"),
    )
    inputs = ["f_events", "f_duration", "f_revenue", "f_purchase_share", "view_share", "click_share", "search_share", "cart_share"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        *act.SESSION_KEYS, F.col("segment").cast("int").alias("segment"), "events", "duration_seconds", "purchases", "revenue"
    )
