"""Grouping jobs over the link structure of the data: shared devices and spam campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import mail as mail_ops
from skein.session import cut_lineage
from skein.operators.graph import component_sizes, connected_components, star_edges
from skein.plans.activity import _raw
from skein.plans.mail import _junk_headers


def shared_session_user_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users linked, directly or through others, by sharing a session id.

    Each session links its users as a star towards its least user, so a session shared by many
    users adds one edge per user rather than one per pair.
    """
    pairs = (
        _raw(spark, tables_dir)
        .where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
        .select("session_id", "user_id")
        .distinct()
    )
    groups = component_sizes(connected_components(star_edges(pairs, "session_id", "user_id")))
    return groups.select(
        F.col("node").alias("user_id"), F.col("component").alias("group_id"), F.col("size").alias("group_size")
    )


def spam_campaign_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junk messages linked transitively by sending domain or exact decoded subject."""
    headers = cut_lineage(_junk_headers(spark, tables_dir))
    key = F.struct(*[F.col(k) for k in mail_ops.MESSAGE_KEYS]).alias("msg")
    by_domain = headers.select(mail_ops.sender_domain(F.col("sender")).alias("g"), key).where(F.col("g").isNotNull())
    by_subject = headers.where(F.col("subject_full").isNotNull()).select(F.col("subject_full").alias("g"), key)
    edges = star_edges(by_domain, "g", "msg").unionByName(star_edges(by_subject, "g", "msg"))
    components = connected_components(edges)
    root = F.col("component")
    return components.select(
        F.col("node.account_id").alias("account_id"),
        F.col("node.folder").alias("folder"),
        F.col("node.message_id").alias("message_id"),
        F.concat_ws("/", root["account_id"].cast("string"), root["folder"], root["message_id"].cast("string")).alias(
            "campaign_id"
        ),
    )
