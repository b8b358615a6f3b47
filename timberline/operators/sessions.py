"""User sessions in the platform's audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST_BREAK = "8 hours"


def user_sessions(audit_log: DataFrame, longest_break: str = LONGEST_BREAK) -> DataFrame:
    """One row per visit of a user to dashboards and the assistant.

    An event that comes at most ``longest_break`` after the one before belongs
    to the same visit. Events without a user are left out. Events of one user and
    moment are counted first, so repeated rows don't reach the session step.
    """
    asked = (F.col("service_name") == "assistant") & (F.col("action_name") == "askQuestion")
    moments = (
        audit_log.where(F.col("service_name").isin("assistant", "dashboards"))
        .groupBy(F.col("user_identity.user_id").alias("user_id"), "event_time")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("service_name") == "dashboards").alias("looks"),
            F.count_if(asked).alias("questions"),
        )
        .where("user_id IS NOT NULL")
    )
    first_look = F.min(F.when(F.col("looks") > 0, F.col("event_time")))
    last_question = F.max(F.when(F.col("questions") > 0, F.col("event_time")))
    visits = moments.groupBy("user_id", F.session_window("event_time", longest_break)).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("looks").alias("dashboard_events"),
        F.sum("questions").alias("questions_asked"),
        F.coalesce(last_question >= first_look, F.lit(False)).alias("asked_after_dashboard"),
    )
    return visits.drop("session_window")
