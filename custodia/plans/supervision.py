"""Review tasks through all levels of the representative hierarchy.

Tasks are counted per representative before the hierarchy is joined, and the hierarchy has a fixed
size, so a large branch costs no more than its representatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import norm, parse_date, ts
from custodia.plans.hierarchy import rep_hierarchy_closure_frame
from custodia.plans.tasks import latest_tasks
from custodia.sources.tables import Tables

ROLLUP_DAY = "2026-07-15"


def supervision_rollup_frame(t: Tables, day=ROLLUP_DAY) -> DataFrame:
    """Open, overdue and high-risk tasks under each supervisor, at whatever depth.

    A supervisor's own tasks count too. The hierarchy lists each ancestor once, so a task counts once
    per supervisor even where managers form a cycle.
    """
    tasks = latest_tasks(t, "tenant_id", "rep_id", "due_date", "completion_date").filter("completion_date is null")
    risky = t["task_activity"].filter((norm("kind") == "RISK") & F.col("text").isNotNull()).select("task_id").distinct()
    tasks = tasks.join(risky.withColumn("risky", F.lit(True)), "task_id", "left")
    counts = tasks.groupBy("tenant_id", "rep_id").agg(
        F.count(F.lit(1)).alias("open_tasks"), F.count_if(F.col("due_date") < ts(parse_date(day))).alias("overdue_tasks"),
        F.count_if("risky").alias("high_risk_tasks"), F.min("due_date").alias("oldest_due_date"))
    above = rep_hierarchy_closure_frame(t).select("rep_id", F.col("ancestor_rep_id").alias("supervisor_rep_id"))
    own = above.select(F.col("supervisor_rep_id").alias("rep_id"), "supervisor_rep_id").distinct()
    return counts.join(above.unionByName(own), "rep_id").groupBy("tenant_id", "supervisor_rep_id").agg(
        *[F.sum(c).alias(c) for c in ("open_tasks", "overdue_tasks", "high_risk_tasks")],
        F.min("oldest_due_date").alias("oldest_due_date"))


def outside_reviews_frame(t: Tables) -> DataFrame:
    """Completed tasks signed off by nobody, by their own representative or by someone who doesn't supervise them."""
    tasks = latest_tasks(t, "tenant_id", "rep_id", "reviewed_by", "completion_date", "supervisor_rep_id").filter(
        "completion_date is not null")
    managers = t["reps"].select("rep_id", "manager_id")
    own = F.when(F.length(F.trim("supervisor_rep_id")) > 0, F.col("supervisor_rep_id"))
    tasks = tasks.join(F.broadcast(managers), "rep_id", "left").withColumn("supervisor", F.coalesce(own, "manager_id"))
    closure = rep_hierarchy_closure_frame(t)
    above = closure.select("rep_id", F.col("ancestor_rep_id").alias("reviewed_by"), F.lit(True).alias("above"))
    below = closure.select(F.col("ancestor_rep_id").alias("rep_id"), F.col("rep_id").alias("reviewed_by"), F.lit(True).alias("below"))
    tasks = tasks.join(above, ["rep_id", "reviewed_by"], "left").join(below, ["rep_id", "reviewed_by"], "left")
    reviewer = F.col("reviewed_by")
    finding = (F.when(reviewer.isNull() | (F.length(F.trim(reviewer)) == 0), "missing")
               .when(reviewer == F.col("rep_id"), "self")
               .when((reviewer == F.col("supervisor")) | F.col("above"), None)
               .when(F.col("below"), "below").otherwise("outside"))
    return tasks.select("task_id", "tenant_id", "rep_id", "reviewed_by", "completion_date", finding.alias("finding")).filter(
        "finding is not null")
