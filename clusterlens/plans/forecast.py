"""Which tasks will be evicted, judged at the moment they are submitted.

A logistic regression learns from the first part of the trace and scores every
task submitted later. It knows of a task only its first submission: priority,
scheduling class, requests and placement constraint, and how often tasks of
the same priority and of the same user were evicted before. Those shares are
taken from the learning part alone and drawn towards the overall share where
tasks are few.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.operators.filters import REQUEST_COLUMNS
from clusterlens.schemas import AFTER_WINDOW, EVICT, SUBMIT, TASK_KEY

_TASK = list(TASK_KEY)

# The first 21 of the trace's 29 days are for learning.
LEARNING_MICROS = 21 * 24 * 3_600_000_000

# A group's share of evicted tasks counts as much as this many tasks of the average share.
PRIOR_TASKS = 20.0

_SHARES = ("priority", "user_name")


def first_submissions(task_events: DataFrame, until: int) -> DataFrame:
    """Per task its first SUBMIT row (of equal times the greatest priority), and whether it was ever evicted.

    ``evicted_early`` counts only evictions before ``until``.
    """
    columns = ["priority", "user_name", "task_scheduling_class", "different_machine_constraint", *REQUEST_COLUMNS]
    submitted, evicted = F.col("event_type") == SUBMIT, F.col("event_type") == EVICT
    # The smallest (time, -priority, ...) is the first submission; priorities are small, so null becomes the lowest.
    order = F.struct(F.col("timestamp").alias("submit_time"), -F.coalesce("priority", F.lit(-1)), *columns)
    tasks = task_events.where(submitted | evicted).groupBy(*_TASK).agg(
        F.min(F.when(submitted, order)).alias("_first"),
        F.coalesce(F.max(evicted.cast("int")), F.lit(0)).alias("evicted"),
        F.coalesce(F.max((evicted & (F.col("timestamp") < until)).cast("int")), F.lit(0)).alias("evicted_early"),
    )
    found = tasks.where("_first is not null")
    return found.select(*_TASK, "_first.submit_time", *[f"_first.{c}" for c in columns], "evicted", "evicted_early")


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def _features(tasks: DataFrame, known: DataFrame, average: Column) -> DataFrame:
    """Append the model's inputs; groups that ``known`` lacks get the average share of evictions."""
    for c in _SHARES:
        share = (F.sum("evicted_early") + PRIOR_TASKS * average) / (F.count(F.lit(1)) + PRIOR_TASKS)
        groups = known.groupBy(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_g_{c}")).agg(share.alias(f"_share_{c}"))
        group = F.coalesce(F.col(c).cast("string"), F.lit(""))
        tasks = tasks.withColumn(f"_g_{c}", group).join(groups, f"_g_{c}", "left")
    shares = [_logit(F.coalesce(F.col(f"_share_{c}"), average)).alias(f"x_{c}") for c in _SHARES]
    sizes = [F.log(F.coalesce(F.col(c), F.lit(0.0)) + 1e-4).alias(f"x_{c}") for c in REQUEST_COLUMNS]
    kind = F.col("task_scheduling_class")
    classes = [F.coalesce(kind == k, F.lit(False)).cast("double").alias(f"x_class_{k}") for k in range(4)]
    apart = F.coalesce("different_machine_constraint", F.lit(0)).cast("double").alias("x_apart")
    return tasks.select(*_TASK, "submit_time", "evicted", "evicted_early", *shares, *sizes, *classes, apart)


def eviction_forecast(task_events: DataFrame, learning: int = LEARNING_MICROS) -> DataFrame:
    """Eviction probability of every task first submitted at ``learning`` or later.

    ``evicted`` tells what happened. Tasks submitted "after the trace" are left
    out. Learning uses only events before ``learning``; where those have no
    evictions, or nothing else, every task gets their plain share (0 without
    any task).
    """
    tasks = first_submissions(task_events, learning)
    early, later = tasks.where(F.col("submit_time") < learning), tasks.where(
        (F.col("submit_time") >= learning) & (F.col("submit_time") < F.lit(AFTER_WINDOW))
    )
    seen = early.agg(F.count(F.lit(1)).alias("n"), F.sum("evicted_early").alias("evicted")).first()
    if not seen["evicted"] or seen["evicted"] == seen["n"]:
        plain = float((seen["evicted"] or 0) / max(seen["n"], 1))
        return later.select(*_TASK, "evicted", F.lit(plain).alias("eviction_probability"))
    average = F.lit(seen["evicted"] / seen["n"])
    learned, scored = (_features(t, early, average) for t in (early, later))
    inputs = [c for c in learned.columns if c.startswith("x_")]
    vectors = VectorAssembler(inputCols=inputs, outputCol="features")
    regression = LogisticRegression(labelCol="evicted_early", regParam=0.01, maxIter=50)
    model = regression.fit(vectors.transform(learned))
    # The model is a weighted sum, so scoring needs its numbers only, not the model in every task.
    total = F.lit(float(model.intercept))
    for name, weight in zip(inputs, model.coefficients.toArray().tolist(), strict=True):
        total = total + F.col(name) * F.lit(weight)
    return scored.select(*_TASK, "evicted", (1 / (1 + F.exp(-total))).alias("eviction_probability"))
