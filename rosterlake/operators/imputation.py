"""Impute missing departments from each hire's job and hire quarter.

The model is naive Bayes: P(department | job, quarter) is proportional to P(department) times
P(job | department) times P(quarter | department). It is fitted from counts and stored as a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    struct,
)

from rosterlake.functions.columns import first_match, sum_where
from rosterlake.model import DEPARTMENTS, union_all
from rosterlake.operators.joins import lookup, lookup_all
from rosterlake.operators.reports import hires, alias_id_as_foreign_key
from rosterlake.runtime import materialize

# Departments grow at different rates, so a hire's weight in P(department) halves with each year.
_YEARLY_DECAY = 0.5
# Pseudocount per quarter, which smooths a small department's seasonality towards uniform.
_SEASON_PRIOR = 10


def label_hires(
    employees: DataFrame, departments: DataFrame, test_year: int
) -> DataFrame:
    """Label each distinct hire's `usage` as 'train', 'test' (from `test_year` on) or 'impute'."""
    known_departments = alias_id_as_foreign_key(departments, DEPARTMENTS).select(
        "department_id", lit(True).alias("is_listed")
    )
    usage = first_match(
        {"impute": isnull("is_listed"), "train": col("year") < test_year}
    )
    return (
        lookup(
            hires(employees.distinct()), known_departments.distinct(), "department_id"
        )
        .withColumn("usage", usage.otherwise("test"))
        .drop("is_listed", "hire_date")
    )


def fit(train_df: DataFrame, test_year: int, max_age: int = 10) -> DataFrame:
    """Fit the most likely department per job and quarter, with `is_fallback` rows per quarter.

    `baseline_id` is the most frequent department, used as an evaluation baseline. Recency decay is
    capped at `max_age` years so that older hires keep a nonzero weight.
    """
    counts = materialize(
        train_df.groupBy("department_id", "job_id", "year", "quarter").count()
    )
    recency_weight = F.pow(
        lit(_YEARLY_DECAY), least(test_year - col("year"), lit(max_age))
    )
    quarter_likelihoods = [
        (sum_where(col("quarter") == quarter, "count") + _SEASON_PRIOR)
        / (F.sum("count") + 4 * _SEASON_PRIOR)
        for quarter in range(1, 5)
    ]
    department_stats = counts.groupBy("department_id").agg(
        (F.sum(col("count") * recency_weight) / F.sum("count")).alias(
            "weight_per_hire"
        ),
        array(*quarter_likelihoods).alias("season"),
    )
    return union_all(
        _top_departments(counts, department_stats, keys).withColumn(
            "is_fallback", lit(not keys)
        )
        for keys in (["job_id"], [])
    )


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_id`, `confidence` and `baseline_id` using a materialized model from `fit`."""
    prediction = struct("predicted_id", "confidence", "baseline_id")
    # A struct join key is null-safe, so a null job id matches like any other value.
    features = struct("job_id", "quarter").alias("features")
    by_job = model.filter(~col("is_fallback")).select(
        features, prediction.alias("by_job")
    )
    fallback = model.filter("is_fallback").select(
        "quarter", prediction.alias("overall")
    )
    return (
        lookup_all(df.select("*", features), {"features": by_job, "quarter": fallback})
        .withColumn("answer", coalesce("by_job", "overall"))
        .select(*df.columns, "answer.*")
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with model and baseline accuracy on the test set."""
    actual = col("department_id")
    return predictions.filter(col("usage") == "test").agg(
        count("*").alias("test_rows"),
        avg((col("predicted_id") == actual).cast("int")).alias("accuracy"),
        avg((col("baseline_id") == actual).cast("int")).alias("baseline_accuracy"),
    )


def _top_departments(
    counts: DataFrame, department_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        counts.groupBy("department_id", *keys)
        .agg(F.sum("count").alias("hires"))
        .join(department_stats, "department_id")
        .select("*", posexplode("season").alias("index", "share"))
        .withColumn("score", col("hires") * col("weight_per_hire") * col("share"))
        .groupBy(*keys, (col("index") + 1).alias("quarter"))
        .agg(
            _argmax_department("score").alias("predicted_id"),
            # The n / (n + 1) factor prevents overconfidence for a job seen only once.
            expr("max(score) / sum(score) * sum(hires) / (sum(hires) + 1)").alias(
                "confidence"
            ),
            _argmax_department("hires").alias("baseline_id"),
        )
    )


def _argmax_department(metric: str) -> Column:
    return min_by("department_id", struct(-col(metric), "department_id"))
