"""ML jobs for imputation, forecasting, record linkage, clustering and anomaly detection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlake.model import EMPLOYEES
from rosterlake.operators import anomalies, clustering, forecasting, imputation, linkage
from rosterlake.operators.reports import REPORT_YEAR, hires
from rosterlake.operators.requests import valid_employees
from rosterlake.runtime import create_small_df, spooled, stores_its_result
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def suggest_departments(
    warehouse: Warehouse,
    employees: DataFrame,
    departments: DataFrame,
    test_year: int = REPORT_YEAR,
) -> DataFrame:
    """Train on hires before `test_year` and score the rest; save the model, scores and accuracy."""
    with spooled(
        imputation.label_hires(employees, departments, test_year)
    ) as labelled_df:
        is_training = col("usage") == "train"
        model = imputation.fit(labelled_df.filter(is_training), test_year)
        model = warehouse.save("department_model", model)
        predictions_df = imputation.predict(labelled_df.filter(~is_training), model)
        predictions_df = warehouse.save("department_suggestions", predictions_df)
    _record_metrics(
        warehouse, "department_model_accuracy", imputation.accuracy(predictions_df)
    )
    return predictions_df.select(
        *EMPLOYEES.columns, "usage", "predicted_id", "confidence"
    )


def link_posted_employees(
    warehouse: Warehouse, posted_df: DataFrame, live_df: DataFrame
) -> DataFrame:
    """Fit and save `linkage_weights`, then save and return `employee_links`."""
    linkage_inputs = linkage.LinkageInputs.prepare(posted_df, live_df)
    model = linkage.fit(linkage_inputs)
    weights = [
        {
            "field": field,
            "level": level,
            "same_person_share": model.m[field, level],
            "any_pair_share": model.u[field, level],
            "weight": model.weight(field, level),
        }
        for field, level in model.m
    ]
    schema = "field string, level string, same_person_share double, any_pair_share double, weight double"
    warehouse.save("linkage_weights", create_small_df(warehouse.spark, weights, schema))
    return warehouse.save("employee_links", linkage.link(linkage_inputs, model))


@stores_its_result
def impute_department(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict missing departments from each employee's job and hire time."""
    inputs = Inputs(spark, input_dir)
    return suggest_departments(
        Warehouse(spark, output_dir), inputs.employees(), inputs.departments()
    )


def forecast_department_hires(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Forecast quarterly hires per department from the prior three years, alongside actuals."""
    forecasts_df = forecasting.forecast_quarters(
        hires(Inputs(spark, input_dir).employees()), year
    )
    _record_metrics(
        Warehouse(spark, output_dir),
        "forecast_errors",
        forecasting.sum_absolute_errors(forecasts_df),
    )
    return forecasts_df


def cluster_departments(
    spark: SparkSession, input_dir: str, families: int = 6
) -> DataFrame:
    """Cluster departments by the job mix of their hires; `families` is the number of clusters."""
    inputs = Inputs(spark, input_dir)
    profiles = clustering.build_job_profiles(
        inputs.employees(), inputs.departments(), inputs.jobs()
    )
    return clustering.cluster_profiles(profiles, families)


@stores_its_result
def learned_record_linkage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link posted employees to live employees with different ids, using learned match weights."""
    inputs = Inputs(spark, input_dir)
    posted_df = valid_employees(inputs.requests())
    return link_posted_employees(
        Warehouse(spark, output_dir), posted_df, inputs.employees()
    )


def unusual_record_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score valid employee rows for name, hire time, department and job anomalies, with reasons."""
    return anomalies.score_anomalies(Inputs(spark, input_dir).live_tables())


def _record_metrics(warehouse: Warehouse, name: str, metrics_df: DataFrame) -> None:
    """Save and log a single row of metrics."""
    log.info("%s: %s", name, warehouse.save(name, metrics_df).first().asDict())
