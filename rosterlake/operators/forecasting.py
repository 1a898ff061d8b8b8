"""Quarterly hiring forecasts per department, based on the previous three years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    struct,
)

from rosterlake.runtime import materialize_with_metrics

_QUARTERS = range(1, 5)

# Weights of the company-wide growth and seasonality priors, as pseudo-counts of hires.
_GROWTH_PRIOR = 50
_SEASON_PRIOR = 40


def forecast_quarters(
    hires: DataFrame, year: int, max_growth: float = 3.0
) -> DataFrame:
    """Return actual, prior-year and forecast hires per department and quarter of `year`.

    The annual growth factor is capped at `max_growth`, even for a new department that is growing
    from zero.

    The model assumes constant annual growth and fixed quarterly shares per department. Both
    estimates are shrunk towards the company-wide values, which matters only for small departments.
    """
    years_ago = year - col("year")
    in_quarter = {quarter: col("quarter") == quarter for quarter in _QUARTERS}
    train_filters = {
        "first_year": years_ago == 3,
        "second_year": years_ago == 2,
        "third_year": years_ago == 1,
        **{
            f"season_{quarter}": (years_ago > 0) & in_quarter[quarter]
            for quarter in _QUARTERS
        },
    }
    eval_filters = {
        **{
            f"actual_{quarter}": (years_ago == 0) & in_quarter[quarter]
            for quarter in _QUARTERS
        },
        **{
            f"baseline_{quarter}": (years_ago == 1) & in_quarter[quarter]
            for quarter in _QUARTERS
        },
    }
    department_counts, company_totals = materialize_with_metrics(
        hires.filter(years_ago.between(0, 3) & isnotnull("department_id"))
        .groupBy("department_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in (train_filters | eval_filters).items()
            )
        ),
        **{name: coalesce(F.sum(name), lit(0)) for name in train_filters},
    )

    year1, year2, year3 = (
        company_totals[f"{n}_year"] for n in ("first", "second", "third")
    )
    company_growth = (year2 + year3 + 1) / (year1 + year2 + 1)
    company_seasonality = {
        quarter: (company_totals[f"season_{quarter}"] + 1) / (year1 + year2 + year3 + 4)
        for quarter in _QUARTERS
    }

    total = expr("first_year + second_year + third_year")
    later_hires = expr("second_year + third_year") + _GROWTH_PRIOR * company_growth
    earlier_hires = expr("first_year + second_year") + _GROWTH_PRIOR
    growth = least(later_hires / earlier_hires, lit(max_growth))
    annual_forecast = total * growth**3 / (1 + growth + growth**2)
    quarters = [
        struct(
            lit(quarter).alias("quarter"),
            col(f"actual_{quarter}").alias("actual"),
            col(f"baseline_{quarter}").alias("baseline"),
            (
                annual_forecast
                * (
                    col(f"season_{quarter}")
                    + _SEASON_PRIOR * company_seasonality[quarter]
                )
                / (total + _SEASON_PRIOR)
            ).alias("forecast"),
        )
        for quarter in _QUARTERS
    ]
    return department_counts.filter(total > 0).select(
        "department_id", inline(array(*quarters))
    )


def sum_absolute_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the prior-year baseline."""
    return forecasts.selectExpr(
        "sum(abs(forecast - actual)) AS forecast_error",
        "sum(abs(baseline - actual)) AS baseline_error",
    )
