"""Validation rules applied in addition to the required-field and type checks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from rosterlake.functions.datetimes import is_iso_datetime
from rosterlake.model import EMPLOYEES, Entity


@dataclass(frozen=True)
class Rule:
    """A column validation rule. Values for which `holds` is false are rejected as `column:code`."""

    entity: Entity
    column: str
    code: str
    holds: Callable[[Column], Column]

    def __post_init__(self) -> None:
        if self.column not in self.entity.columns:
            raise ValueError(f"{self.entity.name} has no column {self.column!r}")


Rules = tuple[Rule, ...]

# If a value violates several rules, only the first is reported.
STANDARD_RULES: Rules = (Rule(EMPLOYEES, "datetime", "datetime_iso", is_iso_datetime),)
