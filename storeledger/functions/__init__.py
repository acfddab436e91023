"""Column expressions shared by the warehouse models."""

from storeledger.functions.columns import (
    CREDIT_EVENTS,
    GROSS_EVENTS,
    INTAKE_EVENTS,
    RETURN_EVENTS,
    class_amounts,
    date_key,
    days_between,
    month_key,
    rounded_ratio,
    sorted_text_list,
    surrogate_key,
)

__all__ = [
    "CREDIT_EVENTS",
    "GROSS_EVENTS",
    "INTAKE_EVENTS",
    "RETURN_EVENTS",
    "class_amounts",
    "date_key",
    "days_between",
    "month_key",
    "rounded_ratio",
    "sorted_text_list",
    "surrogate_key",
]
