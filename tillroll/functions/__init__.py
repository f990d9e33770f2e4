"""Column expressions shared by the operators (all built from Spark functions)."""

from tillroll.functions.columns import (
    cancelled_line,
    epoch_seconds,
    integral_div,
    cancellation_invoice,
    is_bank_code,
    line_value,
    month_index,
    month_start,
    ntz_literal,
    regular_code,
    round_ratio,
    sales_code,
    truncated_percent,
    utc_instant,
)
