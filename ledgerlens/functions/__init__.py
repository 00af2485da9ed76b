"""Column expressions shared by all operators; all run inside Spark codegen."""

from ledgerlens.functions.dates import utc_date, utc_month_start
from ledgerlens.functions.money import exact_sum, mean_of_sum, round_half_up, to_money
from ledgerlens.functions.parse import parse_int, parse_mdy_date, parse_number, parse_instant

__all__ = [
    "utc_date", "utc_month_start",
    "exact_sum", "mean_of_sum", "round_half_up", "to_money",
    "parse_int", "parse_mdy_date", "parse_number", "parse_instant",
]
