"""Column expressions used by the table transforms."""

from tarmac.functions.casting import to_date, to_double, to_int
from tarmac.functions.fields import (blank_to_null, clean_field, field, is_header,
                                     split_fields, strip_quotes, unwrap_quotes)
from tarmac.functions.labels import flight_label, join_label, label_head, label_tail, route_label
from tarmac.functions.rounding import add_exact, exact_sum, round_half_up, rounded_ratio

__all__ = [
    "add_exact", "blank_to_null", "clean_field", "exact_sum", "field", "flight_label", "is_header", "join_label",
    "label_head", "label_tail", "round_half_up", "rounded_ratio", "route_label",
    "split_fields", "strip_quotes", "to_date", "to_double", "to_int",
    "unwrap_quotes",
]
