"""Table transforms: cleaning, row transforms, aggregates and ranking."""

from tarmac.operators.aggregates import (count_by, join_aggregates, mean_by, rounded_mean_by,
                                         sum_by)
from tarmac.operators.cleaning import (blank_to_null, cast_flights, classify_lines,
                                       drop_any_null, drop_headers, drop_incomplete,
                                       parse_flights, refine_flights, refine_rejects,
                                       strip_line_quotes)
from tarmac.operators.ranking import (bottom_k, sort_by_key, sort_by_measure, top_k,
                                      with_position, with_rank)
from tarmac.operators.transforms import (explode_tokens, fill_missing_delay, message_records,
                                         split_label, with_arrival_airport, with_labels,
                                         within_delay_band)

__all__ = [
    "blank_to_null", "bottom_k", "cast_flights", "classify_lines", "count_by",
    "drop_any_null", "drop_headers", "drop_incomplete", "explode_tokens",
    "fill_missing_delay", "join_aggregates", "mean_by", "message_records",
    "parse_flights", "refine_flights", "refine_rejects", "rounded_mean_by",
    "sort_by_key", "sort_by_measure", "split_label", "strip_line_quotes", "sum_by",
    "top_k", "with_arrival_airport", "with_labels", "with_position", "with_rank",
    "within_delay_band",
]
