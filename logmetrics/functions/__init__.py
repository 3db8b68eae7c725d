"""Column expressions built only from Spark's own functions, so they stay
inside whole-stage code generation and work on batch and streaming input."""

from logmetrics.functions.ip import ipv4_is_valid, ipv4_to_number, valid_ipv4_to_number, ipv4_from_number
from logmetrics.functions.text import strip_one_cr, split_keep_empty, split_words
from logmetrics.functions.url import url_subject, url_first_segment, url_last_segment, url_reason
from logmetrics.functions.timeparse import access_stamp_to_ts, game_time_to_ts, utc_day, utc_hour
from logmetrics.functions.money import price_is_valid, price_to_decimal

__all__ = [
    "ipv4_is_valid", "ipv4_to_number", "valid_ipv4_to_number", "ipv4_from_number",
    "strip_one_cr", "split_keep_empty", "split_words",
    "url_subject", "url_first_segment", "url_last_segment", "url_reason",
    "access_stamp_to_ts", "game_time_to_ts", "utc_day", "utc_hour",
    "price_is_valid", "price_to_decimal",
]
