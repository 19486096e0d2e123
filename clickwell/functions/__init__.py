"""Column expressions shared by the jobs. All are Spark built-ins composed in
Python; none ships rows to a Python worker."""

from clickwell.functions.numbers import strict_bigint, strict_double, strict_int
from clickwell.functions.querystring import QUERY_PARAMS_SQL, query_params, register_query_params_function
from clickwell.functions.timefmt import epoch_millis_to_timestamp, format_epoch_millis, format_epoch_seconds

__all__ = [
    "QUERY_PARAMS_SQL",
    "epoch_millis_to_timestamp",
    "format_epoch_millis",
    "format_epoch_seconds",
    "query_params",
    "register_query_params_function",
    "strict_bigint",
    "strict_double",
    "strict_int",
]
