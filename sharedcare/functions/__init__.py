"""Column expressions used throughout the library."""

from sharedcare.functions.parsing import (
    clean_search,
    cost_per_bene,
    cost_per_patient,
    lenient_double,
    lenient_int,
    number_text_readable,
    trim_ws,
    valid_npi,
    zip5,
)

__all__ = [
    "clean_search",
    "cost_per_bene",
    "cost_per_patient",
    "lenient_double",
    "lenient_int",
    "number_text_readable",
    "trim_ws",
    "valid_npi",
    "zip5",
]
