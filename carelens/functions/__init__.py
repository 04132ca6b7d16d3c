"""Column expressions shared by the jobs; all run inside the JVM."""

from carelens.functions.keys import (county_code_of, state_code_of, zip5_of_int,
                                     zip5_of_text, zip_form)
from carelens.functions.hashing import keyed_fraction
from carelens.functions.missing import is_missing, zero_if_missing

__all__ = [
    "county_code_of", "state_code_of", "zip5_of_int", "zip5_of_text", "zip_form",
    "keyed_fraction", "is_missing", "zero_if_missing",
]
