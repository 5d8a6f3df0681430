"""Column-level functions: lenient parsing, address parsing, calendar and
price measures, and export cell text.  Each takes and returns a Column and
compiles to built-in Spark expressions (no Python UDFs)."""

from forecourt.functions.cleaning import (
    FUEL_TYPES, STATE_CODES, address_postcode, address_suburb, json_number,
    key_string, lenient_decimal, lenient_timestamp, strip_space,
)
from forecourt.functions.measures import (
    change, change_ratio, divide_half_up, hour_start, local_date, mean_half_up,
    utc_wall_clock,
)
from forecourt.functions.cells import cell_text, export_cells

__all__ = [
    "FUEL_TYPES", "STATE_CODES", "address_postcode", "address_suburb", "json_number",
    "key_string", "lenient_decimal", "lenient_timestamp", "strip_space",
    "change", "change_ratio", "divide_half_up", "hour_start", "local_date", "mean_half_up",
    "utc_wall_clock", "cell_text", "export_cells",
]
