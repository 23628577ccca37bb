"""Column expressions shared by the operators and plans."""

from starlight.functions.dates import (
    calendar_parts,
    sas_date,
    text_date,
)
from starlight.functions.missing import is_missing

__all__ = ["calendar_parts", "is_missing", "sas_date", "text_date"]
