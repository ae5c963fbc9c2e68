"""Reading source tables with their declared schemas, and judging extract runs."""

from histora.sources.tables import (
    EMPLOYEE_CHANGES,
    EMPLOYEE_EXTRACT,
    EMPLOYEE_HISTORY,
    RECEIPTS,
    SUPPLIER_EXTRACT,
    read_declared,
)
from histora.sources.extracts import run_validation, run_rows, latest_run

__all__ = [
    "EMPLOYEE_CHANGES",
    "EMPLOYEE_EXTRACT",
    "EMPLOYEE_HISTORY",
    "RECEIPTS",
    "SUPPLIER_EXTRACT",
    "read_declared",
    "run_validation",
    "run_rows",
    "latest_run",
]
