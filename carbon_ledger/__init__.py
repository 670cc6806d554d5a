"""Allocate a cloud carbon bill to projects by usage and report on the results with PySpark."""

from carbon_ledger.errors import (
    LedgerError,
    MissingOutputsError,
    ReconciliationError,
    SchemaError,
)
from carbon_ledger.jobs.allocation_run import run_allocation
from carbon_ledger.jobs.analysis import Analysis, Assumptions, run_analysis
from carbon_ledger.jobs.charts import build_chart_data
from carbon_ledger.jobs.workbook_analysis import run_workbook_analysis
from carbon_ledger.operators.allocation import Allocation, allocate
from carbon_ledger.operators.cleaning import clean_bill, clean_usage
from carbon_ledger.session import build_session
from carbon_ledger.sources.exports import scan_exports
from carbon_ledger.sources.tables import RawTables
from carbon_ledger.sources.workbooks import scan_workbooks

__all__ = [
    "Allocation",
    "Analysis",
    "Assumptions",
    "LedgerError",
    "MissingOutputsError",
    "RawTables",
    "ReconciliationError",
    "SchemaError",
    "allocate",
    "build_chart_data",
    "build_session",
    "clean_bill",
    "clean_usage",
    "run_allocation",
    "run_analysis",
    "run_workbook_analysis",
    "scan_exports",
    "scan_workbooks",
]
