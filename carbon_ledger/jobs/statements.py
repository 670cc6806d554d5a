"""Generate a carbon statement for each project."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from carbon_ledger.operators.allocation import allocate
from carbon_ledger.operators.projects import project_statements, build_statement_records
from carbon_ledger.plans.scratch import short_lived_scratch
from carbon_ledger.sources.outputs import OutputFolder

STATEMENTS_FILE = "project_statements.json"


@short_lived_scratch()
def issue_statements(
    raw_bill: DataFrame, raw_usage: DataFrame, output_dir: str
) -> DataFrame:
    """Write one JSON record per project with its total and ordered lines, then read back and return the lines."""
    records = build_statement_records(project_statements(allocate(raw_bill, raw_usage)))
    folder = OutputFolder(records.sparkSession, output_dir)
    folder.write({STATEMENTS_FILE: records})
    return folder.read(STATEMENTS_FILE, records.schema).select(
        "project_id", inline("lines")
    )
