"""Command-line interface with one subcommand per job. Exits with status 1 on invalid input or a failed data test."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carbon_ledger.errors import LedgerError, ReconciliationError
from carbon_ledger.functions.labels import REGION_SUFFIX
from carbon_ledger.jobs import ingest, warehouse
from carbon_ledger.jobs.allocation_run import run_allocation
from carbon_ledger.jobs.analysis import Assumptions, run_analysis
from carbon_ledger.jobs.annual_close import close_years
from carbon_ledger.jobs.charts import build_chart_data, chart_workbooks
from carbon_ledger.jobs.corrections import write_bill_history
from carbon_ledger.jobs.quarantine import quarantine_sources
from carbon_ledger.jobs.restatement import ProjectTotals
from carbon_ledger.jobs.statements import issue_statements
from carbon_ledger.jobs.workbook_analysis import run_workbook_analysis
from carbon_ledger.operators.accounts import ACCOUNT_MONTH
from carbon_ledger.operators.cleaning import require_columns
from carbon_ledger.operators.levers import STANDARD_LEVERS, read_catalog
from carbon_ledger.operators.portfolio import GROWTH_FACTOR
from carbon_ledger.operators.regions import MATERIAL_SHARE
from carbon_ledger.plans.scope import union_by_name
from carbon_ledger.queries.catalog import discover_queries
from carbon_ledger.schema import BILL, LAYOUTS, USAGE
from carbon_ledger.session import build_session
from carbon_ledger.sources.exports import scan_sheet_export, scan_exports
from carbon_ledger.sources.locations import read_files, read_lines
from carbon_ledger.sources.sheets import STATUS_OK
from carbon_ledger.sources.tables import RawTables, write_table
from carbon_ledger.sources.workbooks import WORKBOOKS_SCHEMA, Workbooks, scan_workbooks
from carbon_ledger.streaming.base import read_feed
from carbon_ledger.streaming.corrections import (
    FollowUpStream,
    RestatedPortfolioStream,
    RevisionActivityStream,
)
from carbon_ledger.streaming.lines import BillAllocationStream, UsageCoverageStream
from carbon_ledger.streaming.workbooks import WorkbookIntakeStream

logger = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], None]

_MISSING_INPUT = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")

_CORRECTION_FEEDS = {
    "bill_revisions": BILL.revision_schema,
    "usage_revisions": USAGE.revision_schema,
}

# Job name -> (stream class, readers for its static tables, feed schemas by subdirectory).
_STREAMING_JOBS = {
    "workbook-intake": (WorkbookIntakeStream, [], {"workbook_files": WORKBOOKS_SCHEMA}),
    "bill-allocation": (
        BillAllocationStream,
        [RawTables.usage],
        {BILL.table: BILL.schema},
    ),
    "usage-coverage": (
        UsageCoverageStream,
        [RawTables.bill],
        {USAGE.table: USAGE.schema},
    ),
    "restated-portfolio": (
        RestatedPortfolioStream,
        [RawTables.bill, RawTables.usage],
        _CORRECTION_FEEDS,
    ),
    "revision-activity": (RevisionActivityStream, [], _CORRECTION_FEEDS),
    "follow-up": (FollowUpStream, [], _CORRECTION_FEEDS),
}

_ARGUMENTS = {
    "--bill": {
        "required": True,
        "help": "the raw bill: a Parquet path, a .csv path or table:<name>",
    },
    "--usage": {
        "required": True,
        "help": "the raw usage: a Parquet path, a .csv path or table:<name>",
    },
    "--split-csv": {
        "action": "store_true",
        "help": "no CSV field holds a line break, so tasks can share a large file",
    },
    "--tables": {"required": True, "help": "folder of raw Parquet tables"},
    "--output": {"required": True, "help": "folder to write to"},
    "--input": {"required": True, "help": "output folder of an earlier analysis"},
    "--workbook": {
        "help": "after analyze-workbooks: the file_path of one workbook to chart instead of all"
    },
    "--workbooks": {
        "required": True,
        "help": "an XLSX file, a folder of them, a .parquet table or table:<name>",
    },
    "--exports": {"help": "a folder of CSV exports, a .parquet table or table:<name>"},
    "--bill-csv": {"help": "for a single workbook: the export of its bill"},
    "--usage-csv": {"help": "for a single workbook: the export of its usage"},
    "--folder-per-workbook": {
        "action": "store_true",
        "help": "give each workbook a subfolder in every output",
    },
    "--extra-columns": {
        "action": "store_true",
        "help": "also store the overhead with its sheets' extra columns",
    },
    "--growth": {
        "type": float,
        "default": GROWTH_FACTOR,
        "help": "next year's projects relative to today's",
    },
    "--material-share": {
        "type": float,
        "default": MATERIAL_SHARE,
        "help": "least share of a material region",
    },
    "--levers": {
        "help": "a Parquet catalog of savings levers to size in place of the three standard ones"
    },
    "--region-suffix": {
        "default": REGION_SUFFIX,
        "help": "the hosting domain, which chart labels leave out",
    },
    "--bill-table": {"required": True, "help": "catalog name of the raw bill"},
    "--usage-table": {"required": True, "help": "catalog name of the raw usage"},
    "--database": {"required": True, "help": "the database of the warehouse"},
    "--location": {"help": "folder for the database if it is new"},
    "--every": {
        "help": "keep running and look for data at this interval, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int, "help": "the most files of a feed in one batch"},
    "--save-to": {
        "help": "store the result in this folder instead of showing its first rows"
    },
    "exports": {"help": "a folder of CSV exports, a .parquet table or table:<name>"},
    "job": {"choices": list(_STREAMING_JOBS)},
    "query": {
        "choices": list(discover_queries()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
}

_SOURCE_ARGS = ("--bill", "--usage", "--split-csv")
_DELIVERY_ARGS = ("--workbooks", "--exports", "--bill-csv", "--usage-csv")
_ANALYSIS_ARGS = (
    "--output",
    "--growth",
    "--material-share",
    "--levers",
    "--region-suffix",
)

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    try:
        options.handler(SparkSession.getActiveSession() or build_session(), options)
    except LedgerError as exc:
        logger.error("%s", exc)
        return 1
    except AnalysisException as exc:
        if exc.getCondition() not in _MISSING_INPUT:
            raise
        logger.error("%s", str(exc).splitlines()[0])
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="carbon-ledger", description="Allocate a cloud carbon bill to projects."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _register_command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command("analyze", *_SOURCE_ARGS, *_ANALYSIS_ARGS)
def _analyze(spark: SparkSession, options: Namespace) -> None:
    """Publish the whole analysis of one bill, with the data behind its charts."""
    _show(
        run_analysis(
            *_sources(spark, options),
            options.output,
            options.bill,
            _load_assumptions(spark, options),
        )
    )
    build_chart_data(
        spark, options.output, f"{options.output}/charts", suffix=options.region_suffix
    )


@_register_command(
    "analyze-workbooks",
    *_DELIVERY_ARGS,
    *_ANALYSIS_ARGS,
    "--folder-per-workbook",
    "--extra-columns",
)
def _analyze_workbooks(spark: SparkSession, options: Namespace) -> None:
    """Publish the whole analysis of each workbook, with the data behind its charts."""
    analysis_args = (
        options.folder_per_workbook,
        _load_assumptions(spark, options),
        options.extra_columns,
    )
    report = run_workbook_analysis(
        *_read_delivery(spark, options), options.output, *analysis_args
    )
    _show(report)
    build_chart_data(
        spark, options.output, f"{options.output}/charts", suffix=options.region_suffix
    )
    if report.filter(col("status") == STATUS_OK).isEmpty():
        raise LedgerError("No workbook could be analysed.")


@_register_command("chart-workbooks", *_DELIVERY_ARGS, *_ANALYSIS_ARGS)
def _build_workbook_chart_data(spark: SparkSession, options: Namespace) -> None:
    """Publish only the data behind each workbook's charts."""
    assumptions = _load_assumptions(spark, options)
    _show(
        chart_workbooks(
            *_read_delivery(spark, options),
            options.output,
            assumptions,
            options.region_suffix,
        )
    )


@_register_command("close-years", "--workbooks", "--output")
def _build_annual_totals(spark: SparkSession, options: Namespace) -> None:
    """Total each account's reconciled months by year. The workbooks must come as a table with account and month."""
    workbooks = read_files(spark, options.workbooks, scan_workbooks)
    require_columns(workbooks, ACCOUNT_MONTH, "table of workbooks")
    _show(close_years(workbooks, options.output))


@_register_command("allocate", *_SOURCE_ARGS, "--output")
def _allocate(spark: SparkSession, options: Namespace) -> None:
    """Store the allocation with its audit trail."""
    summary = run_allocation(*_sources(spark, options), options.output)
    _show(summary)
    if not summary.first().reconciled:
        raise ReconciliationError(
            "The query key_reconciliation shows which keys do not add up."
        )


@_register_command("chart-data", "--input", "--workbook", "--output", "--region-suffix")
def _rebuild_chart_data(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the data behind the six charts from saved outputs."""
    _show(
        build_chart_data(
            spark,
            options.input,
            options.output,
            options.workbook,
            options.region_suffix,
        )
    )


@_register_command("issue-statements", *_SOURCE_ARGS, "--output")
def _issue_statements(spark: SparkSession, options: Namespace) -> None:
    """Write each project's carbon statement."""
    issue_statements(*_sources(spark, options), options.output)


@_register_command("ingest-workbooks", "--workbooks", "--output")
def _ingest_workbooks(spark: SparkSession, options: Namespace) -> None:
    """Load the bills and usage of workbooks into tables."""
    workbooks = Workbooks.load(read_files(spark, options.workbooks, scan_workbooks))
    for layout in LAYOUTS:
        ingest.write_ingested_lines(workbooks, layout, options.output)


@_register_command("ingest-exports", "exports", "--output")
def _ingest_exports(spark: SparkSession, options: Namespace) -> None:
    """Load CSV exports into tables."""
    files = read_files(spark, options.exports, scan_exports)
    for layout in LAYOUTS:
        ingest.ingest_exports(files, layout, options.output)


@_register_command("cross-check", *_DELIVERY_ARGS, "--output")
def _cross_check(spark: SparkSession, options: Namespace) -> None:
    """Compare workbooks with their CSV exports."""
    _show(ingest.cross_check_sources(*_read_delivery(spark, options), options.output))


@_register_command("quarantine-lines", *_SOURCE_ARGS, "--output")
def _quarantine_lines(spark: SparkSession, options: Namespace) -> None:
    """Separate the raw lines that fail a data test from those that pass."""
    _show(
        quarantine_sources(*_sources(spark, options), options.output)
        .groupBy("source_table", "reason")
        .count()
    )


@_register_command(
    "build-warehouse", "--bill-table", "--usage-table", "--database", "--location"
)
def _build_warehouse(spark: SparkSession, options: Namespace) -> None:
    """Publish the views and tables of the warehouse."""
    warehouse.build_warehouse(
        spark,
        options.bill_table,
        options.usage_table,
        options.database,
        options.location,
    )


@_register_command("check-warehouse", "--database")
def _check_warehouse(spark: SparkSession, options: Namespace) -> None:
    """Run the data tests of the warehouse."""
    warehouse.raise_on_failed_checks(warehouse.check_warehouse(spark, options.database))


@_register_command("restate", "--tables", "--output")
def _restate(spark: SparkSession, options: Namespace) -> None:
    """Apply the corrections to the stored bill, usage and project totals, storing those first if need be."""
    tables = RawTables(spark, options.tables)
    totals = ProjectTotals(*tables.sources(), options.output)
    totals.apply(tables.bill_revisions(), tables.usage_revisions())
    _show(totals.changes().groupBy("status").count())


@_register_command("bill-history", "--tables", "--output")
def _build_bill_history(spark: SparkSession, options: Namespace) -> None:
    """Store every version of each bill line."""
    tables = RawTables(spark, options.tables)
    write_bill_history(tables.bill(), tables.bill_revisions(), options.output)


@_register_command(
    "stream", "job", "--tables", "--output", "--every", "--files-per-batch"
)
def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job. Each feed is a subfolder of the tables, named after its table."""
    stream_cls, static_readers, schemas = _STREAMING_JOBS[options.job]
    static_dfs = [read(RawTables(spark, options.tables)) for read in static_readers]
    feeds = [
        read_feed(
            spark, f"{options.tables}/{name}", schemas[name], options.files_per_batch
        )
        for name in schemas
    ]
    stream = stream_cls(spark, options.output, *static_dfs)
    stream.start(*feeds, every=options.every).awaitTermination()
    _show(stream.result())


@_register_command("query", "query", "--tables", "--save-to")
def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the ready-made queries."""
    result = discover_queries()[options.query](spark, options.tables)
    if options.save_to:
        write_table(result, options.save_to, options.query)
    else:
        _show(result)


def _sources(spark: SparkSession, options: Namespace) -> tuple[DataFrame, DataFrame]:
    multi_line = not options.split_csv
    return read_lines(spark, options.bill, BILL, multi_line), read_lines(
        spark, options.usage, USAGE, multi_line
    )


def _load_assumptions(spark: SparkSession, options: Namespace) -> Assumptions:
    levers = (
        read_catalog(spark.read.parquet(options.levers))
        if options.levers
        else STANDARD_LEVERS
    )
    if not levers:
        raise LedgerError(f"{options.levers} holds no levers.")
    return Assumptions(options.growth, levers, options.material_share)


def _read_delivery(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame | None]:
    workbooks = read_files(spark, options.workbooks, scan_workbooks)
    exports = (
        [read_files(spark, options.exports, scan_exports)] if options.exports else []
    )
    for path, layout in ((options.bill_csv, BILL), (options.usage_csv, USAGE)):
        if path:
            exports.append(
                scan_sheet_export(
                    spark, path, _get_single_workbook_path(workbooks), layout
                )
            )
    return workbooks, union_by_name(*exports) if exports else None


def _get_single_workbook_path(workbooks: DataFrame) -> str:
    rows = workbooks.select("file_path").take(2)
    if len(rows) != 1:
        raise LedgerError("--bill-csv and --usage-csv need exactly one workbook.")
    return rows[0].file_path


def _show(df: DataFrame) -> None:
    df.show(50, truncate=60)
