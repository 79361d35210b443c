"""Turn staff billing sheets into balanced journal-voucher uploads, and check such uploads."""

import datetime
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import consolidated, handover, upload_repair
from ledgerloom.jobs.adjusting_vouchers import post_corrections
from ledgerloom.jobs.batch import WorkbookBatch
from ledgerloom.jobs.corrections import BillingTable, write_adjustments
from ledgerloom.jobs.current_uploads import CurrentUploads
from ledgerloom.jobs.files import SINGLE_CSV_OPTIONS, FileJob
from ledgerloom.jobs.gate import EmptyRunError, FaultyVouchersError
from ledgerloom.jobs.invoice_summary import SUMMARY_FOLDER, write_invoice_summary
from ledgerloom.jobs.ledger import MonthlyLedger
from ledgerloom.jobs.tie_out import reconcile_uploads
from ledgerloom.jobs.workbooks import (
    DEFAULT_OPTIONS,
    UploadOptions,
    WorkbookRun,
    run_workbooks,
)
from ledgerloom.mapping import strategies
from ledgerloom.mapping.hosted import ChatService
from ledgerloom.mapping.learned import load_column_model, train_column_model
from ledgerloom.plans.catalog import named_queries
from ledgerloom.rules import RULE_SETS
from ledgerloom.session import build_session, new_work_dir
from ledgerloom.settings import RunSettings
from ledgerloom.sinks.outbox import Outbox
from ledgerloom.sinks.store import Store
from ledgerloom.sources.files import read_folder
from ledgerloom.sources.tables import read_table, read_tables, stream_table
from ledgerloom.sources.uploads import read_upload_lines, read_uploads
from ledgerloom.streaming.feeds import start_corrections_stream, watch_folder
from ledgerloom.streaming.live_tables import (
    DAILY_CORRECTIONS,
    INVOICE_TOTALS,
    VOUCHER_CHECKS,
)

log = logging.getLogger("ledgerloom")

_MAX_DISPLAY_ROWS = 20
_RUN_TOTALS = ("data_rows", "excluded_rows", "kept_rows", "vouchers", "credit_total")
_STREAMING_TABLES = {
    "invoice-totals": ("billing_records", INVOICE_TOTALS),
    "daily-corrections": ("billing_changes", DAILY_CORRECTIONS),
    "voucher-checks": ("upload_lines", VOUCHER_CHECKS),
}


def post_files(spark: SparkSession, args: Namespace) -> None:
    """Write one upload for each .xlsx or CSV billing file in the input folder."""
    _report_run(_build_file_job(spark, args).run_folder(spark, args.input, args.output))


def watch_files(spark: SparkSession, args: Namespace) -> None:
    """Post each billing file in the input folder once, going on where the last call stopped."""
    watch_folder(
        args.input, Store(spark, args.output), _build_file_job(spark, args), args.every
    )


def post_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Write one upload for each sheet in sheet_rows. Under the engine rules, settings in workbooks come first."""
    run = run_workbooks(
        read_table(spark, args.input, "sheet_rows"),
        args.output,
        read_table(spark, args.input, "workbooks") if args.rules == "engine" else None,
        settings=_build_settings(args),
        options=UploadOptions(args.format),
        rules=RULE_SETS[args.rules],
        map_sheets=_build_mapper(spark, args),
    )
    _report_run(run)


def resume_batch(spark: SparkSession, args: Namespace) -> None:
    """Post the workbooks that the run log in the output does not hold yet."""
    batch = WorkbookBatch(
        Store(spark, args.output),
        _build_settings(args),
        UploadOptions(args.format),
        args.portion,
    )
    batch.run(*read_tables(spark, args.input, "workbooks", "sheet_rows")).groupBy(
        "status"
    ).count().show()


def update_current(spark: SparkSession, args: Namespace) -> None:
    """Keep one current upload per folder and month label: a workbook sent again replaces the earlier one."""
    uploads = CurrentUploads(Store(spark, args.output), _build_settings(args))
    uploads.apply(*read_tables(spark, args.input, "workbooks", "sheet_rows"))


def publish_current(spark: SparkSession, args: Namespace) -> None:
    """Write the uploads that update-current keeps in the input folder as files with lasting names."""
    places = args.place and list(map(tuple, args.place))
    _print_files(
        handover.publish_current(
            CurrentUploads(Store(spark, args.input)), args.output, places
        ),
        "file_path",
    )


def export_months(spark: SparkSession, args: Namespace) -> None:
    """Write months of the ledger that post-months keeps in the input folder as upload files."""
    handover.export_months(
        MonthlyLedger(Store(spark, args.input)), args.output, args.months
    )
    _print_files(Outbox(spark, args.output).files(), "file_path")


def export_rebuilt(spark: SparkSession, args: Namespace) -> None:
    """Write the uploads that rebuild stored in the input folder as upload files."""
    handover.export_rebuilt(Store(spark, args.input), args.output, args.uploads)
    _print_files(Outbox(spark, args.output).files(), "file_path")


def list_uploads(spark: SparkSession, args: Namespace) -> None:
    """Print every current upload file in a job's output folder, with its lines and its credit total."""
    outbox = Outbox(spark, args.folder)
    if outbox.is_used():
        _print_files(
            outbox.files().withColumn(
                "path", F.concat(F.lit(f"{outbox.folder}/"), "file_path")
            ),
            "path",
        )
    else:
        _print_files(Store(spark, args.folder).read("manifest"), "path")


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Post all billing_records as one run, written as a table or as .xlsx packages."""
    run = (
        read_table(spark, args.input, "billing_records"),
        args.output,
        _build_settings(args),
        RULE_SETS[args.rules],
    )
    if args.format == "xlsx":
        _show_table(consolidated.export_packages(*run).drop("upload_name"), "packages")
    else:
        log.info(
            "the upload is in %s/upload",
            consolidated.run_consolidated(*run, args.format).path,
        )


def post_months(spark: SparkSession, args: Namespace) -> None:
    """Post billing_records to a ledger in which each month is its own run and sets its label and date."""
    ledger = MonthlyLedger(
        Store(spark, args.output), _build_settings(args), RULE_SETS[args.rules]
    )
    steps = {
        "backfill": ledger.backfill,
        "close": ledger.close,
        "supplement": ledger.supplement,
    }
    steps[args.step](read_table(spark, args.input, "billing_records"), args.months)


def merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge billing_changes into the stored billing table, which the first call fills from billing_records."""
    table = BillingTable(spark, args.output)
    if not table.is_loaded():
        table.load(read_table(spark, args.input, "billing_records"))
    start_corrections_stream(
        stream_table(spark, args.input, "billing_changes"), table, args.every
    ).awaitTermination()


def adjust(spark: SparkSession, args: Namespace) -> None:
    """Work out the postings that billing_changes call for after billing_records were posted."""
    tables = read_tables(spark, args.input, "billing_records", "billing_changes")
    _show_table(
        write_adjustments(*tables, args.output).orderBy("invoice_no", "account"),
        "adjustments",
    )


def post_adjustments(spark: SparkSession, args: Namespace) -> None:
    """Write those postings as an upload of adjusting vouchers."""
    tables = read_tables(spark, args.input, "billing_records", "billing_changes")
    post_corrections(*tables, args.output, _build_settings(args))
    _print_files(Store(spark, args.output).read("manifest"), "path")


def validate(spark: SparkSession, args: Namespace) -> None:
    """Check uploads for balance, the line limit and unreadable numbers, and list those that fail."""
    if args.from_files:
        uploads = read_uploads(read_folder(spark, args.input))
        verdicts = upload_repair.validate(
            uploads.lines, args.output, uploads.unreadable
        )
    else:
        verdicts = upload_repair.validate(
            read_table(spark, args.input, "upload_lines"), args.output
        )
    if failed := _show_table(
        verdicts.filter("NOT passed").orderBy("upload_id"), "failing uploads"
    ):
        raise FaultyVouchersError(f"{failed} uploads fail their checks")


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the uploads that fail their checks into sound vouchers, apart from the originals."""
    if args.from_files:
        upload_repair.rebuild_faulty(
            read_upload_lines(read_folder(spark, args.input)), args.output
        )
    else:
        upload_repair.rebuild_faulty(
            read_table(spark, args.input, "upload_lines"), args.output
        )


def tie_out(spark: SparkSession, args: Namespace) -> None:
    """Compare edited_uploads with the workbooks they were made from, and show what differs."""
    tables = read_tables(
        spark,
        args.input,
        "edited_uploads",
        "edited_upload_lines",
        "workbooks",
        "sheet_rows",
    )
    differences = reconcile_uploads(*tables, args.output).filter("status != 'tied'")
    _show_table(
        differences.orderBy("upload_id", "invoice_no", "account"), "differences"
    )


def train_mapping(spark: SparkSession, args: Namespace) -> None:
    """Learn from column_labels where the billing fields lie, and show the accuracy on held-out labels."""
    train_column_model(
        *read_tables(spark, args.input, "sheet_rows", "column_labels"), args.output
    ).accuracy.show()


def track(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of running totals or checks current while rows arrive."""
    source, table = _STREAMING_TABLES[args.table]
    table.start(
        stream_table(spark, args.input, source), args.output, args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query. Its result is written as Parquet to a new folder, and its first rows are shown."""
    result = named_queries()[args.name](spark, args.input)
    output = args.output or new_work_dir(spark, args.name)
    result.write.parquet(output)
    _show_table(spark.read.parquet(output), "rows")


def _build_settings(args: Namespace) -> RunSettings:
    return RunSettings(
        **{field.name: getattr(args, field.name) for field in fields(RunSettings)}
    )


def _build_mapper(
    spark: SparkSession, args: Namespace
) -> strategies.SheetMapper | None:
    if args.replies:
        return strategies.make_reply_mapper(spark.read.parquet(args.replies))
    if args.captions:
        return strategies.make_caption_mapper(spark.read.parquet(args.captions))
    if args.model:
        return strategies.make_model_mapper(load_column_model(spark, args.model))
    if args.ask:
        service = ChatService(args.ask[0], tuple(args.ask[1].split(",")))
        return strategies.make_service_mapper(
            service, Store(spark, f"{args.output}/replies")
        )
    return None


def _build_file_job(spark: SparkSession, args: Namespace) -> FileJob:
    options = {"xlsx": DEFAULT_OPTIONS, "csv": SINGLE_CSV_OPTIONS}[args.format]
    return FileJob(
        _build_settings(args),
        options,
        rules=RULE_SETS[args.rules],
        map_sheets=_build_mapper(spark, args),
    )


def _show_table(table: DataFrame, what: str, path: str | None = None) -> int:
    """Show the first rows of a stored table, say how many there are and where, and return their number."""
    if total := table.count():
        table.show(_MAX_DISPLAY_ROWS, truncate=False)
        path = path or unquote(table.inputFiles()[0]).rpartition("/")[0]
        print(f"{total} {what} in all; the whole table is in {path}")
    return total


def _print_files(files: DataFrame, path: str) -> None:
    for file in (
        files.select(path, "line_count", "credit_total").orderBy(path).toLocalIterator()
    ):
        print(*file, sep="\t")


def _report_run(run: WorkbookRun) -> None:
    totals = [F.sum(name).alias(name) for name in _RUN_TOTALS]
    run.log.groupBy("status").agg(F.count("*").alias("sheets"), *totals).show()
    if run.manifest.isEmpty():
        raise EmptyRunError(
            "no sheet gave an upload; the stored log has the reason for each"
        )
    _show_table(
        write_invoice_summary(run).orderBy("summary_no"),
        "vouchers",
        f"{run.path}/{SUMMARY_FOLDER}",
    )
    log.info("the uploads are in %s", run.upload_folder)


def _month(text: str) -> datetime.date:
    return datetime.date.fromisoformat(f"{text}-01")


def _add_paths(parser: ArgumentParser) -> None:
    parser.add_argument(
        "input",
        help="the folder of the input files, or of the tables as <table>.parquet",
    )
    parser.add_argument("output", help="the folder that the job keeps its results in")


def _add_settings(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("run settings")
    for field in fields(RunSettings):
        flag = f"--{field.name.replace('_', '-')}"
        group.add_argument(
            flag, type=field.type, default=field.default, help="default: %(default)s"
        )


def _add_rules(parser: ArgumentParser) -> None:
    parser.add_argument("--rules", choices=RULE_SETS, default="engine")


def _add_file_format(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--format",
        choices=("xlsx", "csv"),
        default="xlsx",
        help="the format of the uploads",
    )


def _add_mapping(parser: ArgumentParser) -> None:
    ways = parser.add_argument_group(
        "column mapping, if not the standard positions"
    ).add_mutually_exclusive_group()
    ways.add_argument(
        "--replies", metavar="TABLE", help="use an assistant's stored replies"
    )
    ways.add_argument(
        "--captions",
        metavar="TABLE",
        help="find the fields by known captions and by content",
    )
    ways.add_argument(
        "--model", metavar="FOLDER", help="use the output of train-mapping"
    )
    ways.add_argument(
        "--ask",
        nargs=2,
        metavar=("URL", "MODEL,..."),
        help="send sample rows to a hosted model",
    )


def _add_months(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--months", nargs="+", type=_month, metavar="YYYY-MM", help="default: all"
    )


def _add_interval(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for input, like '1 minute'",
    )


def _add_upload_source(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--from-files",
        action="store_true",
        help="read upload files rather than upload_lines",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("ledgerloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[SparkSession, Namespace], None], *options: Callable
    ) -> ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for add_options in options:
            add_options(subparser)
        return subparser

    posting = (_add_paths, _add_settings, _add_rules)
    add(post_files, *posting, _add_file_format, _add_mapping)
    add(watch_files, *posting, _add_file_format, _add_mapping, _add_interval)
    add(post_workbooks, *posting, _add_file_format, _add_mapping)
    batch = add(resume_batch, _add_paths, _add_settings, _add_file_format)
    batch.add_argument(
        "--portion",
        type=int,
        default=WorkbookBatch.workbooks_per_portion,
        help="workbooks per commit",
    )
    add(update_current, _add_paths, _add_settings)
    publish = add(publish_current, _add_paths)
    publish.add_argument(
        "--place",
        nargs=2,
        action="append",
        metavar=("FOLDER", "LABEL"),
        help="default: all changed",
    )
    add(list_uploads).add_argument(
        "folder", help="the output folder of a job that writes upload files"
    )
    add(consolidate, *posting).add_argument(
        "--format", choices=("parquet", "csv", "xlsx"), default="parquet"
    )
    months = add(post_months, *posting, _add_months)
    months.add_argument(
        "--step", choices=("backfill", "close", "supplement"), default="backfill"
    )
    add(export_months, _add_paths, _add_months)
    add(merge_changes, _add_paths, _add_interval)
    add(adjust, _add_paths)
    add(post_adjustments, _add_paths, _add_settings)
    add(validate, _add_paths, _add_upload_source)
    add(rebuild, _add_paths, _add_upload_source)
    add(export_rebuilt, _add_paths).add_argument(
        "--uploads", nargs="+", metavar="ID", help="default: all"
    )
    add(tie_out, _add_paths)
    add(train_mapping, _add_paths)
    add(track, _add_paths, _add_interval).add_argument(
        "--table", choices=_STREAMING_TABLES, required=True
    )
    named = add(query)
    named.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    named.add_argument("input", help="the folder of the tables")
    named.add_argument("output", nargs="?")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if its input is absent, gives no voucher or fails the checks."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except (
        AnalysisException,
        EmptyRunError,
        FaultyVouchersError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
