"""The command line. The exit status is 0 if all went well, 1 if checks failed, and 2 if a job could not run."""

import argparse
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pledgelens.errors import PledgelensError
from pledgelens.evaluation import injection
from pledgelens.evaluation.selection import SEED
from pledgelens.history.versions import VersionHistory
from pledgelens.plans.close import STAGES, close_month
from pledgelens.plans.release_diff import compare_releases
from pledgelens.plans.standing_facts import IncrementalFacts
from pledgelens.plans.workspace import Workspace
from pledgelens.portfolio import Portfolio
from pledgelens.reporting.drill import COMPARISONS, MEASURES, drill_across
from pledgelens.reports import discover_reports
from pledgelens.session import get_session
from pledgelens.sources.scratch import checkpoint
from pledgelens.sources.sorted_csv import export_sorted
from pledgelens.sources.store import PUBLISHED, Store
from pledgelens.streaming import duplicates, exposure, incidents, register
from pledgelens.streaming.batches import read_file_stream
from pledgelens.validation.validator import Validator
from pledgelens.warehouse.views import StarSchema

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return 0 if options.run(get_session(), options) else 1
    except PledgelensError as error:
        log.error("%s", error)
        return 2


def _run_close(spark: SparkSession, options: argparse.Namespace) -> bool:
    portfolio = Portfolio.read(spark, options.input)
    workspace = Workspace(spark, options.output)
    report = close_month(portfolio, workspace, options.stage or STAGES)
    _show(report)
    return report.filter("outcome != 'OK'").isEmpty()


def _run_export(spark: SparkSession, options: argparse.Namespace) -> bool:
    release = Workspace(spark, options.input).release()
    for table in options.table or list(release.tables) or ["fact_collateral"]:
        print(
            table,
            export_sorted(release.read(table), Store(spark, options.output), table),
        )
    return True


def _run_slice(spark: SparkSession, options: argparse.Namespace) -> bool:
    filters = defaultdict(list)
    for attribute, _, value in (
        condition.partition("=") for condition in options.where
    ):
        filters[attribute].append(value)
    star = StarSchema(Workspace(spark, options.input).release().read)
    result = drill_across(star.facts(), options.measure, options.by, filters)
    _write_or_show(
        result.orderBy(*options.by) if options.by else result, options.output
    )
    return True


def _run_diff(spark: SparkSession, options: argparse.Namespace) -> bool:
    warehouse = Workspace(spark, options.input).warehouse
    _write_or_show(
        compare_releases(
            warehouse.version(*options.before), warehouse.version(*options.after)
        ),
        options.output,
    )
    return True


def _run_load_months(spark: SparkSession, options: argparse.Namespace) -> bool:
    portfolio = Portfolio.read(spark, options.input)
    facts = IncrementalFacts(Store(spark, options.output))
    accepted = [
        facts.load(portfolio, snapshot)
        for snapshot in options.snapshot or portfolio.snapshots
    ]
    _show(facts.status().orderBy("snapshot"))
    return all(accepted)


def _run_merge_history(spark: SparkSession, options: argparse.Namespace) -> bool:
    portfolio = Portfolio.read(spark, options.input)
    history = VersionHistory(Store(spark, options.output))
    for snapshot in portfolio.snapshots:
        history.merge(portfolio, snapshot)
    return True


def _run_test_rules(spark: SparkSession, options: argparse.Namespace) -> bool:
    portfolio = Portfolio.read(spark, options.input)
    store = Store(spark, options.output)
    mutated_version = injection.plant_defects(
        portfolio, store, seed=options.seed, weights=dict(options.weight)
    )
    scores = checkpoint(injection.evaluate_detection(portfolio, mutated_version))
    _show(scores.orderBy("snapshot", "rule_id"))
    return not scores.isEmpty() and scores.filter("NOT passed").isEmpty()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    def read_stream(table: str) -> DataFrame:
        return read_file_stream(
            spark, f"{options.arrivals}/{table}", table, options.files_per_batch
        )

    def build_validator() -> Validator:
        return Validator(Portfolio.read(spark, options.input))

    appraisals = read_stream("appraisals")
    store = Store(spark, options.output)
    trigger_interval = options.every
    jobs = {
        "incidents": lambda: incidents.report_incidents(
            appraisals, build_validator(), store.root, trigger_interval
        ),
        "duplicates": lambda: duplicates.watch_duplicates(
            appraisals, store, trigger_interval
        ),
        "register": lambda: register.maintain_register(
            appraisals, store, trigger_interval
        ),
        "exposure": lambda: exposure.track_exposure(
            appraisals, read_stream("loans"), build_validator(), store, trigger_interval
        ),
    }
    jobs[options.job]().awaitTermination()
    return True


def _run_report(spark: SparkSession, options: argparse.Namespace) -> bool:
    _write_or_show(
        discover_reports()[options.name](spark, options.input), options.output
    )
    return True


def _parse_release(name: str) -> tuple[int, str]:
    channel, _, number = name.rpartition(":")
    return int(number), channel or PUBLISHED


def _parse_weight(choice: str) -> tuple[str, float]:
    appraiser, _, weight = choice.rpartition("=")
    if not float(weight) > 0:
        raise argparse.ArgumentTypeError("a weight must be positive")
    return appraiser, float(weight)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pledgelens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, source: str = "the input tables"
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input", required=True, help=f"the folder with {source}"
        )
        subparser.add_argument(
            "--output",
            required=handler not in (_run_report, _run_slice, _run_diff),
            help="the folder for the results",
        )
        subparser.set_defaults(run=handler)
        return subparser

    close_parser = add_command(
        "close",
        _run_close,
        "Check lookups, validate, score, build the warehouse and prepare the memo.",
    )
    close_parser.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )

    export_parser = add_command(
        "export",
        _run_export,
        "Export the published warehouse as ordered CSV.",
        "the outputs of close",
    )
    export_parser.add_argument(
        "--table", action="append", help="export only this table; may be repeated"
    )

    slice_parser = add_command(
        "slice",
        _run_slice,
        "Answer a dashboard selection from the warehouse.",
        "the outputs of close",
    )
    slice_parser.add_argument(
        "measure",
        nargs="+",
        choices=[*MEASURES, *COMPARISONS],
        metavar="measure",
        help="%(choices)s",
    )
    slice_parser.add_argument(
        "--by",
        action="append",
        default=[],
        help="an attribute to group by; may be repeated",
    )
    slice_parser.add_argument(
        "--where",
        action="append",
        default=[],
        metavar="ATTRIBUTE=VALUE",
        help="may be repeated",
    )

    diff_parser = add_command(
        "diff",
        _run_diff,
        "List what changed between two releases.",
        "the outputs of close",
    )
    for side in ("before", "after"):
        diff_parser.add_argument(
            side,
            type=_parse_release,
            help="the number of a published release, or built:NUMBER for any run",
        )

    load_parser = add_command(
        "load-months",
        _run_load_months,
        "Add months to the standing facts, or replace them.",
    )
    load_parser.add_argument(
        "--snapshot",
        action="append",
        help="load only this month, as YYYY-MM; may be repeated",
    )

    add_command(
        "merge-history",
        _run_merge_history,
        "Merge the snapshots that are not yet in the version history.",
    )

    test_parser = add_command(
        "test-rules",
        _run_test_rules,
        "Plant defects in a copy of the clean rows; the rules must find them.",
    )
    test_parser.add_argument("--seed", type=int, default=SEED)
    test_parser.add_argument(
        "--weight",
        action="append",
        type=_parse_weight,
        default=[],
        metavar="APPRAISER=WEIGHT",
    )

    stream_parser = add_command(
        "stream",
        _run_stream,
        "Keep a result current while files arrive.",
        "the lookups",
    )
    stream_parser.add_argument(
        "job", choices=["incidents", "duplicates", "register", "exposure"]
    )
    stream_parser.add_argument(
        "--arrivals",
        required=True,
        help="the folder below which appraisals/ and loans/ files land",
    )
    stream_parser.add_argument(
        "--every",
        help="an interval such as '1 minute'; without one, stop when caught up",
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    report_parser = add_command(
        "report",
        _run_report,
        "Show one report, or write it to a new folder as Parquet.",
    )
    report_parser.add_argument(
        "name", choices=discover_reports(), metavar="name", help="%(choices)s"
    )
    return parser
