"""Sync a warehouse with a bucket of trip files, query it, and run one-off jobs.

Results go to standard output as one JSON object per line, and progress to standard error.
"""

import argparse
import json
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelake.ingest.cycle import sync
from farelake.ingest.load import ingested_files, init_state
from farelake.jobs import discover_jobs, purpose
from farelake.periods import REPORTING_WINDOW, Period
from farelake.plans.sketches import SKETCH_AGGREGATES
from farelake.serving.desk import QueryService
from farelake.serving.export import ServingDatabase, export
from farelake.serving.menu import QUESTION_REGISTRY
from farelake.session import build_session
from farelake.sources.buckets import FolderBucket
from farelake.store.warehouse import Warehouse
from farelake.streaming.watch import POLL_INTERVAL, watch_bucket

logger = logging.getLogger(__name__)

# The serving database's credentials come from the environment, to keep them out of process listings.
_CREDENTIAL_ENV_VARS = {"user": "FARELAKE_DB_USER", "password": "FARELAKE_DB_PASSWORD"}


def _print_rows(df: DataFrame) -> None:
    for row in df.collect():
        print(json.dumps(row.asDict(), default=str))


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _open_bucket(args: argparse.Namespace) -> FolderBucket:
    return FolderBucket(build_session(), args.bucket, args.tag_by_content)


def _cmd_init(args: argparse.Namespace) -> int:
    init_state(_warehouse(args), SKETCH_AGGREGATES if args.sketches else ())
    return 0


def _cmd_sync(args: argparse.Namespace) -> int:
    report = sync(_warehouse(args), _open_bucket(args), args.rebuild)
    _print_rows(report.orderBy("filename"))
    return 0 if report.filter(col("outcome") == "failed").isEmpty() else 1


def _cmd_watch(args: argparse.Namespace) -> int:
    watch_bucket(_warehouse(args), _open_bucket(args), args.every).awaitTermination()
    return 0


def _cmd_status(args: argparse.Namespace) -> int:
    _print_rows(ingested_files(_warehouse(args).snapshot()).orderBy("filename"))
    return 0


def _cmd_ask(args: argparse.Namespace) -> int:
    service = QueryService(_warehouse(args))
    for question_id in args.questions:
        start_time = time.perf_counter()
        result = service.reply(question_id, args.now, Period(*args.window))
        for row_no, row in enumerate(result.rows, start=1):
            print(json.dumps({"row_no": row_no, **row.asDict()}))
        date_range = (
            f"{result.period.start} through {result.period.last_day}"
            if result.period
            else "no data yet"
        )
        logger.info(
            "Question %s covers %s and took %.2f s",
            question_id,
            date_range,
            time.perf_counter() - start_time,
        )
    return 0


def _cmd_export(args: argparse.Namespace) -> int:
    snapshot = _warehouse(args).snapshot()
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    driver = {"driver": args.driver} if args.driver else {}
    loaded = export(
        snapshot,
        ServingDatabase(
            snapshot.spark, args.url, credentials | driver, args.connections
        ),
    )
    logger.info("Loaded %s", ", ".join(loaded) or "nothing, as the database is current")
    return 0


def _cmd_unused(args: argparse.Namespace) -> int:
    warehouse = _warehouse(args)
    for path in warehouse.unused_folders() + warehouse.old_commits():
        print(json.dumps({"address": path}))
    return 0


def _cmd_jobs(_args: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(json.dumps({"job": name, "purpose": purpose(job)}))
    return 0


def _run(args: argparse.Namespace) -> int:
    discover_jobs()[args.job](build_session(), args.tables).write.parquet(args.output)
    logger.info("Wrote the result of %s to %s", args.job, args.output)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, uses_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if uses_warehouse:
            subparser.add_argument(
                "warehouse", help="folder or bucket address of the stored state"
            )
        return subparser

    init_cmd = add_command("init", _cmd_init, "create the state tables that are absent")
    init_cmd.add_argument(
        "--sketches",
        action="store_true",
        help="also keep the sketches that estimates need",
    )

    sync_cmd = add_command(
        "sync",
        _cmd_sync,
        "ingest new and republished files once; exits with 1 if any failed",
    )
    watch_cmd = add_command(
        "watch", _cmd_watch, "keep ingesting new and republished files until stopped"
    )
    for subparser in (sync_cmd, watch_cmd):
        subparser.add_argument(
            "bucket", help="folder or bucket address of the trip files and zone CSV"
        )
        subparser.add_argument(
            "--tag-by-content", action="store_true", help="detect changes by hashing"
        )
    sync_cmd.add_argument(
        "--rebuild", action="store_true", help="ingest unchanged files again too"
    )
    watch_cmd.add_argument(
        "--every", default=POLL_INTERVAL, help="poll interval (default: %(default)s)"
    )

    add_command(
        "status",
        _cmd_status,
        "list the files being served, with their versions and totals",
    )

    ask_cmd = add_command("ask", _cmd_ask, "answer one or more of the five questions")
    questions_help = ", ".join(
        f"{question_id} {question.name}"
        for question_id, question in QUESTION_REGISTRY.items()
    )
    ask_cmd.add_argument(
        "questions", nargs="+", choices=QUESTION_REGISTRY, help=questions_help
    )
    ask_cmd.add_argument(
        "--now", type=datetime.fromisoformat, help="answer as of this clock time"
    )
    ask_cmd.add_argument(
        "--window",
        nargs=2,
        type=date.fromisoformat,
        default=(REPORTING_WINDOW.start, REPORTING_WINDOW.end),
        metavar=("START", "END"),
        help="with --now, the days that questions 4 and 5 cover, END excluded",
    )

    export_cmd = add_command(
        "export", _cmd_export, "load changed files into a relational database"
    )
    export_cmd.add_argument(
        "url",
        help=f"JDBC URL; credentials are read from {' and '.join(_CREDENTIAL_ENV_VARS.values())}",
    )
    export_cmd.add_argument(
        "--driver", help="JDBC driver class, needed if its jar comes through --jars"
    )
    export_cmd.add_argument(
        "--connections",
        type=int,
        default=ServingDatabase.connections,
        help="writers per table",
    )

    add_command(
        "unused",
        _cmd_unused,
        "list the folders and files that the current state no longer reads",
    )

    add_command(
        "jobs",
        _cmd_jobs,
        "list the one-off jobs and what each is for",
        uses_warehouse=False,
    )
    run_cmd = add_command(
        "run", _run, "run a one-off job on archived input tables", uses_warehouse=False
    )
    run_cmd.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name that the jobs command lists",
    )
    run_cmd.add_argument("tables", help="folder or bucket address of the input tables")
    run_cmd.add_argument(
        "output", help="where to write the result as Parquet; must not exist yet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    return args.run(args)
