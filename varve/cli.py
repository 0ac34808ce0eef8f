"""Command-line interface. Run `python -m varve --help` for usage."""

from __future__ import annotations

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varve import jobs
from varve.dataset import DataSet
from varve.operators.reconcile import summarise_count_checks
from varve.replica import Replica
from varve.session import SPLIT_SIZE_CONF, build_session, setting
from varve.sources.layout import Storage
from varve.sources.publish import ChangeLog, find_orphaned_folders

_HELPER_MODULES = {"bank", "bank_sql"}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions in `varve.jobs`, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        if module_info.name in _HELPER_MODULES:
            continue
        module = importlib.import_module(f"{jobs.__name__}.{module_info.name}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                jobs_by_name[name] = member
    return jobs_by_name


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


@contextmanager
def _session_with_split_size(args: Namespace) -> Iterator[SparkSession]:
    spark = _get_spark()
    with setting(
        spark, SPLIT_SIZE_CONF, args.split_size or spark.conf.get(SPLIT_SIZE_CONF)
    ):
        yield spark


def _build_data_set(args: Namespace) -> DataSet:
    return DataSet(
        args.source,
        args.target,
        args.name,
        args.format,
        args.codec,
        snapshot_table=args.snapshot,
        increment_table=args.increment,
    )


def _open_replica(args: Namespace) -> Replica:
    return Replica.open(_get_spark(), args.replica, Storage(args.format))


def _load(args: Namespace) -> None:
    """Load the snapshot into a new replica."""
    with _session_with_split_size(args) as spark:
        _build_data_set(args).load(spark)


def _merge(args: Namespace) -> None:
    """Merge the increment into the replica, unless it has already been merged."""
    options = {
        "staged": args.staged,
        "undoable": args.undoable,
        "quarantine": args.quarantine,
    }
    with _session_with_split_size(args) as spark:
        _build_data_set(args).merge(spark, args.delivery, **options)


def _check(args: Namespace) -> None:
    """Reconcile the replica's row counts against its sources."""
    with _session_with_split_size(args) as spark:
        counts_df = _build_data_set(args).check(spark, merged=not args.before_merge)
    for check_result in summarise_count_checks(counts_df).collect():
        print(check_result.message)


def _status(args: Namespace) -> None:
    """Show a replica's latest commit and any directories orphaned by killed runs."""
    table = _open_replica(args).table
    print(f"partitions: {len(table.partitions())}")
    if latest_commit := ChangeLog(table).latest:
        state = (
            "finished" if latest_commit.finished else "stopped half-way; run it again"
        )
        print(f"latest change: {latest_commit.source} ({state})")
    for path in find_orphaned_folders(table):
        print(f"left by a killed run: {path}")


def _resume(args: Namespace) -> None:
    """Resume an interrupted merge from its staged data, without needing the increment."""
    _open_replica(args).resume_merge()


def _rollback(args: Namespace) -> None:
    """Roll back the latest merge, which must have been run with --undoable."""
    _open_replica(args).roll_back()


def _compact(args: Namespace) -> None:
    """Compact partitions that have many small files."""
    _open_replica(args).compact()


def _archive(args: Namespace) -> None:
    """Move partitions of versions closed up to the cutoff month to an archive."""
    _open_replica(args).archive(args.to, args.up_to)


def _jobs(_: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(args: Namespace) -> None:
    """Run a built-in job."""
    job = discover_jobs()[args.job]
    options = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result_df = job(_get_spark(), args.data, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="varve", description="Type 2 replicas on a data lake.")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(act=handler)
        return subparser

    data_set_parser = ArgumentParser(add_help=False)
    data_set_parser.add_argument(
        "--source", required=True, help="folder of the source's deliveries"
    )
    data_set_parser.add_argument(
        "--target", required=True, help="folder that holds the replica"
    )
    data_set_parser.add_argument(
        "--name", required=True, help="the data set, such as 'account'"
    )
    data_set_parser.add_argument(
        "--snapshot", help="its snapshot, if not <name>_init.parquet"
    )
    data_set_parser.add_argument(
        "--increment", help="its increment, if not <name>_incr.parquet"
    )
    data_set_parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "delta"],
        help="delta needs the Delta Lake package, and is untested",
    )
    data_set_parser.add_argument(
        "--split-size", help="bytes of input for each task, such as 1g"
    )
    data_set_parser.add_argument("--codec", default="snappy")
    add_command("load", _load, data_set_parser)
    merge_parser = add_command("merge", _merge, data_set_parser)
    merge_parser.add_argument(
        "--delivery", help="the increment's name; by default its rows identify it"
    )
    merge_parser.add_argument(
        "--staged", action="store_true", help="rename no file, for an object store"
    )
    merge_parser.add_argument(
        "--undoable", action="store_true", help="keep the rows that it supersedes"
    )
    merge_parser.add_argument(
        "--quarantine", help="folder for rows that are unfit to merge"
    )
    check_parser = add_command("check", _check, data_set_parser)
    check_parser.add_argument(
        "--before-merge", action="store_true", help="leave the increment out"
    )

    replica_parser = ArgumentParser(add_help=False)
    replica_parser.add_argument("replica", help="the replica's folder")
    replica_parser.add_argument(
        "--format", default="parquet", help="only if another tool wrote it"
    )
    add_command("status", _status, replica_parser)
    add_command("resume", _resume, replica_parser)
    add_command("rollback", _rollback, replica_parser)
    add_command("compact", _compact, replica_parser)
    archive_parser = add_command("archive", _archive, replica_parser)
    archive_parser.add_argument("--to", required=True, help="the archive's folder")
    archive_parser.add_argument(
        "--up-to", required=True, type=date.fromisoformat, help="last end month"
    )

    add_command("jobs", _jobs)
    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of the lake's tables")
    run_parser.add_argument(
        "--out", help="folder for the tables that the job writes, if it writes any"
    )
    run_parser.add_argument(
        "--result", help="new Parquet folder for the result; by default it is shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("varve").setLevel(logging.INFO)
    args.act(args)
