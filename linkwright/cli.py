"""Keeps an application's tables and identity links in sync with a CRM. Each command prints a JSON report."""

import json
import os
from argparse import ArgumentParser, Namespace
from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from linkwright.audits.catalogue import AUDITS
from linkwright.entities import ALL_ENTITIES, SYNCED_ENTITIES, EntitySpec
from linkwright.marks import parse_instant, get_run_cutoff
from linkwright.plans.apply import (
    apply_feed,
    apply_files,
    apply_latest_run,
    apply_pages,
    backfill,
    mirror,
)
from linkwright.plans.apply_landed import (
    Targets,
    WarehouseTargets,
    abandon_waiting,
    apply_landed,
    superseded_runs,
)
from linkwright.plans.database_targets import DatabaseTargets
from linkwright.plans.extract import Run, run_extract, run_table_extract
from linkwright.plans.identity_upkeep import prune_links, repair_links
from linkwright.plans.paged_extract import run_paged_extract
from linkwright.plans.push import push_pages
from linkwright.plans.setup import initialise
from linkwright.plans.suggestions import suggest_links
from linkwright.plans.sync import Sync, abandon_run
from linkwright.sources.crm import Crm, CrmTables
from linkwright.sources.crm_service import CrmAccess, CrmService
from linkwright.sources.tables import ParquetTables
from linkwright.storage.app_service import AppService
from linkwright.storage.database import Database
from linkwright.storage.history import list_superseded_folders
from linkwright.storage.landing import Landing
from linkwright.storage.staging import Staging, write_with_counts
from linkwright.storage.warehouse import Warehouse
from linkwright.streaming.arrivals import watch_extracts, watch_pages, watch_table
from linkwright.streaming.catalogue import STREAMS

_LOADERS = {
    "files": (apply_files, "landed_files"),
    "pages": (apply_pages, "result_pages"),
    "feed": (apply_feed, "change_feed"),
    "upsert": (partial(apply_feed, insert=True), "change_feed"),
    "last-run": (apply_latest_run, "change_feed"),
}
_FILE_STREAMS = {"landed_files": watch_extracts, "result_pages": watch_pages}


class Commands:
    """CLI command handlers. Each method's docstring is used as the command's help text."""

    def __init__(self, options: Namespace, staging: Staging) -> None:
        self._options = options
        self._staging = staging
        self._spark = staging.spark
        self._warehouse = Warehouse(self._spark, options.warehouse)

    def init(self) -> object:
        """Clone application tables into a new or existing warehouse."""
        initialise(self._warehouse, self._tables(), self._options.names)
        return self._options.names

    def sync(self) -> object:
        """Extract and apply changes, and advance the watermarks. Multiple run times process a backlog in windows."""
        options = self._options
        job = Sync(
            self._crm(),
            self._warehouse,
            self._landing(),
            self._targets(),
            options.strict,
            options.archive,
        )
        return [job.run(run) for run in self._runs()]

    def extract(self) -> object:
        """Extract the changes since the watermarks without applying them, and advance the watermarks."""
        crm, run = self._crm(), self._runs()[-1]
        if self._options.format == "table":
            return run_table_extract(crm, self._warehouse, run)
        if self._options.format == "pages":
            return run_paged_extract(crm, self._warehouse, self._landing().folder, run)
        return run_extract(crm, self._warehouse, self._landing(), run).records

    def apply(self) -> object:
        """Apply the runs already extracted to the landing folder, oldest first."""
        return apply_landed(
            self._warehouse, self._landing(), self._targets(), self._options.strict
        )

    def abandon(self) -> None:
        """Abandon landed runs that cannot be applied, so that the next run starts a new extract."""
        abandon_run(self._warehouse)
        abandon_waiting(self._warehouse, self._landing())

    def load(self) -> object:
        """Update the entity tables from a stored table of CSV files, result pages or change records."""
        loader, table_name = _LOADERS[self._options.what]
        if loader is apply_files and isinstance(
            targets := self._targets(), DatabaseTargets
        ):
            return targets.apply_files(
                self._warehouse, self._tables()[table_name], self._specs()
            )
        return loader(
            self._warehouse, self._tables()[table_name], specs=self._warehouse_specs()
        )

    def backfill(self) -> object:
        """Apply a full extract to tables maintained by a streaming job, without overwriting newer values."""
        return backfill(self._warehouse, self._tables(), self._warehouse_specs())

    def push(self) -> object:
        """Send the changes in a stored table of result pages to the application's HTTP API."""
        service = AppService(self._options.url, os.environ["LINKWRIGHT_APP_TOKEN"])
        return push_pages(
            self._warehouse, self._tables()["result_pages"], service, self._specs()
        )

    def mirror(self) -> object:
        """Clear the stored CRM ids and repopulate them from a full extract."""
        return mirror(self._warehouse, self._tables(), self._warehouse_specs())

    def tidy(self) -> object:
        """Repair links with a missing object, then remove duplicate links and links to deleted objects."""
        return {
            "repairs": repair_links(self._warehouse, self._tables()),
            "removed": prune_links(self._warehouse),
        }

    def suggest(self) -> object:
        """Train a name-matching model and store suggestions for unmatched accounts as `suggested_links`."""
        accounts = self._tables()["crm_accounts"]
        organisations = self._warehouse.snapshot()["app_organisations"]
        return suggest_links(
            self._warehouse, accounts, organisations, self._options.train_before
        )

    def stream(self) -> object:
        """Run a streaming job on files arriving in a folder: CSV extracts, JSON pages or a Parquet change feed."""
        layout, make_job = STREAMS[self._options.job]
        read_stream = _FILE_STREAMS.get(layout, partial(watch_table, table=layout))
        input_stream = read_stream(
            self._spark, self._options.input, batch_bytes=self._options.batch_bytes
        )
        job = make_job(input_stream, self._warehouse, self._tables)
        job.start(self._warehouse, self._options.every).awaitTermination()
        return self._warehouse.snapshot().report

    def audit(self) -> object:
        """Write a report on the CRM, the warehouse's tables or the change feed."""
        snapshot = self._warehouse.snapshot()
        tables = (
            ChainMap(snapshot, self._tables()) if self._options.source else snapshot
        )
        return self._save(
            AUDITS[self._options.report](tables, snapshot.marks, self._staging)
        )

    def export(self) -> object:
        """Export a warehouse table as plain Parquet."""
        return self._save(
            self._warehouse.snapshot(self._options.at)[self._options.table]
        )

    def history(self) -> object:
        """List the latest commits with their reports."""
        commits = self._warehouse.history(self._options.last)
        return [
            {"version": commit.version, "job": commit.job, "report": commit.report}
            for commit in commits
        ]

    def restore(self) -> object:
        """Restore the warehouse to an earlier commit."""
        return {"version": self._warehouse.restore(self._options.version)}

    def unused(self) -> object:
        """List superseded landing and history folders, and folders only older commits use. Nothing is deleted."""
        landing_folders = superseded_runs(self._warehouse.snapshot(), self._landing())
        return [
            *self._warehouse.unused_folders(self._options.last),
            *landing_folders,
            *list_superseded_folders(self._warehouse),
        ]

    def _tables(self) -> ParquetTables:
        if not self._options.source:
            raise SystemExit("this command needs --source")
        return ParquetTables(self._spark, self._options.source)

    def _crm(self) -> Crm:
        if not (self._options.source or "").startswith("https://"):
            return CrmTables(self._tables())
        credentials = (
            os.environ["LINKWRIGHT_CRM_CLIENT_ID"],
            os.environ["LINKWRIGHT_CRM_CLIENT_SECRET"],
        )
        return CrmService(CrmAccess(self._options.source, *credentials), self._staging)

    def _landing(self) -> Landing:
        return Landing(
            self._spark, self._options.landing or f"{self._warehouse.folder}/landing"
        )

    def _config(self) -> dict:
        return (
            json.loads(Path(self._options.config).read_text())
            if self._options.config
            else {}
        )

    def _specs(self) -> Sequence[EntitySpec]:
        builtin_specs = {spec.entity: spec for spec in ALL_ENTITIES}
        entities = self._config().get(
            "entities", [spec.entity for spec in SYNCED_ENTITIES]
        )
        return [
            (
                builtin_specs[entity]
                if isinstance(entity, str)
                else EntitySpec.from_dict(entity)
            )
            for entity in entities
        ]

    def _warehouse_specs(self) -> Sequence[EntitySpec]:
        if "database" in self._config():
            raise SystemExit(
                "this command updates only warehouse tables, but the configuration names a database"
            )
        return self._specs()

    def _runs(self) -> list[Run]:
        run_times = sorted(self._options.run_time or [get_run_cutoff()])
        return [
            Run(run_time, self._specs(), self._options.full) for run_time in run_times
        ]

    def _targets(self) -> Targets:
        db_config = self._config().get("database")
        if db_config is None:
            return WarehouseTargets()
        env_vars = {"user": "LINKWRIGHT_DB_USER", "password": "LINKWRIGHT_DB_PASSWORD"}
        credentials = {
            name: os.environ[env_var]
            for name, env_var in env_vars.items()
            if env_var in os.environ
        }
        return DatabaseTargets(
            Database(self._spark, db_config.pop("url"), credentials), **db_config
        )

    def _save(self, df: DataFrame) -> object:
        return write_with_counts(
            df, lambda observed_df: observed_df.write.parquet(self._options.out)
        )


def instant(text: str) -> datetime:
    timestamp = parse_instant(text)
    if timestamp is None:
        raise ValueError(text)
    return timestamp


_ARGUMENTS = {
    "--warehouse": {
        "required": True,
        "help": "folder of the tables, marks and commit records",
    },
    "--source": {
        "help": "folder of <table>.parquet inputs; sync and extract also take the CRM's https address"
    },
    "--landing": {
        "help": "folder for the extracts; by default `landing` in the warehouse"
    },
    "--config": {"help": "JSON file with `entities` to sync and a target `database`"},
    "--run-time": {
        "type": instant,
        "nargs": "+",
        "help": "ISO time with zone; by default now",
    },
    "--full": {"action": "store_true", "help": "reset the marks and read everything"},
    "--strict": {
        "action": "store_true",
        "help": "commit nothing unless the identity counts add up",
    },
    "--archive": {
        "action": "store_true",
        "help": "move each run's extracts to `archive` once they are applied",
    },
    "--format": {"choices": ["csv", "pages", "table"], "default": "csv"},
    "--train-before": {
        "type": instant,
        "required": True,
        "help": "later linked accounts test the model",
    },
    "--input": {"required": True, "help": "folder to watch"},
    "--every": {
        "help": "keep running at an interval such as '5 minutes'; by default stop when done"
    },
    "--batch-bytes": {
        "type": int,
        "help": "size of a batch; by default all that is waiting",
    },
    "--out": {"required": True, "help": "new folder for the Parquet result"},
    "--at": {"type": int, "help": "version of an earlier commit"},
    "--last": {"type": int, "default": 20, "help": "number of latest commits"},
    "names": {"nargs": "+", "help": "tables to clone; sync_marks becomes the marks"},
    "what": {"choices": list(_LOADERS)},
    "url": {"help": "changes are posted to <url>/<model>"},
    "job": {"choices": list(STREAMS)},
    "report": {"choices": list(AUDITS)},
    "table": {},
    "version": {"type": int},
}
_RUN_ARGUMENTS = ("--source", "--landing", "--config", "--run-time", "--full")
_COMMANDS: dict[Callable[[Commands], object], Sequence[str]] = {
    Commands.init: ("--source", "names"),
    Commands.sync: (*_RUN_ARGUMENTS, "--strict", "--archive"),
    Commands.extract: (*_RUN_ARGUMENTS, "--format"),
    Commands.apply: ("--landing", "--config", "--strict"),
    Commands.abandon: ("--landing",),
    Commands.load: ("what", "--source", "--config"),
    Commands.backfill: ("--source", "--config"),
    Commands.push: ("url", "--source", "--config"),
    Commands.mirror: ("--source", "--config"),
    Commands.tidy: ("--source",),
    Commands.suggest: ("--source", "--train-before"),
    Commands.stream: ("job", "--input", "--source", "--every", "--batch-bytes"),
    Commands.audit: ("report", "--source", "--out"),
    Commands.export: ("table", "--at", "--out"),
    Commands.history: ("--last",),
    Commands.restore: ("version",),
    Commands.unused: ("--last", "--landing"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="linkwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in ("--warehouse", *arg_names):
            subparser.add_argument(name, **_ARGUMENTS[name])
    options = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("linkwright")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    with Staging(spark) as staging:
        report = options.command(Commands(options, staging))
    print(
        json.dumps(
            report,
            indent=2,
            default=lambda value: asdict(value) if is_dataclass(value) else str(value),
        )
    )
