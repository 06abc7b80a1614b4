"""Command-line interface: `fleetpulse COMMAND --config FILE`.

The exit code is 0 on success, 1 when a job fails, and 2 for invalid arguments or configuration.
"""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from fleetpulse import __version__
from fleetpulse.config import DEFAULTS, Config, ConfigError, load_config
from fleetpulse.functions.clock import utc_now
from fleetpulse.logs import configure_json_logging
from fleetpulse.operators.governance import filter_by_tenant
from fleetpulse.operators.lineage import DateRange, estimate_backfill
from fleetpulse.plans.backfill import LAYERS, run_backfill
from fleetpulse.plans.bronze import run_bronze
from fleetpulse.plans.chain import run_all
from fleetpulse.plans.dimension import repair_dimension, run_nightly_merges
from fleetpulse.plans.gold import audit_gold, run_gold
from fleetpulse.plans.maintenance import run_maintenance
from fleetpulse.plans.quality import replay_quarantine
from fleetpulse.plans.recovery import rebuild, restore
from fleetpulse.plans.removal import run_erasure, run_history_retention, run_retention
from fleetpulse.plans.silver import run_silver
from fleetpulse.reports import REPORTS, Reports
from fleetpulse.schemas import DEVICE_KEY, ERASURE_REQUESTS, conform, select_fields
from fleetpulse.session import build_session
from fleetpulse.sources.catalog import register_tables, register_views, build_tenants_df
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.landing import LandingZone
from fleetpulse.streaming.chain import build_flows, run_stream_all
from fleetpulse.streaming.ingest import reset_checkpoint, run_stream_ingest
from fleetpulse.streaming.live import read_landing_stream, run_live_windows
from fleetpulse.streaming.runner import run_flow_from_bronze

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CommandContext:
    """Deployment resources and parsed options for a single command invocation."""

    config: Config
    lake: Lake
    landing: LandingZone
    now: datetime
    options: Namespace

    @property
    def dates(self) -> DateRange:
        return DateRange(self.options.start, self.options.end)

    def present(self, df: DataFrame) -> None:
        """Write the full result as Parquet if `--output` is set, otherwise print the first rows."""
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(self.options.rows, truncate=False)


# A flag or positional argument name, and its keyword arguments for `add_argument`.
Option = tuple[str, dict]
COMMANDS: dict[str, tuple[Callable[[CommandContext], None], Sequence[Option]]] = {}

_TENANT_OPTION = ("--tenant", {"help": "only this tenant"})
_DATE_RANGE_OPTIONS = (
    (
        "--start",
        {
            "type": date.fromisoformat,
            "required": True,
            "help": "first date, yyyy-MM-dd",
        },
    ),
    (
        "--end",
        {"type": date.fromisoformat, "required": True, "help": "last date, included"},
    ),
)
_OUTPUT_OPTIONS = (
    ("--output", {"help": "write the whole result as Parquet to this new folder"}),
    ("--rows", {"type": int, "default": 50, "help": "rows to print without --output"}),
)


def command(name: str, *options: Option) -> Callable:
    """Register a function as a command. Its docstring is the help text."""

    def register(
        handler: Callable[[CommandContext], None],
    ) -> Callable[[CommandContext], None]:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command("bronze")
def _bronze(call: CommandContext) -> None:
    """Append newly landed files to bronze."""
    run_bronze(call.lake, call.landing, call.now, call.config.settings)


@command("silver")
def _silver(call: CommandContext) -> None:
    """Validate new bronze rows, quarantine invalid rows and upsert the rest."""
    run_silver(call.lake, call.now, call.config.settings)


@command(
    "gold", ("--full", {"action": "store_true", "help": "recompute every partition"})
)
def _gold(call: CommandContext) -> None:
    """Recompute KPIs for changed silver partitions."""
    run_gold(call.lake, call.now, call.config.settings, full=call.options.full)


@command("run-all")
def _run_all(call: CommandContext) -> None:
    """Run bronze, silver and gold, stopping at the first failure."""
    run_all(call.lake, call.landing, call.now, call.config.settings)


@command(
    "backfill",
    *_DATE_RANGE_OPTIONS,
    _TENANT_OPTION,
    ("--layers", {"nargs": "+", "choices": LAYERS, "default": LAYERS}),
    (
        "--dry-run",
        {"action": "store_true", "help": "only show what would be read and written"},
    ),
    *_OUTPUT_OPTIONS,
)
def _backfill(call: CommandContext) -> None:
    """Reprocess a range of event dates from bronze."""
    lake = call.lake
    tenant = call.options.tenant
    layers = call.options.layers
    if call.options.dry_run:
        bronze_df = filter_by_tenant(lake.bronze.read(), tenant)
        rules = call.config.settings.rules
        call.present(
            estimate_backfill(
                bronze_df, call.now, call.dates, rules, by_ingest_date=True
            )
        )
    else:
        row_count = run_backfill(
            lake,
            call.dates,
            call.now,
            call.config.settings,
            layers=layers,
            tenant=tenant,
        )
        print(f"{row_count} rows backfilled")


@command("rebuild")
def _rebuild(call: CommandContext) -> None:
    """Revalidate all of bronze against the configured rules and overwrite silver, quarantine and gold."""
    print(f"{rebuild(call.lake, call.now, call.config.settings)} rows in silver")


@command(
    "restore",
    ("version", {"type": int, "help": "a silver run from report silver_versions"}),
)
def _restore(call: CommandContext) -> None:
    """Roll back silver, quarantine and gold to a version from the last 30 days."""
    restore(call.lake, call.options.version, call.now, call.config.settings)


@command("dimension", *_DATE_RANGE_OPTIONS)
def _dimension(call: CommandContext) -> None:
    """Merge each daily batch into the device dimension, skipping days already processed."""
    run_nightly_merges(call.lake, call.dates, call.now)


@command("repair-dimension")
def _repair_dimension(call: CommandContext) -> None:
    """Rewrite invalid version histories in the device dimension."""
    repair_dimension(call.lake)


@command("replay-quarantine", *_OUTPUT_OPTIONS)
def _replay_quarantine(call: CommandContext) -> None:
    """Revalidate quarantined rows and release those that now pass."""
    revalidated_df = replay_quarantine(call.lake, call.now, call.config.settings)
    call.present(revalidated_df.filter("released"))


@command("maintain")
def _maintain(call: CommandContext) -> None:
    """Compact and cluster the tables, and record their sizes."""
    run_maintenance(call.lake, call.now, call.config.settings)


@command("retention", *_OUTPUT_OPTIONS)
def _retention(call: CommandContext) -> None:
    """Delete expired rows from bronze and quarantine."""
    tenants_df = build_tenants_df(call.lake.spark, call.config.tenants)
    call.present(run_retention(call.lake, tenants_df, call.now))


@command("expire-history", *_OUTPUT_OPTIONS)
def _expire_history(call: CommandContext) -> None:
    """Delete event dates older than one year from silver and gold."""
    call.present(run_history_retention(call.lake, call.now, call.config.settings))


@command(
    "erase",
    ("requests", {"help": "Parquet with tenant_id and device_id, null for all"}),
    *_OUTPUT_OPTIONS,
)
def _erase(call: CommandContext) -> None:
    """Erase tenants and devices from every table."""
    # Validate the schema: a missing device column would be treated as a request to erase entire tenants.
    requests_df = conform(
        call.lake.spark.read.parquet(call.options.requests),
        select_fields(ERASURE_REQUESTS, *DEVICE_KEY),
    )
    call.present(run_erasure(call.lake, requests_df))


@command(
    "stream-ingest",
    ("--tenant", {"help": "run this tenant's own lane, not the shared one"}),
)
def _stream_ingest(call: CommandContext) -> None:
    """Stream newly landed files into bronze, then stop."""
    stream_kwargs = {
        "tenant": call.options.tenant,
        "dedicated": call.config.dedicated_tenants,
    }
    run_stream_ingest(
        call.lake, call.landing, call.now, call.config.settings, **stream_kwargs
    )


@command("reset-checkpoint", ("--tenant", {"help": "reset this tenant's own lane"}))
def _reset_checkpoint(call: CommandContext) -> None:
    """Reset the streaming ingest checkpoint and catch up. The old checkpoint is retained."""
    reset_checkpoint(call.lake, call.options.tenant)
    _stream_ingest(call)


@command("stream-all")
def _stream_all(call: CommandContext) -> None:
    """Stream landed files through bronze into the append-only silver table and its KPIs."""
    config = call.config
    run_stream_all(
        call.lake, call.landing, call.now, config.settings, config.dedicated_tenants
    )


@command("stream", ("flow", {"choices": list(build_flows(DEFAULTS))}))
def _stream(call: CommandContext) -> None:
    """Run one streaming job until it has caught up with bronze."""
    run_flow_from_bronze(
        call.lake, build_flows(call.config.settings)[call.options.flow], call.now
    )


@command(
    "live", ("--every", {"help": "keep running, with a trigger such as '30 seconds'"})
)
def _live(call: CommandContext) -> None:
    """Publish five-minute KPIs directly from the landing zone as each window closes."""
    stream_df = read_landing_stream(call.landing, call.config.settings)
    run_live_windows(call.lake, stream_df, every=call.options.every)


@command(
    "report",
    ("name", {"choices": list(REPORTS), "metavar": "NAME"}),
    (
        "--days",
        {"type": int, "help": "look this many days back instead of the usual window"},
    ),
    _TENANT_OPTION,
    *_OUTPUT_OPTIONS,
)
def _report(call: CommandContext) -> None:
    """Show a dashboard or a model's scores."""
    report_context = Reports(
        call.lake, call.config, call.now, call.options.days, call.options.tenant
    )
    report = REPORTS[call.options.name]
    report_df = report.build(report_context)
    call.present(report_df if call.options.output else report.sorted(report_df))


@command(
    "sql",
    ("query", {}),
    ("--reader-group", {"help": "see only this group's tenants"}),
    *_OUTPUT_OPTIONS,
)
def _sql(call: CommandContext) -> None:
    """Run a Spark SQL query against the tables, exposed as views such as bronze, silver and ledger."""
    register_views(call.lake, call.config.tenants, call.options.reader_group)
    call.present(call.lake.spark.sql(call.options.query))


@command(
    "register-tables",
    ("--prefix", {"default": "", "help": "put this before each schema's name"}),
)
def _register_tables(call: CommandContext) -> None:
    """Register the tables in the cluster's catalog under names such as gold.tenant_sla_hourly."""
    print(*register_tables(call.lake, call.options.prefix), sep="\n")


@command("check")
def _check(call: CommandContext) -> None:
    """Fail unless bronze, silver and gold exist and gold reconciles with silver."""
    if (
        missing_tables := {"bronze", "silver", "device_health_daily"}
        - call.lake.tables().keys()
    ):
        raise RuntimeError(f"these tables do not exist: {sorted(missing_tables)}")
    if mismatch_count := audit_gold(call.lake).count():
        raise RuntimeError(
            f"gold differs from silver in {mismatch_count} partitions; see report gold_audit"
        )


def _parse_utc(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = ArgumentParser(
        "fleetpulse", description="Multi-tenant device telemetry on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--config", required=True, help="the deployment's YAML file"
        )
        subparser.add_argument(
            "--now",
            type=_parse_utc,
            help="run as of this UTC time instead of the clock",
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(run=handler)
    report_lines = (
        f"  {name:22}{report.build.__doc__}" for name, report in REPORTS.items()
    )
    subparsers.choices["report"].epilog = "\n".join(["reports:", *report_lines])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if "start" in options and options.end < options.start:
        parser.error("--end lies before --start")
    try:
        config = load_config(options.config)
    except ConfigError as error:
        parser.error(str(error))
    configure_json_logging(config.log_level)
    try:
        spark = build_session(
            f"fleetpulse {options.command}", config.master, config.spark
        )
        lake = Lake(spark, config.lake)
        landing = LandingZone(spark, config.landing)
        options.run(
            CommandContext(config, lake, landing, options.now or utc_now(), options)
        )
    except Exception as error:
        log.exception("%s failed: %s", options.command, str(error).partition("\n")[0])
        return 1
    return 0
