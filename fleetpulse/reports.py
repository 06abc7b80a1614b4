"""Dashboard reports and model scores for a live lake. Each reads only the date partitions it needs."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import Config
from fleetpulse.functions.clock import timestamp_literal
from fleetpulse.models import anomaly, reboot_risk, segments, throughput
from fleetpulse.operators import (
    dimension,
    firmware,
    incidents,
    kpis,
    ledger,
    lineage,
    monitoring,
    quality,
    sketches,
    storage,
)
from fleetpulse.operators.events import build_silver_events
from fleetpulse.operators.governance import filter_by_tenant
from fleetpulse.plans.gold import audit_gold
from fleetpulse.plans.maintenance import list_data_files
from fleetpulse.sources.catalog import build_tenants_df
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.table import Table

DAY, WEEK, MONTH = 1, 7, 30


@dataclass(frozen=True)
class Report:
    """A `Reports` method and its sort columns. A `-` prefix sorts a column in descending order."""

    build: Callable[["Reports"], DataFrame]
    order: tuple[str, ...]

    def sorted(self, df: DataFrame) -> DataFrame:
        """Order `df` by the report's sort columns, if any."""
        sort_columns = [
            F.desc(name[1:]) if name.startswith("-") else F.asc(name)
            for name in self.order
        ]
        return df.orderBy(*sort_columns) if sort_columns else df


REPORTS: dict[str, Report] = {}


def report(*order: str) -> Callable:
    """Register a method in `REPORTS` under its name."""

    def register(method: Callable) -> Callable:
        REPORTS[method.__name__] = Report(method, order)
        return method

    return register


@dataclass(frozen=True)
class Reports:
    """Reports on a lake. `days` overrides each report's default lookback window; `tenant` filters to one tenant."""

    lake: Lake
    config: Config
    now: datetime
    days: int | None = None
    tenant: str | None = None

    # ---- Bronze

    @report("tenant_id")
    def freshness(self) -> DataFrame:
        """Return the volume and time range of each tenant's data ingested in the last day."""
        return monitoring.freshness(self._ingested(self.lake.bronze, DAY))

    @report("-p95_lag_sec")
    def ingest_lag(self) -> DataFrame:
        """Compute event-to-bronze latency for rows ingested in the last day."""
        return monitoring.ingest_lag(self._ingested(self.lake.bronze, DAY))

    @report("-gap_start")
    def ingest_gaps(self) -> DataFrame:
        """Detect long gaps in each tenant's bronze ingestion over the last week."""
        return monitoring.detect_ingest_gaps(
            self._ingested(self.lake.bronze, WEEK), self.now
        )

    @report("-event_count")
    def tenant_share(self) -> DataFrame:
        """Compute each tenant's share of the rows ingested in the last hour."""
        in_last_hour = F.col("_ingest_timestamp") > timestamp_literal(
            self.now - timedelta(hours=1)
        )
        return monitoring.tenant_share(
            self._ingested(self.lake.bronze, DAY).filter(in_last_hour)
        )

    @report("within_sla", "tenant_id")
    def freshness_sla(self) -> DataFrame:
        """Check whether each registered tenant's data meets its freshness SLA."""
        tenants = filter_by_tenant(
            build_tenants_df(self.lake.spark, self.config.tenants), self.tenant
        )
        return monitoring.freshness_sla(
            self._whole(self.lake.silver), tenants, self.now
        )

    @report("-_ingest_timestamp")
    def ingest_errors(self) -> DataFrame:
        """Return the malformed input lines from the last day."""
        return self._ingested(self.lake.ingest_errors, DAY)

    # ---- Quality

    @report()
    def quality_preview(self) -> DataFrame:
        """Estimate how many of the last day's rows the silver job will quarantine."""
        return quality.preview_quarantine(
            self._ingested(self.lake.bronze, DAY), self.now
        )

    @report("-violations")
    def rule_metrics(self) -> DataFrame:
        """Count violations per rule for rows ingested in the last day."""
        return quality.rule_metrics(
            self._ingested(self.lake.bronze, DAY), self.now, self.config.settings.rules
        )

    @report("passed", "-_ingest_date")
    def violation_rates(self) -> DataFrame:
        """Check each tenant's daily violation rates against the configured thresholds."""
        bronze = self._dated(self.lake.bronze, WEEK)
        return quality.evaluate_rate_thresholds(
            bronze, self.now, self.config.settings.rate_limits
        )

    @report("-violations")
    def violation_hotspots(self) -> DataFrame:
        """Break down the last week's violations by device model and firmware version."""
        return quality.find_violation_hotspots(
            self._ingested(self.lake.bronze, WEEK), self.now
        )

    @report("quarantine_date", "tenant_id")
    def quarantine_trend(self) -> DataFrame:
        """Count quarantined rows per day and tenant."""
        return quality.quarantine_trend(self._ingested(self.lake.quarantine, WEEK))

    @report("rule_rank")
    def top_violated_rules(self) -> DataFrame:
        """Rank rules by the number of rows they quarantined in the last week."""
        return quality.rank_violated_rules(self._ingested(self.lake.quarantine, WEEK))

    @report("-quarantine_pct")
    def quarantine_share(self) -> DataFrame:
        """Compute each tenant's quarantine rate over the last week."""
        return quality.quarantine_share(
            self._ingested(self.lake.bronze, WEEK), self.now
        )

    @report("-dropped_rows")
    def expectation_gap(self) -> DataFrame:
        """Summarize the last day's expectation failures that exclude rows from streaming silver."""
        return quality.summarize_expectation_failures(
            self._ingested(self.lake.bronze, DAY), self.now
        )

    @report("-ingest_hour", "tenant_id", "expectation")
    def dropped_rows(self) -> DataFrame:
        """Summarize rows dropped by the stream in the last week, per tenant, hour and expectation."""
        return quality.summarize_dropped_rows(self._dated(self.lake.drop_counts, WEEK))

    @report("-late_rows")
    def late_arrivals(self) -> DataFrame:
        """Return the event dates that have late-arriving rows and received data in the last week."""
        late_dates = lineage.late_arrivals(self._whole(self.lake.bronze), self.now)
        return late_dates.filter(
            F.col("last_ingest") >= timestamp_literal(self._since(WEEK))
        )

    @report("_ingest_date", "tenant_id")
    def reconciliation(self) -> DataFrame:
        """Reconcile the last week's bronze rows by processing outcome."""
        return lineage.reconcile(self._dated(self.lake.bronze, WEEK), self.now)

    # ---- Devices

    @report("event_date", "tenant_id")
    def device_coverage(self) -> DataFrame:
        """Summarize the devices that appeared or went missing from day to day."""
        date_range = lineage.DateRange(self._since(WEEK).date(), self.now.date())
        return monitoring.device_coverage(
            self._dated(self.lake.silver, WEEK, lead_in=1), date_range
        )

    @report("-last_seen")
    def silent_devices(self) -> DataFrame:
        """Find devices that sent events in the last month but have since stopped reporting."""
        return monitoring.find_silent_devices(
            self._dated(self.lake.silver, MONTH), self.now
        )

    @report("tenant_id", "signal_quality_bucket")
    def signal_distribution(self) -> DataFrame:
        """Break down the last week's events by signal quality."""
        return monitoring.signal_distribution(self._dated(self.lake.silver, WEEK))

    @report("-week_start", "avg_health_score")
    def weekly_health(self) -> DataFrame:
        """Aggregate health metrics per device and week over the last month."""
        return kpis.device_health_weekly(self._whole_weeks(self.lake.silver))

    @report("tenant_id", "device_rank")
    def worst_devices(self) -> DataFrame:
        """Rank each tenant's least healthy devices over the last week."""
        return monitoring.worst_devices(
            self._dated(self.lake.device_health_daily, WEEK)
        )

    @report("tenant_id", "code_rank")
    def error_codes(self) -> DataFrame:
        """Rank error codes by the number of devices affected in the last week."""
        columns = ["tenant_id", "device_id", "error_codes"]
        events = build_silver_events(
            self._dated(self.lake.bronze, WEEK), self.now, columns
        )
        return monitoring.top_error_codes(events)

    @report("-reboot_count")
    def reboot_storms(self) -> DataFrame:
        """Detect devices that rebooted repeatedly on a single day in the last month."""
        return monitoring.detect_reboot_storms(
            self._dated(self.lake.device_health_daily, MONTH)
        )

    @report("-group_size", "tenant_id", "group_id")
    def co_reboot_groups(self) -> DataFrame:
        """Find groups of devices that rebooted together in the last week."""
        return incidents.find_co_reboot_groups(
            self._dated(self.lake.reboot_events, WEEK)
        )

    @report("-noticed_at")
    def unflagged_restarts(self) -> DataFrame:
        """Use uptime readings to detect restarts in the last week that had no reboot flag."""
        bronze = self._dated(self.lake.bronze, WEEK)
        return incidents.detect_unflagged_restarts(
            build_silver_events(bronze, self.now, incidents.UPTIME_COLUMNS)
        )

    @report("-episode_end")
    def degraded_episodes(self) -> DataFrame:
        """Return the stream's episodes of unhealthy readings that ended yesterday or later."""
        episodes = self._whole(self.lake.degraded_runs)
        return incidents.filter_reportable_episodes(
            episodes.filter(F.col("end_date") >= self._since(DAY).date().isoformat())
        )

    # ---- Firmware

    @report("-reboot_count")
    def firmware_reboots(self) -> DataFrame:
        """Compute reboot rates per firmware version over the last month."""
        return firmware.compute_reboot_rates(self._dated(self.lake.silver, MONTH))

    @report("-snapshot_date", "tenant_id", "-device_count")
    def firmware_rollout(self) -> DataFrame:
        """Return start-of-day snapshots of each tenant's firmware distribution over the last month."""
        date_range = lineage.DateRange(self._since(MONTH).date(), self.now.date())
        return firmware.compute_rollout(self._dimension(), date_range)

    @report("-change_count")
    def firmware_impact(self) -> DataFrame:
        """Compare health and reboots before and after the last month's firmware changes."""
        events = self._dated(
            self.lake.silver, MONTH, lead_in=firmware.IMPACT_HOURS // 24
        )
        return firmware.compute_change_impact(
            events, self._dimension(), since=self._since(MONTH)
        )

    @report("avg_health_score")
    def health_by_attributes(self) -> DataFrame:
        """Aggregate the last week's health metrics by model, firmware and region as of event time."""
        return dimension.health_by_attributes(
            self._dated(self.lake.silver, WEEK), self._dimension()
        )

    # ---- Service level

    @report("tenant_id", "row_no")
    def service_level(self) -> DataFrame:
        """Return the hourly percentage of healthy devices over the last month."""
        return monitoring.number_sla_hours(
            self._dated(self.lake.tenant_sla_hourly, MONTH)
        )

    @report("-breach_hours")
    def sla_breaches(self) -> DataFrame:
        """Detect consecutive hours in the last month when most of a tenant's devices were unhealthy."""
        return monitoring.detect_sla_breaches(
            self._dated(self.lake.tenant_sla_hourly, MONTH)
        )

    @report("tenant_id")
    def throughput_p95(self) -> DataFrame:
        """Compute the 95th percentile of download throughput over the last day."""
        is_recent = F.col("event_timestamp") >= timestamp_literal(self._since(DAY))
        return kpis.throughput_p95(self._dated(self.lake.silver, DAY).filter(is_recent))

    @report("tenant_id", "event_date")
    def throughput_trend(self) -> DataFrame:
        """Return daily throughput percentiles and signal strength over the last month."""
        return self._dated(self.lake.network_performance_daily, MONTH)

    @report("tenant_id", "week_start")
    def weekly_network(self) -> DataFrame:
        """Estimate weekly device counts and throughput percentiles from the daily sketches."""
        return sketches.network_performance_weekly(
            self._whole_weeks(self.lake.network_sketches)
        )

    @report("baseline_ratio")
    def throughput_drops(self) -> DataFrame:
        """Detect device-days in the last week with throughput far below their trailing seven-day baseline."""
        device_days = monitoring.detect_throughput_drops(
            self._dated(self.lake.device_health_daily, WEEK, WEEK)
        )
        return device_days.filter("is_drop").filter(
            F.col("event_date") >= self._since(WEEK).date().isoformat()
        )

    # ---- Models

    @report("-anomaly_score")
    def anomalies(self) -> DataFrame:
        """Compute an anomaly score for each device-day in the last week, relative to its tenant."""
        device_days = self._whole(self.lake.device_health_daily)
        return anomaly.anomaly_scores(device_days, self._since(WEEK).date())

    @report("-risk")
    def reboot_risk(self) -> DataFrame:
        """Predict the probability of a next-day reboot for each device-day since yesterday."""
        device_days = self._whole(self.lake.device_health_daily)
        return reboot_risk.predict_reboot_risk(device_days, self._since(DAY).date())

    @report("-event_timestamp")
    def expected_throughput(self) -> DataFrame:
        """Compare predicted and measured download throughput for the last day's events."""
        bronze = self._whole(self.lake.bronze)
        events = build_silver_events(bronze, self.now, throughput.EVENT_COLUMNS)
        return throughput.predict_throughput(events, self._since(DAY))

    @report("segment", "distance")
    def segments(self) -> DataFrame:
        """Cluster devices into customer experience segments using the last month's readings."""
        return segments.segment_devices(self._dated(self.lake.silver, MONTH))

    # ---- Operations

    @report("layer", "tenant_id")
    def run_health(self) -> DataFrame:
        """Summarize failed runs, stuck runs and stale layers."""
        return ledger.run_health(
            filter_by_tenant(self.lake.ledger.read(), self.tenant), self.now
        )

    @report("-ingest_date", "-p95_lag_sec")
    def silver_lag(self) -> DataFrame:
        """Compute bronze-to-silver latency for events ingested in the last week."""
        window_start = datetime.combine(self._since(WEEK).date(), time())
        events = self._whole(self.lake.silver).filter(
            F.col("_source_ingest_ts") >= timestamp_literal(window_start)
        )
        return monitoring.silver_lag(events)

    @report("-version")
    def silver_versions(self) -> DataFrame:
        """Return silver's version history. `restore` accepts versions written by the silver job."""
        return self.lake.silver_versions.read().filter("is_applied").drop("is_applied")

    @report("table_name", "event_date", "tenant_id")
    def gold_audit(self) -> DataFrame:
        """Find the partitions where gold is inconsistent with silver."""
        return filter_by_tenant(audit_gold(self.lake), self.tenant)

    @report("tenant_id", "device_id")
    def dimension_audit(self) -> DataFrame:
        """Find devices with an invalid version history in the device dimension."""
        return dimension.audit(self._dimension())

    @report("-files_saved")
    def compaction_plan(self) -> DataFrame:
        """Find the partitions that are candidates for compaction."""
        return storage.find_compaction_candidates(
            filter_by_tenant(list_data_files(self.lake), self.tenant)
        )

    @report("removed_at")
    def reclaimable_files(self) -> DataFrame:
        """Find superseded files that are past their retention period and can be deleted."""
        listing = filter_by_tenant(list_data_files(self.lake), self.tenant)
        return storage.find_reclaimable_files(
            listing, self.now, self.config.settings.superseded_retention_hours
        )

    # ---- Inputs

    def _since(self, default_days: int) -> datetime:
        return self.now - timedelta(default_days if self.days is None else self.days)

    def _whole(self, table: Table) -> DataFrame:
        return filter_by_tenant(table.read(), self.tenant)

    def _dated(self, table: Table, default_days: int, lead_in: int = 0) -> DataFrame:
        """Read a table's date partitions, starting `lead_in` days before the lookback window."""
        start_date = self._since(default_days).date() - timedelta(lead_in)
        return filter_by_tenant(table.read_from(start_date.isoformat()), self.tenant)

    def _ingested(self, table: Table, default_days: int) -> DataFrame:
        is_recent = F.col("_ingest_timestamp") >= timestamp_literal(
            self._since(default_days)
        )
        return self._dated(table, default_days).filter(is_recent)

    def _whole_weeks(self, table: Table) -> DataFrame:
        return self._dated(table, MONTH, lead_in=self._since(MONTH).weekday())

    def _dimension(self) -> DataFrame:
        return self._whole(self.lake.device_dim)
