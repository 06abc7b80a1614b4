"""Data quality rules shared by the batch and streaming pipelines."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.clock import timestamp_literal_sql

# The validation time: a fixed datetime, or the name of a column with a per-row timestamp.
Now = datetime | str


class Severity(Enum):
    """Severity of a rule violation. The value is the action taken by the streaming pipeline."""

    CRITICAL = "fail"
    ERROR = "drop"
    WARN = "keep"


BLOCKING_SEVERITIES = (Severity.CRITICAL, Severity.ERROR)


@dataclass(frozen=True)
class Rule:
    """A row-level data quality check.

    `broken_when` is a Spark SQL predicate in which `{now}` is a placeholder for the validation time.
    A predicate that evaluates to null does not count as a violation.
    """

    name: str
    severity: Severity
    broken_when: str
    # Rationale for the rule, to help with triaging violations.
    description: str = ""

    def broken_sql(self, now: Now) -> str:
        """Return the violation predicate as a SQL expression that is never null."""
        now_sql = now if isinstance(now, str) else timestamp_literal_sql(now)
        return f"(({self.broken_when.replace('{now}', now_sql)}) IS TRUE)"


RULES = (
    Rule(
        "device_id_not_null",
        Severity.CRITICAL,
        "device_id IS NULL OR trim(device_id) = ''",
        "A reading without a sender cannot be traced to any home.",
    ),
    Rule(
        "tenant_id_not_null",
        Severity.CRITICAL,
        "tenant_id IS NULL",
        "Without a tenant, nobody can tell who may see the row.",
    ),
    Rule(
        "event_timestamp_not_null",
        Severity.CRITICAL,
        "event_timestamp IS NULL",
        "An undated reading fits into no hour or day.",
    ),
    Rule(
        "event_timestamp_not_future",
        Severity.ERROR,
        "event_timestamp > {now} + INTERVAL 5 MINUTES",
        "The device's clock runs ahead by more than ordinary drift.",
    ),
    Rule(
        "signal_strength_in_range",
        Severity.ERROR,
        "signal_strength_dbm NOT BETWEEN -120 AND 0",
        "No radio receives such a signal.",
    ),
    Rule(
        "throughput_non_negative",
        Severity.ERROR,
        "throughput_mbps_down < 0 OR throughput_mbps_up < 0",
        "A rate below zero is a counting error.",
    ),
    Rule(
        "connected_clients_non_negative",
        Severity.ERROR,
        "connected_clients < 0",
        "Fewer than no clients is a counting error.",
    ),
    Rule(
        "cpu_pct_in_range",
        Severity.WARN,
        "cpu_utilization_pct NOT BETWEEN 0 AND 100",
        "The processor load is no percentage, but the other readings are still of use.",
    ),
    Rule(
        "memory_pct_in_range",
        Severity.WARN,
        "memory_utilization_pct NOT BETWEEN 0 AND 100",
        "The memory use is no percentage, but the other readings are still of use.",
    ),
)
RULE_BY_NAME = {rule.name: rule for rule in RULES}

# The streaming pipeline allows whitespace-only device ids and negative client counts, and it also
# counts null event ids.
EXPECTATIONS = (
    replace(
        RULE_BY_NAME["device_id_not_null"],
        broken_when="device_id IS NULL OR device_id = ''",
    ),
    *(
        r
        for r in RULES
        if r.name not in ("device_id_not_null", "connected_clients_non_negative")
    ),
    Rule("valid_event_id", Severity.WARN, "event_id IS NULL"),
)


def apply_rule_overrides(
    overrides: Mapping[str, Mapping[str, str]],
) -> tuple[Rule, ...]:
    """Return `RULES` with field overrides applied by rule name. An unknown name adds a new rule."""
    rules = dict(RULE_BY_NAME)
    for name, fields in overrides.items():
        fields = {
            key: Severity[value] if key == "severity" else value
            for key, value in fields.items()
        }
        rules[name] = (
            replace(rules[name], **fields) if name in rules else Rule(name, **fields)
        )
    return tuple(rules.values())


def filter_by_severity(rules: Iterable[Rule], *severities: Severity) -> list[Rule]:
    """Return the rules with any of the given severities, preserving order."""
    return [rule for rule in rules if rule.severity in severities]


def violates_any(rules: Iterable[Rule], now: Now) -> Column:
    """Return a non-null boolean column that is true if the row violates any rule."""
    return F.expr(" OR ".join(rule.broken_sql(now) for rule in rules) or "false")


def violated_rule_names(rules: Iterable[Rule], now: Now) -> Column:
    """Return the comma-separated names of the rules that the row violates."""
    names = [
        F.expr(f"if({rule.broken_sql(now)}, '{rule.name}', NULL)") for rule in rules
    ]
    return F.concat_ws(",", *names)


def violation_counts(rules: Iterable[Rule], now: Now) -> list[Column]:
    """Return one aggregate per rule that counts violating rows, aliased to the rule name."""
    return [
        F.expr(f"count_if({rule.broken_sql(now)}) AS `{rule.name}`") for rule in rules
    ]
