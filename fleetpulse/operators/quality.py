"""Validate bronze rows against data quality rules and build reports from the results."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.clock import to_date_string, timestamp_literal
from fleetpulse.functions.rules import (
    BLOCKING_SEVERITIES,
    EXPECTATIONS,
    RULE_BY_NAME,
    RULES,
    Now,
    Rule,
    Severity,
    violates_any,
    violated_rule_names,
    filter_by_severity,
    violation_counts,
)
from fleetpulse.functions.stats import percent


@dataclass(frozen=True)
class ViolationRateThresholds:
    """Maximum fraction of a tenant's daily rows allowed to violate each monitored rule."""

    null_device_rate: float = 0.01
    invalid_signal_rate: float = 0.05
    future_timestamp_rate: float = 0.0


_MONITORED_RULES = {
    "null_device_rate": "device_id_not_null",
    "invalid_signal_rate": "signal_strength_in_range",
    "future_timestamp_rate": "event_timestamp_not_future",
}


def _violates_rule(rule_name: str, now: Now) -> Column:
    return violates_any([RULE_BY_NAME[rule_name]], now)


def is_clean(now: Now, rules: Sequence[Rule] = RULES) -> Column:
    """Return a predicate that is true if the row violates no CRITICAL or ERROR rule. Never null."""
    return ~violates_any(filter_by_severity(rules, *BLOCKING_SEVERITIES), now)


def with_rule_results(
    df: DataFrame, now: Now, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add comma-separated `failed_rules` and `warned_rules` columns and an `is_clean` flag."""
    return df.withColumns(
        {
            "failed_rules": violated_rule_names(
                filter_by_severity(rules, *BLOCKING_SEVERITIES), now
            ),
            "warned_rules": violated_rule_names(
                filter_by_severity(rules, Severity.WARN), now
            ),
            "is_clean": is_clean(now, rules),
        }
    )


def filter_clean_rows(
    df: DataFrame, now: Now, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the rows that pass all blocking rules, unchanged."""
    return df.filter(is_clean(now, rules))


def quarantined_rows(
    df: DataFrame, now: Now, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return rows that fail a blocking rule, adding the `_dq_failed_rules` array and `_quarantined_at`."""
    return df.filter(~is_clean(now, rules)).withColumns(
        {
            "_dq_failed_rules": F.split(
                violated_rule_names(
                    filter_by_severity(rules, *BLOCKING_SEVERITIES), now
                ),
                ",",
            ),
            "_quarantined_at": (
                F.col(now) if isinstance(now, str) else timestamp_literal(now)
            ),
        }
    )


def quality_aggregates(now: Now, rules: Sequence[Rule] = RULES) -> list[Column]:
    """Return aggregate expressions for single-pass quality metrics: three totals and a count per rule.

    `critical_failures` sums violations, so a row counts once for each CRITICAL rule it violates.
    """
    critical_count_exprs = [
        f"count_if({rule.broken_sql(now)})"
        for rule in filter_by_severity(rules, Severity.CRITICAL)
    ]
    return [
        F.count("*").alias("total_rows"),
        F.count_if(is_clean(now, rules)).alias("passed_rows"),
        F.expr(" + ".join(critical_count_exprs) or "0L").alias("critical_failures"),
        *violation_counts(rules, now),
    ]


def _unpivot_rule_counts(rules: Sequence[Rule]) -> Column:
    """Unpivot the per-rule counts of `quality_aggregates` into (rule_name, severity, policy, violations)."""
    structs_sql = ", ".join(
        f"struct('{rule.name}' AS rule_name, '{rule.severity.name}' AS severity, "
        f"'{rule.severity.value}' AS policy, `{rule.name}` AS violations)"
        for rule in rules
    )
    return F.expr(f"inline(array({structs_sql}))")


def rule_metrics(df: DataFrame, now: Now, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per rule with its violation count and the totals for the load."""
    return (
        df.agg(*quality_aggregates(now, rules))
        .select("*", _unpivot_rule_counts(rules))
        .selectExpr(
            "rule_name",
            "severity",
            "violations",
            "total_rows",
            "passed_rows",
            "total_rows - passed_rows AS quarantined_rows",
            "critical_failures",
        )
    )


def expectation_counts(
    df: DataFrame, now: Now, rules: Sequence[Rule] = EXPECTATIONS
) -> DataFrame:
    """Return one row per streaming expectation with its policy and passed and failed row counts."""
    return (
        df.agg(*quality_aggregates(now, rules))
        .select("total_rows", _unpivot_rule_counts(rules))
        .selectExpr(
            "rule_name AS expectation",
            "policy",
            "total_rows - violations AS passed_rows",
            "violations AS failed_rows",
        )
    )


def evaluate_batch_gate(
    bronze_df: DataFrame, now: Now, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Check each ingest batch against the strict quality gate, which allows no CRITICAL violations."""
    violated_rule_cols = [
        F.when(F.col(r.name) > 0, r.name)
        for r in filter_by_severity(rules, Severity.CRITICAL)
    ]
    return (
        bronze_df.groupBy("_ingest_timestamp")
        .agg(*quality_aggregates(now, rules))
        .select(
            "_ingest_timestamp",
            "total_rows",
            "critical_failures",
            F.concat_ws(",", *violated_rule_cols).alias("critical_rules"),
            F.expr("critical_failures = 0 AS passed"),
            F.expr("if(critical_failures = 0, passed_rows, 0) AS released_rows"),
        )
    )


def evaluate_rate_thresholds(
    bronze_df: DataFrame,
    now: Now,
    thresholds: ViolationRateThresholds = ViolationRateThresholds(),
) -> DataFrame:
    """Compute the monitored violation rates and count threshold breaches per ingest date and tenant."""
    rate_cols = [
        (F.count_if(_violates_rule(rule_name, now)) / F.count("*")).alias(metric)
        for metric, rule_name in _MONITORED_RULES.items()
    ]
    breach_count = sum(
        (F.col(metric) > threshold).cast("int")
        for metric, threshold in asdict(thresholds).items()
    )
    return (
        bronze_df.groupBy("_ingest_date", "tenant_id")
        .agg(F.count("*").alias("total_rows"), *rate_cols)
        .withColumns({"breached_limits": breach_count, "passed": breach_count == 0})
    )


def preview_quarantine(bronze_df: DataFrame, now: datetime) -> DataFrame:
    """Return one row of counts for the four most common quarantine reasons, before the silver job runs."""
    return bronze_df.agg(
        F.count_if(F.col("device_id").isNull()).alias("null_device_id"),
        F.count_if(_violates_rule("event_timestamp_not_future", now)).alias(
            "future_timestamp"
        ),
        F.count_if(_violates_rule("signal_strength_in_range", now)).alias(
            "signal_out_of_range"
        ),
        F.count_if(F.col("throughput_mbps_down") < 0).alias("negative_throughput"),
    )


def find_violation_hotspots(
    bronze_df: DataFrame, now: Now, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count violations per model, firmware and rule, with the lift over the fleet-wide violation rate."""
    group_counts_df = bronze_df.groupBy("device_model", "firmware_version").agg(
        F.count("*").alias("group_rows"), *violation_counts(rules, now)
    )
    rate_entries_sql = ", ".join(
        f"'{rule.name}', sum(`{rule.name}`) / sum(group_rows)" for rule in rules
    )
    fleet_rates = group_counts_df.selectExpr(f"map({rate_entries_sql})").scalar()
    return (
        group_counts_df.select(
            "device_model",
            "firmware_version",
            "group_rows",
            _unpivot_rule_counts(rules),
        )
        .filter("violations > 0")
        .withColumns(
            {"violation_rate": F.expr("violations / group_rows"), "fleet": fleet_rates}
        )
        .selectExpr(
            "device_model",
            "firmware_version",
            "rule_name",
            "group_rows",
            "violations",
            "violation_rate",
            "violation_rate / fleet[rule_name] AS lift",
        )
    )


def quarantine_trend(
    quarantine_df: DataFrame, time_col: str = "_quarantined_at"
) -> DataFrame:
    """Count quarantined rows per tenant and date of `time_col`."""
    return quarantine_df.groupBy(
        to_date_string(time_col).alias("quarantine_date"), "tenant_id"
    ).agg(F.count("*").alias("quarantined_rows"))


def rank_violated_rules(quarantine_df: DataFrame) -> DataFrame:
    """Rank rules by quarantined row count. The unpartitioned window holds only one row per rule."""
    rank_window = Window.orderBy(F.desc("violations"), "rule_name")
    return (
        quarantine_df.select(F.explode("_dq_failed_rules").alias("rule_name"))
        .groupBy("rule_name")
        .agg(F.count("*").alias("violations"))
        .withColumn("rule_rank", F.row_number().over(rank_window))
    )


def quarantine_share(bronze_df: DataFrame, now: Now) -> DataFrame:
    """Compute the percentage of quarantined rows for each tenant that has silver events."""
    silver_count = F.expr(
        "count(DISTINCT if(clean, event_id, NULL)) + count_if(clean AND event_id IS NULL)"
    )
    quarantine_pct = percent(
        "quarantined_rows", F.expr("silver_rows + quarantined_rows")
    )
    return (
        bronze_df.withColumn("clean", is_clean(now))
        .groupBy("tenant_id")
        .agg(
            silver_count.alias("silver_rows"),
            F.expr("count_if(NOT clean) AS quarantined_rows"),
        )
        .filter("silver_rows > 0")
        .withColumn("quarantine_pct", F.round(quarantine_pct, 3))
    )


def summarize_expectation_failures(bronze_df: DataFrame, now: Now) -> DataFrame:
    """Reconcile the streaming silver table's input and output row counts per tenant, by failure reason."""
    has_critical = violates_any(
        filter_by_severity(EXPECTATIONS, Severity.CRITICAL), now
    )
    has_error = violates_any(filter_by_severity(EXPECTATIONS, Severity.ERROR), now)
    drop_reasons = {
        "dropped_future": "event_timestamp_not_future",
        "dropped_signal": "signal_strength_in_range",
        "dropped_throughput": "throughput_non_negative",
    }
    return bronze_df.groupBy("tenant_id").agg(
        F.count("*").alias("input_rows"),
        F.count_if(has_critical).alias("critical_rows"),
        F.count_if(~has_critical & has_error).alias("dropped_rows"),
        F.count_if(~has_critical & ~has_error).alias("output_rows"),
        *(
            F.count_if(~has_critical & _violates_rule(rule, now)).alias(name)
            for name, rule in drop_reasons.items()
        ),
    )


def dropped_rows(bronze_df: DataFrame, now: Now) -> DataFrame:
    """Return the non-critical rows that the streaming pipeline drops, with their failed expectations."""
    non_critical_df = filter_clean_rows(
        bronze_df, now, filter_by_severity(EXPECTATIONS, Severity.CRITICAL)
    )
    return quarantined_rows(non_critical_df, now, EXPECTATIONS)


def drop_counts(bronze_df: DataFrame, now: Now) -> DataFrame:
    """Count `rows` per tenant, ingest hour and streaming validation result. Additive across batches."""
    hour_sql = "CAST(date(_ingest_timestamp) AS timestamp_ntz) + make_dt_interval(0, hour(_ingest_timestamp))"
    return bronze_df.groupBy(
        "tenant_id",
        "_ingest_date",
        F.expr(hour_sql).alias("ingest_hour"),
        violates_any(filter_by_severity(EXPECTATIONS, Severity.CRITICAL), now).alias(
            "is_critical"
        ),
        violated_rule_names(
            filter_by_severity(EXPECTATIONS, Severity.ERROR), now
        ).alias("failed_rules"),
    ).agg(F.count("*").alias("rows"))


def summarize_dropped_rows(counts_df: DataFrame) -> DataFrame:
    """Aggregate `drop_counts` into dropped rows per tenant, hour and expectation, with hourly totals."""

    def sum_non_critical_sql(condition: str) -> str:
        return f"sum(if(NOT is_critical AND {condition}, rows, 0))"

    failure_entries = (
        f"'{rule.name}', "
        + sum_non_critical_sql(f"find_in_set('{rule.name}', failed_rules) > 0")
        for rule in filter_by_severity(EXPECTATIONS, Severity.ERROR)
    )
    total_exprs = {
        "input_rows": "sum(rows)",
        "output_rows": sum_non_critical_sql("failed_rules = ''"),
        "review_rows": sum_non_critical_sql("failed_rules != ''"),
    }
    return (
        counts_df.groupBy("tenant_id", "ingest_hour")
        .agg(
            F.expr(f"map({', '.join(failure_entries)}) AS failures"),
            *(F.expr(expr).alias(name) for name, expr in total_exprs.items()),
        )
        .select(
            "tenant_id",
            "ingest_hour",
            F.explode("failures").alias("expectation", "failed_rows"),
            *total_exprs,
        )
        .filter("failed_rows > 0")
    )
