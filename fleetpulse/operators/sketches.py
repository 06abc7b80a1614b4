"""Daily summaries of bounded size, from which longer periods follow without rereading events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.clock import week_start
from fleetpulse.operators.kpis import THROUGHPUT_PERCENTILES
from fleetpulse.schemas import DEVICE_KEY

EVENT_COLUMNS = (*DEVICE_KEY, "event_date", "throughput_mbps_down")
# HyperLogLog with 2^14 registers: at most 16 KB, standard error 0.8 percent.
HLL_LOG_REGISTERS = 14
# KLL quantile sketch (Karnin, Lang and Liberty, 2016): about 25 KB, rank error 0.3 percent.
KLL_K = 1024


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Per tenant and day: the event count, and sketches of its devices and its throughput."""
    # The sketch would skip NaN, which everywhere else sorts above all numbers.
    throughput = F.expr("nanvl(throughput_mbps_down, double('inf'))")
    return events.groupBy("tenant_id", "event_date").agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg("device_id", HLL_LOG_REGISTERS).alias("device_sketch"),
        F.kll_sketch_agg_double(throughput, KLL_K).alias("throughput_sketch"),
    )


def network_performance_weekly(sketches: DataFrame) -> DataFrame:
    """Approximate distinct devices and throughput percentiles per tenant and week from Monday."""
    estimates = {
        name: F.when(
            F.kll_sketch_get_n_double("throughput") > 0,
            F.kll_sketch_get_quantile_double("throughput", F.lit(fraction)),
        )
        for name, fraction in THROUGHPUT_PERCENTILES.items()
    }
    return (
        sketches.groupBy("tenant_id", week_start("event_date").alias("week_start"))
        .agg(
            F.count("*").cast("int").alias("active_days"),
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("device_sketch")).alias(
                "approx_devices"
            ),
            F.kll_merge_agg_double("throughput_sketch", KLL_K).alias("throughput"),
        )
        .withColumns(estimates)
        .drop("throughput")
    )
