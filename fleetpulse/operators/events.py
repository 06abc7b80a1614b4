"""Deduplicate at-least-once bronze deliveries into one enriched silver row per event."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.clock import timestamp_literal, on_or_after
from fleetpulse.functions.measures import get_source_columns, with_measures
from fleetpulse.functions.rules import EXPECTATIONS, RULES, Rule
from fleetpulse.operators.joins import broadcast_if, skew_safe_join
from fleetpulse.operators.layout import TASK_COLUMN, repartition_by_size
from fleetpulse.operators.quality import filter_clean_rows
from fleetpulse.schemas import BRONZE, EVENT, SILVER, STREAM_SILVER
from fleetpulse.session import limit_split_size
from fleetpulse.sources.scratch import materialize, materialized

# The event id comes first because Spark sorts fastest on a high-cardinality leading column.
EVENT_KEY = ("event_id", "tenant_id")
EVENT_HASH = "_event_hash"
# Events with more deliveries than this are pre-aggregated to avoid skewing a single task.
MAX_GATHERED_DELIVERIES = 1000
# Broadcast up to this many skewed or multi-date events to avoid shuffling all other rows.
MAX_BROADCAST_EVENTS = 4_000_000


def event_hash() -> Column:
    """Return a 64-bit hash for finding candidate duplicates. It is odd only when the event id is null."""
    fallback_hash = "xxhash64(tenant_id, device_id, event_timestamp)"
    key_hash = "xxhash64(event_id, tenant_id)"
    return F.expr(f"if(event_id IS NULL, {fallback_hash} | 1, {key_hash} & -2)")


def event_hashes(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select each row's `EVENT_HASH` along with `columns`."""
    return df.select(event_hash().alias(EVENT_HASH), *columns)


def split_by_hash(df: DataFrame, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows whose `EVENT_HASH` is in `hashes` and the remaining rows."""
    hash_matches = event_hash() == F.col(EVENT_HASH)
    return tuple(
        df.join(hashes.select(EVENT_HASH), hash_matches, how)
        for how in ("semi", "anti")
    )


def deduplicate_deliveries(
    clean: DataFrame,
    columns: Collection[str] = tuple(BRONZE),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per event, with at least `columns` and a `deliveries` count.

    Keeps the latest ingest, breaking ties by the greatest row, column by column. Columns after the
    last requested one cannot affect the result, so they are neither read nor shuffled. Duplicates
    are partially aggregated before the shuffle. Rows with a null event id are all kept and skip the
    shuffle. The `within` columns extend the deduplication key.
    """
    keys = [*EVENT_KEY, *within]
    ranking = _ranking_columns(keys, columns)
    null_id_rows = clean.filter("event_id IS NULL").selectExpr(
        *keys, *ranking, "1L AS deliveries"
    )
    return _select_latest_per_key(clean, keys, ranking).unionByName(null_id_rows)


def _ranking_columns(keys: Sequence[str], columns: Collection[str]) -> list[str]:
    tie_breakers = [name for name in BRONZE if name not in (*keys, "_ingest_timestamp")]
    while tie_breakers and tie_breakers[-1] not in columns:
        tie_breakers.pop()
    return ["_ingest_timestamp", *tie_breakers]


def _select_latest_per_key(
    clean: DataFrame, keys: Sequence[str], ranking: Sequence[str]
) -> DataFrame:
    return (
        clean.filter("event_id IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr(f"max(struct({', '.join(ranking)})) AS winner"),
            F.expr("count(*) AS deliveries"),
        )
        .selectExpr(*keys, "winner.*", "deliveries")
    )


def enrich(
    events: DataFrame, now: datetime, columns: Sequence[str] = tuple(SILVER)
) -> DataFrame:
    """Project bronze rows to `columns`, deriving any requested measures."""
    timestamped = events.withColumn("_processed_timestamp", timestamp_literal(now))
    return with_measures(timestamped, columns).selectExpr(*columns)


def build_silver_events(
    bronze: DataFrame,
    now: datetime,
    columns: Sequence[str] = tuple(SILVER),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Build silver from each event's latest clean delivery. An invalid correction never replaces it."""
    return enrich(
        deduplicate_deliveries(
            filter_clean_rows(bronze, now, rules), get_source_columns(columns)
        ),
        now,
        columns,
    )


@contextmanager
def arranged_events(clean: DataFrame, now: datetime) -> Iterator[DataFrame]:
    """Yield the `build_silver_events` result for clean rows, already partitioned for writing.

    A single shuffle by date and tenant handles both deduplication and file layout. It would separate
    the deliveries of an event whose date was corrected, so a shuffle of hashes finds those events,
    and their deliveries are routed to the partition of the latest one. Heavily duplicated events are
    pre-aggregated, and only they require a third scan.
    """
    ranking = _ranking_columns(EVENT_KEY, get_source_columns(tuple(SILVER)))
    epoch_day = F.expr(f"coalesce(unix_date(date(event_timestamp)), {2**31 - 1})")
    partition = F.xxhash64(epoch_day, "tenant_id")
    with ExitStack() as stack:
        # Limit the split size because a task holds an aggregation entry for each event it reads.
        with limit_split_size(clean.sparkSession):
            stats = stack.enter_context(
                materialized(
                    _count_rows_by_target_partition(clean, partition), "event-hashes"
                )
            )
        flag_counts = (
            F.count_if(flag).alias(flag) for flag in ("is_moved", "is_heavy")
        )
        partition_stats = (
            stats.groupBy("_home")
            .agg(F.sum("rows").alias("rows"), *flag_counts)
            .collect()
        )

        def get_flagged_hashes(flag: str) -> DataFrame:
            event_count = sum(row[flag] for row in partition_stats)
            hashes = stats.filter(flag).select(EVENT_HASH, "_home")
            # The optimizer prunes a join with an empty relation, and any scan that only this join needs.
            return broadcast_if(
                event_count <= MAX_BROADCAST_EVENTS,
                hashes if event_count else hashes.limit(0),
            )

        skewed, non_skewed = split_by_hash(
            clean.select(*EVENT_KEY, *ranking), get_flagged_hashes("is_heavy")
        )
        candidates = non_skewed.unionByName(
            _select_latest_per_key(skewed, EVENT_KEY, ranking).drop("deliveries")
        )
        candidates = candidates.join(
            get_flagged_hashes("is_moved"), event_hash() == F.col(EVENT_HASH), "left"
        )
        sizes = {row["_home"]: row["rows"] for row in partition_stats}
        salt = F.when(F.isnull("event_id"), F.xxhash64(*ranking)).otherwise(
            F.xxhash64("event_id")
        )
        rank = F.row_number().over(
            Window.partitionBy(*EVENT_KEY, TASK_COLUMN).orderBy(*map(F.desc, ranking))
        )
        ranked = repartition_by_size(
            candidates, F.coalesce("_home", partition), sizes, salt
        ).withColumn("_place", rank)
        yield enrich(ranked.filter("_place = 1 OR event_id IS NULL"), now)


def _count_rows_by_target_partition(clean: DataFrame, partition: Column) -> DataFrame:
    """Count `rows` per target partition (`_home`), the partition of an event's latest delivery.

    Events that span partitions (`is_moved`) or are heavily duplicated (`is_heavy`) are listed
    individually by `EVENT_HASH`. All others are aggregated under hash 0.
    """
    has_id = f"{EVENT_HASH} % 2 = 0"
    event_stats = (
        event_hashes(clean, partition.alias("part"), "_ingest_timestamp")
        # Rows with a null event id only need counting, so they share one odd hash per partition.
        .withColumn(EVENT_HASH, F.expr(f"if({has_id}, {EVENT_HASH}, part | 1)"))
        .groupBy(EVENT_HASH)
        .agg(
            F.expr(f"{has_id} AND min(part) < max(part) AS is_moved"),
            F.expr(f"{has_id} AND count(*) > {MAX_GATHERED_DELIVERIES} AS is_heavy"),
            F.expr("coalesce(max_by(part, _ingest_timestamp), max(part)) AS _home"),
            F.expr("count(*) AS deliveries"),
        )
    )
    return (
        event_stats.withColumn(
            EVENT_HASH, F.expr(f"if(is_moved OR is_heavy, {EVENT_HASH}, 0)")
        )
        .groupBy("_home", EVENT_HASH, "is_moved", "is_heavy")
        .agg(F.expr("sum(if(is_heavy, 1, deliveries)) AS rows"))
    )


def build_silver_events_where(
    bronze: DataFrame,
    now: datetime,
    condition: str,
    columns: Sequence[str] = tuple(SILVER),
) -> DataFrame:
    """Build the silver events that match a selective condition on the bronze columns that `columns` need.

    The condition applies to the latest delivery, so it cannot simply be pushed down to bronze. An
    event can match only if one of its deliveries does, so only those events are deduplicated.
    """
    event_keys = materialize(
        bronze.filter(condition).select(*EVENT_KEY).distinct(), "event-keys"
    )
    candidates = _filter_by_event_keys(
        filter_clean_rows(bronze, now), event_keys, or_else=F.expr(condition)
    )
    return enrich(
        deduplicate_deliveries(candidates, get_source_columns(columns)).filter(
            condition
        ),
        now,
        columns,
    )


def filter_ingested_since(
    bronze: DataFrame, since: datetime, by_ingest_date: bool = False
) -> DataFrame:
    """Return the rows ingested at or after `since`.

    Parquet statistics provide no data skipping on a timestamp without a time zone. Set
    `by_ingest_date` if bronze is partitioned by `_ingest_date` to prune earlier partitions.
    """
    recent = bronze.filter(F.col("_ingest_timestamp") >= timestamp_literal(since))
    return (
        recent.filter(on_or_after("_ingest_date", since)) if by_ingest_date else recent
    )


def build_silver_events_since(
    bronze: DataFrame,
    now: datetime,
    since: datetime,
    columns: Sequence[str] = tuple(SILVER),
    rules: Sequence[Rule] = RULES,
    *,
    by_ingest_date: bool = False,
) -> DataFrame:
    """Build the silver events with an event time at or after `since`, without shuffling earlier history."""
    candidates = get_candidate_deliveries_since(
        filter_clean_rows(bronze, now, rules), since, by_ingest_date=by_ingest_date
    )
    deduplicated = deduplicate_deliveries(
        candidates, get_source_columns([*columns, "event_timestamp"])
    )
    return enrich(
        deduplicated.filter(F.col("event_timestamp") >= timestamp_literal(since)),
        now,
        columns,
    )


def get_candidate_deliveries_since(
    clean: DataFrame, since: datetime, *, by_ingest_date: bool = False
) -> DataFrame:
    """Return the clean deliveries needed to determine which events occurred at or after `since`.

    A delivery ingested before the window matters only if its event already had a delivery with an
    event time inside the window, which requires a device clock that runs ahead. A narrow scan of the
    history finds these few future-dated events. The main scan starts at their earliest ingest time.
    """
    in_window, is_recent = (
        F.col(c) >= timestamp_literal(since)
        for c in ("event_timestamp", "_ingest_timestamp")
    )
    future_dated = (
        clean.filter(in_window & ~is_recent)
        .groupBy(*EVENT_KEY)
        .agg(F.min("_ingest_timestamp").alias("sent"))
    )
    future_dated = materialize(future_dated, "events-ahead")
    min_ingest_ts = future_dated.agg(F.min("sent")).first()[0]
    candidates = filter_ingested_since(clean, min_ingest_ts or since, by_ingest_date)
    if min_ingest_ts:
        candidates = _filter_by_event_keys(
            candidates, future_dated, or_else=in_window | is_recent
        )
    return candidates


def _filter_by_event_keys(
    df: DataFrame, event_keys: DataFrame, or_else: Column
) -> DataFrame:
    """Keep the rows that match `event_keys` or satisfy `or_else`. The keys must be distinct."""
    joined = skew_safe_join(
        df, event_keys.selectExpr(*EVENT_KEY, "true AS _is_listed"), EVENT_KEY, "left"
    )
    return joined.filter(F.col("_is_listed") | or_else).drop("_is_listed")


def build_stream_events(
    bronze: DataFrame, now: datetime, columns: Sequence[str] = tuple(STREAM_SILVER)
) -> DataFrame:
    """Build streaming silver from every delivery that meets the expectations, without deduplicating."""
    return enrich(filter_clean_rows(bronze, now, EXPECTATIONS), now, columns)


def filter_newer_than_stored(
    source: DataFrame,
    stored: DataFrame,
    *,
    wins_ties: bool = False,
    anonymous: DataFrame | None = None,
) -> DataFrame:
    """Drop the silver rows of `source` for which `stored` already has the same or a later delivery.

    Set `wins_ties` if the source was selected from all deliveries with its ingest time. Otherwise ties
    are broken as in `deduplicate_deliveries`, using the columns that silver retains. All rows with a
    null event id are kept, unless `anonymous` supplies the ones to keep.
    """
    precedence = f"struct(_source_ingest_ts, {', '.join(name for name in EVENT if name in SILVER)}, error_count)"
    # A backfill can leave an event on two dates. Its source row is then kept to replace both copies.
    existing = (
        stored.join(source, [*EVENT_KEY], "left_semi")
        .groupBy(*EVENT_KEY)
        .agg(F.expr(f"max({precedence}) AS _rival"), F.expr("count(*) AS _copies"))
    )
    is_stale = (
        "_rival._source_ingest_ts > _source_ingest_ts"
        if wins_ties
        else f"_rival > {precedence}"
    )
    is_redundant = F.expr(f"{is_stale} OR _copies = 1 AND _rival = {precedence}")
    # Both sides have one row per event id, so a plain join has no skew and reuses the shuffle of `existing`.
    key_aliases = {key: f"_rival_{key}" for key in EVENT_KEY}
    on = [
        *(F.col(key) == F.col(alias) for key, alias in key_aliases.items()),
        is_redundant,
    ]
    newer = source.filter("event_id IS NOT NULL").join(
        existing.withColumnsRenamed(key_aliases), on, "left_anti"
    )
    return newer.unionByName(
        source.filter("event_id IS NULL") if anonymous is None else anonymous
    )
