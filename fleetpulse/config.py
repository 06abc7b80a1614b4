"""YAML configuration for the CLI. See `conf/` for examples."""

import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import yaml

from fleetpulse.functions.rules import RULES, Rule, apply_rule_overrides
from fleetpulse.operators.quality import ViolationRateThresholds
from fleetpulse.operators.storage import SUPERSEDED_RETENTION_HOURS


class ConfigError(ValueError):
    """Raised when the configuration is invalid or cannot be read."""


@dataclass(frozen=True)
class Settings:
    """Settings that control job behavior."""

    # Whether batch ingestion adds columns for new fields. Streaming ingestion always does.
    evolve_schema: bool = False
    max_files_per_micro_batch: int = 1000
    # Whether a CRITICAL violation aborts a load before any of its data is written.
    fail_on_critical: bool = False
    quarantine_enabled: bool = True
    rate_limits: ViolationRateThresholds = ViolationRateThresholds()
    # Validation rules for the batch pipeline. Run `rebuild` after changing them.
    rules: Sequence[Rule] = RULES
    # Whether to record a change feed for silver, used by downstream consumers, time travel and `restore`.
    change_feed: bool = False
    # Whether the streaming pipeline stores dropped rows and counts them by tenant and hour.
    review_dropped_rows: bool = False
    # Whether the gold job also maintains the daily sketches used by the weekly network report.
    network_sketches: bool = False
    optimize_after_load: bool = False
    superseded_retention_hours: int = SUPERSEDED_RETENTION_HOURS


DEFAULTS = Settings()


@dataclass(frozen=True)
class Tenant:
    """A registered provider with its SLA, retention, ingestion and access settings."""

    tenant_id: str
    tenant_name: str | None = None
    sla_minutes: int | None = None
    retention_days: int | None = None
    # Whether the tenant's landing directory has a dedicated ingest stream.
    dedicated_stream: bool = False
    # Groups with read access to the tenant's rows.
    reader_groups: Sequence[str] = ()


@dataclass(frozen=True)
class Config:
    """Storage locations and runtime settings for a deployment."""

    lake: str
    landing: str
    master: str | None = None
    spark: Mapping[str, str] = field(default_factory=dict)
    settings: Settings = DEFAULTS
    tenants: Sequence[Tenant] = ()
    log_level: str = "INFO"

    @property
    def dedicated_tenants(self) -> tuple[str, ...]:
        """Ids of the tenants excluded from the shared ingest stream."""
        return tuple(
            tenant.tenant_id for tenant in self.tenants if tenant.dedicated_stream
        )


class _EnvLoader(yaml.SafeLoader):
    """YAML loader that expands `${NAME}` and `${NAME:-fallback}` environment variables in strings."""

    def expanded(self, node: yaml.ScalarNode) -> object:
        text = re.sub(
            r"\$\{(.+?)\}", lambda match: _resolve_env_placeholder(match[1]), node.value
        )
        # Parse unquoted values that expand to e.g. `false` or `500` as YAML booleans or numbers.
        if node.style is None and re.fullmatch(
            r"true|false|\d+(\.\d+)?", text, re.IGNORECASE
        ):
            return yaml.safe_load(text)
        return text


_EnvLoader.add_constructor("tag:yaml.org,2002:str", _EnvLoader.expanded)


def _resolve_env_placeholder(placeholder: str) -> str:
    name, has_fallback, fallback = placeholder.partition(":-")
    if name not in os.environ and not has_fallback:
        raise ConfigError(f"the configuration needs the environment variable {name}")
    return os.environ.get(name, fallback)


def load_config(path: str | Path) -> Config:
    """Load a configuration file, rejecting unknown keys to catch typos."""
    try:
        raw_config = dict(yaml.load(Path(path).read_text(encoding="utf-8"), _EnvLoader))
        settings = dict(raw_config.pop("settings", {}))
        thresholds = ViolationRateThresholds(**settings.pop("rate_limits", {}))
        settings["rules"] = apply_rule_overrides(dict(settings.get("rules", {})))
        tenants = tuple(Tenant(**tenant) for tenant in raw_config.pop("tenants", ()))
        config = Config(
            **raw_config,
            settings=Settings(**settings, rate_limits=thresholds),
            tenants=tenants,
        )
    except (
        AttributeError,
        KeyError,
        OSError,
        TypeError,
        ValueError,
        yaml.YAMLError,
    ) as error:
        raise ConfigError(f"{path}: {error}") from error
    if len({tenant.tenant_id for tenant in tenants}) < len(tenants):
        raise ConfigError(f"{path}: a tenant is listed twice")
    return config
