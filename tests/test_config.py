"""Test config file loading and validation."""

from pathlib import Path

import pytest

from fleetpulse.config import ConfigError, load_config

EXAMPLE_CONFIG_DIR = Path(__file__).parent.parent / "conf"


def load(tmp_path, text: str):
    (tmp_path / "config.yaml").write_text(text)
    return load_config(tmp_path / "config.yaml")


def test_resolves_placeholders_from_environment_or_defaults(tmp_path, monkeypatch):
    monkeypatch.setenv("LAKE_ROOT", "/data: #1")
    monkeypatch.setenv("STRICT", "false")
    config = load(
        tmp_path,
        "lake: ${LAKE_ROOT:-/unused}/lake\n"
        "landing: ${NOT_SET_ANYWHERE:-/in}\n"
        "settings:\n  fail_on_critical: ${STRICT}\n"
        "tenants: [{tenant_id: '007', dedicated_stream: true}, {tenant_id: south}]",
    )
    assert (config.lake, config.landing) == ("/data: #1/lake", "/in")
    assert config.settings.fail_on_critical is False
    assert config.dedicated_tenants == ("007",)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("lake: ${NOT_SET_ANYWHERE}\nlanding: b", "NOT_SET_ANYWHERE"),
        ("lake: a", "landing"),
        ("lake: a\nlanding: b\nsettings: {fail_on_critcal: true}", "fail_on_critcal"),
        ("lake: a\nlanding: b\ntenants: [{tenant_id: t}, {tenant_id: t}]", "twice"),
        (
            "lake: a\nlanding: b\nsettings: {rules: {cpu_pct_in_range: {severity: FATAL}}}",
            "FATAL",
        ),
        (
            "lake: a\nlanding: b\nsettings: {rules: {cpu_in_range: {severity: ERROR}}}",
            "broken_when",
        ),
        ("lake: [", "config.yaml"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, text, complaint):
    with pytest.raises(ConfigError, match=complaint):
        load(tmp_path, text)


def test_example_configs_load(monkeypatch):
    monkeypatch.setenv("FLEETPULSE_LAKE", "/lake")
    monkeypatch.setenv("FLEETPULSE_LANDING", "/landing")
    assert not load_config(EXAMPLE_CONFIG_DIR / "local.yaml").settings.fail_on_critical
    assert (
        load_config(
            EXAMPLE_CONFIG_DIR / "cluster.yaml"
        ).settings.rate_limits.null_device_rate
        == 0.001
    )
