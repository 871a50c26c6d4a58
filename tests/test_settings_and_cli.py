"""Tests for settings loading and the CLI."""

from __future__ import annotations

import pytest

from lossrun import cli
from lossrun.settings import DEFAULTS, TriageCosts, load_settings
from lossrun.sources.store import Store


def test_missing_or_empty_settings_file_returns_defaults(spark, tmp_path):
    assert DEFAULTS.costs == TriageCosts(missed_fraud=5000, false_alert=150)
    assert (
        load_settings(spark)
        == load_settings(spark, tmp_path / "absent.yaml")
        == DEFAULTS
    )
    (tmp_path / "empty.yaml").write_text("costs:\n")
    assert load_settings(spark, tmp_path / "empty.yaml") == DEFAULTS


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("own.yaml", "costs:\n  false_alert: 90\nfraud_boosting:\n  depth: 3\n"),
        ("own.json", '{"costs": {"false_alert": 90}, "fraud_boosting": {"depth": 3}}'),
    ],
)
def test_settings_file_overrides_only_specified_keys(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    settings = load_settings(spark, (tmp_path / name).as_uri())
    assert settings.costs == TriageCosts(missed_fraud=5000, false_alert=90)
    assert (settings.fraud_boosting.depth, settings.fraud_boosting.trees) == (3, 500)


@pytest.mark.parametrize(
    "text", ["cost: {}", "lanes: {review_from: 0.9}", "boosting: {depth: 9}"]
)
def test_unknown_or_invalid_settings_raise(spark, tmp_path, text):
    (tmp_path / "own.yaml").write_text(text)
    with pytest.raises(ValueError):
        load_settings(spark, tmp_path / "own.yaml")


def test_list_command_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.available_queries())
    assert all(len(line.split()) > 5 for line in lines)


def test_run_command_applies_settings_and_writes_result(spark, awkward_data, tmp_path):
    settings_path = tmp_path / "own.yaml"
    settings_path.write_text("costs: {missed_fraud: 1, false_alert: 0}")
    options = ["--output-dir", str(tmp_path), "--settings", str(settings_path)]
    cli.main(["run", "fraud_cost_curve", awkward_data, *options])
    curve_df = Store(spark, tmp_path).read("results/fraud_cost_curve")
    assert curve_df.count() == curve_df.filter("total_cost = fn").count() > 0
