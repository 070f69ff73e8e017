"""End-to-end tests for the command-line interface."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from clickrank import cli, schemas
from clickrank.commands import COMMANDS
from clickrank.commands.deployment import Deployment
from clickrank.commands.reports import get_available_plans
from clickrank.functions.scoring import ScoreWeights
from clickrank.settings import SettingError, Settings
from clickrank.sinks.serving import FileServingStore, parse_entries
from clickrank.streaming.totals import order_totals_table
from tests.support import (
    W0,
    W1,
    W2,
    at,
    click,
    deliver,
    order,
    rows,
    write_csv,
    write_shop_tables,
)

DAY_BEFORE = W0 - 86_400_000
CLICKS = [
    click(product, millis, user_id=index % 2, event_id=f"e{index}")
    for index, (product, millis) in enumerate(
        [
            (1, DAY_BEFORE),
            (2, DAY_BEFORE),
            (1, W0),
            (1, W0),
            (2, W0),
            (3, W2),
            (None, W0),
        ]
    )
]
ORDERS = [order(2, quantity=9, user_id=0, order_ms=W1)]


@pytest.fixture
def run(spark, tmp_path, warehouse, monkeypatch):
    """Return a CLI runner for a deployment with seeded raw tables and click topic."""
    deliver(tmp_path / "order-feed", schemas.ORDER, ORDERS)
    header = "product_id,quantity,price"
    environment = {
        "CLICKRANK_DATA": write_shop_tables(
            tmp_path / "shop", raw_clicks=CLICKS, raw_orders=ORDERS
        ),
        "ORDERS_CSV_PATH": write_csv(
            tmp_path / "orders", "a.csv", header, "2,9,1", "3,n/a,1"
        ),
        "CLICKRANK_NEW_ORDERS_CSV": write_csv(
            tmp_path / "new-orders", "b.csv", header, "2,9,2"
        ),
        "KAFKA_BOOTSTRAP_SERVERS": "",
        "KAFKA_TOPIC_CLICKS": tmp_path / "clicks",
        "KAFKA_TOPIC_AGG": tmp_path / "counts",
        "CLICKRANK_ORDER_FEED": tmp_path / "order-feed",
        "CLICKRANK_RAW_NAMESPACE": warehouse.raw,
        "CLICKRANK_MART_NAMESPACE": warehouse.mart,
    }
    for dir_name in ("warehouse", "serving", "checkpoint", "output", "model"):
        environment[f"CLICKRANK_{dir_name.upper()}"] = tmp_path / dir_name
    for name, value in environment.items():
        monkeypatch.setenv(name, str(value))
    assert cli.main(["set-up"]) == cli.main(["publish-clicks"]) == 0
    return lambda command: cli.main(command.split())


def test_flags_override_environment_and_empty_values_are_ignored():
    environment = {"WEIGHT_CLICKS": "2", "WEIGHT_ORDERS": "", "CLICKRANK_TOP": "3"}
    flags = {"top": "5", "weight_clicks": "", "run_time": "2025-01-31"}
    settings = Settings.read(flags, environment)
    assert (settings.rule.weights, settings.rule.k) == (ScoreWeights(2.0, 0.3), 5)
    assert settings.run_time == datetime(2025, 1, 31, tzinfo=UTC)


@pytest.mark.parametrize(
    "given", [{"top": "0"}, {"start": "soon"}, {"allowance_seconds": "-1"}]
)
def test_invalid_settings_are_rejected(given):
    with pytest.raises(SettingError):
        Settings.read(given, {})


def test_pipeline_publishes_recommendations_from_clicks(spark, run, tmp_path, capsys):
    def read_ranking() -> list[tuple]:
        entries = parse_entries(
            FileServingStore(spark, str(tmp_path / "serving")).entries()
        )
        return rows(entries.filter("hash_field IS NULL"), "list_position", "product_id")

    for _ in range(2):
        assert (run("recommend"), read_ranking()) == (0, [(1, 2), (2, 1)])
    assert (run("refresh --weight-orders 0"), read_ranking()) == (0, [(1, 1), (2, 2)])
    assert (run("publish-keys --top 1"), read_ranking()) == (0, [(1, 2)])
    assert (run("keep-fresh --once"), read_ranking()) == (0, [(1, 2), (2, 1)])
    assert run("track-orders --once") == 0
    totals_flags = f"--order-totals {tmp_path / 'output'} --weight-orders 0.05"
    assert (run(f"publish-keys {totals_flags} --top 1"), read_ranking()) == (
        0,
        [(1, 2)],
    )
    assert run("show-mart") == 0 and at(W1).isoformat() in capsys.readouterr().out


def test_reloading_tracking_and_training_share_one_warehouse(
    spark, run, tmp_path, capsys
):
    header = ",".join(schemas.ORDER)
    order_ts = at(W1).isoformat()
    write_csv(
        tmp_path / "orders",
        "a.csv",
        header,
        f"7,0,1,2,3,{order_ts}",
        f"8,1,2,4,1,{order_ts}",
    )
    commands = [
        "set-up",
        "count-clicks --once",
        "refresh",
        "track-orders --once",
        "fit-weights",
    ]
    assert not any(
        map(run, [*commands, f"build-daily-facts --output {tmp_path / 'facts'}"])
    )
    totals = order_totals_table(spark, str(tmp_path / "output")).read()
    assert rows(totals) == [(1, 1, 2, 6.0), (2, 2, 4 + 9, 4.0 + 18.0)]
    sales = spark.read.parquet(str(tmp_path / "facts")).filter("units != 0")
    assert rows(sales, "product_id", "units") == [(1, 2), (2, 4)]
    assert "example_count" in capsys.readouterr().out


def test_rejects_orders_that_would_be_double_counted_or_lack_timestamps(
    run, tmp_path, caplog
):
    assert run(f"track-orders --once --new-orders-csv {tmp_path / 'orders'}") == 2
    assert run("load-orders") == 0
    assert run("fit-weights") == run("build-daily-facts") == 1
    assert run("train-propensity --day 2024-03-09") == 1
    assert "train-propensity needs orders with user_id and order_ts" in caplog.text


def test_kafka_options_are_passed_to_connector(spark):
    # The broker hostname is a placeholder.
    flags = {
        "kafka_servers": "broker:9092",
        "kafka_options": '{"kafka.group.id": "counter"}',
    }
    topic = Deployment(Settings.read(flags, {}), "count-clicks").clicks
    assert topic.reader_options("latest")["kafka.group.id"] == "counter"


def test_exit_code_distinguishes_data_errors_from_config_errors(run):
    assert (
        run(f"build-top-products --run-time {at(W1).isoformat()}")
        == run("check-models")
        == 1
    )
    assert (
        run("build-popular") == run("build-latest-window") == run("check-models") == 0
    )
    assert (run("load-orders"), run("load-orders --strict")) == (0, 1)
    assert run("repair-counts") == run("run-plan --plan unknown") == 2


@pytest.mark.parametrize(
    "lines, table, expected_rows",
    [
        ("count-clicks --once; compact-counts", "output", 4),
        (
            "count-clicks --once --max-lead-seconds 5; backfill-rankings --top 1",
            "output",
            2,
        ),
        ("repair-counts --day 2024-03-09", "output", 3),
        ("count-unique --once", "output", 4),
        ("count-sliding --once --slide-seconds 150", "output", 8),
        ("ingest-clicks --once", "output/*", 1),
        ("rank-windows --once", "output/*", 4),
        ("track-popularity --once", "output/*", 3),
        ("track-orders --once", "output/*01-*-0", 1),
        ("track-sessions --once", "output", 2),
        ("match-orders --once", "output", 1),
        ("archive-clicks --day 2024-03-08", "output", 2),
        ("build-daily-facts", "output", 5),
        ("publish-profiles --run-time 2024-03-09", "serving/user_features/*", 2),
        ("sketch-reach --day 2024-03-09", "output", 3),
        ("train-recommender --day 2024-03-10; recommend-to-users", "output", 1),
        (
            "train-propensity --day 2024-03-09; score-propensity --day 2024-03-09",
            "output",
            4,
        ),
        ("train-segments; assign-segments", "output", 2),
        ("train-vectors --day 2024-03-09", "model/*/vectors", 2),
        ("forecast-clicks --day 2024-03-09; show-quality", "output", 48),
        ("fit-weights; run-plan --plan order_totals", "output", 1),
    ],
)
def test_commands_write_output_table(spark, run, tmp_path, lines, table, expected_rows):
    assert not any(run(command) for command in lines.split(";"))
    assert spark.read.parquet(str(tmp_path / table)).count() == expected_rows


@pytest.mark.parametrize("job", ["count-arrivals", "count-live"])
def test_wall_clock_count_jobs_commit_checkpoints(run, tmp_path, job):
    assert (
        run(f"{job} --once") == 0
        and (tmp_path / f"checkpoint/{job}/commits/0").exists()
    )


def test_run_plan_uses_configured_run_time_and_cleans_up(
    spark, tmp_path, tmp_path_factory
):
    data_dir = os.path.relpath(
        write_shop_tables(tmp_path, raw_clicks=CLICKS, raw_orders=ORDERS)
    )
    output = tmp_path_factory.mktemp("plan") / "output"
    command = (
        f"run-plan --plan build_popular_products --data {data_dir} --output {output}"
    )
    assert cli.main([*command.split(), "--run-time", at(W2).isoformat()]) == 0
    assert rows(spark.read.parquet(str(output))) == [(3, 1, at(W2))]
    assert len(list(tmp_path.glob("*.parquet"))) == 5
    assert spark.catalog.listDatabases("plan_*") == []


def test_list_plans_prints_every_plan_with_description(capsys):
    assert cli.main(["list-plans"]) == 0
    listing = capsys.readouterr().out
    assert all(f"{name}\n    " in listing for name in get_available_plans())


def test_readme_documents_every_command_and_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in [*COMMANDS, *get_available_plans()]
        if f"`{name}`" not in readme
    ] == []
