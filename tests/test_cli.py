import json
import uuid
from collections import Counter
from pathlib import Path

import pytest

from tests.comparing import to_multiset
from tillflow.cli import PLANS, main
from tillflow.operators.parsing import parse_orders
from tillflow.sources.datasets import read_orders


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that returns stdout. All commands share one warehouse and the test Spark session."""
    namespace = f"cli_{uuid.uuid4().hex}"

    def run_command(command: str, *args) -> str:
        args = [str(arg).replace("NAMESPACE", namespace) for arg in args]
        main(
            [
                command,
                "--warehouse",
                str(tmp_path / "tables"),
                "--namespace",
                namespace,
                *args,
            ]
        )
        return capsys.readouterr().out

    return run_command


def read_topic_orders(spark, topic_dir: Path) -> Counter:
    return to_multiset(parse_orders(spark.read.parquet(str(topic_dir))))


def test_end_to_end_from_forms_to_dashboard_with_menu_change(
    spark, run, data_root, tmp_path
):
    topic_args = ("--topic-folder", tmp_path / "topic")
    run("publish", "--data", data_root / "sf0.001", *topic_args)
    published_count = spark.read.parquet(str(tmp_path / "topic")).count()
    assert f"valid_json_parse: {published_count} passed, 0 dropped" in run(
        "flow", *topic_args, "--archivable"
    )
    assert run("archive") == "0 records archived\n"

    run("run", "live_dashboard")
    run("run", "expectation_metrics")
    assert f"|{published_count} " in run("run", "total_revenue")
    assert f"|{published_count} " in run(
        "sql", "SELECT orders FROM NAMESPACE.dashboard WHERE panel = 'revenue'"
    )

    run("replay", "--topic-folder", tmp_path / "other")
    assert read_topic_orders(spark, tmp_path / "other") == read_topic_orders(
        spark, tmp_path / "topic"
    )

    (tmp_path / "menu.json").write_text(json.dumps({"Tea": 12}))
    menu_args = ("--menu", tmp_path / "menu.json")
    run("rebuild-gold", *menu_args)
    assert f"|{12 * published_count} " in run(
        "sql", "SELECT sum(Tea_P) FROM NAMESPACE.sales_transformed_mv"
    )

    run("repair", "--data", data_root / "sf0.001")
    assert (
        f"valid_order_id: {read_orders(spark, data_root / 'sf0.001').count()} passed"
        in run("flow", *topic_args, *menu_args)
    )
    run("restore")
    assert f"|{10 * published_count} " in run(
        "sql", "SELECT sum(Tea_P) FROM NAMESPACE.sales_transformed_mv"
    )


def test_missing_certificate_exits_with_error_message(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(
            "flow",
            "--servers",
            "broker.invalid:9093",
            "--tls",
            "absent-ca",
            "absent-cert",
            "absent-key",
        )
    assert exc_info.value.code == 1 and "absent-ca" in capsys.readouterr().err


def test_plan_writes_full_result_to_output(spark, data_root, tmp_path):
    main(
        [
            "run",
            "peak_hours",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "hours"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "hours")).count() == 168


def test_plan_accepts_only_supported_settings(run, data_root, capsys):
    forecast_args = ("run", "item_demand_forecast", "--data", data_root / "sf0.001")
    assert (
        run(*forecast_args, "--set", "cutoff", "2024-01-08", "--set", "days", 1).count(
            "|2024-01-08|"
        )
        == 10
    )
    with pytest.raises(SystemExit):
        run(*forecast_args, "--interval", "5 seconds")
    assert "no setting 'interval'" in capsys.readouterr().err


def test_plans_command_lists_every_plan_with_description(capsys):
    main(["plans"])
    assert len(capsys.readouterr().out.splitlines()) == len(PLANS)
    assert all(plan.__doc__ for plan in PLANS.values())


def test_docs_list_every_plan_with_description():
    text = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert [
        name
        for name, plan in PLANS.items()
        if f"| `{name}` | {plan.__doc__} |" not in text
    ] == []
