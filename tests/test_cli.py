"""Tests for the CLI, from lake setup to data quality checks."""

import pytest

from tallylake.cli import main
from tallylake.sources.datasets import get_dataset_path
from tests.support import parse_timestamp, write_tables


def test_lake_lifecycle_end_to_end(spark, lake, tmp_path, capsys):
    ticket = {
        "entity_name": "web",
        "event_id": "E1",
        "event_name": "Alpha",
        "price": 10,
        "status": "confirmed",
    }
    sales = [
        ticket
        | {
            "ticket_id": "T1",
            "category": "VIP",
            "purchase_timestamp": parse_timestamp("2025-06-11"),
        },
        ticket
        | {
            "ticket_id": "T2",
            "category": "Early Bird",
            "purchase_timestamp": parse_timestamp("2025-06-13"),
        },
    ]
    data_dir = write_tables(tmp_path / "tables", {"source_tickets": sales})
    assert main(["run", lake.root]) == main(["test", lake.root]) == 1
    assert main(["setup", lake.root, data_dir]) == 0
    for clock, expected_exit_code in [("2025-06-12", 0), ("2025-06-14", 1)]:
        assert (
            main(
                [
                    "ingest-table",
                    lake.root,
                    get_dataset_path(data_dir, "source_tickets"),
                    "--clock",
                    clock,
                ]
            )
            == 0
        )
        assert main(["run", lake.root]) == 0
        assert main(["test", lake.root]) == expected_exit_code
    assert "fact_tickets.category accepted_values: 1" in capsys.readouterr().err

    assert main(["compact", lake.root]) == 0
    assert main(["unused", lake.root, "--keep-versions", "1"]) == 0
    assert "bronze/raw_tickets/data/" in capsys.readouterr().out
    assert main(["replay", lake.root]) == 0
    assert main(["follow", lake.root]) == 0
    for table in ("bronze_raw_tickets", "gold_running_revenue"):
        assert (
            main(["sql", lake.root, f"SELECT concat(count(*), ' rows') FROM {table}"])
            == 0
        )
        assert "2 rows" in capsys.readouterr().out
    assert (
        main(["sql", lake.root, "FROM range(80)", "--output", str(tmp_path / "all")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "all")).count() == 80
    assert (
        main(
            [
                "schedule",
                lake.root,
                get_dataset_path(data_dir, "source_tickets"),
                "--clock",
                "2025-06-15",
            ]
        )
        == 1
    )
    assert (
        main(["publish", lake.root]) == 0
        and spark.table("gold.fact_revenue").count() == 2
    )


def test_ingest_api_exits_nonzero_on_failed_runs_but_loads_successful_runs(
    spark, lake, awkward_tables, capsys
):
    assert (
        main(
            ["ingest-api", lake.root, get_dataset_path(awkward_tables, "api_responses")]
        )
        == 1
    )
    assert "have the outcome failed" in capsys.readouterr().err
    assert not lake.read("bronze", "raw_tickets").isEmpty()


def test_query_command_resolves_query_by_name(spark, awkward_tables, tmp_path):
    assert (
        main(
            [
                "query",
                "contract_report",
                awkward_tables,
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 15
    with pytest.raises(SystemExit):
        main(["query", "open_lake", awkward_tables])
