"""Tests for listing and running queries from the command line."""

from tapledger.catalog import all_queries
from tapledger.cli import main
from tests.building import tap


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_output_table_and_saves_result(spark, folder_of, store):
    input_dir = folder_of(bus_taps=[tap(1), tap(2)])
    save_path = store.path("saved")
    options = ["--set", f"output_dir={store.root}", "--save", save_path]
    assert main(["run", "report_fare", input_dir, *options]) == 0
    for path in (save_path, store.path("report_fare")):
        assert spark.read.parquet(path).head()[1:] == (100, True, 2, 200)


def test_run_passes_cutoff_option_to_model(spark, folder_of, capsys):
    input_dir = folder_of(bus_taps=[tap(1)])
    assert (
        main(
            ["run", "forecast_route_ridership", input_dir, "--set", "cutoff=2026-03-03"]
        )
        == 0
    )
    assert "2026-03-09" in capsys.readouterr().out


def test_run_rejects_unsupported_option(capsys):
    assert main(["run", "top_shelters", "tables", "--set", "output_dir=output"]) == 1
    assert "no option output_dir" in capsys.readouterr().err
