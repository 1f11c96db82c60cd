"""End-to-end CLI tests, from input files to reports."""

from dataclasses import asdict

import pytest

from raincheck.cli import main
from tests.tiny_city import make_business_line, make_review_line


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_reset_load_update_and_query(run, city_files, tmp_path):
    warehouse_dir = tmp_path / "my warehouse"
    input_args = [
        f"--{name}={path}"
        for name, path in asdict(city_files).items()
        if name != "numbered"
    ]
    assert "fact_reviews" in run("report", warehouse_dir, status=1)
    run("reset", warehouse_dir)
    run("load", warehouse_dir, *input_args)
    assert "Very Cold (<5 C)" in run("report", warehouse_dir)

    (tmp_path / "business.jsonl").write_text(make_business_line("b9"))
    (tmp_path / "review.jsonl").write_text(
        make_review_line("new", "u9", "b9", 4, "2020-03-01")
    )
    assert "inserted" in run(
        "upsert-restaurants", warehouse_dir, tmp_path / "business.jsonl"
    )
    assert "appended 1" in run(
        "append-reviews", warehouse_dir, tmp_path / "review.jsonl"
    )
    assert "u9" in run("lookup", warehouse_dir, "--business-id", "b9")
    assert "|10 " in run("sql", warehouse_dir, "SELECT count(*) FROM fact_reviews")
    assert "20.0 to inf C" in run("report", warehouse_dir, "--limits", 0, 20)
    assert "ascend" in run("bands", warehouse_dir, "--limits", 20, 0, status=1)

    (tmp_path / "later.csv").write_text(
        "date,min,max,precipitation\n20200307,32,50,1\n"
    )
    incremental_args = [
        f"--later-{name}={tmp_path}/later.csv"
        for name in ("temperature", "precipitation")
    ]
    incremental_args += [
        f"--later-businesses={tmp_path}/business.jsonl",
        f"--later-reviews={tmp_path}/review.jsonl",
    ]
    initial_args = [arg for arg in input_args if not arg.startswith("--businesses")]
    assert "|fact_reviews  |1 " in run(
        "refresh", warehouse_dir, *initial_args, *incremental_args
    )
    assert "hold" in run("check", warehouse_dir)


def test_runs_job_with_parameters(spark, run, small_data, tmp_path):
    assert "sample_facts_by_band" in run("jobs")
    run(
        "run",
        "sample_facts_by_band",
        small_data,
        "--set",
        "size",
        2,
        "--save",
        tmp_path / "sample",
    )
    assert spark.read.parquet(str(tmp_path / "sample")).count() == 10
    assert "size, seed" in run(
        "run", "sample_facts_by_band", small_data, "--set", "sise", 2, status=1
    )
