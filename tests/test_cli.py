"""End-to-end CLI tests, from landing file to report. The student data is synthetic."""

from scoreloom.cli import EXIT_DELIVERY_REJECTED, EXIT_FAILURE, main
from scoreloom.jobs import JOBS
from scoreloom.sources.store import Snapshot
from tests.made_up import build_feed_csv

ROW = {
    "cb_id": "a",
    "ai_name": "Ash High",
    "cohort_year": "2023",
    "race_eth_asian": "Yes",
    "latest_sat_date": "3/9/22",
    "latest_sat_total": "1410",
}


def run_cli(*args) -> int:
    return main([str(arg) for arg in args])


def test_clean_load_query_and_publish(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    model_dir = tmp_path / "model"
    landing_dir.mkdir()
    (landing_dir / "results_20220401.csv").write_text(build_feed_csv(ROW))
    assert run_cli("init", model_dir) == 0
    assert run_cli("clean", landing_dir, tmp_path / "out") == 0
    cleaned_dir = tmp_path / "out/cleaned"
    assert run_cli("clean", cleaned_dir, tmp_path / "twice") == EXIT_FAILURE
    assert run_cli("nightly", cleaned_dir, model_dir, "--match", "either-key") == 0
    assert run_cli("publish", model_dir, tmp_path / "reports") == 0
    capsys.readouterr()

    for location in (model_dir, tmp_path / "reports"):
        run_cli(
            "sql",
            location,
            "SELECT concat_ws('/', asian, assessment_date) FROM student_profile",
        )
        assert "1/2022-03-09" in capsys.readouterr().out
    assert (
        run_cli("run", "school_performance", model_dir, "--save", tmp_path / "saved")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "saved")).first().pct_1400_or_above == 100


def test_cleaned_flag_preserves_codes_in_externally_cleaned_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    model_dir = tmp_path / "model"
    landing_dir.mkdir()
    (landing_dir / "cleaned file.csv").write_text(
        build_feed_csv(ROW | {"race_eth_asian": "1"})
    )
    run_cli("init", model_dir)
    assert (
        run_cli("nightly", landing_dir, model_dir, "--match", "student-id", "--cleaned")
        == 0
    )
    assert Snapshot.open(spark, model_dir).table("demographics").first().asian == 1


def test_backlog_loads_each_nightly_batch_exactly_once(spark, odd_dir, tmp_path):
    assert run_cli("init", tmp_path, "--tables", odd_dir) == 0
    for _ in range(2):
        assert run_cli("backlog", odd_dir, tmp_path, "--match", "student-id") == 0
    snapshot = Snapshot.open(spark, tmp_path)
    assert (snapshot.version, len(snapshot.progress["nights"])) == (2, 5)


def test_exit_codes(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    model_dir = tmp_path / "model"
    nightly_args = ("nightly", landing_dir, model_dir, "--match", "student-id")
    assert run_cli(*nightly_args) == EXIT_FAILURE and "model" in capsys.readouterr().err
    run_cli("init", model_dir)
    assert run_cli("init", model_dir) == EXIT_FAILURE
    assert (
        run_cli(*nightly_args) == EXIT_FAILURE
        and "landing folder" in capsys.readouterr().err
    )
    assert run_cli("run", "pseudonymised_feed_export", model_dir) == EXIT_FAILURE

    landing_dir.mkdir()
    (landing_dir / "results.csv").write_text("WRONG,HEADER\n1,2\n")
    assert (
        run_cli(*nightly_args) == EXIT_DELIVERY_REJECTED
        and "bad_header" in capsys.readouterr().out
    )


def test_every_job_is_listed_with_a_summary(capsys):
    assert run_cli("jobs") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
