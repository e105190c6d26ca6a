"""Tests for the command-line interface."""

from datetime import timedelta
from pathlib import Path

import pytest

from dustline.catalog import BATCH_JOBS, REPLAY_JOBS, STREAMING_JOBS, TOOLS
from dustline.cli import build_parser, run_job
from dustline.sources.stores import read_appended
from tests.support import (
    assert_same_rows,
    at,
    append_table_file,
    make_measurement,
    make_message,
    rows,
    run_specification,
)


def run_command(spark, job: str, **options) -> None:
    arguments = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    settings = vars(build_parser().parse_args([job, *arguments]))
    run_job(spark, settings.pop("job"), settings)


def test_every_job_is_in_the_readme_and_has_help(capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    parser = build_parser()
    for job in (*STREAMING_JOBS, *REPLAY_JOBS, *BATCH_JOBS, *TOOLS):
        assert f"`{job.__name__}`" in readme
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__.replace("_", "-"), "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_by_type():
    required_args = ["start-inference", "--source=a", "--output=b", "--checkpoint=c"]
    settings = build_parser().parse_args(
        [*required_args, "--scorer=builtins:len", "--interval=90s", "--batch-size=7"]
    )
    assert (settings.scorer, settings.interval, settings.batch_size) == (
        len,
        timedelta(seconds=90),
        7,
    )
    for invalid_args in (
        ["--scorer=builtins:nothing"],
        ["--scorer=builtins:len", "--interval=soon"],
    ):
        with pytest.raises(SystemExit, match="2"):
            build_parser().parse_args([*required_args, *invalid_args])


def test_batch_job_writes_its_result(spark, data_dir, tmp_path):
    run_command(spark, "run-summary", data_dir=data_dir, output=tmp_path / "runs")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "runs")),
        run_specification(data_dir, "run_summary"),
    )


def test_streaming_job_applies_cli_options(spark, tmp_path):
    run_command(
        spark,
        "start-air-index",
        source=append_table_file(
            tmp_path, "measurements", [make_measurement(1, "a", 1, P1=50, P2=1)]
        ),
        output=tmp_path / "index",
        checkpoint=tmp_path / "checkpoint",
        mode="drain",
        breakpoints='{"P1": [[0, 0], [100, 10]], "P2": [[0, 0], [100, 10]]}',
    )
    assert rows(read_appended(spark, str(tmp_path / "index"), "air_index double")) == [
        (5.0,)
    ]


def test_outputs_form_a_data_dir_for_downstream_jobs(
    spark, tmp_path, capsys, monkeypatch
):
    # Force compaction on a day's second batch so that a superseded version exists.
    monkeypatch.setattr("dustline.plans.air.store.MAX_DELTAS", 0)
    """Made-up dumps go through the topic, the monitor and the history store into a batch analysis, twice."""
    topic = tmp_path / "measurement_topic.parquet"
    results = tmp_path / "result_topic.parquet"
    store = tmp_path / "report_history.parquet"
    quarantine_dir = tmp_path / "set_aside"
    monitor_options = {
        "source": topic,
        "reports": results / "report",
        "alerts": results / "alert",
    }
    ingest_options = {"source": results, "store": store, "set_aside": quarantine_dir}
    for value in ("110", "190"):
        (tmp_path / value).write_bytes(b"[%s]" % make_message(value=value))
        run_command(
            spark,
            "publish-dumps",
            dumps=tmp_path / value,
            topic=topic,
            set_aside=quarantine_dir,
        )
        run_command(
            spark,
            "start-monitor",
            **monitor_options,
            checkpoint=tmp_path / "monitor",
            mode="catch-up",
        )
        run_command(
            spark,
            "start-result-ingest",
            **ingest_options,
            checkpoint=tmp_path / "ingest",
            mode="catch-up",
        )

    run_command(
        spark, "alert-episodes", data_dir=tmp_path, output=tmp_path / "episodes"
    )
    episodes_df = spark.read.parquet(str(tmp_path / "episodes"))
    assert rows(
        episodes_df, "episode_start", "episode_end", "windows", "peak_level"
    ) == [(at(-5), at(20), 3, 150.0)]
    run_command(spark, "list-superseded", table=store)
    first_version, _ = sorted(store.glob("0*"))
    assert capsys.readouterr().out.splitlines() == [str(first_version)]
