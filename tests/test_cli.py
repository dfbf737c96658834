"""End-to-end CLI tests that run commands in sequence against one directory, as an operator would."""

import json

import pytest

from tests.support import (
    NOW,
    at,
    collect_by_key,
    payload,
    make_submission,
    trace,
    write_file,
)
from thumbtrace.cli import build_parser, main
from thumbtrace.schemas import PURGE_REQUESTS_SCHEMA, SUBMISSIONS_SCHEMA, TRACES_SCHEMA

TABLE_ARGS = "--feedback @feedback --index @trace_index"
CLOCK_ARGS = f"--now {NOW.isoformat()}"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to the test's temp directory and returns the captured stdout."""

    def run_command(command: str) -> str:
        main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    return run_command


def test_ingest_to_report_workflow(spark, tmp_path, run):
    bodies = [
        payload(user_id="early"),
        payload(user_id="late", tracking_id="track-2"),
        payload(user_id="gone"),
    ]
    bodies.append({"user_id": "gone"})
    requests = [
        {"submission_id": i, "received_at": str(at(i)), "body": json.dumps(body)}
        for i, body in enumerate(bodies)
    ]
    (tmp_path / "requests.json").write_text("\n".join(map(json.dumps, requests)))
    write_file(
        tmp_path / "traces.parquet" / "first.parquet",
        [trace("t1", "track-1")],
        TRACES_SCHEMA,
    )

    run(f"provision {TABLE_ARGS} --feedback-name all_feedback")
    run(
        "ingest --requests @requests.json --format json --feedback @feedback --outcomes @out --traces @traces.parquet"
    )
    write_file(
        tmp_path / "traces.parquet" / "second.parquet",
        [trace("t2", "track-2")],
        TRACES_SCHEMA,
    )
    run(
        f"link-stream {TABLE_ARGS} --traces @traces.parquet --checkpoint @checkpoint --once {CLOCK_ARGS}"
    )
    purge_output = run("purge --feedback @feedback --outcomes @out --user-id gone")
    assert purge_output == "deleted 1 rows\nand 1 rejected payloads\n"
    assert f"{tmp_path}/feedback/rows/" in run(f"compact {TABLE_ARGS}")
    run(f"query model_feedback_scores --data {tmp_path} --output @scores {CLOCK_ARGS}")

    assert f"{tmp_path}/out/rows/" in run("superseded --table @out")
    assert "2026-03-31 accepted 3 3\n" in run("counters --outcomes @out")
    feedback_df = spark.sql("SELECT * FROM all_feedback")
    assert collect_by_key(feedback_df, "user_id", "link_target_trace_id") == {
        "early": "t1",
        "late": "t2",
    }
    assert spark.read.parquet(f"{tmp_path}/scores").select(
        "trace_count", "feedback_rows"
    ).collect() == [(2, 2)]


def test_backfill_to_export_workflow(spark, tmp_path, run):
    names = ["archived", "logged", "late"]
    submissions = [make_submission(i, tracking_id=name) for i, name in enumerate(names)]
    write_file(tmp_path / "inbox" / "first.parquet", submissions, SUBMISSIONS_SCHEMA)
    for name in names:
        write_file(tmp_path / name, [trace(f"trace-{name}", name)], TRACES_SCHEMA)
    write_file(
        tmp_path / "queue",
        [{"purge_id": 1, "tracking_id": "late", "dry_run": False}],
        PURGE_REQUESTS_SCHEMA,
    )

    run(f"provision {TABLE_ARGS}")
    run(
        "ingest-stream --requests @inbox --typed --no-quotas --feedback @feedback --outcomes @o --checkpoint @c --once"
    )
    run(f"rebuild-index {TABLE_ARGS} --archive @archived --traces @logged")
    run("index --index @trace_index --traces @late")
    run(f"sweep {TABLE_ARGS} {CLOCK_ARGS}")
    run("purge-queue --requests @queue --feedback @feedback --output @purges --dry-run")
    published_path = run(
        "publish --feedback @feedback --traces @logged --output @rated"
    ).strip()
    exported_df = spark.read.parquet(
        run("export --feedback @feedback --output @exports").strip()
    )

    assert collect_by_key(exported_df, "tracking_id", "link_target_trace_id") == {
        name: f"trace-{name}" for name in names
    }
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/purges/preview"), "purge_id", "matched_rows"
    ) == {1: 1}
    assert list(
        collect_by_key(spark.read.parquet(published_path), "trace_id", "pims")
    ) == ["trace-logged"]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("options", "reason"),
    [([], "without any condition"), (["--pims", "x"], "provision it")],
)
def test_rejected_command_prints_error_and_exits_with_code_2(
    tmp_path, capsys, options, reason
):
    with pytest.raises(SystemExit) as exc_info:
        main(["purge", "--feedback", str(tmp_path), *options])
    assert exc_info.value.code == 2
    assert reason in capsys.readouterr().err


def test_link_stream_and_sweep_defaults():
    parse = build_parser().parse_args
    table_args = "--feedback f --index i"
    linker_args = parse(f"link-stream {table_args} --traces t --checkpoint c".split())
    sweep_args = parse(f"sweep {table_args}".split())
    assert (
        linker_args.trigger_seconds,
        linker_args.lookback_hours,
        linker_args.max_rows,
    ) == (60, 168, 100_000)
    assert (sweep_args.lookback_hours, sweep_args.max_rows) == (720, 1_000_000)
