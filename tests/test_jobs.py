"""End-to-end batch job tests, including interruptions and restarts. All input is synthetic."""

import json
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from reviewmill import cli, schemas
from reviewmill.operators import control, parsing, waits
from reviewmill.operators.summaries import decode_summary_requests
from reviewmill.plans import chain, dashboard, load, monitor, summary
from reviewmill.sources.landing import LandingFolder
from reviewmill.sources.stores import DocumentStore, open_line_quarantine, review_table
from reviewmill.sources.topics import FolderTopic
from reviewmill.sources.versioned import VersionedTable
from tests.builders import (
    STAGES,
    at,
    make_document,
    add_stream_file,
    make_df,
    write_landing_file,
    make_control_record,
    record,
    collect_sorted_rows,
    make_run,
    stopping_at,
    write_table,
)

DAY, NEXT_DAY = "20250309", "20250310"
BY_REVIEW_DAY = load.LoadRules(load.ReplaceBy.REVIEW_DAY)


@dataclass
class PipelineHarness:
    root: Path
    landing: LandingFolder
    table: VersionedTable
    store: DocumentStore

    def triggers(self, requests, first_id=0):
        rows = [
            (trigger_id, at(0), *request)
            for trigger_id, request in enumerate(requests, first_id)
        ]
        return make_df(self.table.spark, schemas.LOAD_TRIGGERS, rows)

    def run_load(self, requests, output, first_id=0):
        triggers_df = self.triggers(requests, first_id)
        return load.run_load(triggers_df, self.landing, self.table, self.store, output)

    def totals(self):
        return collect_sorted_rows(
            self.store.read(), "job_id", "monthly_stats.total_reviews"
        )


class FakeBroker:
    """In-memory topic that records every published message ID without deduplicating."""

    def __init__(self):
        self.ids = []

    def publish(self, messages):
        self.ids += [row.message_id for row in messages.collect()]


@pytest.fixture
def site(spark, tmp_path):
    return PipelineHarness(
        tmp_path / "landing",
        LandingFolder(spark, str(tmp_path / "landing")),
        review_table(spark, str(tmp_path / "reviews")),
        DocumentStore(spark, str(tmp_path / "documents")),
    )


@pytest.fixture
def inputs(spark, tmp_path):
    confs = {
        name: {"job_id": name, "url": "u"} for name in ("good", "broken", "refused")
    }
    confs["invalid"] = {"job_id": "invalid"}
    status_codes = {"good": 200, "broken": 200, "refused": 503, "invalid": 200}
    records = [
        make_control_record("good", "done", 200, 200, step="aggregation"),
        make_control_record(
            "broken", "error", 20, step="aggregation", error_message="disk full"
        ),
        record("[1]"),
    ]
    write_table(
        tmp_path,
        "crawl_requests",
        [(k, at(-9), json.dumps(v)) for k, v in confs.items()],
    )
    write_table(
        tmp_path,
        "crawl_responses",
        [(k, 1, v, "OK", at(0)) for k, v in status_codes.items()],
    )
    write_table(tmp_path, "control_messages", records)
    write_table(tmp_path, "stage_limits", STAGES)
    return monitor.MonitorInputs.in_folder(spark, str(tmp_path))


def test_monitor_resumes_open_waits_without_duplicates(spark, inputs, output):
    initial_result = monitor.run_monitor(spark, inputs, output, as_of=at(100))
    states = {"broken": "blocked", "invalid": "rejected", "refused": "not_started"}
    assert dict(
        collect_sorted_rows(initial_result.report, "run_id", "state")
    ) == states | {"good": "waiting"}
    assert initial_result.load_triggers.isEmpty()

    with stopping_at(monitor, "hand_off_summaries"):
        monitor.run_monitor(spark, inputs, output)
    final_result = monitor.run_monitor(spark, inputs, output)

    assert dict(
        collect_sorted_rows(final_result.report, "run_id", "state")
    ) == states | {"good": "released"}
    expected_counts = {
        "crawl_calls": 3,
        "quarantine/requests": 1,
        "quarantine/messages": 1,
        "stage_outcomes": 8,
        "alerts": 7,
        "load_triggers": 1,
        "summary_triggers": 1,
    }
    assert {
        name: spark.read.parquet(f"{output}/{name}").count() for name in expected_counts
    } == expected_counts
    failures_df = spark.read.parquet(f"{output}/alerts").filter("outcome = 'failed'")
    assert collect_sorted_rows(failures_df, "message", "reason") == [
        ("Job broken failed at aggregation step", "disk full")
    ]


def test_monitor_with_retry_releases_run_on_second_attempt(
    spark, inputs, tmp_path, output
):
    def run_and_get_states(as_of):
        report_df = monitor.run_monitor(
            spark, inputs, output, as_of=at(as_of), retry=True
        ).report
        return collect_sorted_rows(
            report_df.filter("started_at IS NOT NULL"), "run_id", "state"
        )

    records = [
        make_control_record("good", "error", 20, step="aggregation"),
        make_control_record("good", "done", 30, 30, step="aggregation"),
        make_control_record(
            "broken", "error", 20, step="aggregation", error_message="disk full"
        ),
    ]
    write_table(tmp_path, "control_messages", records)
    assert run_and_get_states(319) == [("broken", "waiting"), ("good", "waiting")]
    assert run_and_get_states(621) == [("broken", "blocked"), ("good", "released")]
    alerts = collect_sorted_rows(
        spark.read.parquet(f"{output}/alerts"), "run_id", "outcome", "reason"
    )
    assert alerts == [("broken", "timed_out", "disk full")]


def test_monitor_rerun_processes_only_new_or_open_records(
    spark, inputs, tmp_path, output
):
    def spy_on_input_count(module, name):
        def count_rows(df, *args, **kwargs):
            input_counts.setdefault(name, df.count())
            return original(df, *args, **kwargs)

        original = getattr(module, name)
        return patch.object(module, name, count_rows)

    input_counts, day_seconds = {}, 86_400
    monitor.run_monitor(spark, inputs, output)
    new_rows = {
        "crawl_requests": (
            "again",
            at(day_seconds),
            json.dumps({"job_id": "broken", "url": "u"}),
        ),
        "crawl_responses": ("again", 1, 200, "OK", at(day_seconds)),
        "control_messages": make_control_record("broken", "done", day_seconds + 1),
    }
    for name, row in new_rows.items():
        existing_rows = collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{name}.parquet")
        )
        write_table(tmp_path, name, [*existing_rows, row])
    with spy_on_input_count(waits, "stage_outcomes"), spy_on_input_count(
        control, "decode_control"
    ):
        report_df = monitor.run_monitor(spark, inputs, output).report

    assert (
        input_counts == {"stage_outcomes": 1, "decode_control": 1}
        and report_df.count() == 5
    )
    new_run_df = report_df.filter("run_id = 'again'")
    outcomes = collect_sorted_rows(
        new_run_df, "collection_outcome", "aggregation_outcome"
    )
    assert outcomes == [("done", "failed")]


def test_dashboard_refresh_overwrites_only_requested_dates(
    spark, inputs, site, tmp_path
):
    def refresh(dates=None):
        return collect_sorted_rows(
            dashboard.refresh_dashboard(spark, inputs, site.landing, root, dates)
        )

    root = str(tmp_path / "dashboard")
    first_day = date(2025, 3, 9)
    next_day = date(2025, 3, 10)
    write_landing_file(site.root, f"{DAY}/a.json.gz", {"job_id": "good"})
    aggregation_done = make_control_record("good", "done", 200, 200, step="aggregation")
    summary_done = make_control_record("good", "done", 2_000, step="summary")
    write_table(tmp_path, "control_messages", [aggregation_done, summary_done])
    first_row = (first_day, 4, 1, 1, 1, 1, 1, 0, 0, 1, 0, 0, 1, 2_009.0)
    assert refresh() == [first_row]

    write_table(tmp_path, "crawl_requests", [("only", at(86_400), None)])
    next_row = (next_day, 1, 1, *[0] * 10, None)
    assert refresh([next_day]) == [first_row, next_row]
    assert refresh([first_day]) == [next_row]


def test_loads_only_days_with_files_and_within_error_budget(spark, site, output):
    write_landing_file(
        site.root,
        f"{DAY}/a.json.gz",
        {"job_id": "a"},
        {"job_id": "late "},
        *[b"{"] * 999,
    )
    write_landing_file(
        site.root, f"{NEXT_DAY}/a.json.gz", {"job_id": "b"}, *[b"{"] * 1_000
    )
    write_landing_file(site.root, "20250311/notes.txt", {"job_id": "c"})
    site.store.upsert(
        make_df(spark, schemas.DOCUMENTS, [make_document("c", [("old", 7)])])
    )
    requests = [
        ("a", DAY),
        ("b", NEXT_DAY),
        ("c", "20250311"),
        ("late", "20250312"),
        ("a", "soon"),
    ]
    result = site.run_load(requests, output)

    statuses = [status for _, status in collect_sorted_rows(result.days)]
    assert statuses == ["loaded", "over_budget", "skipped", "skipped"]
    assert collect_sorted_rows(site.table.read(), "load_day", "job_id") == [
        (DAY, "a"),
        (DAY, "late "),
    ]
    assert site.totals() == [("a", [1]), ("c", [7]), ("late", [1])]
    assert collect_sorted_rows(result.documents.filter("refreshed"), "job_id") == [
        ("a",),
        ("late",),
    ]
    assert open_line_quarantine(spark, output).read().count() == 1_999
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine/triggers"), "trigger_id"
    ) == [(4,)]

    for _ in ("first", "again"):
        outcomes_df = load.write_load_outcomes(site.triggers(requests), result, output)
    failures = [
        failure
        for _, failure in collect_sorted_rows(outcomes_df, "trigger_id", "failure")
    ]
    assert failures == [None, "over_budget", "empty_document", None, "invalid_time"]
    alerts = collect_sorted_rows(
        spark.read.parquet(f"{output}/alerts"), "trigger_id", "message"
    )
    assert [trigger_id for trigger_id, _ in alerts] == [1, 2, 4]
    assert (
        alerts[0][1]
        == "The load that unknown run None asked for job b failed: over_budget"
    )


@pytest.mark.parametrize(
    ("rules", "rows"), [(load.DEFAULT_RULES, 2), (BY_REVIEW_DAY, 3)]
)
def test_reload_duplicates_rows_only_when_replacing_by_review_day(
    site, output, rules, rows
):
    write_landing_file(
        site.root, f"{DAY}/a.json.gz", {"yyyymmdd": DAY}, {"yyyymmdd": "20231201"}
    )
    # The third call repeats the second, with the same output path given as a file URI.
    for request_id, output_dir in ((1, output), (2, output), (2, f"file:{output}/")):
        load.load_days(site.landing, {DAY: request_id}, site.table, output_dir, rules)
    assert site.table.read().count() == rows


def test_new_trigger_reloads_day(site, output):
    requests = []
    for job_id in ("early", "later"):
        write_landing_file(site.root, f"{DAY}/{job_id}.json.gz", {"job_id": job_id})
        requests.append((job_id, DAY))
        site.run_load(requests, output)
    assert site.totals() == [("early", [1]), ("later", [1])]


def test_replacement_trigger_reloads_day(site, output):
    for trigger_id in (1, 2):
        write_landing_file(site.root, f"{DAY}/_{trigger_id}.json.gz", {"job_id": "a"})
        site.run_load([("a", DAY)], output, trigger_id)
    assert site.totals() == [("a", [2])]


def test_day_with_unchanged_files_is_not_reparsed(spark, site, output):
    def load_both_days(request_id):
        days = dict.fromkeys([DAY, NEXT_DAY], request_id)
        rules = load.LoadRules(error_budget=1)
        return load.load_days(site.landing, days, site.table, output, rules)

    write_landing_file(site.root, f"{DAY}/a.json.gz", {"job_id": "a"})
    write_landing_file(site.root, f"{NEXT_DAY}/a.json.gz", b"{")
    statuses = load_both_days(1)
    with patch.object(parsing, "parse_lines", side_effect=AssertionError):
        assert load_both_days(2) == statuses == {DAY: "loaded", NEXT_DAY: "over_budget"}

    extra_df = make_df(spark, schemas.REVIEWS, [{"job_id": "stray", "load_day": DAY}])
    site.table.latest().append(extra_df)
    load_both_days(3)
    assert collect_sorted_rows(site.table.read(), "job_id") == [("a",)]


def test_unreadable_listed_file_blocks_commit(spark, site, output):
    site.table.latest().append(
        make_df(spark, schemas.REVIEWS, [{"job_id": "old", "load_day": DAY}])
    )
    write_landing_file(site.root, f"{DAY}/a.json.gz", {"job_id": "a"})
    listed_files = [(f"{DAY}/{name}.json.gz", 9, at(0)) for name in ("a", "gone")]
    landing = LandingFolder(
        spark, str(site.root), make_df(spark, schemas.LANDING_OBJECTS, listed_files)
    )
    with pytest.raises(PythonException, match="gone.json.gz"):
        load.load_days(landing, {DAY: 1}, site.table, output)
    assert collect_sorted_rows(site.table.read(), "job_id") == [("old",)]


def test_multi_day_load_matches_sequential_loads(spark, site, output):
    dates = [DAY, NEXT_DAY, "20240101", None]
    for day in (DAY, NEXT_DAY):
        write_landing_file(
            site.root, f"{day}/a.json.gz", *[{"yyyymmdd": date} for date in dates]
        )
    existing_df = make_df(
        spark, schemas.REVIEWS, [{"yyyymmdd": d, "load_day": "20250101"} for d in dates]
    )
    sequential_table = review_table(spark, f"{output}/table")
    for table, batches in (
        (site.table, [[DAY, NEXT_DAY]]),
        (sequential_table, [[DAY], [NEXT_DAY]]),
    ):
        table.latest().append(existing_df)
        for days in batches:
            load.load_days(
                site.landing, dict.fromkeys(days, 1), table, output, BY_REVIEW_DAY
            )

    assert collect_sorted_rows(site.table.read()) == collect_sorted_rows(
        sequential_table.read()
    )
    assert site.table.read().count() == 2 + 3 + 4


def test_reloading_empty_day_deletes_existing_rows(spark, site, output):
    site.table.latest().append(make_df(spark, schemas.REVIEWS, [{"load_day": DAY}]))
    write_landing_file(site.root, f"{DAY}/a.json.gz")
    assert load.load_days(site.landing, {DAY: 1}, site.table, output) == {DAY: "loaded"}
    assert site.table.read().isEmpty()


def test_summary_job_publishes_each_trigger_once(spark, output):
    topic = FolderTopic(spark, output)
    rows = [(1, at(0), "수집", ""), (2, at(0), None, None)]
    summary.run_summary(
        make_df(spark, schemas.SUMMARY_TRIGGERS, rows[:1]), topic, "first"
    )
    summary.run_summary(make_df(spark, schemas.SUMMARY_TRIGGERS, rows), topic, "second")

    requests_df = decode_summary_requests(topic.read())
    assert collect_sorted_rows(
        requests_df, "message_id", "msg_key", "execution_time", "requested_at"
    ) == [
        ("1", "수집", "", "first"),
        ("2", "unknown", "second", "second"),
    ]


def test_pipeline_publishes_despite_load_failure_and_resumes(
    spark, inputs, site, output
):
    write_landing_file(
        site.root, f"{DAY}/a.json.gz", *[{"job_id": "good", "yyyymmdd": "20240101"}] * 2
    )
    topic = FolderTopic(spark, f"{output}/topic")
    pipeline_args = (
        inputs,
        site.landing,
        site.table,
        site.store,
        topic,
        output,
        BY_REVIEW_DAY,
    )
    with stopping_at(DocumentStore, "upsert"):
        chain.run_pipeline(*pipeline_args)
    assert (topic.read().count(), site.table.read().count(), site.totals()) == (
        1,
        2,
        [],
    )

    trace_df = chain.run_pipeline(*pipeline_args)
    assert (topic.read().count(), site.table.latest().version) == (1, 1)
    assert collect_sorted_rows(trace_df.filter("summary_requested")) == [
        ("good", "good", "released", DAY, "loaded", True, 2)
    ]


def test_pipeline_rerun_does_not_republish_requests(spark, inputs, site, output):
    site.root.mkdir()
    broker = FakeBroker()
    for as_of in (at(400), at(500)):
        chain.run_pipeline(
            inputs, site.landing, site.table, site.store, broker, output, as_of=as_of
        )
    assert broker.ids == ["good"]


def test_new_summary_request_includes_newly_loaded_reviews(spark, output):
    broker = FakeBroker()
    for trigger_count, review_count in ((1, 1), (2, 3)):
        triggers_df = make_df(
            spark,
            schemas.SUMMARY_TRIGGERS,
            [(n, at(0), "a") for n in range(trigger_count)],
        )
        reviews_df = make_df(spark, schemas.REVIEWS, [{"job_id": "a"}] * review_count)
        summaries_df = summary.process_summary_triggers(
            triggers_df, reviews_df, broker, output
        )
    assert broker.ids == ["0", "1"]
    assert collect_sorted_rows(summaries_df, "trigger_id", "summary") == [
        (0, "This job collected 1 review."),
        (1, "This job collected 3 reviews."),
    ]


def run_commands(base_dir, *commands):
    """Run CLI commands, replacing ``@`` with ``base_dir``."""
    for command in commands:
        cli.main([arg.replace("@", str(base_dir)) for arg in command.split()])


MONITOR_OPTIONS = (
    "--requests @/crawl_requests.parquet --responses @/crawl_responses.parquet"
    " --stages @/stage_limits.parquet --control @/control_messages.parquet"
)
STORE_OPTIONS = "--landing @/landing --reviews @/reviews --documents @/documents"
LIVE_OPTIONS = "--runs @/runs --control @/control --stages @/stage_limits.parquet"


@pytest.mark.parametrize(
    "commands",
    [
        [
            f"monitor {MONITOR_OPTIONS} --output @/m",
            f"load --triggers @/m/load_triggers {STORE_OPTIONS} --replace-by yyyymmdd --output @/l",
            "summary --triggers @/m/summary_triggers --summary-topic @/topic",
        ],
        [
            f"chain {MONITOR_OPTIONS} {STORE_OPTIONS} --summary-topic @/topic --output @/c"
        ],
        [f"follow {LIVE_OPTIONS} {STORE_OPTIONS} --summary-topic @/topic --output @/f"],
    ],
    ids=["one by one", "chained", "live"],
)
def test_cli_builds_job_document_end_to_end(spark, inputs, site, tmp_path, commands):
    write_landing_file(site.root, f"{DAY}/a.json.gz", {"job_id": "good"})
    done_record = make_control_record("good", "done", 9, 9, step="aggregation")
    add_stream_file(
        tmp_path / "runs",
        schemas.JOB_RUNS,
        [make_run("r", "good"), make_run(None, None, 99)],
    )
    add_stream_file(
        tmp_path / "control", schemas.TOPIC_RECORDS, [done_record, record(None, 99)]
    )
    run_commands(tmp_path, *commands)

    assert site.totals() == [("good", [1])]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/topic"), "msg_key") == [
        (b"good",)
    ]


def test_track_command_appends_one_outcome_per_stage(spark, tmp_path):
    write_table(tmp_path, "stage_limits", STAGES)
    add_stream_file(
        tmp_path / "runs",
        schemas.JOB_RUNS,
        [make_run("r", "j"), make_run(None, None, 999)],
    )
    records = [make_control_record("j", "error", 9), record(None, 999)]
    add_stream_file(tmp_path / "control", schemas.TOPIC_RECORDS, records)
    run_commands(tmp_path, *[f"track {LIVE_OPTIONS} --output @/t"] * 2)

    outcomes_df = spark.read.parquet(f"{tmp_path}/t/stage_outcomes")
    assert collect_sorted_rows(outcomes_df, "outcome") == [
        ("failed",),
        *[("timed_out",)] * 3,
    ]


def test_monitor_live_command_retries_and_finishes(spark, inputs, tmp_path):
    run_commands(
        tmp_path, f"monitor-live {MONITOR_OPTIONS} --output @/m --retry --finish"
    )
    alerts_df = spark.read.parquet(f"{tmp_path}/m/alerts").filter(
        "step = 'aggregation'"
    )
    assert collect_sorted_rows(alerts_df, "run_id", "decided_at", "reason") == [
        ("broken", at(620), "disk full")
    ]


def test_load_output_can_be_queried_and_served_per_job(spark, site, tmp_path, capsys):
    write_landing_file(
        site.root,
        f"{DAY}/a.json.gz",
        *[{"job_id": job_id, "yyyymm": "01"} for job_id in "aab"],
    )
    write_table(tmp_path, "load_triggers", [(1, at(0), "a", DAY)])
    run_commands(
        tmp_path,
        f"load --triggers @/load_triggers.parquet {STORE_OPTIONS} --output @/l",
        "query monthly_stats --data @ --save @/all",
        "query validate_documents --data @ --save @/valid",
        "stats --job b --reviews @/reviews --save @/one",
        "lookup --job a b --documents @/documents --save @/found",
        "refresh --job a b c --reviews @/reviews --documents @/documents --output @/r --save @/new",
    )

    def read_saved_rows(name, *columns):
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{name}"), "job_id", *columns
        )

    assert read_saved_rows("all", "total_reviews") == [("a", 2), ("b", 1)]
    assert read_saved_rows("one", "total_reviews") == [("b", 1)]
    assert read_saved_rows("found") == read_saved_rows("valid") == [("a",)]
    expected_actions = [("a", 2, "replaced"), ("b", 1, "inserted"), ("c", 0, "refused")]
    assert read_saved_rows("new", "cnt", "action") == expected_actions
    assert (
        "matched=1, modified=1, inserted=1, removed=0, documents=2"
        in capsys.readouterr().out
    )


def test_full_load_reads_all_folders_and_ignores_error_budget(spark, site, output):
    site.table.latest().append(
        make_df(spark, schemas.REVIEWS, [{"load_day": "20250101"}])
    )
    write_landing_file(
        site.root, f"{DAY}/a.json.gz", {"job_id": "a"}, *[b"{\xff"] * 1_000
    )
    write_landing_file(site.root, f"{NEXT_DAY}/retry/a.json.gz", {"job_id": "b"})
    rebuilt_df = load.run_full_load(site.landing, site.table, output)

    assert collect_sorted_rows(rebuilt_df, "load_day", "job_id") == [
        (DAY, "a"),
        (NEXT_DAY, "b"),
    ]
    quarantined = collect_sorted_rows(
        open_line_quarantine(spark, output).read(), "load_day", "line_text"
    )
    assert quarantined == [(DAY, "{�")] * 1_000


def test_cli_imports_appends_to_and_compacts_review_table(
    spark, site, tmp_path, capsys
):
    write_table(tmp_path, "reviews", [{"job_id": "old", "load_day": DAY}])
    write_table(tmp_path, "stored_documents", [make_document("old", [("01", 1)])])
    write_landing_file(site.root, f"{DAY}/a.json.gz", {"job_id": "new"})
    run_commands(
        tmp_path,
        "import --data @ --reviews @/reviews --documents @/documents",
        "watch --landing @/landing --reviews @/reviews --output @/w",
        "compact --reviews @/reviews",
        "query monthly_stats --data @ --save @/saved",
    )

    assert collect_sorted_rows(site.table.read(), "job_id") == [("new",), ("old",)]
    assert site.totals() == [("old", [1])]
    assert (
        len(capsys.readouterr().out.splitlines())
        == len(site.table.unused_folders())
        == 2
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/saved"), "job_id") == [
        ("old",)
    ]
