"""Tests for streaming jobs: SQL parity, restarts, replayed batches and late-arriving data.

All posts and page views built here are synthetic.
"""

import math
import os
import random
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalyard.operators import joins
from signalyard.plans import streaming as plans
from signalyard.sources.local import create_local_dataframe
from signalyard.sources.tables import SCHEMAS
from signalyard.streaming import (
    audience,
    clickstream,
    experiment,
    log_source,
    online,
    tags,
    words,
)
from signalyard.streaming.inputs import (
    build_kafka_options,
    kafka_to_records,
    open_stream,
    stream_lines,
)
from signalyard.streaming.replay import replay_table
from signalyard.streaming.runtime import StreamRun
from tests.support import (
    assert_matches_sql,
    at,
    collect_rows,
    rows_written_between,
    run_sql,
    parametrize_sql_queries,
    write_parquet,
    write_table,
)

EARLY_POSTS = [
    (1, at(0), "chat", 1, "#a  the hello"),
    (2, at(61.5), "chat", None, "#b #b # #A"),
    (3, at(599), "news", 2, None),
    (4, at(3601), "news", 2, " other\t#a "),
]
LATE_POSTS = [
    EARLY_POSTS[1],
    (5, at(601.999), "chat", 3, "the #a"),
    (6, at(59), "news", 3, "#a #a #a #a #a"),
    (7, at(3599), "news", 1, ""),
]
EARLY_VIEWS = [
    (1, at(0), "/\t200\t01234\t7"),
    (2, at(14.5), "\t404\t1234\t007\textra"),
    (3, at(3599), "/a\t200\t5\t8"),
    (4, at(1), "/\t200\t1"),
]
LATE_VIEWS = [EARLY_VIEWS[0], (5, at(1), "/\t500\t5\t8"), (6, at(2), "/\tx\t5\t8")]


class FakeTopic:
    """A Parquet-backed fake topic. Each appended batch is consumed by a separate job run."""

    def __init__(self, spark, base_dir: Path, table: str):
        self.spark = spark
        self.folder = base_dir / "tables"
        self.table = table
        self.run = StreamRun(str(base_dir / "checkpoint"), str(base_dir / "output"))
        self.deliveries = 0

    def deliver(self, rows, start_job):
        self.deliveries += 1
        path = self.folder / f"{self.table}.parquet" / f"{self.deliveries}.parquet"
        write_parquet(path, SCHEMAS[self.table], rows)
        return start_job(
            replay_table(self.spark, str(self.folder), self.table), self.run
        ).finish()

    def lose_commits(self):
        """Delete checkpoint commits to simulate a pre-commit crash and force a replay.

        Assumes only one batch has run so far.
        """
        for offsets_dir in Path(self.run.checkpoint).glob("*/offsets"):
            for commit_file in (offsets_dir.parent / "commits").iterdir():
                commit_file.unlink()


@parametrize_sql_queries(plans)
def test_query_matches_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), tables, sql)


def running_counts(posts, run):
    initial_df = create_local_dataframe(
        posts.sparkSession, [("hello", 1), ("world", 1)], words.RUNNING_TOTALS_SCHEMA
    )
    return words.start_running_word_counts(posts, run, initial_df)


def match_counts(posts, run):
    return words.start_match_counts(posts, run, "the")


@pytest.mark.parametrize(
    ("start", "sql"),
    [
        (words.start_batch_word_counts, plans.STREAM_WORD_COUNT_RECOVERABLE_SQL),
        (words.start_sliding_word_counts, plans.STREAM_SLIDING_WORD_COUNT_SQL),
        (running_counts, plans.STREAM_RUNNING_WORD_COUNT_SQL),
        (match_counts, plans.STREAM_UNION_GREP_SQL),
        (tags.start_popular_tags, plans.STREAM_POPULAR_TAGS_SQL),
    ],
    ids=["batch words", "sliding words", "running words", "matches", "tags"],
)
def test_post_job_handles_crash_and_late_data(spark, tmp_path, start, sql):
    topic = FakeTopic(spark, tmp_path, "posts")
    topic.deliver(EARLY_POSTS, start)
    topic.lose_commits()
    assert_matches_sql(topic.deliver(LATE_POSTS, start), topic.folder, sql)


@pytest.mark.parametrize(
    ("metric", "sql"),
    [
        ("zip-error-rate", plans.STREAM_ZIP_ERROR_RATE_SQL),
        ("active-users", plans.STREAM_ACTIVE_USERS_SQL),
    ],
    ids=["error rate", "active users"],
)
def test_clickstream_job_handles_restart_and_late_data(spark, tmp_path, metric, sql):
    def start_job(lines_df, run):
        return clickstream.start_metric(metric, lines_df, run)

    topic = FakeTopic(spark, tmp_path, "page_views")
    topic.deliver(EARLY_VIEWS, start_job)
    assert_matches_sql(topic.deliver(LATE_VIEWS, start_job), topic.folder, sql)


def test_late_row_rewrites_only_affected_hour_partitions(spark, tmp_path):
    def start_job(lines_df, run):
        return clickstream.start_metric("active-users", lines_df, run)

    def make_page_views(user_id, *hours):
        return [
            (user_id, at(hour * 3600 + 3595), f"/\t200\t1\t{user_id}") for hour in hours
        ]

    topic = FakeTopic(spark, tmp_path, "page_views")
    topic.deliver(make_page_views(1, 0, 5, 10), start_job)
    result_df = topic.deliver(make_page_views(2, 0, 10), start_job)
    assert_matches_sql(result_df, topic.folder, plans.STREAM_ACTIVE_USERS_SQL)
    write_counts = Counter(
        path.name for path in Path(topic.run.output).glob("rows/*/epoch_hour=*")
    )
    assert [write_counts[hour] for hour in sorted(write_counts)] == [2, 2, 1, 1, 2, 2]


@pytest.mark.parametrize(
    ("start", "changes"),
    [(words.start_sliding_word_counts, 20 + 11), (tags.start_popular_tags, 30 + 5)],
    ids=["entering and leaving", "long and short windows"],
)
def test_late_post_writes_only_changed_rows(spark, tmp_path, start, changes):
    topic = FakeTopic(spark, tmp_path, "posts")
    before_df = topic.deliver(
        [(n, at(n), "t", 1, f"#a #a #b w{n}") for n in range(0, 90, 3)], start
    )
    after_df = topic.deliver([(99, at(30), "t", 1, "#a")], start)
    written_rows = rows_written_between(before_df, after_df)
    assert len(written_rows) == changes and all("#a" in row for row in written_rows)


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    input_dir = tmp_path / "texts"
    run = StreamRun(str(tmp_path / "state"), str(tmp_path / "out"))
    input_dir.mkdir()
    for name, mtime in (("new", 2e9), ("old", 1e6)):
        (input_dir / name).write_text(name)
        os.utime(input_dir / name, (mtime, mtime))
        posts = open_stream(spark, [str(input_dir)], "posts", "text")
        counts_df = words.start_batch_word_counts(posts, run).finish()
    assert collect_rows(counts_df.drop("batch_start")) == [("new", 1), ("old", 1)]


def test_union_grep_reads_all_or_selected_topics(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "posts", [(n, at(0), f"t{n}", 1, "the") for n in range(11)]
    )
    assert collect_rows(plans.stream_union_grep(spark, data_dir)) == [(at(0), 11)]
    assert collect_rows(plans.stream_union_grep(spark, data_dir, ["t1", "t2"])) == [
        (at(0), 2)
    ]


def test_known_users_join_works_above_broadcast_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    users_df = spark.range(8, 100).selectExpr("id AS user_id", "string(id) AS name")
    matched_df = FakeTopic(spark, tmp_path, "page_views").deliver(
        EARLY_VIEWS,
        lambda lines_df, run: clickstream.start_metric(
            "known-users", lines_df, run, users_df
        ),
    )
    assert collect_rows(matched_df) == [(3, at(3599), 8, "8")]


def test_drops_only_rows_older_than_watermark(spark, tmp_path):
    topic = FakeTopic(spark, tmp_path, "posts")
    topic.run = replace(topic.run, late_by="1 minute")
    topic.deliver([(1, at(600), "t", 1, "the")], match_counts)
    counts_df = topic.deliver(
        [(2, at(0), "t", 1, "the"), (3, at(590), "t", 1, "the")], match_counts
    )
    assert collect_rows(counts_df) == [(at(590), 1), (at(600), 1)]


def test_new_checkpoint_resets_output(spark, tmp_path):
    topic = FakeTopic(spark, tmp_path, "posts")
    topic.deliver([(1, at(0), "t", 1, "a")], words.start_batch_word_counts)
    topic.run = replace(topic.run, checkpoint=str(tmp_path / "new checkpoint"))
    counts_df = topic.deliver([(2, at(0), "t", 1, "a")], words.start_batch_word_counts)
    assert collect_rows(counts_df) == [(at(0), "a", 2)]


def test_counts_only_subscribed_topics(spark, tmp_path):
    posts = [(n, at(0), topic, 1, topic) for n, topic in enumerate("abc")]
    changelog_df = FakeTopic(spark, tmp_path, "posts").deliver(
        posts,
        lambda stream, run: words.start_sliding_word_counts(
            stream, run, "a,c", length=4
        ),
    )
    assert collect_rows(changelog_df) == [
        (at(2), "a", 1),
        (at(2), "c", 1),
        (at(6), "a", 0),
        (at(6), "c", 0),
    ]


def test_unknown_metric_is_rejected(spark, tables):
    with pytest.raises(ValueError, match="unknown metric"):
        clickstream.start_metric(
            "bounce", replay_table(spark, tables, "page_views"), None
        )


def test_kafka_options_use_earliest_offsets_and_limit_batch_size():
    assert build_kafka_options("kafka://broker:9092/reports,more", cores=4) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "reports,more",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 8_000_000,
        "minPartitions": 4,
    }


def test_converts_kafka_rows_to_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = create_local_dataframe(
        spark, [(None, "é".encode(), "t", n, 0, at(0)) for n in (0, 1)], schema
    )
    first, second = collect_rows(kafka_to_records(kafka_df))
    assert first[0] != second[0] and first[1:] == (at(0), "t", None, "é")


@pytest.fixture(scope="module")
def crowd():
    """Build skewed posts (a third by user 0) whose user cardinality exceeds sketch capacity."""
    rng = random.Random(2)
    user_ids = (
        [0] * 30_000 + [rng.randrange(1, 12) for _ in range(9000)] + list(range(51_000))
    )
    rng.shuffle(user_ids)
    return [
        (n, at(rng.uniform(0, 20)), "t", user_id, "")
        for n, user_id in enumerate([*user_ids, None])
    ]


def test_heavy_user_estimates_are_within_error_bound(spark, tmp_path, crowd):
    topic = FakeTopic(spark, tmp_path, "posts")
    topic.deliver(crowd[::2], audience.start_heavy_users)
    result = collect_rows(topic.deliver(crowd[1::2], audience.start_heavy_users))
    counts_by_window = defaultdict(Counter)
    for _, event_time, _, user_id, _ in crowd[:-1]:
        for window_start in (None, at(event_time.second // 10 * 10)):
            counts_by_window[window_start][user_id] += 1
    assert len(result) == 10 * len(counts_by_window)
    for window_start, rank, exact_user_id, exact_count, user_id, estimate in result:
        counts = counts_by_window[window_start]
        top_users = sorted(
            counts.most_common(20), key=lambda entry: (-entry[1], entry[0])
        )
        assert (exact_user_id, exact_count) == top_users[rank - 1]
        assert counts[user_id] <= estimate <= counts[user_id] + 0.001 * counts.total()
        assert estimate >= exact_count


def test_heavy_users_ranking_matches_exact_counts(spark, tables):
    count_sql = (
        "SELECT user_id, count(*) n FROM posts GROUP BY 1 HAVING user_id IS NOT NULL"
    )
    top_users = run_sql(
        tables, f"{count_sql} ORDER BY n DESC, user_id LIMIT 10"
    ).to_pylist()
    overall_rows = [
        row
        for row in collect_rows(plans.stream_heavy_users(spark, tables))
        if row[0] is None
    ]
    assert [row[2:4] for row in overall_rows] == [
        (row["user_id"], row["n"]) for row in top_users
    ]
    assert all(estimate >= count for *_, count, _, estimate in overall_rows)


def test_distinct_user_counts_ignore_duplicates_and_batch_boundaries(
    spark, tmp_path, crowd
):
    topic = FakeTopic(spark, tmp_path, "posts")
    topic.deliver(crowd[:40_000:-1], audience.start_distinct_users)
    result = collect_rows(topic.deliver(crowd[:60_000], audience.start_distinct_users))
    single_run_df = plans.stream_distinct_users(
        spark, write_table(tmp_path / "once", "posts", crowd)
    )
    assert result == collect_rows(single_run_df) and len(result) == 4
    seen_users = set()
    for (
        batch_start,
        batch_exact,
        overall_exact,
        batch_estimate,
        overall_estimate,
        error_pct,
    ) in result:
        batch_users = {
            post[3]
            for post in crowd[:-1]
            if post[1].second // 5 == batch_start.second // 5
        }
        seen_users |= batch_users
        assert (batch_exact, overall_exact) == (len(batch_users), len(seen_users))
        assert batch_estimate == pytest.approx(batch_exact, rel=0.08)
        assert error_pct == pytest.approx((overall_estimate / overall_exact - 1) * 100)
        assert abs(error_pct) < 8


def sample(point_id, seconds, treated, value):
    return (
        point_id,
        at(seconds),
        None,
        None,
        treated,
        None,
        None,
        value,
        None,
        None,
        None,
    )


def test_welch_t_test_matches_reference_formula(spark, tmp_path):
    rng = random.Random(4)
    samples = [
        sample(0, 0, True, 1e6 + 0.1),
        sample(1, 1, None, 5),
        sample(2, 2, False, math.nan),
    ]
    samples += [sample(3 + n, 60, n % 2 == 0, 1e6 + 0.1) for n in range(6)]
    for n in range(300):
        effect = 2.0 * (n % 2) * (n >= 100)
        samples.append(
            sample(10 + n, 120 + n // 100 * 60, n % 2 == 1, rng.gauss(1e6 + effect, 1))
        )
    result = collect_rows(
        plans.stream_ab_test(spark, write_table(tmp_path, "labeled_points", samples))
    )

    assert result[0][1:] == (0, 1, None, None, None, False, False)
    assert result[1][1:] == (3, 4, None, None, None, False, False)
    assert [row[6:] for row in result[2:]] == [
        (False, False),
        (True, True),
        (True, False),
    ]
    for batch_start, *sizes, t_statistic, dof, _, _, _ in result[2:]:
        valid_samples = [
            s
            for s in samples
            if s[1].minute <= batch_start.minute and not math.isnan(s[7])
        ]
        arms = [
            np.array([s[7] for s in valid_samples if s[4] is arm])
            for arm in (False, True)
        ]
        squared_se = np.array([arm.var(ddof=1) / len(arm) for arm in arms])
        assert sizes == [len(arm) for arm in arms]
        assert t_statistic == pytest.approx(
            (arms[0].mean() - arms[1].mean()) / squared_se.sum() ** 0.5
        )
        assert dof == pytest.approx(
            squared_se.sum() ** 2 / sum(squared_se**2 / (np.array(sizes) - 1))
        )
    assert result[-1][5] == 0


@pytest.mark.parametrize(
    ("options", "cause"),
    [
        ({"stop_when_significant": True}, "significance"),
        ({"max_batches": 1}, "batch limit"),
    ],
)
def test_experiment_terminates_on_stop_condition(
    spark, tmp_path, reports, options, cause
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text(
        "true,9\ntrue,9.1\nfalse,1\nfalse,1.1\nbroken\n"
    )
    samples_df = experiment.parse_samples(stream_lines(spark, str(tmp_path / "in")))
    run = StreamRun(
        str(tmp_path / "checkpoint"), str(tmp_path / "out"), interval="1 second"
    )
    job = experiment.start_experiment(samples_df, run, **options)
    assert job.queries[0].awaitTermination(120)
    assert reports("experiment") == [{"batch": 0, "stopped_by": cause}]


def test_log_source_reads_recursively_and_skips_hidden_directories(spark, tmp_path):
    tables = tmp_path / "_tables"
    for subdir in ("day=1", "day=2/hour=0", "_temporary/0", "day=2/.staging"):
        segment_path = tables / "conn_messages.parquet" / subdir / "0.parquet"
        write_parquet(
            segment_path, SCHEMAS["conn_messages"], [(1, at(0), None, None)] * 5
        )
    assert collect_rows(plans.stream_source_event_count(spark, str(tables))) == [
        (at(0), 10)
    ]


def test_log_source_resumes_after_failure(spark, tmp_path, reports):
    log_dir = tmp_path / "conn_messages.parquet"
    failure_marker = tmp_path / "failed once"
    for segment in range(2):
        records = [(n, at(n % 50), None, None) for n in range(400)]
        write_parquet(log_dir / f"{segment}.parquet", SCHEMAS["conn_messages"], records)

    class FailingReader(log_source.SegmentLogReader):
        def read(self, partition):
            if partition.start and not failure_marker.exists():
                failure_marker.touch()
                raise OSError("connection lost")
            return super().read(partition)

    class FailingLog(log_source.SegmentLogDataSource):
        def streamReader(self, schema):
            return FailingReader(schema, self.options)

    batch_bytes = (log_dir / "0.parquet").stat().st_size * 2 // 3 + 1
    run = StreamRun(str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    counts_df = log_source.count_logged_events(
        spark, str(log_dir), "logged_at", run, batch_bytes, FailingLog
    )
    assert len(reports("stream restart")) == 1
    assert_matches_sql(counts_df, tmp_path, plans.STREAM_SOURCE_EVENT_COUNT_SQL)


@pytest.fixture(scope="module")
def observations(tables):
    arrow_table = run_sql(
        tables,
        "SELECT features, real_label, binary_label FROM labeled_points "
        "WHERE list_count(features) = 10 AND isfinite(list_sum(features) + real_label) "
        "AND binary_label IS NOT NULL ORDER BY point_id",
    )
    return [np.array(column.to_pylist()) for column in arrow_table.columns]


def train_with_crash_recovery(spark, base_dir, model, features, labels):
    """Train on two batches, replaying the first, and return the model and its predictions."""
    labelled_lines = [
        f"({label},{point})" for label, point in zip(labels, features.tolist())
    ]
    lines = labelled_lines if model.supervised else list(map(str, features.tolist()))
    topic = FakeTopic(spark, base_dir, "unused")
    for name in ("training", "test"):
        (base_dir / name).mkdir()
    for batch_id in (0, 1):
        (base_dir / "training" / f"{batch_id}.txt").write_text(
            "\n".join([*lines[batch_id::2], "broken"])
        )
        if batch_id:
            topic.lose_commits()
            (base_dir / "test" / "all.txt").write_text("\n".join(labelled_lines))
        trainer = online.OnlineTrainer(spark, topic.run, model)
        streams = (
            stream_lines(spark, str(base_dir / name)) for name in ("training", "test")
        )
        predictions_df = trainer.start(*streams).finish()
    return trainer.model, predictions_df


def test_online_kmeans_processes_each_point_exactly_once(spark, tmp_path, observations):
    features, _, labels = observations
    initial_model = online.OnlineKMeans.random(6, 10, seed=1)
    initial_model.centres[0] = 1000
    model, predictions_df = train_with_crash_recovery(
        spark, tmp_path, initial_model, features, labels
    )
    assert model.weights.sum() == predictions_df.count() == len(features)
    assert model.weights.min() > 0
    assert model.weights @ model.centres / len(features) == pytest.approx(
        features.mean(axis=0)
    )
    cost = ((features[:, None] - model.centres) ** 2).sum(axis=2).min(axis=1).sum()
    assert cost < 0.7 * ((features - features.mean(axis=0)) ** 2).sum()


def test_online_regression_matches_closed_form_ridge(spark, tmp_path, observations):
    features, labels, _ = observations
    initial_model = online.OnlineLinearRegression.zeros(10)
    model, _ = train_with_crash_recovery(
        spark, tmp_path, initial_model, features, labels
    )
    ridge_weights = np.linalg.solve(
        features.T @ features + np.eye(10), features.T @ labels
    )
    assert model.weights == pytest.approx(ridge_weights)


def test_online_classifier_is_accurate(spark, tmp_path, observations):
    features, _, labels = observations
    initial_model = online.OnlineLogisticRegression.zeros(10)
    _, predictions_df = train_with_crash_recovery(
        spark, tmp_path, initial_model, features, labels
    )
    assert (
        predictions_df.select(F.expr("avg(int(label = prediction))")).first()[0] > 0.85
    )
