"""Model tests covering holdout accuracy, data leakage from the test week and degenerate input."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from pullscribe.jobs.learning import backtest_forecast, score_post_risk, train_post_risk
from pullscribe.models.post_risk import evaluate_on_last_week
from pullscribe.models.templates import summarize_templates
from pullscribe.models.volume import backtest_last_week, forecast_next_week
from pullscribe.plans.estimates import discover_comment_templates
from pullscribe.schemas import COMMENTS, REQUESTS, RESPONSES
from pullscribe.sources.tables import load_table, table_path
from tests.support import START, at, create_df, request, collect_sorted_rows

MONDAY = datetime(2025, 2, 10)
RECEIPT = '{"subject":{"id":"S"}}'
REFUSAL = '{"errors":[{}]}'


def create_hourly_requests_df(spark, counts):
    timestamps = [
        MONDAY + timedelta(hours=hour)
        for hour, n in enumerate(counts)
        for _ in range(n)
    ]
    return create_df(spark, "requested_at timestamp_ntz", [(ts,) for ts in timestamps])


def make_weekly_seasonal_counts(weeks: int) -> np.ndarray:
    """Return expected hourly counts with daytime peaks, weekend dips and a Tuesday 03:00 spike."""
    weekly_profile = np.outer([1, 1, 1, 1, 1, 0.3, 0.3], [4] * 8 + [25] * 10 + [6] * 6)
    weekly_profile[1, 3] = 150
    return np.tile(weekly_profile.ravel(), weeks)


def compute_roc_auc(scores: list[tuple[bool, float]]) -> float:
    positive_scores = np.array([score for label, score in scores if label])[:, None]
    negative_scores = np.array([score for label, score in scores if not label])
    return float(
        np.mean(
            (positive_scores > negative_scores)
            + (positive_scores == negative_scores) / 2
        )
    )


class TestVolume:
    def test_forecast_outperforms_seasonal_naive_baseline(self, spark, out, data_root):
        requests_path = table_path(str(data_root / "sf0.01"), "comment_requests")
        backtest = backtest_forecast(spark, requests_path, f"{out}/report")
        hourly_rows = backtest.hours.collect()
        assert len({row.hour_start for row in hourly_rows}) == len(hourly_rows) == 168
        errors = [abs(row.actual - row.predicted) for row in hourly_rows]
        assert backtest.model_error == pytest.approx(np.mean(errors))
        assert backtest.model_error < backtest.baseline_error
        metrics = spark.read.json(f"{out}/report/quality").first()
        assert metrics.model_error == backtest.model_error
        assert metrics.baseline_error == backtest.baseline_error

    def test_learns_weekly_seasonality_and_ignores_one_off_spike(self, spark):
        counts = np.random.default_rng(0).poisson(make_weekly_seasonal_counts(4))
        counts[2 * 168 + 60] += 2000
        forecast = collect_sorted_rows(
            forecast_next_week(create_hourly_requests_df(spark, counts))
        )
        assert forecast[0][0] == MONDAY + timedelta(weeks=4)
        predicted = np.array([row[1] for row in forecast])
        assert predicted[27] > 120 and predicted[60] < 35
        assert np.abs(predicted - make_weekly_seasonal_counts(1)).mean() < 2

    def test_holdout_week_does_not_leak_into_predictions(self, spark):
        counts = np.random.default_rng(1).poisson(make_weekly_seasonal_counts(4))
        original_backtest = backtest_last_week(create_hourly_requests_df(spark, counts))
        week_over_week_diff = counts[-168:] - counts[-336:-168]
        assert original_backtest.baseline_error == pytest.approx(
            np.abs(week_over_week_diff).mean()
        )
        counts[-168:] = [0] * 150 + [1] + [0] * 17
        modified_backtest = backtest_last_week(
            create_hourly_requests_df(spark, counts).repartition(3)
        )
        columns = "hour_start", "predicted"
        assert collect_sorted_rows(
            original_backtest.hours, *columns
        ) == collect_sorted_rows(modified_backtest.hours, *columns)

    @pytest.mark.parametrize(
        "start",
        [[1] + [0] * 5 * 168, [1] + [0] * 13 * 168, [1, 0, 0] * 20 * 56 + [1]],
        ids=["stray 5 weeks early", "stray 13 weeks early", "long quiet start"],
    )
    def test_sparse_early_history_does_not_bias_forecast(self, spark, start):
        active_counts = np.random.default_rng(2).poisson(make_weekly_seasonal_counts(4))
        requests_df = create_hourly_requests_df(spark, [*start[:-1], *active_counts])
        backtest = backtest_last_week(requests_df)
        reference_backtest = backtest_last_week(
            create_hourly_requests_df(spark, active_counts)
        )
        assert backtest.model_error < min(
            backtest.baseline_error, 1.02 * reference_backtest.model_error
        )
        predicted_total = sum(
            row.predicted for row in forecast_next_week(requests_df).collect()
        )
        assert predicted_total == pytest.approx(active_counts[-168:].sum(), rel=0.05)

    @pytest.mark.parametrize(
        ("days", "expected"), [(1, 0.0), (7, 0.0), (8, 2.0), (10, 2.0)]
    )
    def test_handles_short_histories(self, spark, days, expected):
        hourly_rows = backtest_last_week(
            create_hourly_requests_df(spark, [2] * 24 * days)
        ).hours.collect()
        assert [row.predicted for row in hourly_rows] == pytest.approx([expected] * 168)


class TestPostRisk:
    def test_saved_model_outperforms_repository_failure_rate_baseline(
        self, spark, out, data_root
    ):
        data_dir = str(data_root / "sf0.01")
        requests_path, log_path = (
            table_path(data_dir, n) for n in ("comment_requests", "post_responses")
        )
        evaluation = train_post_risk(spark, requests_path, log_path, f"{out}/model")
        expected_auc = compute_roc_auc(
            collect_sorted_rows(evaluation.scores, "failed", "risk")
        )
        assert evaluation.model_auc == pytest.approx(expected_auc, abs=1e-3)
        assert evaluation.model_auc > evaluation.baseline_auc
        assert (
            spark.read.json(f"{out}/model/quality").first().model_auc
            == evaluation.model_auc
        )

        score_post_risk(spark, requests_path, f"{out}/model", f"{out}/scores")
        rescored = dict(spark.read.parquet(f"{out}/scores").collect())
        assert len(rescored) == spark.read.parquet(requests_path).count()
        assert all(0 <= risk <= 1 for risk in rescored.values())
        assert all(
            rescored[row.request_id] == row.risk for row in evaluation.scores.collect()
        )

    def test_holdout_labels_do_not_leak_into_risk_scores(self, spark):
        rng = Random(7)
        choices = ["a/good", "a/bad", None], [1, None], [None, "", "text"]
        rows = [
            request(n, *map(rng.choice, choices), at(days=n // 20)) for n in range(400)
        ]
        requests_df = create_df(spark, REQUESTS, rows)

        def score_holdout(holdout_response):
            training_responses = [
                REFUSAL if row[1] == "a/bad" else RECEIPT for row in rows[:260]
            ]
            log_rows = [
                (n, text, START)
                for n, text in enumerate(training_responses + [holdout_response] * 140)
            ]
            evaluation = evaluate_on_last_week(
                requests_df, create_df(spark, RESPONSES, log_rows * 2)
            )
            assert evaluation.model_auc is None
            return collect_sorted_rows(evaluation.scores, "request_id", "risk")

        risks = score_holdout(None)
        assert risks == score_holdout(RECEIPT)
        assert [n for n, _ in risks] == list(range(260, 400))
        assert all((risk > 0.5) == (rows[n][1] == "a/bad") for n, risk in risks)

    @pytest.mark.parametrize("days", [0, 30], ids=["no training", "one class"])
    def test_handles_insufficient_training_data(self, spark, days):
        requests_df = create_df(
            spark, REQUESTS, [request(1), request(2, time=at(days=days))]
        )
        responses_df = create_df(
            spark, RESPONSES, [(1, RECEIPT, START), (2, REFUSAL, START)]
        )
        scores = evaluate_on_last_week(requests_df, responses_df).scores.collect()
        assert scores and all(0 < row.risk < 1 for row in scores)


class TestTemplates:
    def test_recovers_templates_from_generated_comments(self, spark):
        # Generate synthetic bot messages.
        rng = Random(8)
        names = [
            "api",
            "web-shop",
            "docs",
            "core_old",
            "größe",
            "billing.next",
            "queue",
        ]

        def generate_findings() -> str:
            sampled_names = rng.sample(names, rng.randint(1, 5))
            return "Findings:" + "".join(
                f"\r\n* `{name}` in {name}" for name in sampled_names
            )

        body_generators = {
            "Deployed <*> to <*> in <*> s.": lambda: (
                f"Deployed {rng.choice(names)} to {rng.choice(names)} "
                f"in {rng.random():.2f} s."
            ),
            "Run <*> passed: <*>": lambda: (
                f"Run {rng.randrange(999)} passed: https://x.invalid/1"
            ),
            "Run <*> failed: <*>": lambda: (
                f" Run 4f{rng.randrange(99)}a  failed: http://y.invalid"
            ),
            "Findings:\n* <*> in <*>": generate_findings,
            "Looks good": lambda: "Looks good",
            "": lambda: rng.choice(["", " \n"]),
        }
        rows = [
            (n, f"S{n % 4 // 3}", generate(), at(n))
            for generate in body_generators.values()
            for n in range(100)
        ]
        summary_df = summarize_templates(create_df(spark, COMMENTS, rows))
        columns = (
            "template",
            "comments",
            "subjects",
            "most_on_one_subject",
            "first_at",
            "last_at",
        )
        expected = [
            (template, 100, 2, 75, at(0), at(99))
            for template in sorted(body_generators)
        ]
        assert collect_sorted_rows(summary_df, *columns) == expected

    def test_frequent_and_single_word_templates_are_not_merged_into_wildcards(
        self, spark
    ):
        rare_variants = [
            f"All checks are {word}."
            for word in ("gren", "greeen", "ok", "fine", "done")
        ]
        single_words = ["Thanks", "Done", "Ping", "Bump", "Why", "Yes"]
        bodies = ["All checks are green."] * 100 + rare_variants + single_words + ["42"]
        summary_df = summarize_templates(
            create_df(spark, COMMENTS, [(1, "S", b, START) for b in bodies])
        )
        expected = {"All checks are green.": 100, "All checks are <*>.": 5, "<*>": 1}
        assert dict(
            collect_sorted_rows(summary_df, "template", "comments")
        ) == expected | dict.fromkeys(single_words, 1)

    def test_long_comments_are_not_truncated(self, spark):
        prefix = "a-" * 20_000 + " word" * 20_000
        rows = [
            (n, "S", prefix + suffix, START)
            for n, suffix in enumerate([" 1!", " 2!", " 3?"])
        ]
        summary = collect_sorted_rows(
            summarize_templates(create_df(spark, COMMENTS, rows)),
            "template",
            "comments",
        )
        assert summary == [(prefix + " <*>!", 2), (prefix + " <*>?", 1)]

    def test_small_template_set_covers_all_sample_comments(self, spark, data_root):
        data_dir = str(data_root / "sf0.01")
        templates = discover_comment_templates(spark, data_dir).collect()
        comments_df = load_table(spark, data_dir, "stored_comments")
        assert sum(row.comments for row in templates) == comments_df.count()
        assert sum(row.share for row in templates) == pytest.approx(1)
        assert len(templates) < comments_df.select("body").distinct().count() / 50
