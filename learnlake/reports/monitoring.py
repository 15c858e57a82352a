"""Approximate metrics for monitoring large datasets, built from fixed-size sketches that merge across tasks."""

from pyspark.sql import DataFrame

from learnlake.operators.frames import alias_columns

# The relative standard error of an approximate distinct count.
APPROX_DISTINCT_ERROR = 0.01
TRAILING_DAYS = 7

# A percentile's rank error is at most the row count divided by this value.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (50, 90, 99)


def estimate_active_learners(events: DataFrame) -> DataFrame:
    """Return each date's event row count and approximate distinct learners, sessions and trailing 7-day learners.

    Events are scanned once, and the estimates are unaffected by duplicates or row order. For the trailing window, a
    learner counts on each active day and on the following six days.
    """
    metric_ids = events.filter(
        "user_id IS NOT NULL AND event_time IS NOT NULL"
    ).selectExpr(
        "to_date(event_time) AS day",
        "stack(3, 'learners', user_id, 'sessions', session_id, 'week', user_id) AS (figure, id)",
    )
    daily_counts = metric_ids.groupBy("day", "figure", "id").agg(
        *alias_columns(n="count(*)")
    )
    window_dates_expr = f"explode(sequence(day, date_add(day, if(figure = 'week', {TRAILING_DAYS - 1}, 0)))) AS date"
    # Each sketch adds over a thousand columns to the plan, so compute the three metrics as groups of one aggregation.
    grouped = daily_counts.selectExpr("*", window_dates_expr).groupBy("date", "figure")
    estimates = grouped.agg(
        *alias_columns(
            estimate=f"approx_count_distinct(id, {APPROX_DISTINCT_ERROR})", n="sum(n)"
        )
    )
    metric_columns = alias_columns(
        event_rows="max(n) FILTER (WHERE figure = 'learners')",
        learners="max(estimate) FILTER (WHERE figure = 'learners')",
        sessions="max(estimate) FILTER (WHERE figure = 'sessions')",
        learners_7_days="max(estimate) FILTER (WHERE figure = 'week')",
    )
    return (
        estimates.groupBy("date").agg(*metric_columns).filter("event_rows IS NOT NULL")
    )


def summarize_feedback_delays(classified_feedback: DataFrame) -> DataFrame:
    """Return form counts, too-late counts and delay statistics per stage, excluding null or negative delays."""
    quantiles_sql = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    stage_stats = (
        classified_feedback.filter("delay_seconds >= 0 AND feedback_stage IS NOT NULL")
        .groupBy("feedback_stage")
        .agg(
            *alias_columns(
                form_count="count(*)",
                too_late_count="count_if(late_arrival_status = 'TOO_LATE')",
                max_delay_seconds="max(delay_seconds)",
                estimates=f"approx_percentile(delay_seconds, array({quantiles_sql}), {PERCENTILE_ACCURACY})",
            )
        )
    )
    percentile_exprs = (
        f"estimates[{index}] AS p{percentile}_seconds"
        for index, percentile in enumerate(PERCENTILES)
    )
    return stage_stats.selectExpr("* EXCEPT (estimates)", *percentile_exprs)
