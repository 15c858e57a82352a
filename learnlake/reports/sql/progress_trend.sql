SELECT strftime(date, '%Y-%m-%d') AS period,
    sum(floor(avg_practice_score * 2 ^ 56)::BIGINT) / count(avg_practice_score) / 2 ^ 56 AS average_score,
    sum(floor(avg_mastery_score * 2 ^ 56)::BIGINT) / count(avg_mastery_score) / 2 ^ 56 AS average_mastery,
    sum(total_attempts)::BIGINT AS event_count
FROM agg_learning_progress_daily
GROUP BY date
ORDER BY date
LIMIT 30
