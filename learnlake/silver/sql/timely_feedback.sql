SELECT *, ((delay_seconds + 30) // 60)::INT AS delay_minutes
FROM admitted_feedback
WHERE delay_seconds <= 172800
