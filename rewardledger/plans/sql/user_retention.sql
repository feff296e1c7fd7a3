WITH seen AS (
    SELECT DISTINCT digital_service_id, user_wallet_id, CAST(date_trunc('week', date) AS DATE) AS week
    FROM transfers WHERE digital_service_id IS NOT NULL AND user_wallet_id IS NOT NULL AND date IS NOT NULL
), users AS (
    SELECT *, min(week) OVER (PARTITION BY digital_service_id, user_wallet_id) AS joined_week FROM seen
), sizes AS (
    SELECT digital_service_id, joined_week, count(DISTINCT user_wallet_id) AS joined FROM users GROUP BY ALL
)
SELECT digital_service_id, joined_week, week AS active_week, joined, count(*) AS active, count(*) / joined AS retention
FROM users JOIN sizes USING (digital_service_id, joined_week)
GROUP BY digital_service_id, joined_week, week, joined
