WITH
-- include: _holding.sql
_done AS (SELECT 1)
SELECT date, digital_service_id, count(*)::BIGINT AS wallets, sum(min_balance) AS min_balance,
       sum(end_of_day_balance) AS end_of_day_balance
FROM roll WHERE digital_service_id IS NOT NULL GROUP BY ALL
