WITH
-- include: _holding.sql
_done AS (SELECT 1)
SELECT digital_service_id, date, sum(min_balance) AS holdings FROM roll
WHERE date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25' AND digital_service_id IS NOT NULL GROUP BY ALL
