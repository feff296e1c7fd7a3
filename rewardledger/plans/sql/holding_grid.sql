WITH
-- include: _holding.sql
_done AS (SELECT 1)
SELECT digital_service_id,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 0 DAY THEN holdings END) AS d0_holdings,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 1 DAY THEN holdings END) AS d1_holdings,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 2 DAY THEN holdings END) AS d2_holdings,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 3 DAY THEN holdings END) AS d3_holdings,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 4 DAY THEN holdings END) AS d4_holdings,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 5 DAY THEN holdings END) AS d5_holdings,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 6 DAY THEN holdings END) AS d6_holdings
FROM (SELECT digital_service_id, date, sum(min_balance) AS holdings FROM roll WHERE date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25' AND digital_service_id IS NOT NULL GROUP BY ALL) GROUP BY digital_service_id
