WITH
-- include: _kept.sql
_done AS (SELECT 1)
SELECT digital_service_id, date, das, s1_9, s10_99, s100_999, s1000 FROM spender_tiers WHERE date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25'
