WITH
-- include: _kept.sql
_done AS (SELECT 1)
SELECT das, s1_9, s10_99, s100_999, s1000,
       3000 * s1_9 + 6000 * s10_99 + 12000 * s100_999 + 30000 * s1000 AS max_payout_feb_onwards,
       15000 * das AS max_payout_jan, digital_service_id, digital_service_name, date
FROM spender_tiers
