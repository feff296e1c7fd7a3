WITH
-- include: _kept.sql
_done AS (SELECT 1)
SELECT date, digital_service_id,
       CASE WHEN date < DATE '2020-02-01' THEN 15000 * das
            ELSE 3000 * s1_9 + 6000 * s10_99 + 12000 * s100_999 + 30000 * s1000 END AS claim
FROM spender_tiers
