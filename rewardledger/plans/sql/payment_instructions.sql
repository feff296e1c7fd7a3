WITH
-- include: _totals.sql
_done AS (SELECT 1)
SELECT t.digital_service_id, t.wallet AS destination,
       ((sign(t.total_payout) * floor(abs(t.total_payout) * 100 + 0.5) / 100)::DECIMAL(20,2) - (sign(coalesce(d.amount, 0.0)) * floor(abs(coalesce(d.amount, 0.0)) * 100 + 0.5) / 100)::DECIMAL(20,2))::DECIMAL(20,2) AS amount
FROM totals t LEFT JOIN (SELECT digital_service_id, sum(amount) AS amount FROM payout_deductions GROUP BY ALL) d
  ON d.digital_service_id = t.digital_service_id
WHERE t.wallet IS NOT NULL
