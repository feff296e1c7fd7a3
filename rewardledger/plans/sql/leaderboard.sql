WITH
-- include: _totals.sql
_done AS (SELECT 1)
SELECT (row_number() OVER (ORDER BY total_payout DESC, digital_service_id))::BIGINT AS rank,
       digital_service_id, digital_service_name AS app, (sign(total_payout) * floor(abs(total_payout) * 100 + 0.5) / 100)::DECIMAL(20,2) AS pay
FROM totals
