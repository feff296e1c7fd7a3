WITH
-- include: _totals.sql
_done AS (SELECT 1)
SELECT (row_number() OVER (ORDER BY digital_service_id) - 1)::BIGINT AS index, digital_service_id,
       (sign(spend_payout) * floor(abs(spend_payout) * 100 + 0.5) / 100)::DECIMAL(20,2)::VARCHAR AS spend_payout,
       (sign(hold_payout) * floor(abs(hold_payout) * 100 + 0.5) / 100)::DECIMAL(20,2)::VARCHAR AS hold_payout,
       (sign(buy_payout) * floor(abs(buy_payout) * 100 + 0.5) / 100)::DECIMAL(20,2)::VARCHAR AS buy_payout,
       (sign(total_payout) * floor(abs(total_payout) * 100 + 0.5) / 100)::DECIMAL(20,2)::VARCHAR AS total_payout,
       digital_service_name, wallet, contact, email
FROM totals
