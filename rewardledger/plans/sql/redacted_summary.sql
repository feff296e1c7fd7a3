WITH
-- include: _totals.sql
_done AS (SELECT 1)
SELECT digital_service_id, spend_payout, hold_payout, buy_payout, total_payout, digital_service_name, wallet FROM totals
