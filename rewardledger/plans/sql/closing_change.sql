WITH
-- include: _holding.sql
_done AS (SELECT 1)
SELECT wallet, date, net FROM wallet_day
