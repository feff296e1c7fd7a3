WITH
-- include: _holding.sql
_done AS (SELECT 1)
SELECT wallet, date, time, tx_hash, amount, balance FROM running
