WITH
-- include: _holding.sql
_done AS (SELECT 1)
SELECT date, wallet, time, tx_hash, amount FROM legs
