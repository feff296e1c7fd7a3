WITH
-- include: _holding.sql
_done AS (SELECT 1)
SELECT * FROM roll WHERE min_balance < 0
