WITH
-- include: _kept.sql
-- include: _holding.sql
-- include: _rules.sql
_done AS (SELECT 1)
SELECT * FROM alloc_buy
