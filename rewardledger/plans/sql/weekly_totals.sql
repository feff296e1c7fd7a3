WITH
-- include: _totals.sql
_done AS (SELECT 1)
SELECT * FROM totals
