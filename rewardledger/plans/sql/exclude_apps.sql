WITH
-- include: _kept.sql
_done AS (SELECT 1)
SELECT * FROM kept
