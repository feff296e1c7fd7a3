WITH
-- include: _kept.sql
_done AS (SELECT 1)
SELECT DISTINCT date, digital_service_id FROM kept
