WITH n AS (
  SELECT digital_service_id, digital_service_name, count(*)::BIGINT AS rows, min(date) AS first_date, max(date) AS last_date
  FROM transfers WHERE digital_service_id IS NOT NULL AND digital_service_name IS NOT NULL GROUP BY ALL)
SELECT * FROM n WHERE digital_service_id IN (SELECT digital_service_id FROM n GROUP BY 1 HAVING count(*) > 1)
