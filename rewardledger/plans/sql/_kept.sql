kept AS (
  SELECT * FROM transfers
  WHERE digital_service_id IS NOT NULL AND digital_service_name IS NOT NULL
    AND digital_service_id NOT IN ('kik', 'kit', 'TIPC', 'other')
    AND digital_service_name NOT IN ('Kinit', 'other', 'anonymous', 'TestApp')
),
spender_totals AS (
  SELECT date, digital_service_id, max(digital_service_name) AS digital_service_name, source,
         sum(amount) AS amount
  FROM kept WHERE tx_type IN ('spend', 'p2p')
  GROUP BY date, digital_service_id, source
),
spender_tiers AS (
  SELECT date, digital_service_id, max(digital_service_name) AS digital_service_name,
         count(*)::BIGINT AS das,
         count(*) FILTER (WHERE amount >= 1 AND amount < 10)::BIGINT AS s1_9,
         count(*) FILTER (WHERE amount >= 10 AND amount < 100)::BIGINT AS s10_99,
         count(*) FILTER (WHERE amount >= 100 AND amount < 1000)::BIGINT AS s100_999,
         count(*) FILTER (WHERE amount >= 1000)::BIGINT AS s1000
  FROM spender_totals GROUP BY date, digital_service_id
),
