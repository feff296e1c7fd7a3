-- Per ledger day and app: cumulative net outflow of all flows dated on or before it.
WITH flows AS (
  SELECT date, digital_service_id, digital_service_name,
         CASE WHEN tx_type = 'spend' THEN -amount ELSE amount END AS amount
  FROM transfers WHERE tx_type IN ('earn', 'create', 'spend') AND digital_service_id IS NOT NULL
),
ledger_days AS (SELECT DISTINCT date FROM transfers)
SELECT d.date, f.digital_service_id, max(f.digital_service_name) AS digital_service_name,
       sum(f.amount) AS earn_minus_spends
FROM ledger_days d JOIN flows f ON f.date <= d.date
GROUP BY ALL
