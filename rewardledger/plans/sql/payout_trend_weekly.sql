WITH w AS (
  SELECT date_trunc('week', date)::DATE AS week_start, digital_service_id, count(*)::BIGINT AS days_paid,
         sum(total_payout) AS total_payout
  FROM payout_history GROUP BY ALL)
SELECT week_start, digital_service_id, days_paid, total_payout,
       total_payout / nullif(sum(total_payout) OVER (PARTITION BY week_start), 0) AS share
FROM w
