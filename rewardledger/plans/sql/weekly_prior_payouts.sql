SELECT coalesce(p.digital_service_id, l.digital_service_id) AS digital_service_id,
       coalesce(p.paid, 0.0) + coalesce(l.amount, 0.0) AS prior_payout
FROM (SELECT digital_service_id, sum(total_payout) AS paid FROM payout_history
      WHERE date < DATE '2020-01-19' GROUP BY ALL) p
FULL OUTER JOIN legacy_payouts l ON l.digital_service_id = p.digital_service_id
