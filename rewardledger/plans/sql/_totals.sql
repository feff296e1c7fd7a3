totals AS (
  SELECT p.digital_service_id, sum(p.spend_payout) AS spend_payout, sum(p.hold_payout) AS hold_payout,
         sum(p.buy_payout) AS buy_payout, sum(p.total_payout) AS total_payout,
         max(p.digital_service_name) AS digital_service_name,
         any_value(d.wallet) AS wallet, any_value(d.contact) AS contact, any_value(d.email) AS email
  FROM payout_history p LEFT JOIN app_directory d ON d.digital_service_id = p.digital_service_id
  WHERE p.date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25' GROUP BY p.digital_service_id
),
