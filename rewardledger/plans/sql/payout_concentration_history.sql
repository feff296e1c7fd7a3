SELECT date, count(*)::BIGINT AS apps,
       sum(spend_payout) AS spend_total, max(spend_payout) AS spend_max,
       max(spend_payout) / nullif(sum(spend_payout), 0) AS spend_share,
       arg_min(digital_service_id, (spend_payout * -1, digital_service_id)) AS spend_top,
       sum(hold_payout) AS hold_total, max(hold_payout) AS hold_max,
       max(hold_payout) / nullif(sum(hold_payout), 0) AS hold_share,
       arg_min(digital_service_id, (hold_payout * -1, digital_service_id)) AS hold_top,
       sum(buy_payout) AS buy_total, max(buy_payout) AS buy_max,
       max(buy_payout) / nullif(sum(buy_payout), 0) AS buy_share,
       arg_min(digital_service_id, (buy_payout * -1, digital_service_id)) AS buy_top,
       sum(total_payout) AS total_total, max(total_payout) AS total_max,
       max(total_payout) / nullif(sum(total_payout), 0) AS total_share,
       arg_min(digital_service_id, (total_payout * -1, digital_service_id)) AS total_top
FROM payout_history GROUP BY date
