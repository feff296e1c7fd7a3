SELECT digital_service_id, spend_payout, hold_payout, buy_payout, total_payout, date, digital_service_name
FROM payout_history WHERE date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25'
