SELECT digital_service_id,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 0 DAY THEN spend_payout END) AS d0_spend_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 0 DAY THEN hold_payout END) AS d0_hold_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 0 DAY THEN buy_payout END) AS d0_buy_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 0 DAY THEN total_payout END) AS d0_total_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 1 DAY THEN spend_payout END) AS d1_spend_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 1 DAY THEN hold_payout END) AS d1_hold_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 1 DAY THEN buy_payout END) AS d1_buy_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 1 DAY THEN total_payout END) AS d1_total_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 2 DAY THEN spend_payout END) AS d2_spend_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 2 DAY THEN hold_payout END) AS d2_hold_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 2 DAY THEN buy_payout END) AS d2_buy_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 2 DAY THEN total_payout END) AS d2_total_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 3 DAY THEN spend_payout END) AS d3_spend_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 3 DAY THEN hold_payout END) AS d3_hold_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 3 DAY THEN buy_payout END) AS d3_buy_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 3 DAY THEN total_payout END) AS d3_total_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 4 DAY THEN spend_payout END) AS d4_spend_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 4 DAY THEN hold_payout END) AS d4_hold_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 4 DAY THEN buy_payout END) AS d4_buy_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 4 DAY THEN total_payout END) AS d4_total_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 5 DAY THEN spend_payout END) AS d5_spend_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 5 DAY THEN hold_payout END) AS d5_hold_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 5 DAY THEN buy_payout END) AS d5_buy_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 5 DAY THEN total_payout END) AS d5_total_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 6 DAY THEN spend_payout END) AS d6_spend_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 6 DAY THEN hold_payout END) AS d6_hold_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 6 DAY THEN buy_payout END) AS d6_buy_payout,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 6 DAY THEN total_payout END) AS d6_total_payout
FROM (SELECT * FROM payout_history WHERE date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25') GROUP BY digital_service_id
