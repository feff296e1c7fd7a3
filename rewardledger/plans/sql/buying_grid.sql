WITH
-- include: _kept.sql
-- include: _holding.sql
-- include: _rules.sql
_done AS (SELECT 1)
SELECT digital_service_id,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 0 DAY THEN lifetime_earns_minus_spends END) AS d0_lifetime_earns_minus_spends,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 0 DAY THEN prior_buy_demand_payouts END) AS d0_prior_buy_demand_payouts,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 0 DAY THEN min_balance END) AS d0_min_balance,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 0 DAY THEN buy_demand END) AS d0_buy_demand,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 1 DAY THEN lifetime_earns_minus_spends END) AS d1_lifetime_earns_minus_spends,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 1 DAY THEN prior_buy_demand_payouts END) AS d1_prior_buy_demand_payouts,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 1 DAY THEN min_balance END) AS d1_min_balance,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 1 DAY THEN buy_demand END) AS d1_buy_demand,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 2 DAY THEN lifetime_earns_minus_spends END) AS d2_lifetime_earns_minus_spends,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 2 DAY THEN prior_buy_demand_payouts END) AS d2_prior_buy_demand_payouts,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 2 DAY THEN min_balance END) AS d2_min_balance,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 2 DAY THEN buy_demand END) AS d2_buy_demand,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 3 DAY THEN lifetime_earns_minus_spends END) AS d3_lifetime_earns_minus_spends,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 3 DAY THEN prior_buy_demand_payouts END) AS d3_prior_buy_demand_payouts,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 3 DAY THEN min_balance END) AS d3_min_balance,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 3 DAY THEN buy_demand END) AS d3_buy_demand,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 4 DAY THEN lifetime_earns_minus_spends END) AS d4_lifetime_earns_minus_spends,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 4 DAY THEN prior_buy_demand_payouts END) AS d4_prior_buy_demand_payouts,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 4 DAY THEN min_balance END) AS d4_min_balance,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 4 DAY THEN buy_demand END) AS d4_buy_demand,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 5 DAY THEN lifetime_earns_minus_spends END) AS d5_lifetime_earns_minus_spends,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 5 DAY THEN prior_buy_demand_payouts END) AS d5_prior_buy_demand_payouts,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 5 DAY THEN min_balance END) AS d5_min_balance,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 5 DAY THEN buy_demand END) AS d5_buy_demand,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 6 DAY THEN lifetime_earns_minus_spends END) AS d6_lifetime_earns_minus_spends,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 6 DAY THEN prior_buy_demand_payouts END) AS d6_prior_buy_demand_payouts,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 6 DAY THEN min_balance END) AS d6_min_balance,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 6 DAY THEN buy_demand END) AS d6_buy_demand
FROM (SELECT digital_service_id, date, earn_minus_spends AS lifetime_earns_minus_spends, total_buy_demand_payouts AS prior_buy_demand_payouts, 0.0::DOUBLE AS min_balance, buy_demand FROM buy_demand WHERE date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25') GROUP BY digital_service_id
