WITH
-- include: _kept.sql
-- include: _holding.sql
-- include: _rules.sql
_done AS (SELECT 1)
SELECT digital_service_id, earn_minus_spends AS lifetime_earns_minus_spends,
       total_buy_demand_payouts AS prior_buy_demand_payouts, min_balance, buy_demand, date, digital_service_name
FROM buy_demand WHERE date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25'
