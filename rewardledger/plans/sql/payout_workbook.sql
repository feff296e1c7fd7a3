WITH summary AS (
-- include: weekly_totals.sql
), prior AS (
-- include: weekly_prior_payouts.sql
), payouts AS (
-- include: weekly_payouts_by_date.sql
), spend AS (
-- include: weekly_spenders.sql
), hold AS (
-- include: weekly_holdings.sql
), buy AS (
-- include: weekly_buying.sql
), numbers AS (
    SELECT 'Summary' AS sheet, digital_service_id, DATE '2020-01-19' AS day,
           unnest(['spend_payout', 'hold_payout', 'buy_payout', 'total_payout']) AS measure,
           unnest([spend_payout, hold_payout, buy_payout, total_payout]) AS value FROM summary
    UNION ALL SELECT 'Prior', digital_service_id, DATE '2020-01-19', 'prior_payout', prior_payout FROM prior
    UNION ALL SELECT 'Payouts', digital_service_id, date,
           unnest(['spend_payout', 'hold_payout', 'buy_payout', 'total_payout']),
           unnest([spend_payout, hold_payout, buy_payout, total_payout]) FROM payouts
    UNION ALL SELECT 'Spend', digital_service_id, date, unnest(['das', 's1_9', 's10_99', 's100_999', 's1000']),
           unnest([das, s1_9, s10_99, s100_999, s1000]) FROM spend
    UNION ALL SELECT 'Hold', digital_service_id, date, 'holdings', holdings FROM hold
    UNION ALL SELECT 'Buy', digital_service_id, date,
           unnest(['lifetime_earns_minus_spends', 'prior_buy_demand_payouts', 'min_balance', 'buy_demand']),
           unnest([lifetime_earns_minus_spends, prior_buy_demand_payouts, min_balance, buy_demand]) FROM buy
)
SELECT sheet, digital_service_id, day, measure, CAST(value AS DOUBLE) AS value FROM numbers WHERE value IS NOT NULL
