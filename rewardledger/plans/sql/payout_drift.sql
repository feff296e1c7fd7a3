WITH
-- include: _kept.sql
-- include: _holding.sql
-- include: _rules.sql
c AS (SELECT * FROM final WHERE date <= DATE '2020-01-31'),
s AS (SELECT * FROM payout_history WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-01-31')
SELECT coalesce(c.date, s.date) AS date, coalesce(c.digital_service_id, s.digital_service_id) AS digital_service_id,
       s.total_payout AS stored_total_payout, c.total_payout AS recomputed_total_payout,
       coalesce(c.spend_payout, 0.0) - coalesce(s.spend_payout, 0.0) AS spend_difference,
       coalesce(c.hold_payout, 0.0) - coalesce(s.hold_payout, 0.0) AS hold_difference,
       coalesce(c.buy_payout, 0.0) - coalesce(s.buy_payout, 0.0) AS buy_difference,
       coalesce(c.total_payout, 0.0) - coalesce(s.total_payout, 0.0) AS total_difference
FROM c FULL OUTER JOIN s ON s.date = c.date AND s.digital_service_id = c.digital_service_id
