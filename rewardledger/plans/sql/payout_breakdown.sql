WITH
-- include: _kept.sql
-- include: _holding.sql
-- include: _rules.sql
tracks AS (
  SELECT coalesce(s.date, h.date, b.date) AS date,
         coalesce(s.digital_service_id, h.digital_service_id, b.digital_service_id) AS digital_service_id,
         s.prior_spend_payout, s.spend_payout, h.prior_hold_payout, h.hold_payout,
         b.prior_buy_payout, b.buy_payout
  FROM alloc_spend s
  FULL OUTER JOIN alloc_hold h ON h.date = s.date AND h.digital_service_id = s.digital_service_id
  FULL OUTER JOIN alloc_buy b ON b.date = coalesce(s.date, h.date)
    AND b.digital_service_id = coalesce(s.digital_service_id, h.digital_service_id)
)
SELECT t.date, t.digital_service_id, f.digital_service_name,
       t.prior_spend_payout, g.spend_max_payout, t.spend_payout, f.spend_payout AS final_spend_payout,
       t.prior_hold_payout, g.hold_max_payout, t.hold_payout, f.hold_payout AS final_hold_payout,
       t.prior_buy_payout, g.buy_max_payout, t.buy_payout, f.buy_payout AS final_buy_payout,
       f.total_payout AS final_total_payout
FROM tracks t
LEFT JOIN budgets g ON g.date = t.date
LEFT JOIN final f ON f.date = t.date AND f.digital_service_id = t.digital_service_id
