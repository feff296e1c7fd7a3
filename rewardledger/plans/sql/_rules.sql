days AS (
  SELECT d::DATE AS date FROM generate_series(DATE '2020-01-01', DATE '2020-02-01', INTERVAL 1 DAY) g(d)
),
active AS (
  SELECT DISTINCT date, digital_service_id FROM transfers WHERE digital_service_id IS NOT NULL
),
kept_names AS (
  SELECT date, digital_service_id, max(digital_service_name) AS digital_service_name FROM kept GROUP BY ALL
),
prior AS (
  SELECT d.date, a.digital_service_id,
         coalesce(h.paid, 0.0) + coalesce(l.amount, 0.0) AS prior_payout
  FROM days d
  CROSS JOIN (SELECT digital_service_id FROM payout_history UNION SELECT digital_service_id FROM legacy_payouts) a
  LEFT JOIN (SELECT d2.date, p.digital_service_id, sum(p.total_payout) AS paid
             FROM days d2 JOIN payout_history p ON p.date < d2.date GROUP BY ALL) h
    ON h.date = d.date AND h.digital_service_id = a.digital_service_id
  LEFT JOIN legacy_payouts l ON l.digital_service_id = a.digital_service_id
  WHERE h.paid IS NOT NULL OR l.amount IS NOT NULL
),
prior_buy AS (
  SELECT d.date, p.digital_service_id, sum(p.buy_payout) AS buy_payout
  FROM days d JOIN payout_history p ON p.date < d.date GROUP BY ALL
),
carry AS (
  SELECT d.date,
         CASE WHEN max(p.date) IS NULL THEN 0.0
              ELSE 500000000.0 * (max(p.date) - DATE '2019-12-31') - sum(p.total_payout)
                   + (SELECT coalesce(sum(c.amount), 0.0) FROM carryover_additions c WHERE c.date <= d.date)
         END AS carryover_total
  FROM days d LEFT JOIN payout_history p ON p.date < d.date GROUP BY d.date
),
budgets AS (
  SELECT c.date, c.carryover_total, (DATE '2021-01-01' - c.date)::BIGINT AS days_left,
         tp.spend_proportion * (500000000.0 + c.carryover_total / (DATE '2021-01-01' - c.date)) AS spend_max_payout,
         tp.hold_proportion * (500000000.0 + c.carryover_total / (DATE '2021-01-01' - c.date)) AS hold_max_payout,
         tp.buy_proportion * (500000000.0 + c.carryover_total / (DATE '2021-01-01' - c.date)) AS buy_max_payout
  FROM carry c JOIN track_proportions tp ON tp.day = c.date
),
app_holdings AS (
  SELECT r.date, r.digital_service_id, max(r.digital_service_name) AS digital_service_name,
         sum(r.min_balance) AS min_balance
  FROM roll r JOIN active a ON a.date = r.date AND a.digital_service_id = r.digital_service_id
  GROUP BY ALL
),
capped AS (
  SELECT h.date, h.digital_service_id,
         CASE WHEN h.min_balance <= coalesce(p.prior_payout, 0.0) THEN h.min_balance ELSE p.prior_payout END AS min_balance
  FROM app_holdings h JOIN days d ON d.date = h.date
  LEFT JOIN prior p ON p.date = h.date AND p.digital_service_id = h.digital_service_id
),
hold_claims AS (
  SELECT date, digital_service_id, min_balance * 0.00136986301::DOUBLE AS claim FROM capped
),
flows AS (
  SELECT date, digital_service_id, digital_service_name,
         CASE WHEN tx_type = 'spend' THEN -amount ELSE amount END AS amount
  FROM transfers WHERE tx_type IN ('earn', 'create', 'spend')
),
net AS (
  SELECT d.date, f.digital_service_id, sum(f.amount) AS earn_minus_spends
  FROM days d JOIN flows f ON f.date <= d.date
  WHERE f.digital_service_id IS NOT NULL GROUP BY ALL
),
buy_demand AS (
  SELECT n.digital_service_id, k.digital_service_name, n.earn_minus_spends,
         coalesce(b.buy_payout, 0.0) AS total_buy_demand_payouts, 0.0::DOUBLE AS min_balance,
         n.earn_minus_spends - coalesce(b.buy_payout, 0.0) AS buy_demand, n.date
  FROM net n JOIN kept_names k ON k.date = n.date AND k.digital_service_id = n.digital_service_id
  LEFT JOIN prior_buy b ON b.date = n.date AND b.digital_service_id = n.digital_service_id
),
buy_claims AS (
  SELECT date, digital_service_id, CASE WHEN buy_demand >= 0 THEN buy_demand ELSE 0.0 END AS claim FROM buy_demand
),
spend_claims AS (
  SELECT s.date, s.digital_service_id,
         CASE WHEN s.date < DATE '2020-02-01' THEN 15000 * s.das
              ELSE 3000 * s.s1_9 + 6000 * s.s10_99 + 12000 * s.s100_999 + 30000 * s.s1000 END AS claim
  FROM spender_tiers s JOIN days d ON d.date = s.date
),
alloc_spend AS (
  SELECT s.date, s.digital_service_id, s.claim::DOUBLE AS prior_spend_payout,
         CASE WHEN t.c > b.spend_max_payout THEN s.claim * b.spend_max_payout / t.c ELSE s.claim::DOUBLE END AS spend_payout
  FROM spend_claims s JOIN budgets b ON b.date = s.date
  JOIN (SELECT date, sum(claim)::DOUBLE AS c FROM spend_claims GROUP BY date) t ON t.date = s.date
  JOIN active a ON a.date = s.date AND a.digital_service_id = s.digital_service_id
),
alloc_hold AS (
  SELECT s.date, s.digital_service_id, s.claim AS prior_hold_payout,
         CASE WHEN t.c > b.hold_max_payout THEN s.claim * b.hold_max_payout / t.c ELSE s.claim END AS hold_payout
  FROM hold_claims s JOIN budgets b ON b.date = s.date
  JOIN (SELECT date, sum(claim) AS c FROM hold_claims GROUP BY date) t ON t.date = s.date
),
alloc_buy AS (
  SELECT s.date, s.digital_service_id, s.claim AS prior_buy_payout,
         CASE WHEN t.c > b.buy_max_payout THEN s.claim * b.buy_max_payout / t.c ELSE s.claim END AS buy_payout
  FROM buy_claims s JOIN budgets b ON b.date = s.date
  JOIN (SELECT date, sum(claim) AS c FROM buy_claims GROUP BY date) t ON t.date = s.date
  JOIN active a ON a.date = s.date AND a.digital_service_id = s.digital_service_id
),
track_rows AS (
  SELECT date, digital_service_id, spend_payout AS sp, NULL::DOUBLE AS hp, NULL::DOUBLE AS bp FROM alloc_spend
  UNION ALL SELECT date, digital_service_id, NULL, hold_payout, NULL FROM alloc_hold
  UNION ALL SELECT date, digital_service_id, NULL, NULL, buy_payout FROM alloc_buy
),
held_names AS (
  SELECT date, digital_service_id, max(digital_service_name) AS nm FROM roll
  WHERE digital_service_id IS NOT NULL GROUP BY ALL
),
pre AS (
  SELECT g.digital_service_id, coalesce(k.digital_service_name, hn.nm) AS digital_service_name,
         g.spend_payout, g.hold_payout, g.buy_payout,
         g.spend_payout + g.hold_payout + g.buy_payout AS total_payout, g.date
  FROM (SELECT date, digital_service_id, coalesce(sum(sp), 0.0) AS spend_payout,
               coalesce(sum(hp), 0.0) AS hold_payout, coalesce(sum(bp), 0.0) AS buy_payout
        FROM track_rows GROUP BY ALL) g
  LEFT JOIN kept_names k ON k.date = g.date AND k.digital_service_id = g.digital_service_id
  LEFT JOIN held_names hn ON hn.date = g.date AND hn.digital_service_id = g.digital_service_id
  WHERE g.spend_payout + g.hold_payout + g.buy_payout > 0
),
conc AS (
  SELECT date,
         sum(spend_payout) AS spend_total, max(spend_payout) AS spend_max,
         sum(hold_payout) AS hold_total, max(hold_payout) AS hold_max,
         sum(buy_payout) AS buy_total, max(buy_payout) AS buy_max
  FROM pre GROUP BY date
),
capped_tracks AS (
  SELECT p.digital_service_id, p.digital_service_name,
    CASE WHEN c.spend_total <> 0 AND c.spend_max / c.spend_total > 0.5 THEN
           CASE WHEN p.spend_payout = c.spend_max THEN (c.spend_total + c.spend_max) / 3
                WHEN c.spend_total = c.spend_max THEN 0.0
                ELSE (c.spend_total - (c.spend_total + c.spend_max) / 3) * p.spend_payout / (c.spend_total - c.spend_max) END
         ELSE p.spend_payout END AS spend_payout,
    CASE WHEN c.hold_total <> 0 AND c.hold_max / c.hold_total > 0.5 THEN
           CASE WHEN p.hold_payout = c.hold_max THEN (c.hold_total + c.hold_max) / 3
                WHEN c.hold_total = c.hold_max THEN 0.0
                ELSE (c.hold_total - (c.hold_total + c.hold_max) / 3) * p.hold_payout / (c.hold_total - c.hold_max) END
         ELSE p.hold_payout END AS hold_payout,
    CASE WHEN c.buy_total <> 0 AND c.buy_max / c.buy_total > 0.5 THEN
           CASE WHEN p.buy_payout = c.buy_max THEN (c.buy_total + c.buy_max) / 3
                WHEN c.buy_total = c.buy_max THEN 0.0
                ELSE (c.buy_total - (c.buy_total + c.buy_max) / 3) * p.buy_payout / (c.buy_total - c.buy_max) END
         ELSE p.buy_payout END AS buy_payout,
    p.date
  FROM pre p JOIN conc c ON c.date = p.date
),
final AS (
  SELECT digital_service_id, digital_service_name, spend_payout, hold_payout, buy_payout,
         spend_payout + hold_payout + buy_payout AS total_payout, date
  FROM capped_tracks
),
