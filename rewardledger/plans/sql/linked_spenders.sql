WITH RECURSIVE
-- include: _kept.sql
passed AS (
    SELECT CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week, digital_service_id AS app, source, destination, amount
    FROM kept WHERE tx_type = 'p2p' AND source <> destination
), links AS (
    SELECT week, app, source AS a, destination AS b FROM passed UNION SELECT week, app, destination, source FROM passed
), reach AS (
    SELECT week, app, a, a AS b FROM links
    UNION SELECT r.week, r.app, r.a, l.b FROM reach r JOIN links l ON l.week = r.week AND l.app = r.app AND l.a = r.b
), groups AS (
    SELECT week, app, a AS wallet, min(b) AS group_id FROM reach GROUP BY ALL
), moved AS (
    SELECT week, app, group_id, count(*) AS transfers, sum(amount) AS amount
    FROM passed JOIN groups USING (week, app) WHERE wallet = source GROUP BY ALL
), claims AS (
    SELECT week, app, group_id, sum(CASE WHEN date < DATE '2020-02-01' THEN 15000 WHEN amount < 1 THEN 0 WHEN amount < 10 THEN 3000
           WHEN amount < 100 THEN 6000 WHEN amount < 1000 THEN 12000 ELSE 30000 END) AS claim
    FROM spender_totals s JOIN groups g ON g.app = s.digital_service_id AND g.wallet = s.source
         AND g.week = CAST(s.date - CAST(dayofweek(s.date) AS INTEGER) AS DATE) GROUP BY ALL
)
SELECT week AS week_start, app AS digital_service_id, group_id, count(*) AS wallets, any_value(transfers) AS transfers,
       any_value(amount) AS amount, CAST(any_value(claim) AS BIGINT) AS claim
FROM groups JOIN moved USING (week, app, group_id) JOIN claims USING (week, app, group_id) GROUP BY ALL
