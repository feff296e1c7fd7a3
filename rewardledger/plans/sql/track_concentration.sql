WITH
-- include: _kept.sql
-- include: _holding.sql
-- include: _rules.sql
_done AS (SELECT 1)
SELECT date, spend_total, spend_max,
       CASE WHEN spend_total = 0 THEN false ELSE spend_max / spend_total > 0.5 END AS spend_adjust,
       hold_total, hold_max,
       CASE WHEN hold_total = 0 THEN false ELSE hold_max / hold_total > 0.5 END AS hold_adjust,
       buy_total, buy_max,
       CASE WHEN buy_total = 0 THEN false ELSE buy_max / buy_total > 0.5 END AS buy_adjust
FROM conc
