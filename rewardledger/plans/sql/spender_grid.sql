WITH
-- include: _kept.sql
_done AS (SELECT 1)
SELECT digital_service_id,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 0 DAY THEN das END) AS d0_das,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 0 DAY THEN s1_9 END) AS d0_s1_9,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 0 DAY THEN s10_99 END) AS d0_s10_99,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 0 DAY THEN s100_999 END) AS d0_s100_999,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 0 DAY THEN s1000 END) AS d0_s1000,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 1 DAY THEN das END) AS d1_das,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 1 DAY THEN s1_9 END) AS d1_s1_9,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 1 DAY THEN s10_99 END) AS d1_s10_99,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 1 DAY THEN s100_999 END) AS d1_s100_999,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 1 DAY THEN s1000 END) AS d1_s1000,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 2 DAY THEN das END) AS d2_das,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 2 DAY THEN s1_9 END) AS d2_s1_9,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 2 DAY THEN s10_99 END) AS d2_s10_99,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 2 DAY THEN s100_999 END) AS d2_s100_999,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 2 DAY THEN s1000 END) AS d2_s1000,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 3 DAY THEN das END) AS d3_das,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 3 DAY THEN s1_9 END) AS d3_s1_9,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 3 DAY THEN s10_99 END) AS d3_s10_99,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 3 DAY THEN s100_999 END) AS d3_s100_999,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 3 DAY THEN s1000 END) AS d3_s1000,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 4 DAY THEN das END) AS d4_das,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 4 DAY THEN s1_9 END) AS d4_s1_9,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 4 DAY THEN s10_99 END) AS d4_s10_99,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 4 DAY THEN s100_999 END) AS d4_s100_999,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 4 DAY THEN s1000 END) AS d4_s1000,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 5 DAY THEN das END) AS d5_das,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 5 DAY THEN s1_9 END) AS d5_s1_9,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 5 DAY THEN s10_99 END) AS d5_s10_99,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 5 DAY THEN s100_999 END) AS d5_s100_999,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 5 DAY THEN s1000 END) AS d5_s1000,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 6 DAY THEN das END) AS d6_das,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 6 DAY THEN s1_9 END) AS d6_s1_9,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 6 DAY THEN s10_99 END) AS d6_s10_99,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 6 DAY THEN s100_999 END) AS d6_s100_999,
       max(CASE WHEN date = DATE '2020-01-19' + INTERVAL 6 DAY THEN s1000 END) AS d6_s1000
FROM (SELECT * FROM spender_tiers WHERE date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25') GROUP BY digital_service_id
