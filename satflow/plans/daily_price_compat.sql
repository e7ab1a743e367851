-- Price per ledger day by the four original fallback rules.
WITH days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS tx_date
  FROM (SELECT DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER) AS d FROM blocks)
), book AS (
  SELECT price_date, max(adj_close) AS price FROM price_book WHERE adj_close IS NOT NULL GROUP BY price_date
), r AS (
  SELECT d.tx_date,
         NOT (year(d.tx_date) >= 2010 AND month(d.tx_date) > 7) AS r1,
         (SELECT b.price FROM book b WHERE b.price_date = d.tx_date) AS exact,
         (SELECT b.price FROM book b WHERE year(b.price_date) = year(d.tx_date)
          ORDER BY b.price_date LIMIT 1) AS year_first,
         (SELECT b.price FROM book b ORDER BY b.price_date DESC LIMIT 1) AS latest
  FROM days d
)
SELECT tx_date,
       CASE WHEN r1 THEN 0.049510 WHEN exact IS NOT NULL THEN exact
            WHEN year_first IS NOT NULL THEN year_first ELSE latest END AS price,
       CAST(CASE WHEN r1 THEN 1 WHEN exact IS NOT NULL THEN 2
                 WHEN year_first IS NOT NULL THEN 3 ELSE 4 END AS INTEGER) AS rule
FROM r
