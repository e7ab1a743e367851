-- Latest book price on or before each ledger day.
WITH days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS tx_date
  FROM (SELECT DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER) AS d FROM blocks)
), book AS (
  SELECT price_date, max(adj_close) AS price FROM price_book WHERE adj_close IS NOT NULL GROUP BY price_date
)
SELECT d.tx_date,
       coalesce((SELECT b.price FROM book b WHERE b.price_date <= d.tx_date ORDER BY b.price_date DESC LIMIT 1),
                0.049510) AS price,
       (SELECT max(b.price_date) FROM book b WHERE b.price_date <= d.tx_date) AS price_date_used
FROM days d
