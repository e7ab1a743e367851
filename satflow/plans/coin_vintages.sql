-- Coins unspent at each year's end, by the year that created them.
WITH dated AS (
  SELECT o.tx_id, year(make_timestamp(b.block_timestamp * 1000000)) AS y
  FROM (SELECT tx_id, min(block_id) AS block_id FROM tx_overview GROUP BY tx_id) o JOIN blocks b USING (block_id)
), coins AS (
  SELECT c.tx_id, c.output_seq, c.value_sat, d.y AS created
  FROM (SELECT DISTINCT tx_id, output_seq, value_sat FROM tx_outputs WHERE value_sat > 0) c JOIN dated d USING (tx_id)
), spent AS (
  SELECT i.prev_tx_id AS tx_id, i.prev_output_seq AS output_seq, min(d.y) AS spent
  FROM tx_inputs i JOIN dated d USING (tx_id) GROUP BY 1, 2
), years AS (
  SELECT unnest(range(min(y), max(y) + 1)) AS y FROM (
    SELECT year(make_timestamp(block_timestamp * 1000000)) AS y FROM blocks)
), held AS (
  SELECT y.y, c.created, c.value_sat FROM coins c LEFT JOIN spent s USING (tx_id, output_seq)
  JOIN years y ON y.y >= c.created AND (s.spent IS NULL OR y.y < s.spent)
)
SELECT CAST(y AS INTEGER) AS year, CAST(created AS INTEGER) AS created_year, count(*) AS n_coins,
       CAST(sum(value_sat) AS BIGINT) AS unspent_sat,
       CAST(100.0 * sum(value_sat) / sum(sum(value_sat)) OVER (PARTITION BY y) AS DOUBLE) AS unspent_pct
FROM held GROUP BY y, created
