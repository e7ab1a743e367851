-- Daily totals of settled transactions.
WITH settled AS (
WITH ov AS (
    SELECT tx_id, min(block_id) AS block_id FROM tx_overview GROUP BY tx_id
  ), cal AS (
    SELECT block_id, DATE '1970-01-01' + CAST(floor(min(block_timestamp) / 86400) AS INTEGER) AS tx_date
    FROM blocks GROUP BY block_id
  ), ins AS (
    SELECT DISTINCT * FROM tx_inputs WHERE tx_id IN (SELECT tx_id FROM ov)
  ), outs AS (
    SELECT DISTINCT * FROM tx_outputs WHERE tx_id IN (SELECT tx_id FROM ov)
  ), in_addrs AS (
    SELECT DISTINCT tx_id, addr_id FROM ins WHERE addr_id IS NOT NULL
  ), outs_flagged AS (
    SELECT o.*, (i.addr_id IS NOT NULL) AS is_change
    FROM outs o LEFT JOIN in_addrs i ON o.tx_id = i.tx_id AND o.addr_id = i.addr_id
  ), in_side AS (
    SELECT tx_id, sum(value_sat) AS input_sat,
           first(addr_id ORDER BY value_sat DESC, input_seq) AS in_addr
    FROM ins GROUP BY tx_id
  ), out_side AS (
    SELECT tx_id,
           coalesce(sum(value_sat) FILTER (WHERE is_change), 0) AS change_sat,
           coalesce(list(addr_id ORDER BY output_seq) FILTER (WHERE NOT is_change AND addr_id IS NOT NULL),
                    []::BIGINT[]) AS out_addrs
    FROM outs_flagged GROUP BY tx_id
  ), book AS (
    SELECT price_date, max(adj_close) AS adj_close FROM price_book
    WHERE adj_close IS NOT NULL GROUP BY price_date
  ), tx AS (
    SELECT i.tx_id, ov.block_id, cal.tx_date, i.in_addr, o.out_addrs,
           CAST(i.input_sat - o.change_sat AS BIGINT) AS net_sat
    FROM in_side i JOIN out_side o USING (tx_id) JOIN ov USING (tx_id) JOIN cal USING (block_id)
  ), priced AS (
    SELECT tx.*, coalesce((SELECT b.adj_close FROM book b WHERE b.price_date <= tx.tx_date
                           ORDER BY b.price_date DESC LIMIT 1), 0.049510) AS price
    FROM tx
  )
  SELECT tx_id, block_id, tx_date, CAST(year(tx_date) AS INTEGER) AS year,
         CAST(month(tx_date) AS INTEGER) AS month, CAST(day(tx_date) AS INTEGER) AS day,
         in_addr, out_addrs, array_to_string(out_addrs, ',') AS out_addr_csv,
         net_sat, net_sat / 100000000 * price AS sum_usd, price
  FROM priced
)
SELECT tx_date, count(*) AS n_tx, CAST(sum(net_sat) AS BIGINT) AS total_net_sat,
       sum(sum_usd) AS total_usd, max(price) AS price
FROM settled GROUP BY tx_date
