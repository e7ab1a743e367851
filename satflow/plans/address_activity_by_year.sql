-- Per address and year: transactions and satoshis spent and received.
WITH ov AS (
  SELECT tx_id, min(block_id) AS block_id FROM tx_overview GROUP BY tx_id
), txy AS (
  SELECT ov.tx_id, CAST(year(DATE '1970-01-01' + CAST(floor(b.ts / 86400) AS INTEGER)) AS INTEGER) AS year
  FROM ov JOIN (SELECT block_id, min(block_timestamp) AS ts FROM blocks GROUP BY block_id) b USING (block_id)
), i AS (
  SELECT addr_id, year, count(DISTINCT tx_id) AS n_spend_tx, sum(value_sat) AS sat_spent
  FROM (SELECT DISTINCT * FROM tx_inputs) JOIN txy USING (tx_id) WHERE addr_id IS NOT NULL
  GROUP BY addr_id, year
), o AS (
  SELECT addr_id, year, count(DISTINCT tx_id) AS n_receive_tx, sum(value_sat) AS sat_received
  FROM (SELECT DISTINCT * FROM tx_outputs) JOIN txy USING (tx_id) WHERE addr_id IS NOT NULL
  GROUP BY addr_id, year
)
SELECT addr_id, year, coalesce(n_spend_tx, 0) AS n_spend_tx, coalesce(n_receive_tx, 0) AS n_receive_tx,
       CAST(coalesce(sat_spent, 0) AS BIGINT) AS sat_spent, CAST(coalesce(sat_received, 0) AS BIGINT) AS sat_received
FROM i FULL OUTER JOIN o USING (addr_id, year)
