-- Every input of a known transaction in a known block, with the block's UTC date.
WITH ov AS (
  SELECT tx_id, min(block_id) AS block_id, min(n_inputs) AS n_inputs, min(n_outputs) AS n_outputs
  FROM (SELECT DISTINCT * FROM tx_overview) GROUP BY tx_id
), cal AS (
  SELECT block_id, DATE '1970-01-01' + CAST(floor(min(block_timestamp) / 86400) AS INTEGER) AS d
  FROM blocks GROUP BY block_id
)
SELECT i.tx_id, i.input_seq, i.prev_tx_id, i.prev_output_seq, ov.block_id,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       ov.n_inputs, ov.n_outputs, i.addr_id, i.value_sat
FROM (SELECT DISTINCT * FROM tx_inputs) i JOIN ov USING (tx_id) JOIN cal USING (block_id)
