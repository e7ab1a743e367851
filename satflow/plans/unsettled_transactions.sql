-- Transactions that settlement drops, with the first reason that holds.
WITH ov AS (SELECT tx_id, min(block_id) AS block_id FROM tx_overview GROUP BY tx_id),
ins AS (SELECT tx_id, count(*) AS n FROM (SELECT DISTINCT * FROM tx_inputs) GROUP BY tx_id),
outs AS (SELECT tx_id, count(*) AS n FROM (SELECT DISTINCT * FROM tx_outputs) GROUP BY tx_id),
ids AS (SELECT tx_id FROM ov UNION SELECT tx_id FROM ins UNION SELECT tx_id FROM outs),
t AS (
  SELECT ids.tx_id, ov.block_id, ov.tx_id IS NOT NULL AS in_ov,
         ov.block_id IN (SELECT block_id FROM blocks) AS has_block,
         coalesce(ins.n, 0) AS n_in, coalesce(outs.n, 0) AS n_out
  FROM ids LEFT JOIN ov USING (tx_id) LEFT JOIN ins USING (tx_id) LEFT JOIN outs USING (tx_id)
)
SELECT tx_id, block_id,
       CASE WHEN NOT in_ov THEN 'no_overview' WHEN NOT coalesce(has_block, false) THEN 'no_block'
            WHEN n_in = 0 THEN 'no_inputs' ELSE 'no_outputs' END AS reason,
       CAST(n_in AS BIGINT) AS n_input_rows, CAST(n_out AS BIGINT) AS n_output_rows
FROM t WHERE NOT in_ov OR NOT coalesce(has_block, false) OR n_in = 0 OR n_out = 0
