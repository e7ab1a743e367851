-- Main sender per transaction: the largest input row, lowest input_seq on ties.
WITH ins AS (
  SELECT DISTINCT * FROM tx_inputs WHERE tx_id IN (SELECT tx_id FROM tx_overview)
)
SELECT tx_id,
       first(addr_id ORDER BY value_sat DESC, input_seq) AS in_addr,
       CAST(first(input_seq ORDER BY value_sat DESC, input_seq) AS INTEGER) AS in_seq,
       CAST(max(value_sat) AS BIGINT) AS in_value_sat
FROM ins GROUP BY tx_id
