-- Outputs paying back to an input address of the same transaction.
WITH ins AS (
  SELECT DISTINCT * FROM tx_inputs WHERE tx_id IN (SELECT tx_id FROM tx_overview)
), outs AS (
  SELECT DISTINCT * FROM tx_outputs WHERE tx_id IN (SELECT tx_id FROM tx_overview)
)
SELECT o.tx_id, o.output_seq, o.addr_id, o.value_sat
FROM outs o
WHERE o.addr_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM ins i WHERE i.tx_id = o.tx_id AND i.addr_id = o.addr_id)
