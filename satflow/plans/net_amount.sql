-- Inputs less change outputs (each change output once), per transaction with both sides.
WITH ins AS (
  SELECT DISTINCT * FROM tx_inputs WHERE tx_id IN (SELECT tx_id FROM tx_overview)
), outs AS (
  SELECT DISTINCT * FROM tx_outputs WHERE tx_id IN (SELECT tx_id FROM tx_overview)
), in_side AS (
  SELECT tx_id, sum(value_sat) AS input_sat FROM ins GROUP BY tx_id
), out_side AS (
  SELECT o.tx_id,
         coalesce(sum(o.value_sat) FILTER (WHERE EXISTS (
           SELECT 1 FROM ins i WHERE i.tx_id = o.tx_id AND i.addr_id = o.addr_id)), 0) AS change_sat
  FROM outs o GROUP BY o.tx_id
)
SELECT tx_id, CAST(input_sat AS BIGINT) AS input_sat, CAST(change_sat AS BIGINT) AS change_sat,
       CAST(input_sat - change_sat AS BIGINT) AS net_sat
FROM in_side JOIN out_side USING (tx_id)
