-- Net amount with change netted once per matching input and change pair.
WITH ins AS (
  SELECT DISTINCT * FROM tx_inputs WHERE tx_id IN (SELECT tx_id FROM tx_overview)
), outs AS (
  SELECT DISTINCT * FROM tx_outputs WHERE tx_id IN (SELECT tx_id FROM tx_overview)
), per_addr AS (
  SELECT tx_id, addr_id, count(*) AS ni, sum(value_sat) AS i_sat FROM ins GROUP BY tx_id, addr_id
), out_addr AS (
  SELECT tx_id, addr_id, count(*) AS no, sum(value_sat) AS o_sat FROM outs
  WHERE addr_id IS NOT NULL GROUP BY tx_id, addr_id
), contrib AS (
  SELECT p.tx_id,
         CASE WHEN p.addr_id IS NULL THEN p.i_sat
              WHEN o.no IS NULL THEN p.i_sat
              ELSE o.no * p.i_sat - p.ni * o.o_sat END AS c
  FROM per_addr p LEFT JOIN out_addr o ON p.tx_id = o.tx_id AND p.addr_id = o.addr_id
)
SELECT tx_id, CAST(sum(c) AS BIGINT) AS net_sat FROM contrib
WHERE tx_id IN (SELECT tx_id FROM outs) GROUP BY tx_id
