-- Non-change outputs with an address, per transaction with both sides.
WITH ins AS (
  SELECT DISTINCT * FROM tx_inputs WHERE tx_id IN (SELECT tx_id FROM tx_overview)
), outs AS (
  SELECT DISTINCT * FROM tx_outputs WHERE tx_id IN (SELECT tx_id FROM tx_overview)
), flagged AS (
  SELECT o.*, EXISTS (SELECT 1 FROM ins i WHERE i.tx_id = o.tx_id AND i.addr_id = o.addr_id) AS is_change
  FROM outs o
), rec AS (
  SELECT tx_id,
         coalesce(list(addr_id ORDER BY output_seq) FILTER (WHERE NOT is_change AND addr_id IS NOT NULL),
                  []::BIGINT[]) AS out_addrs,
         coalesce(sum(value_sat) FILTER (WHERE NOT is_change AND addr_id IS NOT NULL), 0) AS recipient_sat
  FROM flagged GROUP BY tx_id
)
SELECT tx_id, out_addrs, array_to_string(out_addrs, ',') AS out_addr_csv,
       CAST(len(out_addrs) AS INTEGER) AS n_recipients, CAST(recipient_sat AS BIGINT) AS recipient_sat
FROM rec WHERE tx_id IN (SELECT tx_id FROM ins)
