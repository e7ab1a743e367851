-- Per tag and address: the coins traced from payments to the tag's addresses.
WITH RECURSIVE tags AS (
  SELECT DISTINCT addr_id, tag FROM (
    SELECT addr_id, lower(regexp_replace(tag, '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x{85}]+$', '', 'g')) AS tag
    FROM address_tags) WHERE tag <> '' AND addr_id IS NOT NULL
), coins AS (
  SELECT DISTINCT tx_id, output_seq, addr_id, value_sat FROM tx_outputs
), spends AS (
  SELECT DISTINCT prev_tx_id AS tx_id, prev_output_seq AS output_seq, tx_id AS spender FROM tx_inputs
), links AS (
  SELECT DISTINCT c.tx_id AS source, c.addr_id, s.spender FROM coins c JOIN spends s USING (tx_id, output_seq)
), reached(tag, tx_id, step) USING KEY (tag, tx_id) AS (
  SELECT DISTINCT t.tag, l.spender, 1 FROM links l JOIN tags t USING (addr_id)
  UNION
  SELECT p.tag, l.spender, min(p.step) + 1
  FROM reached p JOIN links l ON l.source = p.tx_id
  LEFT JOIN recurring.reached r ON r.tag = p.tag AND r.tx_id = l.spender
  GROUP BY p.tag, l.spender, r.step
  HAVING r.step IS NULL OR min(p.step) + 1 < r.step
), traced AS (
  SELECT t.tag, c.*, 0 AS step FROM coins c JOIN tags t USING (addr_id)
  UNION ALL
  SELECT r.tag, c.*, r.step FROM coins c JOIN reached r USING (tx_id)
  WHERE c.addr_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM tags t WHERE t.addr_id = c.addr_id AND t.tag = r.tag)
)
SELECT tag, addr_id, CAST(min(step) AS BIGINT) AS steps, count(*) AS n_coins,
       CAST(sum(value_sat) AS BIGINT) AS value_sat,
       CAST(coalesce(sum(value_sat) FILTER (WHERE (tx_id, output_seq) NOT IN (SELECT (tx_id, output_seq) FROM spends)), 0)
            AS BIGINT) AS unspent_sat
FROM traced GROUP BY tag, addr_id
