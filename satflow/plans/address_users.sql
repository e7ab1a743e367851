-- Addresses merged into users: input addresses of one transaction are one
-- user, transitively; user_id is the smallest address of the user.
WITH RECURSIVE ins AS (
  SELECT DISTINCT tx_id, addr_id FROM tx_inputs
  WHERE addr_id IS NOT NULL AND tx_id IN (SELECT tx_id FROM tx_overview)
), outs AS (
  SELECT DISTINCT tx_id, addr_id FROM tx_outputs
  WHERE addr_id IS NOT NULL AND tx_id IN (SELECT tx_id FROM tx_overview)
), hub AS (
  SELECT tx_id, min(addr_id) AS hub FROM ins GROUP BY tx_id
), links AS (
  SELECT i.addr_id AS src, h.hub AS dst FROM ins i JOIN hub h USING (tx_id) WHERE i.addr_id <> h.hub
  UNION
  SELECT h.hub, i.addr_id FROM ins i JOIN hub h USING (tx_id) WHERE i.addr_id <> h.hub
), nodes AS (
  SELECT addr_id AS node FROM ins UNION SELECT addr_id FROM outs
), cc(node, label) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT l.dst, min(c.label)
  FROM cc c JOIN links l ON l.src = c.node JOIN recurring.cc r ON r.node = l.dst
  GROUP BY l.dst, r.label
  HAVING min(c.label) < r.label
)
SELECT node AS addr_id, label AS user_id FROM cc
