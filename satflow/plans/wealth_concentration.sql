-- Per year: users holding coins at its end, and how unequally they do.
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
), dated AS (
  SELECT o.tx_id, CAST(year(make_timestamp(b.block_timestamp * 1000000)) AS INTEGER) AS year
  FROM (SELECT tx_id, min(block_id) AS block_id FROM tx_overview GROUP BY tx_id) o JOIN blocks b USING (block_id)
), moved AS (
  SELECT tx_id, addr_id, value_sat AS sat FROM (SELECT DISTINCT * FROM tx_outputs) WHERE addr_id IS NOT NULL
  UNION ALL
  SELECT tx_id, addr_id, -value_sat FROM (SELECT DISTINCT * FROM tx_inputs) WHERE addr_id IS NOT NULL
), changes AS (
  SELECT c.label AS user_id, d.year, sum(m.sat) AS sat
  FROM moved m JOIN dated d USING (tx_id) JOIN cc c ON c.node = m.addr_id GROUP BY 1, 2
), years AS (
  SELECT DISTINCT year FROM changes
), balances AS (
  SELECT y.year, c.user_id, CAST(sum(c.sat) AS BIGINT) AS b
  FROM years y JOIN changes c ON c.year <= y.year GROUP BY 1, 2 HAVING sum(c.sat) > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY b, user_id DESC) AS i, count(*) OVER (PARTITION BY year) AS n
  FROM balances
), per_year AS (
  SELECT year, count(*) AS n, CAST(sum(b) AS BIGINT) AS total, sum(b) FILTER (WHERE i > n - ceil(n / 100.0)) AS top,
         sum(CAST(i AS HUGEINT) * b) AS weighted, arg_max(user_id, i) AS richest_user, max(b) AS richest_sat
  FROM ranked GROUP BY year
)
SELECT y.year, coalesce(n, 0) AS n_holders, coalesce(total, 0) AS total_sat,
       CAST(100.0 * top / total AS DOUBLE) AS top_share_pct,
       2 * CAST(weighted AS DOUBLE) / (n * CAST(total AS DOUBLE)) - (n + 1) / CAST(n AS DOUBLE) AS gini,
       richest_user, richest_sat
FROM years y LEFT JOIN per_year USING (year)
