-- What users of each known category paid to users of every other, per year.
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
), users AS (
  SELECT node AS addr_id, label AS user_id FROM cc
), snd AS (
  SELECT i.tx_id, min(u.user_id) AS s FROM ins i JOIN users u USING (addr_id) GROUP BY i.tx_id
), tags AS (
  WITH t AS (
    SELECT addr_id,
           lower(regexp_replace(tag, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g')) AS tag,
           noted_at
    FROM address_tags
  )
  SELECT addr_id, tag, count(*) AS n_rows, min(noted_at) AS first_noted_at
  FROM t WHERE length(tag) > 0 GROUP BY addr_id, tag
), categories AS (
  SELECT user_id, first(tag ORDER BY n DESC, tag) AS category
  FROM (SELECT user_id, tag, count(*) AS n FROM users JOIN tags USING (addr_id) GROUP BY user_id, tag) GROUP BY user_id
), settled AS (
  WITH ov AS (
    SELECT tx_id, min(block_id) AS block_id FROM tx_overview GROUP BY tx_id
  ), cal AS (
    SELECT block_id, DATE '1970-01-01' + CAST(floor(min(block_timestamp) / 86400) AS INTEGER) AS tx_date
    FROM blocks GROUP BY block_id
  ), ins AS (
    SELECT DISTINCT * FROM tx_inputs WHERE tx_id IN (SELECT tx_id FROM ov)
  ), outs AS (
    SELECT DISTINCT * FROM tx_outputs WHERE tx_id IN (SELECT tx_id FROM ov)
  ), in_addrs AS (
    SELECT DISTINCT tx_id, addr_id FROM ins WHERE addr_id IS NOT NULL
  ), outs_flagged AS (
    SELECT o.*, (i.addr_id IS NOT NULL) AS is_change
    FROM outs o LEFT JOIN in_addrs i ON o.tx_id = i.tx_id AND o.addr_id = i.addr_id
  ), in_side AS (
    SELECT tx_id, sum(value_sat) AS input_sat,
           first(addr_id ORDER BY value_sat DESC, input_seq) AS in_addr
    FROM ins GROUP BY tx_id
  ), out_side AS (
    SELECT tx_id,
           coalesce(sum(value_sat) FILTER (WHERE is_change), 0) AS change_sat,
           coalesce(list(addr_id ORDER BY output_seq) FILTER (WHERE NOT is_change AND addr_id IS NOT NULL),
                    []::BIGINT[]) AS out_addrs
    FROM outs_flagged GROUP BY tx_id
  ), book AS (
    SELECT price_date, max(adj_close) AS adj_close FROM price_book
    WHERE adj_close IS NOT NULL GROUP BY price_date
  ), tx AS (
    SELECT i.tx_id, ov.block_id, cal.tx_date, i.in_addr, o.out_addrs,
           CAST(i.input_sat - o.change_sat AS BIGINT) AS net_sat
    FROM in_side i JOIN out_side o USING (tx_id) JOIN ov USING (tx_id) JOIN cal USING (block_id)
  ), priced AS (
    SELECT tx.*, coalesce((SELECT b.adj_close FROM book b WHERE b.price_date <= tx.tx_date
                           ORDER BY b.price_date DESC LIMIT 1), 0.049510) AS price
    FROM tx
  )
  SELECT tx_id, block_id, tx_date, CAST(year(tx_date) AS INTEGER) AS year,
         CAST(month(tx_date) AS INTEGER) AS month, CAST(day(tx_date) AS INTEGER) AS day,
         in_addr, out_addrs, array_to_string(out_addrs, ',') AS out_addr_csv,
         net_sat, net_sat / 100000000 * price AS sum_usd, price
  FROM priced
), paid AS (
  SELECT t.year, t.price, o.tx_id, o.value_sat, coalesce(f.category, '') AS from_category, coalesce(r.category, '') AS to_category
  FROM (SELECT DISTINCT * FROM tx_outputs WHERE addr_id IS NOT NULL) o
  JOIN settled t USING (tx_id) JOIN snd USING (tx_id) JOIN users u ON u.addr_id = o.addr_id
  LEFT JOIN categories f ON f.user_id = snd.s LEFT JOIN categories r ON r.user_id = u.user_id
  WHERE u.user_id <> snd.s
), totals AS (
  SELECT year, from_category, to_category, count(DISTINCT tx_id) AS n_tx, CAST(sum(value_sat) AS BIGINT) AS total_sat,
         sum(value_sat / 100000000 * price) AS total_usd
  FROM paid GROUP BY year, from_category, to_category
)
SELECT *, 100 * total_usd / nullif(sum(total_usd) OVER (PARTITION BY year), 0) AS usd_pct FROM totals
