-- Per year and normalised tag: outputs, transactions, addresses and satoshis received.
WITH tags AS (
  SELECT DISTINCT addr_id,
         lower(regexp_replace(tag, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g')) AS tag
  FROM address_tags
), ov AS (
  SELECT tx_id, min(block_id) AS block_id FROM tx_overview GROUP BY tx_id
), txy AS (
  SELECT ov.tx_id, CAST(year(DATE '1970-01-01' + CAST(floor(b.ts / 86400) AS INTEGER)) AS INTEGER) AS year
  FROM ov JOIN (SELECT block_id, min(block_timestamp) AS ts FROM blocks GROUP BY block_id) b USING (block_id)
), o AS (
  SELECT * FROM (SELECT DISTINCT * FROM tx_outputs) JOIN txy USING (tx_id) WHERE addr_id IS NOT NULL
)
SELECT year, tag, count(*) AS n_outputs, count(DISTINCT tx_id) AS n_tx,
       count(DISTINCT addr_id) AS n_addresses, CAST(sum(value_sat) AS BIGINT) AS sat_received
FROM o JOIN tags USING (addr_id) WHERE length(tag) > 0 GROUP BY year, tag
