-- Per year: settled transactions returning change, or only change.
WITH ov AS (
  SELECT tx_id, min(block_id) AS block_id FROM tx_overview GROUP BY tx_id
), cal AS (
  SELECT block_id, DATE '1970-01-01' + CAST(floor(min(block_timestamp) / 86400) AS INTEGER) AS tx_date
  FROM blocks GROUP BY block_id
), ins AS (
  SELECT DISTINCT * FROM tx_inputs WHERE tx_id IN (SELECT tx_id FROM ov)
), outs AS (
  SELECT DISTINCT * FROM tx_outputs WHERE tx_id IN (SELECT tx_id FROM ov)
), flagged AS (
  SELECT o.*, EXISTS (SELECT 1 FROM ins i WHERE i.tx_id = o.tx_id AND i.addr_id = o.addr_id) AS is_change
  FROM outs o
), per_tx AS (
  SELECT tx_id, count(*) FILTER (WHERE is_change) AS n_change,
         count(*) FILTER (WHERE NOT is_change AND addr_id IS NOT NULL) AS n_rec,
         coalesce(sum(value_sat) FILTER (WHERE is_change), 0) AS change_sat
  FROM flagged WHERE tx_id IN (SELECT tx_id FROM ins) GROUP BY tx_id
), settled AS (
  SELECT p.*, CAST(year(cal.tx_date) AS INTEGER) AS year
  FROM per_tx p JOIN ov USING (tx_id) JOIN cal USING (block_id)
)
SELECT year, count(*) AS n_tx, count(*) FILTER (WHERE n_change > 0) AS n_with_change,
       count(*) FILTER (WHERE n_change > 0 AND n_rec = 0) AS n_change_only,
       100.0 * count(*) FILTER (WHERE n_change > 0) / count(*) AS change_pct,
       CAST(sum(change_sat) AS BIGINT) AS change_sat
FROM settled GROUP BY year
