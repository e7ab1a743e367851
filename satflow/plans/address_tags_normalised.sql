-- Tags trimmed of Unicode white space and lower-cased, one row per address and tag.
WITH t AS (
  SELECT addr_id,
         lower(regexp_replace(tag, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g')) AS tag,
         noted_at
  FROM address_tags
)
SELECT addr_id, tag, count(*) AS n_rows, min(noted_at) AS first_noted_at
FROM t WHERE length(tag) > 0 GROUP BY addr_id, tag
