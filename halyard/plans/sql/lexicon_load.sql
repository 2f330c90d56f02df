WITH lex AS (
  SELECT lower(regexp_replace(term, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS term, lower(regexp_replace(kind, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS kind, weight
  FROM lexicon_terms),
lexn AS (SELECT * FROM lex WHERE length(term) > 0 AND kind IS NOT NULL),
weights AS (SELECT term, max(weight) AS weight FROM lexn WHERE kind = 'sentiment' AND weight IS NOT NULL GROUP BY term),
negators AS (SELECT DISTINCT term FROM lexn WHERE kind = 'negator')
SELECT term, kind, CAST(CASE WHEN kind = 'sentiment' THEN max(weight) END AS INTEGER) AS weight,
       count(*) AS n_rows, count(DISTINCT weight) > 1 AS conflicting
FROM lexn GROUP BY term, kind
