WITH t AS (SELECT DISTINCT * FROM tagged_tokens),
lab AS (SELECT replace(lower(word), '’', '''') AS word, upper(regexp_replace(tag, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS tag
        FROM t WHERE tag IS NOT NULL AND length(regexp_replace(tag, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) > 0),
c AS (SELECT word, tag, count(*) AS n FROM lab GROUP BY word, tag),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY n DESC, tag) AS rn, sum(n) OVER (PARTITION BY word) AS n_word FROM c)
SELECT word, tag, n AS n_tag, CAST(n_word AS BIGINT) AS n_word FROM r WHERE rn = 1
