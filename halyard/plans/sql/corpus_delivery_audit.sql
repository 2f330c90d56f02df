WITH dist AS (SELECT DISTINCT * FROM corpus_docs),
late AS (
  SELECT *, coalesce(published_at < max(published_at) OVER (ORDER BY fetched_at RANGE BETWEEN UNBOUNDED PRECEDING
                     AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 48 HOURS, false) AS late
  FROM dist),
counts AS (SELECT doc_id, revision, count(*) AS n_copies FROM corpus_docs GROUP BY doc_id, revision),
flagged AS (
  SELECT l.*, min(fetched_at) OVER (PARTITION BY doc_id ORDER BY revision DESC ROWS BETWEEN UNBOUNDED PRECEDING
                                    AND 1 PRECEDING) AS later_fetch
  FROM late l)
SELECT f.doc_id, f.revision, f.fetched_at, c.n_copies,
       CASE WHEN f.text IS NULL OR length(regexp_replace(f.text, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) = 0 THEN 'blank'
            WHEN f.later_fetch < f.fetched_at THEN 'out_of_order' ELSE 'ok' END AS status,
       f.late
FROM flagged f JOIN counts c ON c.doc_id = f.doc_id AND c.revision = f.revision
