WITH cur AS (
  SELECT doc_id, revision, feed, lang, published_at, fetched_at, text, n_deliveries, first_fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY revision DESC, fetched_at DESC, text DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY doc_id) AS n_deliveries,
           min(fetched_at) OVER (PARTITION BY doc_id) AS first_fetched_at
    FROM corpus_docs) WHERE rn = 1)
SELECT * FROM cur
