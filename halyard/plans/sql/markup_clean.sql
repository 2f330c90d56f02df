WITH cur AS (
  SELECT doc_id, revision, feed, lang, published_at, fetched_at, text, n_deliveries, first_fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY revision DESC, fetched_at DESC, text DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY doc_id) AS n_deliveries,
           min(fetched_at) OVER (PARTITION BY doc_id) AS first_fetched_at
    FROM corpus_docs) WHERE rn = 1)
SELECT doc_id, array_to_string(regexp_extract_all(regexp_replace(text, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>|<[!/?]?[a-z][^>]*>', '', 'g'), '[\p{L}\p{N}]*\p{L}(?:[''’]\p{L}(?:[\p{L}\p{N}]*\p{L})?)+[\p{L}\p{N}]*|[\p{L}\p{N}]+|[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', 0), ' ') AS clean,
       regexp_matches(text, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>|<[!/?]?[a-z][^>]*>') AS had_markup
FROM cur WHERE text IS NOT NULL
