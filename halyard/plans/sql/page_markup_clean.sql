SELECT page_id, url, CASE WHEN html IS NOT NULL THEN array_to_string(t, ' ') END AS clean,
       CAST(CASE WHEN html IS NOT NULL THEN len(t) END AS INTEGER) AS n_tokens
FROM (SELECT page_id, url, html, regexp_extract_all(regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>|<[!/?]?[a-z][^>]*>', '', 'g'), '[\p{L}\p{N}]*\p{L}(?:[''’]\p{L}(?:[\p{L}\p{N}]*\p{L})?)+[\p{L}\p{N}]*|[\p{L}\p{N}]+|[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', 0) AS t FROM pages)
