WITH cur AS (
  SELECT doc_id, revision, feed, lang, published_at, fetched_at, text, n_deliveries, first_fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY revision DESC, fetched_at DESC, text DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY doc_id) AS n_deliveries,
           min(fetched_at) OVER (PARTITION BY doc_id) AS first_fetched_at
    FROM corpus_docs) WHERE rn = 1),
sents AS (
  SELECT doc_id, unnest(arr) AS sentence, CAST(generate_subscripts(arr, 1) AS INTEGER) AS sent_num
  FROM (SELECT doc_id, list_transform(list_filter(list_transform(regexp_extract_all(regexp_replace(text, '(\A|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])(Dr|Mr|Mrs|Ms|Prof|St)\.', '\1\2' || '', 'g'), '[.!?]+(?:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|\z)|[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][^\n]*?(?:[.!?]+(?:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|\z)|\n|\z)', 0), lambda x: regexp_replace(x, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')), lambda x: length(x) > 0), lambda x: replace(x, '', '.')) AS arr FROM cur)),
toks AS (
  SELECT doc_id, sent_num, CAST(generate_subscripts(arr, 1) AS INTEGER) AS tok_idx, unnest(arr) AS word
  FROM (SELECT doc_id, sent_num, regexp_extract_all(sentence, '[\p{L}\p{N}]*\p{L}(?:[''’]\p{L}(?:[\p{L}\p{N}]*\p{L})?)+[\p{L}\p{N}]*|[\p{L}\p{N}]+|[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', 0) AS arr FROM sents)),
ntoks AS (SELECT *, replace(lower(word), '’', '''') AS norm FROM toks),
tt AS (SELECT DISTINCT * FROM tagged_tokens),
lab AS (SELECT replace(lower(word), '’', '''') AS word, upper(regexp_replace(tag, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS tag
        FROM tt WHERE tag IS NOT NULL AND length(regexp_replace(tag, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) > 0),
tc AS (SELECT word, tag, count(*) AS n FROM lab GROUP BY word, tag),
poslex AS (SELECT word, tag FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY n DESC, tag) AS rn FROM tc) WHERE rn = 1),
tagged AS (
  SELECT t.doc_id, t.sent_num, t.tok_idx, t.word, t.norm, coalesce(l.tag, CASE
  WHEN regexp_full_match(t.word, '\p{Nd}+') THEN 'CD'
  WHEN t.word IN ('.', '!', '?') THEN '.'
  WHEN t.word = ',' THEN ','
  WHEN length(t.word) = 1 AND NOT regexp_full_match(t.word, '[\p{L}\p{N}]') THEN 'SYM'
  WHEN regexp_matches(t.word, '^\p{Lu}') AND t.tok_idx > 1 THEN 'NNP'
  WHEN suffix(t.norm, 'ing') THEN 'VBG'
  WHEN suffix(t.norm, 'ed') THEN 'VBD'
  WHEN suffix(t.norm, 'ly') THEN 'RB'
  WHEN suffix(t.norm, 'tion') OR suffix(t.norm, 'ment') THEN 'NN'
  WHEN suffix(t.norm, 's') THEN 'NNS'
  ELSE 'NN' END) AS tag, l.tag IS NOT NULL AS known
  FROM ntoks t LEFT JOIN poslex l ON l.word = t.norm),
forms AS (
  SELECT lower(regexp_replace(word, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS word, upper(regexp_replace(tag, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS tag,
         min(lower(regexp_replace(lemma, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'))) AS lemma
  FROM word_forms WHERE word IS NOT NULL AND tag IS NOT NULL AND lemma IS NOT NULL GROUP BY 1, 2),
cands AS (
  SELECT g.*, f.lemma AS irregular, CASE
    WHEN g.tag = 'NNS' AND suffix(g.norm, 'ies') THEN regexp_replace(g.norm, 'ies$', 'y')
    WHEN g.tag = 'NNS' AND (suffix(g.norm, 'ches') OR suffix(g.norm, 'shes') OR suffix(g.norm, 'xes')
         OR suffix(g.norm, 'ses') OR suffix(g.norm, 'zes')) THEN regexp_replace(g.norm, 'es$', '')
    WHEN g.tag = 'NNS' AND suffix(g.norm, 's') THEN regexp_replace(g.norm, 's$', '')
    WHEN g.tag = 'VBZ' AND suffix(g.norm, 's') THEN regexp_replace(g.norm, 's$', '')
    WHEN g.tag IN ('VBD', 'VBN') AND suffix(g.norm, 'ed') THEN regexp_replace(g.norm, 'ed$', '')
    WHEN g.tag = 'VBG' AND suffix(g.norm, 'ing') THEN regexp_replace(g.norm, 'ing$', '')
    END AS cand
  FROM tagged g LEFT JOIN forms f ON f.word = g.norm AND f.tag = g.tag)
SELECT doc_id, sent_num, tok_idx, word, tag,
       lower(coalesce(irregular, CASE WHEN cand IS NOT NULL AND length(cand) >= 2 THEN cand ELSE norm END)) AS lemma
FROM cands
