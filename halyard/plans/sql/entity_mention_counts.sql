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
gz AS (
  SELECT array_to_string(list_transform(regexp_extract_all(phrase, '[\p{L}\p{N}]*\p{L}(?:[''’]\p{L}(?:[\p{L}\p{N}]*\p{L})?)+[\p{L}\p{N}]*|[\p{L}\p{N}]+|[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', 0), lambda w: replace(lower(w), '’', '''')), ' ') AS key,
         len(regexp_extract_all(phrase, '[\p{L}\p{N}]*\p{L}(?:[''’]\p{L}(?:[\p{L}\p{N}]*\p{L})?)+[\p{L}\p{N}]*|[\p{L}\p{N}]+|[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', 0)) AS n_tok, upper(regexp_replace(entity, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS entity
  FROM gazetteer),
gaz AS (SELECT DISTINCT key, n_tok, entity FROM gz WHERE entity IS NOT NULL AND n_tok > 0 AND length(entity) > 0),
maxlen AS (SELECT max(n_tok) AS m FROM gaz),
starts AS (
  SELECT t.doc_id, t.sent_num, t.tok_idx AS start, n.n
  FROM ntoks t, maxlen, LATERAL (SELECT unnest(range(1, maxlen.m + 1)) AS n) n),
grams AS (
  SELECT s.doc_id, s.sent_num, s.start, s.n,
         string_agg(t.norm, ' ' ORDER BY t.tok_idx) AS key, count(*) AS got
  FROM starts s JOIN ntoks t ON t.doc_id = s.doc_id AND t.sent_num = s.sent_num
       AND t.tok_idx BETWEEN s.start AND s.start + s.n - 1
  GROUP BY s.doc_id, s.sent_num, s.start, s.n),
matches AS (SELECT g.doc_id, g.sent_num, g.start, g.n, z.entity FROM grams g JOIN gaz z ON z.key = g.key AND z.n_tok = g.n WHERE g.got = g.n),
cover AS (
  SELECT t.doc_id, t.sent_num, t.tok_idx, m.entity, m.start,
         row_number() OVER (PARTITION BY t.doc_id, t.sent_num, t.tok_idx ORDER BY m.n DESC, m.start, m.entity) AS rn
  FROM ntoks t JOIN matches m ON m.doc_id = t.doc_id AND m.sent_num = t.sent_num
       AND t.tok_idx BETWEEN m.start AND m.start + m.n - 1),
etags AS (
  SELECT t.doc_id, t.sent_num, t.tok_idx, t.word,
         coalesce(c.entity, CASE WHEN regexp_full_match(t.word, '\p{Nd}+') THEN 'NUMBER'
                                 WHEN lower(t.word) IN ('january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december') THEN 'DATE' ELSE 'O' END) AS entity,
         CAST(c.start AS INTEGER) AS match_start
  FROM ntoks t LEFT JOIN (SELECT * FROM cover WHERE rn = 1) c
       ON c.doc_id = t.doc_id AND c.sent_num = t.sent_num AND c.tok_idx = t.tok_idx),
mentions AS (
  SELECT doc_id, sent_num, entity, lower(string_agg(word, ' ' ORDER BY tok_idx)) AS norm
  FROM etags WHERE match_start IS NOT NULL AND entity NOT IN ('NUMBER', 'DATE', 'O')
  GROUP BY doc_id, sent_num, match_start, entity)
SELECT norm, entity, count(*) AS n_mentions, count(DISTINCT doc_id) AS n_docs,
       count(DISTINCT (doc_id, sent_num)) AS n_sentences
FROM mentions GROUP BY norm, entity
