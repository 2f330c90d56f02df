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
lex AS (
  SELECT lower(regexp_replace(term, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS term, lower(regexp_replace(kind, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS kind, weight
  FROM lexicon_terms),
lexn AS (SELECT * FROM lex WHERE length(term) > 0 AND kind IS NOT NULL),
weights AS (SELECT term, max(weight) AS weight FROM lexn WHERE kind = 'sentiment' AND weight IS NOT NULL GROUP BY term),
negators AS (SELECT DISTINCT term FROM lexn WHERE kind = 'negator'),
hits AS (
  SELECT t.*, w.weight,
         coalesce(bool_or(n.term IS NOT NULL) OVER (PARTITION BY t.doc_id, t.sent_num ORDER BY t.tok_idx
                  ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), false) AS negated
  FROM ntoks t LEFT JOIN weights w ON w.term = t.norm LEFT JOIN negators n ON n.term = t.norm),
classes AS (
  SELECT doc_id, sent_num,
         CAST(least(greatest(2 + coalesce(sum(CASE WHEN negated THEN -weight ELSE weight END), 0), 0), 4) AS INTEGER) AS class,
         CAST(count(weight) AS INTEGER) AS hits
  FROM hits GROUP BY doc_id, sent_num),
means AS (SELECT doc_id, avg(class) AS sentiment_avg, count(*) AS n FROM classes GROUP BY doc_id),
report AS (
  SELECT d.doc_id, d.published_at, CAST(coalesce(m.n, 0) AS INTEGER) AS n_sentences, m.sentiment_avg,
         CASE WHEN m.sentiment_avg IS NULL THEN NULL WHEN isnan(m.sentiment_avg) THEN ''
  WHEN m.sentiment_avg >= 0 AND m.sentiment_avg < 2 THEN 'neg' WHEN m.sentiment_avg = 2 THEN 'neu'
  WHEN m.sentiment_avg > 2 AND m.sentiment_avg <= 4 THEN 'pos' WHEN m.sentiment_avg = -1 THEN 'unk' ELSE '' END AS sentiment
  FROM cur d LEFT JOIN means m ON m.doc_id = d.doc_id),
daily AS (
  SELECT CAST(timezone('UTC', published_at) AS DATE) AS day, count(*) AS n_docs, count(sentiment_avg) AS n_scored,
         sum(sentiment_avg) AS s
  FROM report GROUP BY 1)
SELECT day, n_docs, n_scored, CASE WHEN n_scored > 0 THEN s / n_scored END AS mean_sentiment,
       CASE WHEN sum(n_scored) OVER w > 0 THEN sum(s) OVER w / sum(n_scored) OVER w END AS mean_7d
FROM daily WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
