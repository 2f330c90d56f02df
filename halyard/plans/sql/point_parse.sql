WITH pl AS (SELECT DISTINCT * FROM point_lines),
parsed AS (
  SELECT *, strpos(line, ',') > 0 AS has_comma,
         regexp_replace(split_part(line, ',', 1), '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS label_txt,
         regexp_replace(split_part(line, ',', 2), ' +$', '') AS feat_txt
  FROM pl),
f AS (
  SELECT *, CASE WHEN feat_txt = '' THEN []::VARCHAR[] ELSE string_split(feat_txt, ' ') END AS fields FROM parsed),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(label_txt, '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(label_txt AS DOUBLE)) THEN TRY_CAST(label_txt AS DOUBLE) END AS label,
    list_transform(fields, lambda x: CASE WHEN regexp_full_match(x, '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END) AS features
  FROM f),
c AS (
  SELECT *, CAST(len(features) AS INTEGER) AS n_fields,
    CASE WHEN NOT has_comma THEN 'no_comma' WHEN label IS NULL THEN 'bad_label'
         WHEN len(features) = 0 OR list_count(features) < len(features) THEN 'bad_feature' END AS fail
  FROM v),
wc AS (SELECT dataset, n_fields, count(*) AS n FROM c WHERE fail IS NULL GROUP BY dataset, n_fields),
widths AS (SELECT dataset, n_fields AS width FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY n DESC, n_fields) AS rn FROM wc) WHERE rn = 1),
cl AS (SELECT c.*, w.width, coalesce(fail, CASE WHEN n_fields <> w.width THEN 'width' END) AS reason
       FROM c LEFT JOIN widths w ON w.dataset = c.dataset)
SELECT line_id, dataset, label, features FROM cl WHERE reason IS NULL
