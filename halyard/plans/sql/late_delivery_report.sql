WITH dist AS (SELECT DISTINCT * FROM corpus_docs),
late AS (
  SELECT *, coalesce(published_at < max(published_at) OVER (ORDER BY fetched_at RANGE BETWEEN UNBOUNDED PRECEDING
                     AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 48 HOURS, false) AS late
  FROM dist)
SELECT feed, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
       max(CASE WHEN late THEN (epoch_us(fetched_at) - epoch_us(published_at)) / 3600000000.0 END) AS max_delay_hours,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM late GROUP BY feed
