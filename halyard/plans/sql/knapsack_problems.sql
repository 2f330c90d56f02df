WITH items AS (SELECT DISTINCT * FROM knapsack_items),
pg AS (SELECT problem_id, count(*) AS n, count(DISTINCT item_id) AS ids, min(item_id) AS lo, max(item_id) AS hi,
              count(*) FILTER (WHERE value IS NULL) AS nv, count(*) FILTER (WHERE weight IS NULL) AS nw,
              count(*) FILTER (WHERE weight < 0) AS nneg,
              list(value ORDER BY item_id) AS "values", list(weight ORDER BY item_id) AS weights
       FROM items GROUP BY problem_id),
problems AS (SELECT problem_id, CAST(n AS INTEGER) AS n_items, "values", weights,
                    list_sum("values") AS total_value, list_sum(weights) AS total_weight
             FROM pg WHERE lo = 0 AND hi = n - 1 AND ids = n AND nv = 0 AND nw = 0 AND nneg = 0)
SELECT * FROM problems
