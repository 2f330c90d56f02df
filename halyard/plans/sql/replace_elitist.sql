WITH lines AS (
  SELECT run_id, problem_id, list_filter(regexp_split_to_array(properties, '\r\n|\r|\n'),
         lambda l: length(l) > 0 AND NOT starts_with(l, '#') AND strpos(l, '=') > 0) AS ls FROM run_configs),
kvs AS (SELECT run_id, problem_id, list_transform(ls, lambda l: {'k': split_part(l, '=', 1), 'v': split_part(l, '=', 2)}) AS kv FROM lines),
raws AS (SELECT run_id, problem_id,
         (list_filter(kv, lambda p: p.k = 'numGenerations'))[-1].v AS raw_num_generations,
         (list_filter(kv, lambda p: p.k = 'mutProb'))[-1].v AS raw_mut_prob,
         (list_filter(kv, lambda p: p.k = 'selectionPercentage'))[-1].v AS raw_selection_percentage,
         (list_filter(kv, lambda p: p.k = 'numPopulations'))[-1].v AS raw_num_populations,
         (list_filter(kv, lambda p: p.k = 'sizePop'))[-1].v AS raw_size_pop,
         (list_filter(kv, lambda p: p.k = 'chromSize'))[-1].v AS raw_chrom_size,
         (list_filter(kv, lambda p: p.k = 'maxWeight_problem'))[-1].v AS raw_max_weight FROM kvs),
typed AS (SELECT *, CASE WHEN raw_num_generations IS NULL THEN CAST(1000 AS INTEGER) ELSE CASE WHEN regexp_full_match(raw_num_generations, '[+-]?[0-9]+') THEN TRY_CAST(raw_num_generations AS INTEGER) END END AS num_generations, CASE WHEN raw_mut_prob IS NULL THEN CAST(0.01 AS DOUBLE) ELSE CASE WHEN regexp_full_match(raw_mut_prob, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN CAST(TRY_CAST(regexp_replace(raw_mut_prob, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS FLOAT) AS DOUBLE) END END AS mut_prob, CASE WHEN raw_selection_percentage IS NULL THEN CAST(0.5 AS DOUBLE) ELSE CASE WHEN regexp_full_match(raw_selection_percentage, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN CAST(TRY_CAST(regexp_replace(raw_selection_percentage, '\A[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS FLOAT) AS DOUBLE) END END AS selection_percentage, CASE WHEN raw_num_populations IS NULL THEN CAST(8 AS INTEGER) ELSE CASE WHEN regexp_full_match(raw_num_populations, '[+-]?[0-9]+') THEN TRY_CAST(raw_num_populations AS INTEGER) END END AS num_populations, CASE WHEN raw_size_pop IS NULL THEN CAST(1000 AS INTEGER) ELSE CASE WHEN regexp_full_match(raw_size_pop, '[+-]?[0-9]+') THEN TRY_CAST(raw_size_pop AS INTEGER) END END AS size_pop, CASE WHEN raw_chrom_size IS NULL THEN CAST(300 AS INTEGER) ELSE CASE WHEN regexp_full_match(raw_chrom_size, '[+-]?[0-9]+') THEN TRY_CAST(raw_chrom_size AS INTEGER) END END AS chrom_size, CASE WHEN raw_max_weight IS NULL THEN CAST(157 AS INTEGER) ELSE CASE WHEN regexp_full_match(raw_max_weight, '[+-]?[0-9]+') THEN TRY_CAST(raw_max_weight AS INTEGER) END END AS max_weight FROM raws),
checked AS (SELECT *, CASE WHEN NOT (coalesce(num_generations >= 0, false)) THEN 'numGenerations' WHEN NOT (coalesce(mut_prob >= 0 AND mut_prob <= 1, false)) THEN 'mutProb' WHEN NOT (coalesce(selection_percentage >= 0 AND selection_percentage <= 1, false)) THEN 'selectionPercentage' WHEN NOT (coalesce(num_populations >= 1, false)) THEN 'numPopulations' WHEN NOT (coalesce(size_pop >= 1, false)) THEN 'sizePop' WHEN NOT (coalesce(chrom_size IS NOT NULL, false)) THEN 'chromSize' WHEN NOT (coalesce(max_weight >= 0, false)) THEN 'maxWeight_problem' END AS bad_key, CASE WHEN NOT (coalesce(num_generations >= 0, false)) THEN raw_num_generations WHEN NOT (coalesce(mut_prob >= 0 AND mut_prob <= 1, false)) THEN raw_mut_prob WHEN NOT (coalesce(selection_percentage >= 0 AND selection_percentage <= 1, false)) THEN raw_selection_percentage WHEN NOT (coalesce(num_populations >= 1, false)) THEN raw_num_populations WHEN NOT (coalesce(size_pop >= 1, false)) THEN raw_size_pop WHEN NOT (coalesce(chrom_size IS NOT NULL, false)) THEN raw_chrom_size WHEN NOT (coalesce(max_weight >= 0, false)) THEN raw_max_weight END AS bad_value FROM typed),
runs AS (SELECT run_id, problem_id, num_generations, mut_prob, selection_percentage, num_populations, size_pop, chrom_size, max_weight FROM checked WHERE bad_key IS NULL),
items AS (SELECT DISTINCT * FROM knapsack_items),
pg AS (SELECT problem_id, count(*) AS n, count(DISTINCT item_id) AS ids, min(item_id) AS lo, max(item_id) AS hi,
              count(*) FILTER (WHERE value IS NULL) AS nv, count(*) FILTER (WHERE weight IS NULL) AS nw,
              count(*) FILTER (WHERE weight < 0) AS nneg,
              list(value ORDER BY item_id) AS "values", list(weight ORDER BY item_id) AS weights
       FROM items GROUP BY problem_id),
problems AS (SELECT problem_id, CAST(n AS INTEGER) AS n_items, "values", weights,
                    list_sum("values") AS total_value, list_sum(weights) AS total_weight
             FROM pg WHERE lo = 0 AND hi = n - 1 AND ids = n AND nv = 0 AND nw = 0 AND nneg = 0),
snaps AS (SELECT DISTINCT * FROM population_snapshots),
sj AS (
  SELECT s.*, r.run_id IS NOT NULL AS run_ok, p.problem_id IS NOT NULL AS problem_ok, p.n_items, p."values", p.weights,
         r.max_weight, r.selection_percentage, r.mut_prob
  FROM snaps s LEFT JOIN runs r ON r.run_id = s.run_id LEFT JOIN problems p ON p.problem_id = r.problem_id),
sr AS (
  SELECT *, CASE WHEN NOT run_ok THEN 'run' WHEN NOT problem_ok THEN 'problem' WHEN genes IS NULL THEN 'null_genes'
                 WHEN len(genes) <> n_items THEN 'length'
                 WHEN NOT list_bool_and(list_transform(genes, lambda g: g IN (0, 1))) THEN 'bit' END AS reason
  FROM sj),
scored AS (
  SELECT *, tw AS total_weight, tv AS total_value,
         CASE WHEN tw <= max_weight THEN tv ELSE -1000.0 * tw END AS fitness, tw <= max_weight AS feasible
  FROM (SELECT *, list_sum(list_transform(range(1, len(genes) + 1), lambda i: genes[i] * weights[i])) AS tw,
               list_sum(list_transform(range(1, len(genes) + 1), lambda i: genes[i] * "values"[i])) AS tv
        FROM sr WHERE reason IS NULL)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id, generation, island ORDER BY fitness DESC, ind_id) AS INTEGER) AS rank,
         CAST(count(*) OVER (PARTITION BY run_id, generation, island) AS INTEGER) AS n
  FROM scored),
gens AS (SELECT *, max(generation) OVER (PARTITION BY run_id) AS g_hi, min(generation) OVER (PARTITION BY run_id) AS g_lo FROM ranked),
inc AS (SELECT *, CAST(floor(n * selection_percentage) AS INTEGER) AS k FROM gens WHERE generation = g_hi AND g_hi > g_lo),
ks AS (SELECT DISTINCT run_id, island, k, n FROM inc),
ch AS (SELECT g.run_id, g.island, g.ind_id, g.fitness FROM gens g JOIN ks ON ks.run_id = g.run_id AND ks.island = g.island
       WHERE g.generation = g.g_lo AND g.g_hi > g.g_lo AND g.ind_id < ks.k),
u AS (SELECT run_id, island, 'incumbent' AS source, ind_id, fitness FROM inc
      UNION ALL SELECT run_id, island, 'child' AS source, ind_id, fitness FROM ch),
o AS (SELECT u.*, row_number() OVER (PARTITION BY u.run_id, u.island ORDER BY fitness DESC, source = 'child', ind_id) AS pos, ks.n
      FROM u JOIN ks ON ks.run_id = u.run_id AND ks.island = u.island)
SELECT run_id, island, source, ind_id, fitness FROM o WHERE pos <= n
