"""Independent DuckDB SQL reference queries for the expected output of the ledger jobs."""

_RESULTS_CTE = """
attempts AS (
    SELECT * FROM fold_results WHERE NOT isnan(accuracy)
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, random_state, fold ORDER BY logged_at DESC, accuracy DESC) = 1),
states AS (
    SELECT experiment_id, avg(accuracy) AS accuracy, random_state IN (42, 7, 21, 99, 123) AS is_quick,
           random_state IN (42, 7, 21, 99, 123, 0, 1, 2, 3, 4) AS is_full
    FROM attempts GROUP BY experiment_id, random_state HAVING count(*) = 5),
means AS (
    SELECT experiment_id, count(*)::INT AS n_states, avg(accuracy) AS cv_mean, stddev_pop(accuracy) AS cv_std,
           if(count(*) FILTER (is_quick) = 5, avg(accuracy) FILTER (is_quick), NULL) AS quick_mean,
           if(count(*) FILTER (is_full) = 10, avg(accuracy) FILTER (is_full), NULL) AS full_mean
    FROM states GROUP BY experiment_id),
results AS (
    SELECT *, smoothing.k_surname AS k_surname, smoothing.k_ticket AS k_ticket,
           list_distinct(coalesce(num_features, []) || coalesce(cat_features, [])) AS features
    FROM experiments LEFT JOIN means USING (experiment_id))
"""

EXPERIMENT_RESULTS = f"""
WITH {_RESULTS_CTE}
SELECT e.experiment_id, e.study_id, e.caption, (len(e.features) + 2)::INT AS n_features,
       coalesce(e.n_states, 0) AS n_states, e.cv_mean, e.cv_std, e.cv_mean - b.cv_mean AS delta,
       CASE WHEN round(delta, 12) > 0.001 THEN 'strong' WHEN round(delta, 12) > 0 THEN 'weak' ELSE 'none' END AS mark
FROM results e LEFT JOIN results b ON b.experiment_id = e.baseline_id
"""

TWO_PHASE_DECISIONS = f"""
WITH {_RESULTS_CTE}
SELECT e.experiment_id, e.baseline_id, e.quick_mean, e.quick_mean - b.quick_mean AS quick_delta,
       e.full_mean, e.full_mean - b.full_mean AS full_delta,
       CASE WHEN quick_delta IS NULL THEN 'incomplete' WHEN round(quick_delta, 12) <= 0.001 THEN 'dropped'
            WHEN full_delta IS NULL THEN 'pending' WHEN round(full_delta, 12) > 0 THEN 'confirmed'
            ELSE 'reversed' END AS decision
FROM results e LEFT JOIN results b ON b.experiment_id = e.baseline_id WHERE e.baseline_id IS NOT NULL
"""

BEST_EXPERIMENTS = f"""
WITH {_RESULTS_CTE}
SELECT study_id,
       row_number() OVER (PARTITION BY study_id ORDER BY round(cv_mean, 12) DESC, experiment_id)::INT AS place,
       experiment_id, caption, k_surname, k_ticket, cv_mean
FROM results WHERE cv_mean IS NOT NULL QUALIFY place <= 3
"""

FEATURE_CHANGE_EFFECTS = f"""
WITH {_RESULTS_CTE},
candidates AS (
    SELECT e.experiment_id, e.cv_mean - b.cv_mean AS delta, e.features AS own, b.features AS base,
           unnest(list_distinct(e.features || b.features)) AS feature
    FROM results e JOIN results b ON b.experiment_id = e.baseline_id
    WHERE e.k_surname IS NOT DISTINCT FROM b.k_surname AND e.k_ticket IS NOT DISTINCT FROM b.k_ticket),
changes AS (
    SELECT * FROM candidates WHERE delta IS NOT NULL AND list_contains(own, feature) <> list_contains(base, feature)
    QUALIFY count(*) OVER (PARTITION BY experiment_id) = 1)
SELECT feature, if(list_contains(own, feature), 'added', 'removed') AS direction, count(*) AS n_experiments,
       count(*) FILTER (round(delta, 12) > 0.001) AS n_strong,
       avg(delta) AS mean_delta, min(delta) AS min_delta, max(delta) AS max_delta
FROM changes GROUP BY ALL
"""
