"""Independent DuckDB SQL reference queries for the prediction jobs."""

RUN_SCORES_CTE = """
kept AS (
    SELECT * FROM test_scores WHERE NOT isnan(proba)
    QUALIFY row_number() OVER (
        PARTITION BY run_name, passenger_id, random_state ORDER BY scored_at DESC, proba DESC) = 1),
scores AS (
    SELECT run_name, passenger_id, count(*)::INT AS n_states, max(scored_at) AS last_scored_at, avg(proba) AS proba,
           (avg(proba) >= 0.5)::INT AS survived
    FROM kept GROUP BY run_name, passenger_id)
"""

PREDICTIONS_BY_RUN = (
    f"WITH {RUN_SCORES_CTE} SELECT * EXCLUDE (last_scored_at) FROM scores"
)

SCORE_DISTRIBUTION = f"""
WITH {RUN_SCORES_CTE}
SELECT run_name, count(*) AS n_passengers, min(proba) AS score_min, max(proba) AS score_max, avg(proba) AS score_mean,
       stddev_pop(proba) AS score_std,
       {", ".join(f"quantile_cont(proba, 0.{pct}) AS q{pct}" for pct in (10, 25, 40, 50, 60, 75, 90))},
       count(*) FILTER (proba > 0.85) AS n_above_85, count(*) FILTER (proba > 0.8) AS n_above_80,
       count(*) FILTER (proba < 0.15) AS n_below_15, count(*) FILTER (proba < 0.2) AS n_below_20
FROM scores GROUP BY run_name
"""

COUNTS_BY_THRESHOLD = f"""
WITH {RUN_SCORES_CTE}, tried AS (SELECT *, unnest(range(35, 60))::INT AS threshold_pct FROM scores)
SELECT run_name, threshold_pct, count(*) FILTER (proba >= threshold_pct / 100) AS n_positive,
       count(*) FILTER (proba < threshold_pct / 100) AS n_negative
FROM tried GROUP BY ALL
"""

PREDICTIONS_AT_TARGET_COUNTS = f"""
WITH {RUN_SCORES_CTE},
tried AS (SELECT run_name, passenger_id, proba, unnest(range(30, 56))::INT AS threshold_pct FROM scores),
cut AS (SELECT *, (proba >= threshold_pct / 100)::INT AS survived FROM tried)
SELECT run_name, threshold_pct, passenger_id,
       floor(418 * sum(survived) OVER tries / count(*) OVER tries + 0.5)::INT AS scaled_count, survived
FROM cut WINDOW tries AS (PARTITION BY run_name, threshold_pct)
QUALIFY scaled_count IN (130, 135, 140, 145, 150, 152, 155, 160, 165, 170)
"""

BLENDED_SCORES = f"""
WITH {RUN_SCORES_CTE},
weights(blend, run_name, pct) AS (
    VALUES ('pair_50', 'alt_a', 50), ('pair_50', 'alt_b', 50), ('pair_60', 'alt_a', 60), ('pair_60', 'alt_b', 40),
           ('pair_70', 'alt_a', 70), ('pair_70', 'alt_b', 30),
           ('triple', 'main', 40), ('triple', 'alt_a', 30), ('triple', 'alt_b', 30))
SELECT blend, passenger_id, sum(pct * proba) / 100 AS proba, (sum(pct * proba) >= 50)::INT AS survived
FROM scores JOIN weights USING (run_name) GROUP BY blend, passenger_id HAVING sum(pct) = 100
"""

PSEUDO_LABELLED_ROWS = f"""
WITH {RUN_SCORES_CTE},
candidates AS (
    SELECT unnest([90, 85, 80]) AS threshold_pct, 'test' AS dataset, proba, scores.survived, passengers_test.*
    FROM passengers_test JOIN scores USING (passenger_id) WHERE run_name = 'main'),
enlarged AS (
    SELECT unnest([90, 85, 80]) AS threshold_pct, 'train' AS dataset, * FROM passengers_train
    UNION ALL BY NAME
    SELECT * FROM candidates WHERE proba >= threshold_pct / 100 OR proba <= (100 - threshold_pct) / 100)
SELECT threshold_pct, dataset, passenger_id, proba, survived, pclass, full_name, sex, nullif(age, 'NaN') AS age,
       sibsp, parch, ticket, nullif(fare, 'NaN') AS fare, cabin, embarked
FROM enlarged
"""

PREDICTION_SET_CHECKS = """
WITH marked AS (
    SELECT *, coalesce(passenger_id IS NOT NULL AND survived IN (0, 1), false) AS good,
           passenger_id IN (SELECT passenger_id FROM passengers_test) AS known
    FROM submissions),
placed AS (
    SELECT *, count(*) OVER same_id AS copies, avg(survived) OVER same_id AS share
    FROM marked WINDOW same_id AS (PARTITION BY set_name, passenger_id, good)),
counted AS (
    SELECT set_name, count(*) AS n_rows, count(*) FILTER (NOT good) AS n_bad,
           count(DISTINCT passenger_id) FILTER (good AND NOT known) AS n_unknown,
           (SELECT count(*) FROM passengers_test) - count(DISTINCT passenger_id) FILTER (good AND known) AS n_missing,
           count(DISTINCT passenger_id) FILTER (good AND known AND copies > 1) AS n_repeated,
           count(DISTINCT passenger_id) FILTER (good AND known AND share NOT IN (0, 1)) AS n_conflicting,
           count(DISTINCT passenger_id) FILTER (good AND known AND share = 1) AS n_positive
    FROM placed GROUP BY set_name)
SELECT *, greatest(n_bad, n_unknown, n_missing, n_repeated) = 0 AS is_valid,
       n_positive / (SELECT count(*) FROM passengers_test) BETWEEN 145 / 418 AND 175 / 418 AS is_plausible
FROM counted
"""

_VOTES_CTE = """
votes AS (
    SELECT set_name, passenger_id, max(survived) AS vote FROM submissions
    WHERE passenger_id IS NOT NULL AND survived IN (0, 1) GROUP BY ALL HAVING count(DISTINCT survived) = 1)
"""

VOTE_COUNTS = f"""
WITH {_VOTES_CTE}
SELECT passenger_id, count(*)::INT AS n_votes, sum(vote)::INT AS n_positive, max(vote) AS any_vote,
       (avg(vote) > 0.5)::INT AS majority_vote
FROM votes GROUP BY passenger_id
"""

DISAGREEMENT_WITH_BASELINE = f"""
WITH {_VOTES_CTE},
asked AS (
    SELECT unnest((SELECT list(DISTINCT set_name) FROM submissions)) AS set_name, passenger_id, sex, pclass, survived
    FROM passengers_test JOIN baseline_predictions USING (passenger_id))
SELECT set_name, sex, pclass, count(*) AS n_passengers, count(*) - count(vote) AS n_no_vote,
       count(*) FILTER (vote = survived) AS n_agree, count(*) FILTER (vote = 1 AND survived = 0) AS n_set_only,
       count(*) FILTER (vote = 0 AND survived = 1) AS n_baseline_only
FROM asked LEFT JOIN votes USING (set_name, passenger_id) GROUP BY ALL
"""

AGREEMENT_BETWEEN_SETS = f"""
WITH {_VOTES_CTE},
sizes AS (SELECT set_name, count(*) AS n FROM votes GROUP BY set_name),
shared AS (
    SELECT a.set_name AS set_a, b.set_name AS set_b, count(*) AS n, count(*) FILTER (a.vote <> b.vote) AS differ
    FROM votes a JOIN votes b USING (passenger_id) GROUP BY ALL)
SELECT a.set_name AS set_a, b.set_name AS set_b, coalesce(shared.n, 0) AS n_both, a.n - n_both AS n_only_a,
       b.n - n_both AS n_only_b, coalesce(differ, 0) AS n_differ, 1 - differ / shared.n AS agreement
FROM sizes a JOIN sizes b ON a.set_name < b.set_name
LEFT JOIN shared ON shared.set_a = a.set_name AND shared.set_b = b.set_name
"""

# Shadow the submissions table with the union of the sets from all three folders, keyed by folder and set name.
AGREEMENT_WITH_VOTE = f"""
WITH written AS (
    SELECT ['earlier', set_name] AS set_name, passenger_id, survived FROM submissions
    UNION ALL SELECT ['runs', run_name], passenger_id, survived FROM ({PREDICTIONS_BY_RUN})
    UNION ALL SELECT ['blends', blend], passenger_id, survived FROM ({BLENDED_SCORES}))
FROM (
    WITH submissions AS (FROM written), {_VOTES_CTE}
    SELECT set_name[1] AS folder, set_name[2] AS set_name, n_rows, n_bad, n_unknown, n_missing, n_repeated, is_valid,
           count(vote) AS n_voted, count(*) FILTER (vote <> majority_vote) AS n_against_majority,
           count(*) FILTER (vote <> any_vote) AS n_against_any
    FROM ({PREDICTION_SET_CHECKS}) LEFT JOIN votes USING (set_name) LEFT JOIN ({VOTE_COUNTS}) USING (passenger_id)
    GROUP BY ALL)
"""
