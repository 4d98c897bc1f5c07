"""Independent DuckDB SQL reference queries for the expected output of the evaluation jobs."""

USABLE_SCORES_CTE = """
usable AS (
    SELECT DISTINCT model_name, random_state, passenger_id, fold, proba, survived, sex, pclass,
           (proba >= 0.5)::INT AS guess
    FROM heldout_scores JOIN passengers_train USING (passenger_id) WHERE NOT isnan(proba))
"""

CONFUSION_COUNTS = f"""
WITH {USABLE_SCORES_CTE},
cells AS (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM usable)
SELECT model_name, random_state, actual, predicted,
       count(*) FILTER (survived = actual AND guess = predicted) AS n_passengers,
       avg((guess = survived)::INT) AS accuracy
FROM cells GROUP BY ALL
"""

ROC_POINTS = f"""
WITH {USABLE_SCORES_CTE},
points AS (
    SELECT DISTINCT model_name, random_state, dense_rank() OVER downward AS point_no, proba AS threshold,
           (sum(survived) OVER downward)::BIGINT AS true_pos, (sum(1 - survived) OVER downward)::BIGINT AS false_pos
    FROM usable WINDOW downward AS (PARTITION BY model_name, random_state ORDER BY proba DESC)
    UNION SELECT model_name, random_state, 0, NULL, 0, 0 FROM usable)
SELECT *, true_pos / nullif(max(true_pos) OVER curve, 0) AS tpr, false_pos / nullif(max(false_pos) OVER curve, 0) AS fpr
FROM points WINDOW curve AS (PARTITION BY model_name, random_state)
"""

ROC_AREAS = f"""
WITH steps AS (
    SELECT *, (fpr - lag(fpr) OVER curve) * (tpr + lag(tpr) OVER curve) / 2 AS trapezoid
    FROM ({ROC_POINTS}) WINDOW curve AS (PARTITION BY model_name, random_state ORDER BY point_no))
SELECT model_name, random_state, max(true_pos) AS n_survived, max(false_pos) AS n_died, sum(trapezoid) AS auc
FROM steps GROUP BY ALL
"""

FOLD_ACCURACIES = f"""
WITH {USABLE_SCORES_CTE},
folds AS (SELECT model_name, random_state, fold, avg((guess = survived)::INT) AS accuracy FROM usable GROUP BY ALL)
SELECT model_name, random_state, count(*)::INT AS n_folds, avg(accuracy) AS cv_mean, stddev_pop(accuracy) AS cv_std,
       min(accuracy) AS cv_min, max(accuracy) AS cv_max,
       row_number() OVER (PARTITION BY random_state ORDER BY round(avg(accuracy), 12) DESC, model_name)::INT AS place
FROM folds GROUP BY model_name, random_state
"""

VOTE_ERRORS_BY_SEGMENT = f"""
WITH {USABLE_SCORES_CTE},
votes AS (
    SELECT sex, pclass, survived, (avg(proba) >= 0.5)::INT AS vote, (sex = 'female')::INT AS by_rule
    FROM usable GROUP BY passenger_id, sex, pclass, survived)
SELECT sex, pclass, count(*) AS n_passengers,
       count(*) FILTER (vote = 1 AND survived = 0) AS false_pos,
       count(*) FILTER (vote = 0 AND survived = 1) AS false_neg,
       count(*) FILTER (vote <> survived AND by_rule = survived) AS only_vote_wrong,
       count(*) FILTER (vote = survived AND by_rule <> survived) AS only_rule_wrong,
       avg((vote = survived)::INT) AS vote_accuracy, avg((by_rule = survived)::INT) AS rule_accuracy
FROM votes GROUP BY ALL
"""
