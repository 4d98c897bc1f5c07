"""Independent DuckDB SQL reference queries for the reliability jobs."""

from muster.plans.evaluation_sql import USABLE_SCORES_CTE
from muster.plans.features_sql import PASSENGER_FEATURES

CALIBRATION_BINS = f"""
WITH {USABLE_SCORES_CTE},
binned AS (SELECT *, least(floor(10 * proba), 9)::INT AS bin FROM usable),
rated AS (
    SELECT *, count(*) OVER cell AS n_passengers, avg(proba) OVER cell AS mean_proba, avg(survived) OVER cell AS rate
    FROM binned WINDOW cell AS (PARTITION BY model_name, random_state, bin))
SELECT DISTINCT model_name, random_state, bin, n_passengers, mean_proba, rate AS survival_rate,
       avg(pow(proba - survived, 2)) OVER model AS brier, avg(abs(mean_proba - rate)) OVER model AS calibration_error
FROM rated WINDOW model AS (PARTITION BY model_name, random_state)
"""

GAINS_OVER_SEX_RULE = f"""
WITH {USABLE_SCORES_CTE},
paired AS (SELECT *, (guess = survived)::INT - ((sex = 'female')::INT = survived)::INT AS ahead FROM usable)
SELECT model_name, random_state, count(*) AS n_passengers,
       count(*) FILTER (ahead = 1) AS only_model_right, count(*) FILTER (ahead = -1) AS only_rule_right,
       avg(ahead) AS gain, stddev_pop(ahead) / sqrt(count(*)) AS gain_stderr,
       sum(ahead) / sqrt(nullif(sum(abs(ahead)), 0)) AS z, coalesce(z >= 1.96, false)::INT AS beats_rule
FROM paired GROUP BY model_name, random_state
"""

DRIFT_BY_FEATURE = f"""
WITH features AS (
    SELECT dataset, pclass::VARCHAR AS pclass, sex, embarked, title, age_group, family_size_group, cabin_deck
    FROM ({PASSENGER_FEATURES})),
counts AS (
    SELECT feature, value, count(*) FILTER (dataset = 'train') AS train, count(*) FILTER (dataset = 'test') AS test
    FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE dataset))) GROUP BY ALL),
shares AS (
    SELECT *, (train + 0.5) / sum(train + 0.5) OVER whole AS p, (test + 0.5) / sum(test + 0.5) OVER whole AS q
    FROM counts WINDOW whole AS (PARTITION BY feature))
SELECT feature, count(*) AS n_values, sum(train)::BIGINT AS n_train, sum(test)::BIGINT AS n_test,
       sum(if(train = 0, test, 0))::BIGINT AS n_unseen,
       if(n_train > 0 AND n_test > 0, sum((p - q) * ln(p / q)), NULL) AS psi
FROM shares GROUP BY feature
"""
