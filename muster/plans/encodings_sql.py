"""Independent DuckDB SQL reference queries for the expected output of the encoding jobs."""

from muster.plans.features_sql import DERIVED_PASSENGERS_CTE

_FOLDS_CTE = f"""
{DERIVED_PASSENGERS_CTE},
folded AS (
    SELECT derived.*, age_group || '_' || sex AS age_sex, if(dataset = 'train', coalesce(fold, -1), NULL) AS fold,
           avg(survived) OVER () AS prior
    FROM derived LEFT JOIN saved_folds USING (passenger_id))
"""


def _out_of_fold_rate_sql(key: str, strength: int, label: str = "survived") -> str:
    """Build the SQL for the smoothed mean label over rows with the same key, excluding the row's own fold."""
    window_frame = (
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP"
    )
    oof_window = f"OVER (PARTITION BY {key} ORDER BY fold {window_frame})"
    return f"coalesce((sum({label}) {oof_window} + {strength} * prior) / (count({label}) {oof_window} + {strength}), prior)"


MEAN_ENCODINGS = f"""
WITH {_FOLDS_CTE}
SELECT dataset, passenger_id, fold,
       {_out_of_fold_rate_sql("surname", 0)} AS surname_enc, {_out_of_fold_rate_sql("ticket", 0)} AS ticket_enc
FROM folded
"""

SMOOTHED_ENCODINGS = f"""
WITH {_FOLDS_CTE}
SELECT dataset, passenger_id, fold,
       {_out_of_fold_rate_sql("sex_surname", 3)} AS sex_surname_enc, {_out_of_fold_rate_sql("ticket", 5)} AS ticket_enc
FROM folded
"""

SMOOTHING_GRID = f"""
WITH {_FOLDS_CTE}
SELECT dataset, passenger_id, fold,
       {", ".join(f"{_out_of_fold_rate_sql('sex_surname', k)} AS sex_surname_k{k}" for k in (1, 2, 3, 5, 7, 10))},
       {", ".join(f"{_out_of_fold_rate_sql('ticket', k)} AS ticket_k{k}" for k in (1, 3, 5, 7, 10))}
FROM folded
"""

COARSE_KEY_ENCODINGS = f"""
WITH {_FOLDS_CTE}
SELECT dataset, passenger_id, fold,
       {", ".join(f"{key}, {_out_of_fold_rate_sql(key, 3)} AS {key}_enc" for key in ("ticket_prefix", "age_sex", "pclass_sex"))}
FROM folded
"""

NESTED_ENCODINGS = f"""
WITH {_FOLDS_CTE},
repeated AS (
    SELECT unnest((SELECT list(DISTINCT fold) FROM folded WHERE dataset = 'train')) AS outer_fold, * EXCLUDE (prior)
    FROM folded WHERE dataset = 'train'),
masked AS (
    SELECT *, if(fold <> outer_fold, survived, NULL) AS known, avg(known) OVER (PARTITION BY outer_fold) AS prior
    FROM repeated)
SELECT outer_fold, passenger_id, fold,
       {_out_of_fold_rate_sql("outer_fold, sex_surname", 3, "known")} AS sex_surname_enc,
       {_out_of_fold_rate_sql("outer_fold, ticket", 5, "known")} AS ticket_enc
FROM masked
"""

_BY_KEY_CTE = f"""
{_FOLDS_CTE},
by_key AS (
    SELECT unnest(['surname', 'sex_surname', 'ticket']) AS key_name,
           unnest([surname, sex_surname, ticket]) AS key_value,
           unnest([3, 3, 5]) AS k, survived, fold, prior
    FROM folded WHERE dataset = 'train')
"""

ENCODING_LOOKUP = f"""
WITH {_BY_KEY_CTE}
SELECT key_name, key_value, count(*) AS n_passengers, sum(survived)::BIGINT AS n_survived, prior,
       (n_survived + k * prior) / (n_passengers + k) AS enc
FROM by_key WHERE key_name <> 'surname' GROUP BY key_name, key_value, k, prior
"""

ENCODING_LEAKAGE = f"""
WITH {_BY_KEY_CTE},
rates AS (
    SELECT key_name, survived, avg(survived) OVER (PARTITION BY key_name, key_value) AS in_sample,
           {_out_of_fold_rate_sql("key_name, key_value", 0)} AS oof,
           if(k = 3, {_out_of_fold_rate_sql("key_name, key_value", 3)}, {_out_of_fold_rate_sql("key_name, key_value", 5)}) AS oof_smoothed
    FROM by_key),
scores AS (
    SELECT key_name, survived, unnest(['in_sample', 'oof', 'oof_smoothed']) AS method,
           round(unnest([in_sample, oof, oof_smoothed]), 12) AS score
    FROM rates),
ranks AS (
    SELECT *, rank() OVER (PARTITION BY key_name, method ORDER BY score)
              + (count(*) OVER (PARTITION BY key_name, method, score) - 1) / 2 AS mid_rank
    FROM scores)
SELECT key_name, method, avg(((score >= 0.5)::INT = survived)::INT) AS accuracy,
       (avg(mid_rank) FILTER (survived = 1) - (sum(survived) + 1) / 2) / nullif(sum(1 - survived), 0) AS auc
FROM ranks GROUP BY ALL
"""
