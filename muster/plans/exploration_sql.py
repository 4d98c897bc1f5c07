"""Independent DuckDB SQL reference queries for the expected output of the exploration jobs."""

from muster.plans.features_sql import trim_sql

_TRAIN_CTE = "train AS (SELECT * REPLACE (nullif(age, 'NaN') AS age, nullif(fare, 'NaN') AS fare) FROM passengers_train)"

SUMMARY_STATS = f"""
WITH {_TRAIN_CTE}
SELECT count(*) AS n_passengers, count(*) FILTER (survived = 1) AS n_survived, count(*) FILTER (survived = 0) AS n_died,
       100 * avg(survived) AS survived_pct, 100 * avg((age IS NULL)::INT) AS age_missing_pct, 12 AS n_columns
FROM train
"""

RATES_BY_CATEGORY = f"""
WITH {_TRAIN_CTE},
labelled AS (
    SELECT 'pclass' AS dimension, pclass::VARCHAR AS category, ['1st', '2nd', '3rd'][pclass] AS display_name, survived
    FROM train
    UNION ALL SELECT 'sex', sex, upper(sex[1]) || lower(sex[2:]), survived FROM train
    UNION ALL SELECT 'embarked', coalesce(embarked, 'S'), port_name, survived
    FROM train LEFT JOIN ports ON port_code = coalesce(embarked, 'S'))
SELECT dimension, category, display_name, count(*) AS n_passengers, count(*) FILTER (survived = 1) AS n_survived,
       count(*) FILTER (survived = 0) AS n_died, avg(survived) AS rate
FROM labelled GROUP BY ALL
"""

RATES_BY_AGE_BAND = f"""
WITH {_TRAIN_CTE},
bands(band_no, band, low, high) AS (
    VALUES (1, 'Baby', 0, 5), (2, 'Child', 5, 12), (3, 'Teen', 12, 17), (4, 'Young Adult', 17, 35),
           (5, 'Adult', 35, 60), (6, 'Senior', 60, 100))
SELECT band_no, band, count(survived) AS n_passengers, avg(survived) AS rate
FROM bands LEFT JOIN train ON age > low AND age <= high GROUP BY ALL
"""

RATES_BY_DERIVED_GROUP = f"""
WITH {_TRAIN_CTE},
titles AS (
    SELECT {trim_sql("split_part(split_part(full_name, ',', 2), '.', 1)")} AS title, survived
    FROM train WHERE full_name LIKE '%,%'),
grouped AS (
    SELECT 'family_size' AS dimension, (sibsp::BIGINT + parch + 1)::VARCHAR AS category, survived FROM train
    UNION ALL SELECT 'cabin_deck', if(cabin <> '', cabin[1], 'Unknown'), survived FROM train
    UNION ALL SELECT 'title',
        CASE WHEN title IN ('Mlle', 'Ms') THEN 'Miss' WHEN title = 'Mme' THEN 'Mrs'
             WHEN title IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir', 'Jonkheer', 'Dona')
             THEN 'Rare' ELSE title END, survived
    FROM titles)
SELECT dimension, category, count(*) AS n_passengers, avg(survived) AS rate,
       row_number() OVER (
           PARTITION BY dimension
           ORDER BY if(dimension = 'family_size', try_cast(category AS BIGINT), 0), count(*) DESC, category
       )::INT AS place
FROM grouped GROUP BY dimension, category
"""

RATES_BY_SEX_AND_CLASS = """
SELECT sex, avg(survived) FILTER (pclass = 1) AS rate_1, avg(survived) FILTER (pclass = 2) AS rate_2,
       avg(survived) FILTER (pclass = 3) AS rate_3
FROM passengers_train GROUP BY sex
"""


def _bin_index_sql(value: str, n_bins: str, window_spec: str) -> str:
    low = f"min({value}) OVER ({window_spec})"
    high = f"max({value}) OVER ({window_spec})"
    return f"if({low} = {high}, 0, least(floor({n_bins} * ({value} - {low}) / ({high} - {low})), {n_bins} - 1))::INT"


HISTOGRAMS = f"""
WITH {_TRAIN_CTE},
measured AS (
    SELECT 'age' AS variable, 30 AS bins, age AS x, survived FROM train WHERE age IS NOT NULL
    UNION ALL SELECT 'log_fare', 40, ln(1 + fare), survived FROM train WHERE fare IS NOT NULL),
binned AS (SELECT variable, survived, x, {_bin_index_sql("x", "bins", "PARTITION BY variable")} AS bin_no FROM measured),
spans AS (SELECT variable, bins, min(x) AS lo, max(x) AS hi FROM measured GROUP BY ALL),
grid AS (SELECT *, unnest([0, 1]) AS survived FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM spans))
SELECT variable, survived, bin_no, lo + bin_no * (hi - lo) / bins AS bin_lo,
       if(bin_no = bins - 1, hi, lo + (bin_no + 1) * (hi - lo) / bins) AS bin_hi, count(x) AS n_passengers
FROM grid LEFT JOIN binned USING (variable, survived, bin_no) GROUP BY ALL
"""

MISSING_VALUES = f"""
WITH {_TRAIN_CTE},
counted AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM train) ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
SELECT column_name, n_missing, 100 * n_missing / (SELECT count(*) FROM train) AS missing_pct,
       row_number() OVER (ORDER BY n_missing, column_name)::INT AS place
FROM counted WHERE n_missing > 0
"""

CORRELATIONS = f"""
WITH {_TRAIN_CTE},
measured AS (
    SELECT passenger_id,
           unnest(['survived', 'pclass', 'age', 'fare', 'sibsp', 'parch', 'sex_enc', 'family_size', 'has_cabin',
                   'embarked_enc']) AS name,
           unnest([survived, pclass, age, fare, sibsp, parch, (sex = 'male')::INT, sibsp::BIGINT + parch + 1,
                   (cabin IS NOT NULL)::INT, list_position(['S', 'C', 'Q'], embarked) - 1]) AS x
    FROM train)
SELECT a.name AS var_a, b.name AS var_b, count(a.x + b.x) AS n_pairs, round(nullif(corr(a.x, b.x), 'NaN'), 2) + 0 AS r
FROM measured a JOIN measured b USING (passenger_id) GROUP BY ALL
"""

SCATTER_POINTS = f"""
WITH {_TRAIN_CTE}
SELECT passenger_id, pclass, age, fare, if(survived = 1, 'Survived', 'Died') AS outcome, full_name, sex, embarked
FROM train WHERE age IS NOT NULL AND fare IS NOT NULL
"""

SCATTER_DENSITY = f"""
WITH {_TRAIN_CTE},
binned AS (
    SELECT *, {_bin_index_sql("age", "30", "")} AS age_bin, {_bin_index_sql("ln(1 + fare)", "40", "")} AS fare_bin
    FROM train WHERE age IS NOT NULL AND fare IS NOT NULL)
SELECT pclass, survived, age_bin, fare_bin, count(*) AS n_passengers, avg(age) AS mean_age, avg(fare) AS mean_fare
FROM binned GROUP BY ALL
"""

_CHART_SUBQUERIES = {
    "overview": f"({SUMMARY_STATS})",
    **{
        name: f"({RATES_BY_CATEGORY}) WHERE dimension = '{name}'"
        for name in ("pclass", "sex", "embarked")
    },
    **{
        name: f"({RATES_BY_DERIVED_GROUP}) WHERE dimension = '{name}'"
        for name in ("family_size", "title", "cabin_deck")
    },
    **{
        name: f"({HISTOGRAMS}) WHERE variable = '{name}'"
        for name in ("age", "log_fare")
    },
    "age_band": f"({RATES_BY_AGE_BAND})",
    "class_sex": f"({RATES_BY_SEX_AND_CLASS})",
    "missing": f"({MISSING_VALUES})",
    "correlation": f"({CORRELATIONS})",
    "scatter": f"({SCATTER_POINTS})",
}

CHART_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{chart}' AS chart, 'ok' AS status, count(*) AS n_rows FROM {subquery}"
    for chart, subquery in _CHART_SUBQUERIES.items()
)
