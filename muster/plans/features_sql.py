"""Independent DuckDB SQL reference queries for the expected output of the feature jobs."""

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_NUMERIC_FEATURES = (
    "age",
    "fare",
    "sibsp",
    "parch",
    "family_size",
    "ticket_freq",
    "log_fare",
)
_CATEGORICAL_FEATURES = (
    "pclass",
    "sex",
    "embarked",
    "title",
    "is_alone",
    "has_cabin",
    "cabin_deck",
    "family_size_group",
    "age_group",
    "pclass_sex",
)


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


KEYED_PASSENGERS_CTE = f"""
everyone AS (
    SELECT * REPLACE (nullif(age, 'NaN') AS age, nullif(fare, 'NaN') AS fare) FROM (
        SELECT 'train' AS dataset, * FROM passengers_train
        UNION ALL BY NAME SELECT 'test' AS dataset, * FROM passengers_test)),
parsed AS (
    SELECT *, {trim_sql("split_part(full_name, ',', 1)")} AS surname,
           {trim_sql("regexp_extract(full_name, '(?s),(.*?)[.]', 1)")} AS raw_title,
           regexp_extract_all(ticket, '[^{_WHITESPACE_CHARS}]+') AS words
    FROM everyone),
keyed AS (
    SELECT *, sex || '_' || surname AS sex_surname, pclass || '_' || sex AS pclass_sex,
           CASE WHEN raw_title IN ('Mlle', 'Ms') THEN 'Miss'
                WHEN raw_title = 'Mme' THEN 'Mrs'
                WHEN raw_title IN ('Lady', 'Countess', 'the Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev',
                                   'Sir', 'Jonkheer', 'Dona') THEN 'Rare'
                ELSE raw_title END AS title,
           upper(replace(replace(words[1], '.', ''), '/', '')) AS first_word,
           CASE WHEN len(words) < 2 THEN 'NUM'
                WHEN first_word IN ('PC', 'CA', 'SC', 'SOTON', 'A', 'W', 'PP', 'LINE', 'STON') THEN first_word
                ELSE 'OTHER' END AS ticket_prefix
    FROM parsed)
"""

DERIVED_PASSENGERS_CTE = f"""
{KEYED_PASSENGERS_CTE},
filled AS (
    SELECT * REPLACE (coalesce(age, median(age) OVER (PARTITION BY dataset, pclass, title)) AS age,
                      coalesce(fare, median(fare) OVER (PARTITION BY dataset, pclass)) AS fare),
           age AS given_age, fare AS given_fare,
           count(*) OVER (PARTITION BY ticket) AS ticket_freq, count(*) OVER (PARTITION BY surname) AS surname_freq
    FROM keyed),
derived AS (
    SELECT * REPLACE (coalesce(embarked, 'S') AS embarked), ln(1 + fare) AS log_fare,
           sibsp::BIGINT + parch + 1 AS family_size, (family_size = 1)::INT AS is_alone,
           CASE WHEN family_size = 1 THEN 'Alone' WHEN family_size < 5 THEN 'Small'
                ELSE 'Large' END AS family_size_group,
           (cabin IS NOT NULL)::INT AS has_cabin, if(cabin <> '', cabin[1], 'Unknown') AS cabin_deck,
           CASE WHEN age <= 5 THEN 'Baby' WHEN age <= 12 THEN 'Child' WHEN age <= 17 THEN 'Teen'
                WHEN age <= 60 THEN 'Adult' ELSE 'Senior' END AS age_group,
           fare / ticket_freq AS fare_per_person, ln(1 + fare / ticket_freq) AS log_fare_per_person,
           if(age <= 15, 1, 0) AS is_child,
           if(sex = 'female' AND parch > 0 AND age > 18 AND title = 'Mrs', 1, 0) AS is_mother
    FROM filled)
"""

NAME_AND_TICKET_KEYS = f"""
WITH {KEYED_PASSENGERS_CTE} SELECT dataset, passenger_id, surname, raw_title, title, ticket_prefix FROM keyed
"""

IMPUTED_WITHIN_DATASETS = f"""
WITH {DERIVED_PASSENGERS_CTE}
SELECT dataset, passenger_id, pclass, title, age, age IS DISTINCT FROM given_age AS age_filled,
       fare, fare IS DISTINCT FROM given_fare AS fare_filled
FROM filled
"""

IMPUTED_FROM_TRAIN = f"""
WITH {KEYED_PASSENGERS_CTE},
offers AS (
    SELECT dataset, passenger_id, age AS given_age, fare AS given_fare,
           median(age) FILTER (dataset = 'train') OVER (PARTITION BY pclass, title) AS group_age,
           median(age) FILTER (dataset = 'train') OVER (PARTITION BY pclass) AS class_age,
           median(age) FILTER (dataset = 'train') OVER () AS overall_age,
           median(fare) FILTER (dataset = 'train') OVER (PARTITION BY pclass) AS class_fare,
           median(fare) FILTER (dataset = 'train') OVER () AS overall_fare
    FROM keyed)
SELECT dataset, passenger_id, coalesce(given_age, group_age, class_age, overall_age) AS age,
       CASE age WHEN given_age THEN 'given' WHEN group_age THEN 'group' WHEN class_age THEN 'class'
                WHEN overall_age THEN 'overall' ELSE 'none' END AS age_source,
       coalesce(given_fare, class_fare, overall_fare) AS fare,
       CASE fare WHEN given_fare THEN 'given' WHEN class_fare THEN 'class'
                 WHEN overall_fare THEN 'overall' ELSE 'none' END AS fare_source
FROM offers
"""

GROUP_SIZES = f"""
WITH {DERIVED_PASSENGERS_CTE}
SELECT dataset, passenger_id, ticket_freq, surname_freq,
       count(*) OVER (PARTITION BY dataset, ticket) AS ticket_freq_own,
       count(*) OVER (PARTITION BY dataset, surname) AS surname_freq_own
FROM filled
"""

PASSENGER_FEATURES = f"""
WITH {DERIVED_PASSENGERS_CTE}
SELECT dataset, passenger_id, survived, pclass, sex, sibsp, parch, ticket, title, surname, age, fare, log_fare,
       embarked, family_size, is_alone, family_size_group, has_cabin, cabin_deck, age_group, pclass_sex,
       ticket_freq, fare_per_person, log_fare_per_person, is_child, is_mother, surname_freq
FROM derived
"""

INTERACTIONS = f"""
WITH {DERIVED_PASSENGERS_CTE}
SELECT dataset, passenger_id, pclass_sex, sex_surname, age_group || '_' || sex AS age_sex,
       coalesce(age, median(age) OVER (PARTITION BY dataset)) * pclass AS age_pclass,
       ln(1 + coalesce(fare, median(fare) OVER (PARTITION BY dataset))) AS log_fare
FROM derived
"""

_UNPIVOTED_NUMERIC = " UNION ALL ".join(
    f"SELECT dataset, passenger_id, '{name}' AS feature, {name}::DOUBLE AS x FROM derived"
    for name in _NUMERIC_FEATURES
)
_UNPIVOTED_CATEGORICAL = " UNION ALL ".join(
    f"SELECT dataset, passenger_id, '{name}' AS feature, {name}::VARCHAR AS category FROM derived"
    for name in _CATEGORICAL_FEATURES
)

# Numeric categories are single digits, so lexicographic order matches numeric order.
_FITTED_TRANSFORM_CTE = f"""
{DERIVED_PASSENGERS_CTE},
numbers AS ({_UNPIVOTED_NUMERIC}),
categories AS ({_UNPIVOTED_CATEGORICAL}),
fills AS (SELECT feature, coalesce(median(x), 0) AS fill_value FROM numbers WHERE dataset = 'train' GROUP BY feature),
scalings AS (
    SELECT feature, count(*) - count(x) AS n_missing, fill_value, avg(coalesce(x, fill_value)) AS centre,
           if(count(DISTINCT x) > 1, stddev_pop(coalesce(x, fill_value)), 1) AS spread
    FROM numbers JOIN fills USING (feature) WHERE dataset = 'train' GROUP BY feature, fill_value),
counted AS (
    SELECT feature, category,
           count(*) FILTER (dataset = 'train') AS n_train, count(*) FILTER (dataset = 'test') AS n_test
    FROM categories GROUP BY ALL),
codes AS (
    SELECT feature, category,
           if(n_train > 0, rank() OVER (PARTITION BY feature, n_train > 0 ORDER BY category) - 1, -1)::INT AS code,
           n_train, n_test, rank() OVER (PARTITION BY feature ORDER BY n_train DESC, category) = 1 AS is_fill
    FROM counted)
"""

NUMERIC_SCALINGS = f"WITH {_FITTED_TRANSFORM_CTE} SELECT * FROM scalings"

CATEGORY_CODES = f"WITH {_FITTED_TRANSFORM_CTE} SELECT * FROM codes"

FEATURE_MATRIX = f"""
WITH {_FITTED_TRANSFORM_CTE},
scaled AS (
    SELECT passenger_id, {", ".join(
        f"max((coalesce(x, fill_value) - centre) / spread) FILTER (feature = '{name}') AS {name}" for name in _NUMERIC_FEATURES)}
    FROM numbers JOIN scalings USING (feature) GROUP BY passenger_id),
coded AS (
    SELECT passenger_id, {", ".join(f"max(code) FILTER (feature = '{name}') AS {name}" for name in _CATEGORICAL_FEATURES)}
    FROM categories JOIN codes USING (feature, category) GROUP BY passenger_id)
SELECT * FROM (SELECT dataset, passenger_id, survived FROM derived)
JOIN scaled USING (passenger_id) JOIN coded USING (passenger_id)
"""
