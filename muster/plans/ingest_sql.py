"""Independent DuckDB SQL reference queries for the expected output of the ingest jobs."""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_DETAIL_COLUMNS = (
    "pclass",
    "full_name",
    "sex",
    "age",
    "sibsp",
    "parch",
    "ticket",
    "fare",
    "cabin",
    "embarked",
)
_LABELLED_COLUMNS = ("passenger_id", "survived", *_DETAIL_COLUMNS)
_UNLABELLED_COLUMNS = ("passenger_id", *_DETAIL_COLUMNS)

PASSENGER_COLUMNS = ", ".join(_LABELLED_COLUMNS)


def _parse_fields_sql(columns: tuple[str, ...], condition: str) -> str:
    pattern = "^" + ",".join([_CSV_FIELD_PATTERN] * len(columns)) + "$"
    unquoted_fields = ", ".join(
        f"""nullif(if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
        for name in columns
    )
    return f"""
    SELECT * EXCLUDE (f), {unquoted_fields} FROM (
        SELECT *, regexp_matches(line, '{pattern}') AS well_shaped,
               regexp_extract(line, '{pattern}', {list(columns)}) AS f
        FROM lines WHERE {condition})"""


VALIDATED_LINES_CTE = f"""
lines AS (
    SELECT DISTINCT file_name, line_no, labelled, exported_at,
           CASE WHEN ends_with(line_text, chr(13)) THEN line_text[:-2] ELSE line_text END AS line
    FROM manifest_lines),
split AS ({_parse_fields_sql(_LABELLED_COLUMNS, "labelled")} UNION ALL BY NAME {_parse_fields_sql(_UNLABELLED_COLUMNS, "NOT labelled")}),
judged AS (
    SELECT *, CASE
        WHEN line_no = 1 OR line IS NULL OR line = '' THEN 'skipped'
        WHEN NOT well_shaped THEN 'shape'
        WHEN (passenger_id || pclass || full_name || sex || sibsp || parch || ticket) IS NULL
          OR labelled AND survived IS NULL THEN 'missing'
        WHEN regexp_matches(concat(passenger_id, survived, pclass, sibsp, parch), '[^0-9]')
          OR try_cast(passenger_id AS BIGINT) IS NULL
          OR list_count(try_cast([coalesce(survived, '0'), pclass, sibsp, parch] AS INT[])) < 4
          OR NOT regexp_full_match(age, '[0-9]+([.][0-9]+)?')
          OR NOT regexp_full_match(fare, '[0-9]+([.][0-9]+)?') THEN 'number'
        WHEN try_cast(survived AS INT) > 1 OR try_cast(pclass AS INT) NOT IN (1, 2, 3) THEN 'range'
        ELSE 'accepted' END AS verdict
    FROM split),
accepted AS (
    SELECT * REPLACE (
        try_cast(passenger_id AS BIGINT) AS passenger_id, try_cast(survived AS INT) AS survived,
        try_cast(pclass AS INT) AS pclass, try_cast(age AS DOUBLE) AS age, try_cast(sibsp AS INT) AS sibsp,
        try_cast(parch AS INT) AS parch, try_cast(fare AS DOUBLE) AS fare)
    FROM judged WHERE verdict = 'accepted'),
newest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY labelled, passenger_id ORDER BY exported_at DESC, file_name DESC, line_no DESC) = 1)
"""

ACCEPTED_LINES = f"WITH {VALIDATED_LINES_CTE} SELECT file_name, line_no, labelled, {PASSENGER_COLUMNS} FROM accepted"

LINE_COUNTS_BY_FILE = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (verdict = 'skipped') AS n_skipped, count(*) FILTER (verdict = 'accepted') AS n_accepted,
       count(*) FILTER (verdict = 'shape') AS n_shape, count(*) FILTER (verdict = 'missing') AS n_missing,
       count(*) FILTER (verdict = 'number') AS n_number, count(*) FILTER (verdict = 'range') AS n_range,
       count(DISTINCT try_cast(passenger_id AS BIGINT)) FILTER (verdict = 'accepted') AS n_passengers
FROM judged GROUP BY file_name
"""

MERGED_PASSENGERS = f"""
WITH {VALIDATED_LINES_CTE},
stored AS (
    SELECT * REPLACE (nullif(age, 'NaN') AS age, nullif(fare, 'NaN') AS fare) FROM (
        SELECT 'train' AS dataset, * FROM passengers_train
        UNION ALL BY NAME SELECT 'test' AS dataset, * FROM passengers_test)),
delivered AS (SELECT if(labelled, 'train', 'test') AS dataset, {PASSENGER_COLUMNS} FROM newest),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM stored)
SELECT *, 'unchanged' AS change_kind FROM stored ANTI JOIN changed USING (dataset, passenger_id)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN stored USING (dataset, passenger_id)
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN stored USING (dataset, passenger_id)
"""
