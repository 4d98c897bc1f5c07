"""Independent DuckDB reference queries for the streaming results once all input has been processed."""

from muster.plans.ingest_sql import VALIDATED_LINES_CTE, PASSENGER_COLUMNS
from muster.plans.predictions_sql import RUN_SCORES_CTE

CURRENT_PASSENGERS = f"""
WITH {VALIDATED_LINES_CTE} SELECT labelled, {PASSENGER_COLUMNS}, exported_at, file_name, line_no FROM newest
"""

CURRENT_SURVIVAL_RATES = f"""
WITH {VALIDATED_LINES_CTE}
SELECT sex, pclass, count(*) AS n_passengers, sum(survived)::BIGINT AS n_survived, avg(survived) AS rate
FROM newest WHERE labelled GROUP BY sex, pclass
"""

CURRENT_SEED_AVERAGES = f"WITH {RUN_SCORES_CTE} SELECT * FROM scores"
