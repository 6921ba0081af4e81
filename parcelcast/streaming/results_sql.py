"""DuckDB reference queries for the streaming jobs' results once all input is processed."""

from parcelcast.plans.common_sql import each
from parcelcast.plans.ingest_sql import INGEST_TRANSACTIONS_CSV
from parcelcast.plans.months_sql import MONTH_EFFECTS_WITH_STDDEV
from parcelcast.plans.runs_sql import LAST_VALUE

STREAM_INGEST_TRANSACTIONS = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS n_ok, count(*) - n_ok AS n_rejected,
    min(transactiondate) AS first_date, max(transactiondate) AS last_date,
    avg(logerror) AS mean_logerror
FROM ({INGEST_TRANSACTIONS_CSV}) GROUP BY file_name
"""

STREAM_MONTH_EFFECTS = MONTH_EFFECTS_WITH_STDDEV

STREAM_RUN_LOG_UPSERT = f"""
SELECT run_id, count(DISTINCT seq) AS n_entries, max(seq) AS last_seq,
    {each(LAST_VALUE, ["model", "funcsused", "paramsused", "cvacc"])}
FROM run_entries GROUP BY run_id
"""
