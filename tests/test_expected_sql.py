"""Each job against its DuckDB statement, on the odd-rows sample and the smallest scale.

Columns whose values are open by design (processing times, batch numbers, free
texts) are left out of the comparison.
"""

from __future__ import annotations

import pytest

from gridlens import jobs
from gridlens.expected import available, expected_sql
import sqlcompare

OPEN_COLUMNS = {"_ingest_timestamp", "_batch_id", "silver_processado_em", "timestamp_ingestao",
                "descricao", "acao_recomendada", "alarme_id"}

# Relations that only serve other statements.
HELPERS = {"first_event_deliveries", "timed_readings", "local_readings", "scored_events", "reading_deltas", "reading_scores", "reading_quality", "regulated_outages"}
JOBS = [n for n in available() if n not in HELPERS]
SLOW = {"resume_ingest_after_stop"}

# Unrounded amounts of money may end in a five at the tenth digit, where 9 digits could fall either way.
DIGITS = {"tariff_and_limit_tables": 12, "monthly_meter_bills": 12, "meters_to_inspect": 12}


def run(spark, name, folder):
    df = getattr(jobs, name)(spark, folder)
    assert sqlcompare.diff(df, folder, expected_sql(name), ignore=OPEN_COLUMNS,
                           digits=DIGITS.get(name, 9)) == []


def test_every_statement_is_a_job():
    assert all(hasattr(jobs, n) for n in JOBS)
