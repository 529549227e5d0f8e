"""DuckDB queries for each model's expected output rows, excluding the prediction columns."""

from __future__ import annotations

from trastienda.reports.check_sql import RFM_METRICS
from trastienda.warehouse.check_sql import CUTOFF, IN_CALENDAR, build_stored_rows_query

UNSEEN_TICKETS = build_stored_rows_query(
    """SELECT source_seq, ticket_id, category FROM stored_tickets
       WHERE category IS NULL OR created_at IS NULL OR year(created_at) >= 2025"""
)
HOLDOUT_SENDS = build_stored_rows_query(
    "SELECT source_seq, customer_id, opened FROM stored_sends WHERE year(sent_date) >= 2025"
)
BUYERS_AT_MIDYEAR = build_stored_rows_query(
    f"""SELECT customer_id, count(*) FILTER (date_pk < {CUTOFF}) AS prior_orders,
               date_diff('day', max(date_pk) FILTER (date_pk < {CUTOFF}), {CUTOFF}) AS recency_days,
               max(date_pk) < {CUTOFF} AS churned
        FROM stored_orders WHERE date_pk {IN_CALENDAR} GROUP BY ALL HAVING prior_orders > 0"""
)
SEGMENTED_BUYERS = f"SELECT * EXCLUDE (country) FROM ({RFM_METRICS})"
FORECAST_PERIOD_ORDERS = build_stored_rows_query(
    """SELECT *, (SELECT count(*) FROM stored_orders
                  WHERE country IS NOT DISTINCT FROM g.country AND date_pk = g.date_pk)
                     AS actual_orders
       FROM grid g""",
    countries="""SELECT DISTINCT country FROM stored_orders
                 WHERE date_pk BETWEEN DATE '2023-01-01' AND DATE '2025-09-30'""",
    grid="""SELECT country, DATE '2025-10-01' + CAST(unnest(range(28)) AS INT) AS date_pk
            FROM countries""",
)
