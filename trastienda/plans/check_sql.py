"""Expected results of each load job, as DuckDB reference queries over the raw feed tables.

Surrogate keys with unspecified values are omitted; the tests check their invariants instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from trastienda.quality.check_sql import LIMIT_VIOLATIONS
from trastienda.sources.check_sql import FILE_RECORDS, FILE_VALIDATION_RESULTS
from trastienda.sources.feeds import FEEDS
from trastienda.warehouse.check_sql import (
    CUTOFF,
    IN_CALENDAR,
    CTE_NAME_BY_TABLE,
    parse_amount_sql,
    address_country_sql,
    normalise_sql,
    build_stored_rows_query,
    parse_timestamp_sql,
    union_all,
)
from trastienda.warehouse.schema import LOADED_TABLES
from trastienda.warehouse.staging import FACTS

_ORDER_COLUMNS = "order_id, customer_id, total_amount, currency, order_date, status"

LOADED_CUSTOMERS = build_stored_rows_query(
    "SELECT * EXCLUDE (received_at) FROM stored_customers"
)
LOADED_ORDERS = build_stored_rows_query(
    f"SELECT {_ORDER_COLUMNS}, customer_pk, date_pk, source_seq FROM stored_orders"
)
LOADED_REVIEWS = build_stored_rows_query(
    "SELECT * EXCLUDE (received_at, customer_id) FROM stored_reviews"
)
LOADED_SNAPSHOTS = build_stored_rows_query(
    "SELECT * EXCLUDE (received_at) FROM stored_snapshots"
)
LOADED_TICKETS = build_stored_rows_query(
    "SELECT * EXCLUDE (received_at, customer_id) FROM stored_tickets"
)
LOADED_SENDS = build_stored_rows_query(
    "SELECT * EXCLUDE (received_at, customer_id) FROM stored_sends"
)
LOADED_CAMPAIGNS = build_stored_rows_query(
    "SELECT * EXCLUDE (received_at, target_countries) FROM stored_campaigns"
)
LOADED_ADJUSTMENTS = build_stored_rows_query(
    "SELECT * EXCLUDE (received_at) FROM stored_adjustments"
)
STAGED_ORDERS = build_stored_rows_query(
    f"SELECT source_seq, {_ORDER_COLUMNS} FROM matched_payments"
)

UPSERTED_CUSTOMERS = build_stored_rows_query(
    """SELECT * EXCLUDE (received_at, run_at), min(run_at) OVER person AS created_at,
              min(run_at) OVER person AS updated_at,
              arg_min(source_seq, run_at) OVER person AS first_seq
       FROM delivered
       WINDOW person AS (PARTITION BY customer_id, CASE WHEN customer_id IS NULL THEN run_at END)
       QUALIFY run_at = max(run_at) OVER person""",
    delivered=f"""
        SELECT *, CASE WHEN received_at < {CUTOFF} THEN {CUTOFF}
                       ELSE TIMESTAMP '2026-01-01' END AS run_at
        FROM customer_records WHERE email IS NOT NULL
        QUALIFY source_seq = min(source_seq) OVER (PARTITION BY customer_id, run_at)""",
)
APPENDED_ORDERS = build_stored_rows_query(
    f"""SELECT order_id, CASE WHEN received_at < {CUTOFF} THEN 1 ELSE 2 END AS run_no, customer_id,
               total_amount, order_date, status, source_seq
        FROM matched_payments
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY run_no, source_seq, customer_pk) = 1"""
)
ORDERS_BY_MONTH = build_stored_rows_query(
    f"""SELECT CAST(date_trunc('month', date_pk) AS DATE) AS order_month, count(*) AS total_orders,
               count(*) FILTER (received_at >= {CUTOFF}) AS added_orders,
               CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales,
               count(DISTINCT customer_id) AS customers
        FROM stored_orders GROUP BY ALL"""
)
EXPORTED_ORDERS = build_stored_rows_query(
    f"""SELECT {_ORDER_COLUMNS}, CASE WHEN received_at < {CUTOFF} THEN 1 ELSE 2 END AS export_no
        FROM stored_orders"""
)
REPLAY_COUNTS = build_stored_rows_query(
    union_all(f"""SELECT '{spec.name}' AS table_name, count(*) AS rows_first,
                   2 * count(*) - count({spec.natural_id}) AS rows_second,
                   count(*) - count({spec.natural_id}) AS inserted,
                   count({spec.natural_id if spec.upsert_key else "NULL"}) AS updated,
                   CAST(0 AS BIGINT) AS keys_changed
            FROM {CTE_NAME_BY_TABLE[spec.name]}""" for spec in LOADED_TABLES)
)
ROW_KEYS = build_stored_rows_query(
    union_all(
        f"""SELECT '{spec.name}' AS table_name, {spec.natural_id} AS natural_id, source_seq
            FROM {CTE_NAME_BY_TABLE[spec.name]} WHERE natural_id IS NOT NULL"""
        for spec in LOADED_TABLES
    )
)
STAR_COUNTS = build_stored_rows_query(
    union_all(
        f"""SELECT '{name}' AS table_name, count(*) AS row_count,
                   {f"count(*) FILTER ({date_col} {IN_CALENDAR})" if date_col else "NULL"} AS calendar_rows,
                   {"count(product_id)" if has_product_key else "NULL"} AS product_rows
            FROM {cte_name}"""
        for name, cte_name, date_col, has_product_key in (
            ("customers", "stored_customers", None, False),
            ("orders", "stored_orders", "date_pk", False),
            ("reviews", "stored_reviews", "date_pk", True),
            ("competitor_pricing", "stored_snapshots", None, True),
            ("support_tickets", "stored_tickets", "date_pk", False),
            ("marketing_sends", "stored_sends", "sent_date_pk", False),
            ("campaigns", "stored_campaigns", "start_date_pk", False),
            ("inventory_adjustments", "stored_adjustments", "date_pk", True),
            ("products", "stored_products", None, False),
            ("dim_products", "stored_products", None, False),
            ("dim_date", "calendar", None, False),
        )
    )
)
EXTENDED_PRODUCTS = build_stored_rows_query(
    f"""SELECT p.*, CASE WHEN min(received_at) < {CUTOFF} THEN 1 ELSE 2 END AS run_no
        FROM stored_products p JOIN product_mentions USING (product_id) GROUP BY ALL"""
)
PRODUCT_FACT_ROWS = build_stored_rows_query(
    "SELECT source AS table_name, source_seq, product_id FROM product_mentions"
)
DATE_KEY_USAGE = build_stored_rows_query(
    "SELECT *, (SELECT count(*) FROM used WHERE day = date_pk) AS key_references FROM calendar",
    used="""SELECT date_pk AS day FROM stored_orders
            UNION ALL SELECT date_pk FROM stored_reviews
            UNION ALL SELECT date_pk FROM stored_adjustments
            UNION ALL SELECT date_pk FROM stored_tickets
            UNION ALL SELECT unnest([sent_date_pk, open_date_pk]) FROM stored_sends
            UNION ALL SELECT unnest([start_date_pk, end_date_pk]) FROM stored_campaigns""",
)
_ACCEPTED_RECORDS = f"""
    SELECT *, row_number() OVER (ORDER BY drop_id, file_id, record_no) AS arrival
    FROM (SELECT drop_id, file_id, feed, unnest(records) AS r,
                 generate_subscripts(records, 1) AS record_no
          FROM ({FILE_RECORDS})
          SEMI JOIN (FROM ({FILE_VALIDATION_RESULTS}) WHERE drop_accepted) USING (file_id))"""
BACKFILLED_ORDERS = build_stored_rows_query(
    """SELECT order_id, p.drop_id, customer_id, latest.email, latest.country, total_amount,
              currency, order_date, status
       FROM paid p JOIN people owner ON owner.drop_id = p.drop_id AND owner.email = payer_email
       JOIN (FROM people QUALIFY drop_id = max(drop_id) OVER (PARTITION BY customer_id)) latest
           USING (customer_id)
       WHERE order_id IS NOT NULL AND total_amount IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY p.arrival, owner.arrival) = 1""",
    accepted=_ACCEPTED_RECORDS,
    people=f"""
        SELECT drop_id, arrival, r ->> 'customer_id' AS customer_id,
               {normalise_sql("(r ->> 'email')")} AS email, {address_country_sql("(r -> 'address')")} AS country
        FROM accepted WHERE feed = 'customer' AND email IS NOT NULL
        QUALIFY arrival = min(arrival) OVER (PARTITION BY drop_id, customer_id)""",
    paid=f"""
        SELECT drop_id, arrival, r ->> 'transaction_id' AS order_id,
               {parse_amount_sql("(r ->> 'amount')")} AS total_amount, r ->> 'currency' AS currency,
               {parse_timestamp_sql("(r ->> 'payment_date')")} AS order_date, r ->> 'status' AS status,
               {normalise_sql("coalesce(r ->> 'paypal_email', r ->> 'email')")} AS payer_email
        FROM accepted WHERE feed = 'payment'""",
)
_NATURAL_ID_CASES = " ".join(
    f"WHEN '{name}' THEN r ->> '{feed.natural_id}'" for name, feed in FEEDS.items()
)
FILE_LINEAGE = build_stored_rows_query(
    f"""SELECT file_id, v.drop_id, v.feed, coalesce(record_count, 0) AS records,
               coalesce(record_count, 0) - count(fate) AS refused,
               count(*) FILTER (fate = 'rejected') AS rejected,
               count(*) FILTER (fate = 'duplicate') AS duplicate,
               count(*) FILTER (fate = 'updated') AS updated,
               count(*) FILTER (fate = 'inserted') AS inserted
        FROM ({FILE_VALIDATION_RESULTS}) v LEFT JOIN fates USING (file_id)
        GROUP BY file_id, v.drop_id, v.feed, record_count""",
    accepted=_ACCEPTED_RECORDS,
    described=f"""
        SELECT file_id, drop_id, feed, arrival, CASE feed {_NATURAL_ID_CASES} END AS id,
               r ->> 'customer_id' AS customer_id, {normalise_sql("(r ->> 'email')")} AS email,
               {normalise_sql("coalesce(r ->> 'paypal_email', r ->> 'email')")} AS payer_email,
               {parse_amount_sql("(r ->> 'amount')")} AS amount
        FROM accepted WHERE feed IN {tuple(FEEDS)}""",
    people="""FROM described WHERE feed = 'customer' AND email IS NOT NULL AND id IS NOT NULL
              QUALIFY arrival = min(arrival) OVER (PARTITION BY drop_id, id)""",
    linked="""
        SELECT *, CASE
            WHEN feed = 'customer' THEN email IS NOT NULL
            WHEN feed = 'payment' THEN id IS NOT NULL AND amount IS NOT NULL
                AND EXISTS (FROM people p WHERE p.drop_id = d.drop_id AND p.email = d.payer_email)
            WHEN feed IN ('review', 'ticket', 'send')
                THEN EXISTS (FROM people p WHERE p.drop_id = d.drop_id AND p.id = d.customer_id)
            ELSE true END AS is_sound
        FROM described d""",
    fates="""
        SELECT file_id, CASE
            WHEN NOT is_sound THEN 'rejected'
            WHEN feed = 'customer'
                AND arrival > min(arrival) OVER (PARTITION BY feed, is_sound, id, drop_id)
                THEN 'duplicate'
            WHEN id IS NULL OR arrival = min(arrival) OVER (PARTITION BY feed, is_sound, id)
                THEN 'inserted'
            WHEN feed = 'customer' THEN 'updated'
            ELSE 'duplicate' END AS fate
        FROM linked""",
)


def _single_run_ctes(
    run: int, previous_run: int | None, delivery_filter: str, violations_sql: str
) -> dict[str, str]:
    """Build the CTEs that derive each table's state after `run` from its state after `previous_run`."""

    def previous_state_sql(table: str, columns: str) -> str:
        return (
            f"{table}_{previous_run}"
            if previous_run
            else f"(SELECT {columns} WHERE false)"
        )

    def no_violations_sql(table: str, feed: str) -> str:
        return f"""NOT EXISTS (FROM staged_{table}_{run} JOIN ({violations_sql}) USING (source_seq)
                               WHERE is_linked AND table_name = '{feed}_feed')"""

    existing_customers = previous_state_sql(
        "customers", "'' AS id, '' AS email, [0, 0] AS seniority"
    )
    ctes = {
        f"staged_customers_{run}": f"""
            SELECT customer_id AS id, email, source_seq, true AS is_linked
            FROM customer_records WHERE email IS NOT NULL AND {delivery_filter}
            QUALIFY source_seq = min(source_seq) OVER (PARTITION BY customer_id)""",
        f"status_customers_{run}": f"""
            SELECT IF({no_violations_sql("customers", "customer")}, 'loaded', 'failed') AS status""",
        f"customers_{run}": f"""
            SELECT id, coalesce(s.email, k.email) AS email,
                   coalesce(seniority, [{run}, source_seq]) AS seniority
            FROM {existing_customers} k FULL JOIN (FROM staged_customers_{run}
                WHERE (FROM status_customers_{run}) = 'loaded') s USING (id)""",
    }
    for name, fact in FACTS.items():
        has_customer_sql = f"(customer_id IN (SELECT id FROM customers_{run})) IS TRUE"
        is_linked_sql = has_customer_sql if fact.link else "true"
        staged_sql = f"""SELECT {fact.feed.natural_id} AS id, seq AS source_seq, {is_linked_sql} AS is_linked
                     FROM {fact.feed.table_name} WHERE {delivery_filter}"""
        if name == "orders":
            staged_sql = f"""SELECT order_id AS id, source_seq, true AS is_linked
                FROM payment_records JOIN customers_{run} c ON email = payer_email
                WHERE c.id IS NOT NULL AND order_id IS NOT NULL AND total_amount IS NOT NULL
                  AND {delivery_filter}"""
        existing_rows = previous_state_sql(name, "'' AS id")
        ctes[f"staged_{name}_{run}"] = staged_sql
        ctes[
            f"status_{name}_{run}"
        ] = f"""
            SELECT CASE WHEN {bool(fact.link)} AND (FROM status_customers_{run}) = 'failed'
                        THEN 'skipped'
                        WHEN {no_violations_sql(name, fact.feed.name)} THEN 'loaded' ELSE 'failed' END"""
        ctes[f"{name}_{run}"] = f"""
            SELECT id FROM (SELECT id FROM {existing_rows} UNION ALL SELECT id FROM staged_{name}_{run}
                            WHERE is_linked AND (FROM status_{name}_{run}) = 'loaded')
            QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id) = 1"""
    ctes[f"report_{run}"] = union_all(
        f"""SELECT {run} AS run, '{name}' AS table_name, (FROM status_{name}_{run}) AS status,
                   count(*) AS staged, count(*) FILTER (NOT is_linked) AS rejected,
                   count(*) FILTER ({name == "customers"} AND id IN (SELECT id FROM {existing_customers}))
                       AS updated,
                   (SELECT count(*) FROM {name}_{run}) AS total_rows,
                   (SELECT count(*) FROM {previous_state_sql(name, "1")}) AS rows_before
            FROM staged_{name}_{run}"""
        for name in CTE_NAME_BY_TABLE
    )
    return ctes


def _multi_run_ctes(
    delivery_filters: Mapping[int, str], violations_sql: str
) -> dict[str, str]:
    """Build the CTEs for consecutive runs on one warehouse; `reports` has a row per run and table."""
    ctes = {"breaches": f"FROM ({LIMIT_VIOLATIONS})"}
    previous_run = None
    for run, delivery_filter in delivery_filters.items():
        ctes |= _single_run_ctes(run, previous_run, delivery_filter, violations_sql)
        previous_run = run
    reports_sql = union_all(f"FROM report_{run}" for run in delivery_filters)
    return {
        **ctes,
        "reports": f"SELECT *, total_rows - rows_before AS inserted FROM ({reports_sql})",
    }


INCREMENTAL_RUN_COUNTS = build_stored_rows_query(
    """SELECT run AS run_no, table_name, staged, inserted, updated,
              staged - inserted - updated - rejected AS duplicate, rejected, total_rows
       FROM reports""",
    **_multi_run_ctes(
        {1: f"received_at < {CUTOFF}", 2: f"received_at >= {CUTOFF}"},
        "FROM breaches WHERE false",
    ),
)
# Assumes the feeds were received from 2023 to 2025.
YEARLY_RUN_OUTCOMES = build_stored_rows_query(
    """SELECT run AS run_year, table_name, status, inserted, total_rows FROM reports
       WHERE run IN (SELECT year(received_at) FROM arrivals)""",
    arrivals=union_all(
        f"SELECT received_at FROM {feed.table_name}" for feed in FEEDS.values()
    ),
    **_multi_run_ctes(
        {year: f"year(received_at) = {year}" for year in (2023, 2024, 2025)},
        "FROM breaches",
    ),
)


def _two_run_retry_ctes() -> dict[str, str]:
    """Build CTEs for the customers after each run (`known`) and each record's lookup (`attempt`)."""
    run_no_sql = f"IF(received_at < {CUTOFF}, 1, 2) AS run_no"
    by_id_queries = (
        f"""SELECT '{name}', seq, {FEEDS[name].natural_id}, {run_no_sql}, 'id ' || customer_id
            FROM {FEEDS[name].table_name}"""
        for name in ("review", "ticket", "send")
    )
    by_email_query = f"""SELECT 'payment' AS feed, source_seq, order_id AS natural_id, {run_no_sql},
                          'email ' || payer_email AS handle
                   FROM payment_records WHERE order_id IS NOT NULL AND total_amount IS NOT NULL"""
    return {
        "delivered": f"""
            SELECT *, {run_no_sql} FROM customer_records WHERE email IS NOT NULL
            QUALIFY source_seq = min(source_seq) OVER (PARTITION BY customer_id, run_no)""",
        "known": """
            SELECT CAST(run AS INT) AS run, customer_id, email,
                   min([run_no, source_seq]) OVER (PARTITION BY customer_id) AS seniority
            FROM delivered JOIN range(1, 3) runs(run) ON run_no <= run
            QUALIFY customer_id IS NULL
                OR run_no = max(run_no) OVER (PARTITION BY run, customer_id)""",
        "handles": """
            SELECT run, 'id ' || customer_id AS handle, customer_id FROM known
            UNION ALL SELECT run, 'email ' || email, first(customer_id ORDER BY seniority)
            FROM known WHERE customer_id IS NOT NULL GROUP BY run, email""",
        "attempt": f"""
            SELECT r.*, customer_id FROM ({union_all([by_email_query, *by_id_queries])}) r
            LEFT JOIN handles h ON h.handle = r.handle AND run = run_no
            WHERE r.handle IS NOT NULL""",
        "loaded": """
            FROM attempt WHERE customer_id IS NOT NULL
            QUALIFY natural_id IS NULL
                OR row_number() OVER (
                    PARTITION BY feed, natural_id ORDER BY run_no, source_seq) = 1""",
    }


RETRIED_RECORDS = build_stored_rows_query(
    """SELECT feed, source_seq, natural_id, run_no, h.customer_id, CASE
           WHEN h.customer_id IS NULL THEN 'waiting'
           WHEN natural_id IS NULL THEN 'recovered'
           WHEN EXISTS (FROM loaded l WHERE l.feed = a.feed AND l.natural_id = a.natural_id)
               OR source_seq > min(source_seq)
                   OVER (PARTITION BY feed, natural_id, h.customer_id IS NULL) THEN 'duplicate'
           ELSE 'recovered' END AS outcome
       FROM attempt a LEFT JOIN handles h ON h.handle = a.handle AND run = 2
       WHERE a.customer_id IS NULL""",
    **_two_run_retry_ctes(),
)
