"""DuckDB reference queries that compute each quality check's expected result from the raw feeds."""

from __future__ import annotations

from collections.abc import Iterable

from trastienda.sources.feeds import FEEDS
from trastienda.warehouse.check_sql import (
    CUTOFF,
    address_country_sql,
    cast_decimal_sql,
    normalise_sql,
    build_stored_rows_query,
    parse_timestamp_sql,
    union_all,
)
from trastienda.warehouse.schema import CUSTOMER_ATTRIBUTES

REJECTED_PAYMENTS = build_stored_rows_query(
    """SELECT source_seq, order_id AS transaction_id, raw_amount, payer_email,
              CASE WHEN order_id IS NULL THEN 'missing_order_id'
                   WHEN total_amount IS NULL THEN 'bad_amount'
                   WHEN payer_email IS NULL THEN 'no_email'
                   WHEN source_seq IN (SELECT source_seq FROM matched_payments) THEN 'duplicate'
                   ELSE 'unknown_customer' END AS reason
       FROM payment_records ANTI JOIN stored_orders USING (source_seq)"""
)
UNKNOWN_CUSTOMER_RECORDS = build_stored_rows_query(
    """SELECT *, CASE WHEN customer_id IS NULL THEN 'missing_id'
                      WHEN customer_id IN (SELECT customer_id FROM customer_feed)
                          THEN 'customer_dropped'
                      ELSE 'unknown_id' END AS reason
       FROM records ANTI JOIN stored_customers USING (customer_id)""",
    records=union_all(
        f"""SELECT '{name}' AS feed, seq AS source_seq, {name}_id AS natural_id, customer_id
            FROM {name}_feed"""
        for name in ("review", "ticket", "send")
    ),
)


def _matches_first_record_sql(fields: Iterable[str]) -> str:
    return " AND ".join(
        f'"{name}" IS NOT DISTINCT FROM first_value("{name}") OVER repeats'
        for name in fields
    )


DUPLICATE_IDS = union_all(
    f"""SELECT '{feed.name}' AS feed, seq AS source_seq, {feed.natural_id} AS natural_id,
               first_value(seq) OVER repeats AS first_seq,
               {_matches_first_record_sql(feed.fields)} AS identical,
               CAST(date_diff('day', first_value(received_at) OVER repeats, received_at) AS INT)
                   AS days_later
        FROM {feed.table_name} WHERE {feed.natural_id} IS NOT NULL
        WINDOW repeats AS (PARTITION BY {feed.natural_id} ORDER BY seq)
        QUALIFY seq > first_seq"""
    for feed in FEEDS.values()
)
TIME_FORMAT_PROFILE = build_stored_rows_query(
    """SELECT table_name, column_name,
              CASE WHEN raw IS NULL THEN 'missing' WHEN parsed IS NULL THEN 'invalid'
                   WHEN raw LIKE '%/%' THEN 'day_first'
                   WHEN raw LIKE '%Z' OR regexp_matches(raw, 'T.*[+-]') THEN 'iso_zoned'
                   ELSE 'iso_plain' END AS shape,
              count(*) AS value_count, min(parsed) AS earliest, max(parsed) AS latest
       FROM times GROUP BY ALL""",
    texts=union_all(
        f"""SELECT '{feed.table_name}' AS table_name, '{name}' AS column_name, "{name}" AS raw
            FROM {feed.table_name}"""
        for feed in FEEDS.values()
        for name in feed.time_fields
    ),
    times=f"SELECT *, {parse_timestamp_sql('raw')} AS parsed FROM texts",
)
NATURAL_ID_PROFILE = union_all(
    f"""SELECT '{feed.table_name}' AS table_name, '{feed.natural_id}' AS key_column,
               count(*) AS records, count(*) - count(id) AS null_keys,
               count(DISTINCT id) AS distinct_keys, count(id) FILTER (nth = 2) AS repeated_keys,
               count(id) FILTER (nth > 1) AS surplus_records
        FROM (SELECT {feed.natural_id} AS id, row_number() OVER (PARTITION BY id) AS nth
              FROM {feed.table_name})""" for feed in FEEDS.values()
)


def _violation_sql(feed: str, column: str, problem: str, condition: str) -> str:
    return f"""SELECT '{feed}_feed' AS table_name, seq AS source_seq, '{column}' AS column_name,
                      '{problem}' AS problem
               FROM {feed}_feed WHERE {condition}"""


def _length_violation_sql(
    feed: str, column: str, limit: int, value_sql: str | None = None
) -> str:
    return _violation_sql(
        feed, column, "too_long", f"length({value_sql or column}) > {limit}"
    )


def _overflow_violation_sql(feed: str, column: str, limit: int) -> str:
    rounded_sql = cast_decimal_sql(column, "DECIMAL(38,2)")
    overflow_sql = f"(abs({column}) >= {limit} OR abs({rounded_sql}) >= {limit})"
    return _violation_sql(
        feed, column, "too_large", f"NOT isnan({column}) AND {overflow_sql}"
    )


LIMIT_VIOLATIONS = union_all(
    [
        *(
            _length_violation_sql(feed.name, name, 100)
            for feed in FEEDS.values()
            for name in feed.fields
            if name.endswith("_id") and name != "payment_id"
        ),
        _length_violation_sql("payment", "status", 50),
        _length_violation_sql("ticket", "category", 50),
        _length_violation_sql("campaign", "channel", 50),
        _length_violation_sql("inventory", "warehouse", 50),
        _length_violation_sql(
            "customer", "address", 50, address_country_sql("address")
        ),
        _length_violation_sql("ticket", "priority", 20),
        _length_violation_sql("ticket", "status", 20),
        _length_violation_sql("inventory", "type", 20),
        _length_violation_sql("payment", "currency", 10),
        _length_violation_sql(
            "customer", "preferred_language", 10, normalise_sql("preferred_language")
        ),
        _overflow_violation_sql("review", "rating", 10),
        _overflow_violation_sql("competitor", "rating", 10),
        _overflow_violation_sql("competitor", "our_price", 10**10),
        _overflow_violation_sql("competitor", "competitor_price", 10**10),
        _overflow_violation_sql("campaign", "budget", 10**10),
        _overflow_violation_sql("campaign", "revenue_generated", 10**10),
    ]
)


def _orphan_keys_sql(feed: str, column: str, parent: str) -> str:
    key_sql, parent_keys_sql = {
        "customers": (column, "SELECT customer_id FROM stored_customers"),
        "products": (column, "SELECT product_id FROM stored_products"),
        "dim_date": (
            f"CAST({parse_timestamp_sql(f'f.{column}')} AS DATE)",
            "SELECT date_pk FROM calendar",
        ),
    }[parent]
    return f"""SELECT '{feed}_feed' AS table_name, '{column}' AS column_name, '{parent}' AS parent,
                      count(id) AS checked, count(id) FILTER (dangles) AS violations,
                      count(DISTINCT id) FILTER (dangles) AS missing_keys
               FROM (SELECT {key_sql} AS id, (id IN ({parent_keys_sql})) IS NOT TRUE AS dangles
                     FROM {feed}_feed f)"""


ORPHAN_KEY_COUNTS = build_stored_rows_query(
    union_all(
        [
            *(
                _orphan_keys_sql(feed, "customer_id", "customers")
                for feed in ("review", "ticket", "send")
            ),
            _orphan_keys_sql("review", "product_id", "products"),
            _orphan_keys_sql("inventory", "product_id", "products"),
            _orphan_keys_sql("competitor", "our_product_id", "products"),
            _orphan_keys_sql("payment", "payment_date", "dim_date"),
            _orphan_keys_sql("review", "review_date", "dim_date"),
            _orphan_keys_sql("ticket", "created_at", "dim_date"),
            _orphan_keys_sql("inventory", "date", "dim_date"),
            _orphan_keys_sql("send", "sent_date", "dim_date"),
            _orphan_keys_sql("send", "open_date", "dim_date"),
            _orphan_keys_sql("campaign", "start_date", "dim_date"),
            _orphan_keys_sql("campaign", "end_date", "dim_date"),
        ]
    )
)

UNMATCHED_TRANSACTIONS = build_stored_rows_query(
    """SELECT order_id, source_seq, payer_email, total_amount, currency, order_date,
              count(*) OVER (PARTITION BY order_id) AS payment_records
       FROM payment_records ANTI JOIN stored_orders USING (order_id)
       WHERE order_id IS NOT NULL AND total_amount IS NOT NULL
       QUALIFY source_seq = min(source_seq) OVER (PARTITION BY order_id)"""
)
INCOMPLETE_PAYMENTS = build_stored_rows_query(
    """SELECT source_seq, order_id, raw_amount, total_amount, payer_email
       FROM payment_records WHERE order_id IS NULL OR total_amount IS NULL"""
)
_CUSTOMERS_WITHOUT_ORDERS = (
    "FROM stored_customers ANTI JOIN stored_orders USING (customer_pk)"
)
_ORPHAN_ORDERS = "FROM stored_orders ANTI JOIN stored_customers USING (customer_pk)"
_INCOMPLETE_ORDERS = "FROM stored_orders WHERE order_id IS NULL OR total_amount IS NULL"
_NEGATIVE_ORDERS = "FROM stored_orders WHERE total_amount < 0"
_DUPLICATE_EMAILS = """SELECT email, count(*) AS customer_count FROM stored_customers
                    GROUP BY ALL HAVING customer_count > 1"""
CUSTOMERS_WITHOUT_ORDERS = build_stored_rows_query(
    f"SELECT * EXCLUDE (customer_pk, received_at) {_CUSTOMERS_WITHOUT_ORDERS}"
)
NEGATIVE_AMOUNTS = build_stored_rows_query(
    f"SELECT order_id, customer_id, total_amount, currency, order_date, status {_NEGATIVE_ORDERS}"
)
DUPLICATE_EMAILS = build_stored_rows_query(_DUPLICATE_EMAILS)
POST_LOAD_REPORT = build_stored_rows_query(
    union_all(
        f"""SELECT '{name}' AS check_name, (SELECT count(*) FROM stored_{table}) AS checked_rows,
                   count(*) AS findings, count(*) = 0 AS passed
            FROM ({violations_sql})"""
        for name, table, violations_sql in (
            ("orphan_orders", "orders", _ORPHAN_ORDERS),
            ("negative_amounts", "orders", _NEGATIVE_ORDERS),
            ("critical_nulls", "orders", _INCOMPLETE_ORDERS),
            ("customers_without_orders", "customers", _CUSTOMERS_WITHOUT_ORDERS),
            ("duplicate_emails", "customers", _DUPLICATE_EMAILS),
        )
    )
)
UNLISTED_PRODUCTS = build_stored_rows_query(
    f"""SELECT product_id, count(*) AS review_count, min(source_seq) AS first_seq
        FROM stored_reviews
        WHERE product_id NOT IN (SELECT product_id FROM product_mentions
                                 WHERE product_id IS NOT NULL AND received_at < {CUTOFF})
        GROUP BY ALL"""
)
LEDGER_DISCREPANCIES = build_stored_rows_query(
    """SELECT source_seq, adjustment_id, product_id, warehouse, adjustment_date,
              CAST(new_stock AS BIGINT) - previous_stock - quantity_change AS sum_gap,
              CAST(previous_stock AS BIGINT) - lag(new_stock) OVER (
                  PARTITION BY product_id, warehouse ORDER BY adjustment_date, source_seq)
                  AS chain_gap
       FROM stored_adjustments
       WHERE product_id IS NOT NULL AND warehouse IS NOT NULL AND adjustment_date IS NOT NULL
       QUALIFY sum_gap <> 0 OR chain_gap <> 0"""
)
PURCHASE_VERIFICATIONS = build_stored_rows_query(
    """SELECT r.source_seq, review_id, verified_purchase,
              CASE WHEN transaction_id IS NULL THEN 'no_transaction'
                   WHEN order_id IS NULL THEN 'unknown_order'
                   WHEN o.customer_id <> r.customer_id THEN 'other_customer'
                   WHEN r.date_pk >= o.date_pk THEN 'confirmed'
                   WHEN r.date_pk < o.date_pk THEN 'before_order'
                   ELSE 'undated' END AS verdict,
              coalesce(verified_purchase, false) AND verdict <> 'confirmed' AS unsupported_claim
       FROM stored_reviews r LEFT JOIN stored_orders o ON order_id = transaction_id"""
)
# DuckDB computes edit distance on bytes, so map each pair's characters to single bytes first.
LIKELY_DUPLICATES = build_stored_rows_query(
    """SELECT customer_id_a, customer_id_b, birth_date, same_email, CAST(levenshtein(
                  array_to_string([chr(list_position(letters, c)) FOR c IN name_a], ''),
                  array_to_string([chr(list_position(letters, c)) FOR c IN name_b], '')) AS INT)
                  AS distance
       FROM pairs WHERE distance <= 2""",
    people=f"""SELECT customer_id, email, birth_date, split({normalise_sql("full_name")}, '') AS name
               FROM stored_customers WHERE {normalise_sql("full_name")} <> ''""",
    pairs="""SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, birth_date,
                    a.email = b.email AS same_email, a.name AS name_a, b.name AS name_b,
                    list_sort(list_distinct(a.name || b.name)) AS letters
             FROM people a JOIN people b USING (birth_date) WHERE a.customer_id < b.customer_id""",
)
IDENTITY_CLUSTERS = build_stored_rows_query(
    """SELECT customer_id, min(relative) AS cluster_id, count(*) AS cluster_size
       FROM reach GROUP BY ALL""",
    contacts=f"""
        SELECT customer_id, nullif({normalise_sql("email")}, '') AS email,
               CASE WHEN regexp_matches(phone, '[1-9]')
                    THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS phone
        FROM customer_feed WHERE customer_id IS NOT NULL""",
    links="""SELECT * FROM (
        SELECT a.customer_id AS here, b.customer_id AS there
        FROM contacts a JOIN contacts b USING (email)
        UNION
        SELECT a.customer_id, b.customer_id FROM contacts a JOIN contacts b USING (phone))""",
    reach="""SELECT customer_id, customer_id AS relative FROM contacts
             UNION
             SELECT customer_id, there FROM reach JOIN links ON here = relative""",
)

PAYMENT_CONTROL_TOTALS = build_stored_rows_query(
    f"""SELECT currency, coalesce(reason, 'stored') AS outcome, count(*) AS records,
               CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount
        FROM payment_records LEFT JOIN ({REJECTED_PAYMENTS}) USING (source_seq) GROUP BY ALL"""
)
RECOVERABLE_ORDERS = build_stored_rows_query(
    f"""SELECT order_id, any_value(customer_id) AS customer_id, payer_email, total_amount, currency,
               order_date
        FROM ({UNMATCHED_TRANSACTIONS}) JOIN customer_records c ON email = payer_email
        WHERE email <> '' GROUP BY ALL HAVING count(DISTINCT c.customer_id) = 1"""
)
ATTRIBUTE_CHANGES = build_stored_rows_query(
    union_all(
        f"""SELECT customer_id, source_seq, received_at, '{name}' AS attribute,
                   CAST(lag({name}) OVER versions AS VARCHAR) AS old_value,
                   CAST({name} AS VARCHAR) AS new_value
            FROM customer_records WHERE customer_id IS NOT NULL AND email IS NOT NULL
            WINDOW versions AS (PARTITION BY customer_id ORDER BY source_seq)
            QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value"""
        for name in CUSTOMER_ATTRIBUTES
    )
)

_ARRIVALS = union_all(
    f"""SELECT '{feed.name}' AS feed, CAST(received_at AS DATE) AS day,
               day - CAST({parse_timestamp_sql(f"f.{feed.time_fields[0]}")} AS DATE) AS delay
        FROM {feed.table_name} f""" for feed in FEEDS.values()
)
ARRIVAL_DELAYS = f"""
    SELECT feed, CAST(date_trunc('month', day) AS DATE) AS received_month, count(*) AS records,
           count(*) - count(delay) AS undated, count(*) FILTER (delay < 0) AS future_dated,
           count(*) FILTER (delay IN (0, 1)) AS on_time,
           count(*) FILTER (delay > 1 AND delay <= 7) AS within_week,
           count(*) FILTER (delay > 7 AND delay <= 30) AS within_month,
           count(*) FILTER (delay > 30) AS later
    FROM ({_ARRIVALS}) GROUP BY ALL"""
DELIVERY_VOLUMES = build_stored_rows_query(
    """SELECT *, CASE WHEN records = 0 AND usual_records >= 8 THEN 'missing'
                      WHEN abs(records - usual_records) <= usual_records / 4 THEN 'normal'
                      WHEN records < usual_records - 5 * sqrt(usual_records + 1) THEN 'low'
                      WHEN records > usual_records + 5 * sqrt(usual_records + 1) THEN 'high'
                      ELSE 'normal' END AS verdict
       FROM compared""",
    arrivals=f"FROM ({_ARRIVALS})",
    days="""SELECT feed, max(day) AS last_delivery,
                   CAST(unnest(generate_series(
                       min(day), (SELECT max(day) FROM arrivals), INTERVAL 1 DAY)) AS DATE) AS day
            FROM arrivals GROUP BY feed""",
    counted="""SELECT d.feed, d.day, count(a.day) AS records,
                      7 * (greatest(d.day - last_delivery - 1, 0) // 7) AS days_stopped
               FROM days d LEFT JOIN arrivals a USING (feed, day) GROUP BY ALL""",
    compared="""SELECT feed, day, records,
                       (SELECT avg(records) FROM counted
                        WHERE feed = c.feed AND c.day - day - c.days_stopped IN (7, 14, 21, 28))
                           AS usual_records
                FROM counted c""",
)
TEXT_PROFILE = union_all(
    f"""SELECT '{feed.table_name}' AS table_name, '{name}' AS column_name, count(*) AS records,
               count(*) FILTER (raw IS NULL) AS null_values,
               count(*) FILTER (length(raw) = 0) AS empty_values,
               count(*) FILTER (raw LIKE ' %' OR raw LIKE '% ') AS padded_values,
               CAST(max(length(raw)) AS INT) AS max_length
        FROM (SELECT "{name}" AS raw FROM {feed.table_name})"""
    for feed in FEEDS.values()
    for name, dtype in feed.fields.items()
    if dtype == "string"
)
RULE_VIOLATIONS = build_stored_rows_query(
    """SELECT table_name, source_seq, string_agg(rule, ',' ORDER BY rule) AS broken_rules,
              bool_or(is_error) AS quarantined
       FROM breaks GROUP BY ALL""",
    breaks="""
        SELECT 'reviews' AS table_name, source_seq, 'rating_range' AS rule, true AS is_error
        FROM stored_reviews WHERE rating < 1 OR rating > 5
        UNION ALL SELECT 'competitor_pricing', source_seq, 'price_positive', true
        FROM stored_snapshots WHERE competitor_price <= 0
        UNION ALL SELECT 'support_tickets', source_seq, 'resolved_after_created', true
        FROM stored_tickets WHERE resolved_at < created_at
        UNION ALL SELECT 'marketing_sends', source_seq, 'converted_after_sent', true
        FROM stored_sends WHERE conversion_date < sent_date
        UNION ALL SELECT 'marketing_sends', source_seq, 'opened_after_sent', false
        FROM stored_sends WHERE open_date < sent_date
        UNION ALL SELECT 'marketing_sends', source_seq, 'click_needs_open', false
        FROM stored_sends WHERE clicked AND NOT opened
        UNION ALL SELECT 'orders', source_seq, 'currency_code', false
        FROM stored_orders WHERE NOT regexp_full_match(currency, '[A-Z]{3}')""",
)
