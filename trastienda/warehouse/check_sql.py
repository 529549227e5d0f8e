"""Reference implementation of the cleaning rules, in plain DuckDB SQL over the raw feed tables.

Not used at runtime. Each package's check_sql module builds on this one to define the expected
query results that the tests compare against, favouring simplicity over scalability.
"""

from __future__ import annotations

from collections.abc import Iterable

IN_CALENDAR = "BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'"
CUTOFF = "TIMESTAMP '2025-07-01'"


def strip_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    whitespace_re = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace_re}|{whitespace_re}$', '', 'g')"


def normalise_sql(expr: str) -> str:
    """Return SQL that strips and lowercases a string."""
    return f"lower({strip_sql(expr)})"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as a UTC timestamp."""
    date_re = r"\d{4}-\d\d-\d\d"
    time_re = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    iso_datetime_re = rf"{date_re}T{time_re}(\.\d{{1,6}})?"
    return rf"""CASE
        WHEN regexp_matches({expr}, '^(../../)?0000') THEN NULL
        WHEN regexp_full_match({expr}, '{iso_datetime_re}Z?|{date_re}( {time_re})?')
            THEN try_cast(rtrim({expr}, 'Z') AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{iso_datetime_re}[+-]([01]\d|2[0-3]):[0-5]\d')
            THEN try_cast({expr}[:-7] AS TIMESTAMP) - to_minutes(
                60 * try_cast({expr}[-6:-4] AS INT) + try_cast({expr}[-6] || {expr}[-2:] AS INT))
        WHEN regexp_full_match({expr}, '\d\d/\d\d/\d{{4}}( {time_re})?')
            THEN try_strptime({expr}, ['%d/%m/%Y', '%d/%m/%Y %H:%M:%S'])
    END"""


def parse_amount_sql(expr: str) -> str:
    """Return SQL that parses a string as a decimal amount."""
    number_re = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{number_re}') THEN {cast_decimal_sql(f'trim({expr})')} END"


def cast_decimal_sql(expr: str, decimal_type: str = "DECIMAL(12,2)") -> str:
    """Return SQL that casts a number to decimal via its string form, giving null on overflow."""
    return f"try_cast(CAST({expr} AS VARCHAR) AS {decimal_type})"


def country_name_sql(code: str) -> str:
    """Return SQL that maps the four known country codes to names, leaving other values unchanged."""
    return f"""CASE {code} WHEN 'MX' THEN 'Mexico' WHEN 'BR' THEN 'Brasil'
        WHEN 'AR' THEN 'Argentina' WHEN 'CO' THEN 'Colombia' ELSE {code} END"""


def address_country_sql(address: str) -> str:
    """Return SQL that extracts the cleaned country from a JSON address string."""
    address_json = f"try_cast({address} AS JSON)"
    country = country_name_sql(
        strip_sql(f"json_extract_string({address_json}, '$.country')")
    )
    return f"CASE WHEN json_type({address_json}, '$.country') = 'VARCHAR' THEN {country} END"


def _parse_age_sql(part_index: int) -> str:
    expr = strip_sql(f"split_part(target_audience.age_range, '-', {part_index})")
    return rf"CASE WHEN regexp_full_match({expr}, '\+?\d+') THEN try_cast({expr} AS INT) END"


def _deduplicate_sql(natural_id: str) -> str:
    row_number = f"row_number() OVER (PARTITION BY {natural_id} ORDER BY seq)"
    return f"QUALIFY {natural_id} IS NULL OR {row_number} = 1"


STORED_ROWS_CTES = f"""
customer_records AS (
    SELECT seq AS source_seq, received_at, customer_id, name AS full_name,
           {normalise_sql("email")} AS email, {address_country_sql("address")} AS country,
           {normalise_sql("preferred_language")} AS language,
           CAST({parse_timestamp_sql("birth_date")} AS DATE) AS birth_date,
           {parse_timestamp_sql("registration_date")} AS registration_date
    FROM customer_feed),
stored_customers AS (
    SELECT row_number() OVER (ORDER BY source_seq) AS customer_pk, * FROM (
        SELECT * FROM customer_records WHERE email IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_seq) = 1)),
customer_keys AS (SELECT customer_id, customer_pk FROM stored_customers),
payment_records AS (
    SELECT seq AS source_seq, received_at, transaction_id AS order_id, amount AS raw_amount,
           {parse_amount_sql("amount")} AS total_amount, currency, status,
           {parse_timestamp_sql("payment_date")} AS order_date, CAST(order_date AS DATE) AS date_pk,
           {normalise_sql("coalesce(paypal_email, email)")} AS payer_email,
           payment_id, payment_method, fees
    FROM payment_feed),
matched_payments AS (
    SELECT p.*, c.customer_id, c.customer_pk, c.country
    FROM payment_records p JOIN stored_customers c ON c.email = p.payer_email
    WHERE order_id IS NOT NULL AND total_amount IS NOT NULL AND customer_id IS NOT NULL),
stored_orders AS (
    SELECT * FROM matched_payments
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_seq, customer_pk) = 1),
stored_reviews AS (
    SELECT f.* EXCLUDE (seq, rating, review_date), seq AS source_seq, customer_pk,
           {cast_decimal_sql("f.rating", "DECIMAL(2,1)")} AS rating,
           {parse_timestamp_sql("f.review_date")} AS review_date,
           CAST({parse_timestamp_sql("f.review_date")} AS DATE) AS date_pk
    FROM review_feed f JOIN customer_keys USING (customer_id) {_deduplicate_sql("review_id")}),
stored_snapshots AS (
    SELECT seq AS source_seq, received_at, snapshot_id, our_product_id AS product_id,
           CAST(CAST({parse_timestamp_sql("snapshot_date")} AS DATE) AS TIMESTAMP) AS snapshot_date,
           {cast_decimal_sql("our_price")} AS our_price,
           {cast_decimal_sql("competitor_price")} AS competitor_price,
           competitor AS competitor_name, in_stock AS stock,
           {cast_decimal_sql("num_reviews")} AS num_reviews,
           {cast_decimal_sql("rating", "DECIMAL(3,2)")} AS rating, competitor_url
    FROM competitor_feed {_deduplicate_sql("snapshot_id")}),
ticket_records AS (
    SELECT * REPLACE ({parse_timestamp_sql("created_at")} AS created_at, {parse_timestamp_sql("updated_at")} AS updated_at,
                      {parse_timestamp_sql("resolved_at")} AS resolved_at)
    FROM ticket_feed),
stored_tickets AS (
    SELECT * EXCLUDE (seq), seq AS source_seq, CAST(created_at AS DATE) AS date_pk
    FROM ticket_records JOIN customer_keys USING (customer_id) {_deduplicate_sql("ticket_id")}),
send_records AS (
    SELECT * REPLACE ({parse_timestamp_sql("sent_date")} AS sent_date, {parse_timestamp_sql("open_date")} AS open_date,
                      {parse_timestamp_sql("click_date")} AS click_date,
                      {parse_timestamp_sql("conversion_date")} AS conversion_date)
    FROM send_feed),
stored_sends AS (
    SELECT * EXCLUDE (seq, email), seq AS source_seq, CAST(sent_date AS DATE) AS sent_date_pk,
           CAST(open_date AS DATE) AS open_date_pk
    FROM send_records JOIN customer_keys USING (customer_id) {_deduplicate_sql("send_id")}),
stored_campaigns AS (
    SELECT seq AS source_seq, received_at, campaign_id, name, channel, impressions, clicks,
           conversions, {cast_decimal_sql("budget")} AS budget,
           {cast_decimal_sql("revenue_generated")} AS revenue_generated,
           CAST({parse_timestamp_sql("f.start_date")} AS DATE) AS start_date_pk,
           CAST({parse_timestamp_sql("f.end_date")} AS DATE) AS end_date_pk,
           CAST(start_date_pk AS TIMESTAMP) AS start_date,
           CAST(end_date_pk AS TIMESTAMP) AS end_date,
           CASE WHEN {_parse_age_sql(2)} IS NOT NULL THEN {_parse_age_sql(1)} END AS age_min,
           CASE WHEN {_parse_age_sql(1)} IS NOT NULL THEN {_parse_age_sql(2)} END AS age_max,
           target_audience.countries AS target_countries
    FROM campaign_feed f {_deduplicate_sql("campaign_id")}),
stored_adjustments AS (
    SELECT seq AS source_seq, received_at, adjustment_id, product_id, type AS movement_type,
           quantity_change, previous_stock, new_stock, warehouse, "user" AS user_name, reason,
           {parse_timestamp_sql("f.date")} AS adjustment_date, CAST(adjustment_date AS DATE) AS date_pk
    FROM inventory_feed f {_deduplicate_sql("adjustment_id")}),
product_mentions AS (
    SELECT 1 AS precedence, 'reviews' AS source, source_seq, received_at, product_id,
           review_date AS seen
    FROM stored_reviews
    UNION ALL
    SELECT 2, 'competitor_pricing', source_seq, received_at, product_id, snapshot_date
    FROM stored_snapshots
    UNION ALL
    SELECT 3, 'inventory_adjustments', source_seq, received_at, product_id, adjustment_date
    FROM stored_adjustments),
stored_products AS (
    SELECT DISTINCT product_id, CAST(NULL AS VARCHAR) AS product_name,
           CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS subcategory,
           CAST(NULL AS VARCHAR) AS brand
    FROM product_mentions WHERE product_id IS NOT NULL),
calendar AS (
    SELECT CAST(d AS DATE) AS date_pk, CAST(year(d) AS INT) AS year,
           CAST(quarter(d) AS INT) AS quarter, CAST(month(d) AS INT) AS month,
           monthname(d) AS month_name, CAST(weekofyear(d) AS INT) AS week_of_year,
           CAST(day(d) AS INT) AS day_of_month, dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
    FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) days(d))"""

# Maps each loaded table to its CTE in STORED_ROWS_CTES.
CTE_NAME_BY_TABLE = {
    "customers": "stored_customers",
    "orders": "stored_orders",
    "reviews": "stored_reviews",
    "competitor_pricing": "stored_snapshots",
    "support_tickets": "stored_tickets",
    "marketing_sends": "stored_sends",
    "campaigns": "stored_campaigns",
    "inventory_adjustments": "stored_adjustments",
}


def build_stored_rows_query(query: str, **ctes: str) -> str:
    """Prefix `query` with a WITH clause containing STORED_ROWS_CTES and any additional `ctes`."""
    extra_ctes = "".join(f",\n{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH RECURSIVE {STORED_ROWS_CTES}{extra_ctes}\n{query}"


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
