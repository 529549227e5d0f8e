"""DuckDB reference queries that compute each report's expected output from the raw feed tables."""

from __future__ import annotations

from trastienda.warehouse.check_sql import (
    IN_CALENDAR,
    CTE_NAME_BY_TABLE,
    country_name_sql,
    cast_decimal_sql,
    normalise_sql,
    build_stored_rows_query,
    parse_timestamp_sql,
    union_all,
)

_TOTAL_SALES = "CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales"
_TOTAL_ORDERS = "count(*) AS total_orders"
_AVG_TICKET = "avg(total_amount) AS avg_ticket"
_CALENDAR_ORDERS = f"stored_orders WHERE date_pk {IN_CALENDAR}"

DIM_CUSTOMERS = build_stored_rows_query(
    "SELECT * EXCLUDE (source_seq, received_at) FROM stored_customers"
)
PRODUCTS = build_stored_rows_query("FROM stored_products")
TABLE_ROW_COUNTS = build_stored_rows_query(
    union_all(
        f"SELECT '{table_name}' AS table_name, count(*) AS row_count FROM {cte_name}"
        for table_name, cte_name in {
            **CTE_NAME_BY_TABLE,
            "products": "stored_products",
            "dim_products": "stored_products",
            "dim_date": "calendar",
        }.items()
    )
)

SALES_BY_CUSTOMER = build_stored_rows_query(
    f"""SELECT customer_id, full_name, email, c.country, {_TOTAL_SALES}, {_TOTAL_ORDERS}, {_AVG_TICKET},
               min(order_date) AS first_order_date, max(order_date) AS last_order_date
        FROM stored_orders JOIN stored_customers c USING (customer_id) GROUP BY ALL"""
)
CUSTOMER_RANKING = (
    f"SELECT customer_id, full_name, total_sales FROM ({SALES_BY_CUSTOMER})"
)
MEAN_ORDER_BY_CUSTOMER = f"SELECT customer_id, avg_ticket FROM ({SALES_BY_CUSTOMER})"
SALES_BY_COUNTRY = build_stored_rows_query(
    f"SELECT country, {_TOTAL_SALES}, {_TOTAL_ORDERS}, {_AVG_TICKET} FROM stored_orders GROUP BY ALL"
)
ORDERS_BY_COUNTRY = f"SELECT country, total_orders FROM ({SALES_BY_COUNTRY})"
MEAN_ORDER_BY_COUNTRY = f"SELECT country, avg_ticket FROM ({SALES_BY_COUNTRY})"
MEAN_ORDER = build_stored_rows_query(f"SELECT {_AVG_TICKET} FROM stored_orders")
GLOBAL_MEAN_ORDER = f"SELECT avg_ticket AS avg_ticket_global FROM ({MEAN_ORDER})"
SALES_BY_DATE = build_stored_rows_query(
    f"""SELECT date_pk, year, month, month_name, week_of_year, day_of_month, {_TOTAL_SALES}, {_TOTAL_ORDERS}
        FROM calendar JOIN stored_orders USING (date_pk) GROUP BY ALL"""
)
ORDERS_BY_DATE = build_stored_rows_query(
    f"SELECT date_pk AS order_date, {_TOTAL_ORDERS} FROM stored_orders GROUP BY date_pk"
)
ORDER_PROFILE = build_stored_rows_query(
    """SELECT min(order_date) AS first_order, max(order_date) AS last_order,
              avg(total_amount) AS avg_order_value,
              CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
       FROM stored_orders"""
)
CUSTOMER_PROFILE = build_stored_rows_query(
    """SELECT count(*) AS total_customers, count(DISTINCT country) AS unique_countries
       FROM stored_customers"""
)
TOP_CUSTOMERS_BY_COUNTRY = f"""
    SELECT country, customer_id, total_sales,
           CAST(row_number() OVER (PARTITION BY country ORDER BY total_sales DESC, customer_id)
                AS INT) AS sales_rank,
           total_sales / nullif(sum(total_sales) OVER (PARTITION BY country), 0) AS sales_share
    FROM ({SALES_BY_CUSTOMER}) QUALIFY sales_rank <= 10"""
DAILY_SALES_TREND = build_stored_rows_query(
    """SELECT *,
              CAST(sum(total_sales) OVER (days ROWS 6 PRECEDING) AS DECIMAL(22,2)) AS sales_7d,
              CAST(sum(total_sales) OVER (PARTITION BY currency, year(date_pk) ORDER BY date_pk)
                   AS DECIMAL(22,2)) AS sales_ytd,
              lag(total_sales, 364) OVER days AS sales_prior_year
       FROM series WINDOW days AS (PARTITION BY currency ORDER BY date_pk)""",
    grid=f"""SELECT currency, unnest((SELECT list(date_pk) FROM calendar)) AS date_pk
             FROM (SELECT DISTINCT currency FROM {_CALENDAR_ORDERS} AND currency IS NOT NULL)""",
    series="""SELECT currency, date_pk, count(order_id) AS total_orders,
                     CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_sales
              FROM grid LEFT JOIN stored_orders USING (currency, date_pk) GROUP BY ALL""",
)
MONTHLY_USD_SALES = build_stored_rows_query(
    f"""SELECT CAST(date_trunc('month', date_pk) AS DATE) AS order_month, currency, {_TOTAL_ORDERS},
               {_TOTAL_SALES}, count(*) - count(rate) AS unconverted_orders,
               sum(total_amount / rate) AS sales_usd
        FROM converted GROUP BY ALL""",
    rates=f"""SELECT to_currency, CAST({parse_timestamp_sql("r.date")} AS DATE) AS rate_day,
                     avg(DISTINCT exchange_rate) AS rate
              FROM exchange_rates r
              WHERE from_currency = 'USD' AND isfinite(exchange_rate) AND exchange_rate > 0
              GROUP BY ALL""",
    converted="""SELECT date_pk, upper(currency) AS currency, total_amount,
                        CASE WHEN upper(currency) = 'USD' THEN 1 ELSE rate END AS rate
                 FROM stored_orders
                 ASOF LEFT JOIN rates ON upper(currency) = to_currency AND date_pk >= rate_day
                 WHERE date_pk IS NOT NULL""",
)

CUSTOMER_OVERVIEW = build_stored_rows_query(
    f"""SELECT customer_id, country, coalesce(total_orders, 0) AS total_orders, total_sales,
               last_order_date, coalesce(total_reviews, 0) AS total_reviews, avg_rating,
               coalesce(total_tickets, 0) AS total_tickets,
               coalesce(unresolved, 0) AS unresolved_tickets,
               coalesce(emails_sent, 0) AS emails_sent, coalesce(opens, 0) AS opens
        FROM stored_customers
        LEFT JOIN (SELECT customer_id, {_TOTAL_ORDERS}, {_TOTAL_SALES}, max(order_date) AS last_order_date
                   FROM stored_orders GROUP BY ALL) USING (customer_id)
        LEFT JOIN (SELECT customer_id, count(*) AS total_reviews, avg(rating) AS avg_rating
                   FROM stored_reviews GROUP BY ALL) USING (customer_id)
        LEFT JOIN (SELECT customer_id, count(*) AS total_tickets,
                          count(*) - count(resolved_at) AS unresolved
                   FROM stored_tickets GROUP BY ALL) USING (customer_id)
        LEFT JOIN (SELECT customer_id, count(*) AS emails_sent, count(*) FILTER (opened) AS opens
                   FROM stored_sends GROUP BY ALL) USING (customer_id)
        WHERE customer_id IS NOT NULL"""
)
RFM_METRICS = build_stored_rows_query(
    f"""SELECT customer_id, country, CAST(DATE '2026-01-01' - max(date_pk) AS INT) AS recency_days,
               {_TOTAL_ORDERS}, {_TOTAL_SALES}
        FROM {_CALENDAR_ORDERS} GROUP BY ALL"""
)


def _quintile_score_sql(order_by: str) -> str:
    rows_below = f"(rank() OVER (PARTITION BY country ORDER BY {order_by}) - 1)"
    return f"CAST(1 + 5 * {rows_below} // count(*) OVER (PARTITION BY country) AS INT)"


CUSTOMER_RFM_SCORES = f"""
    SELECT *, {_quintile_score_sql("recency_days DESC")} AS recency_score,
           {_quintile_score_sql("total_orders")} AS frequency_score, {_quintile_score_sql("total_sales")} AS monetary_score
    FROM ({RFM_METRICS})"""
COHORT_RETENTION = build_stored_rows_query(
    """SELECT cohort_month, CAST(date_diff('month', cohort_month, date_pk) AS INT) AS months_since,
              count(DISTINCT customer_id) AS active_customers, any_value(size) AS cohort_size,
              active_customers / cohort_size AS retention
       FROM dated JOIN sizes USING (cohort_month) GROUP BY 1, 2""",
    dated=f"""SELECT customer_id, date_pk,
                     CAST(date_trunc('month', min(date_pk) OVER (PARTITION BY customer_id)) AS DATE)
                         AS cohort_month
              FROM {_CALENDAR_ORDERS}""",
    sizes="SELECT cohort_month, count(DISTINCT customer_id) AS size FROM dated GROUP BY ALL",
)

REVIEWS_BY_PRODUCT = build_stored_rows_query(
    """SELECT product_id, product_name, count(source_seq) AS total_reviews,
              avg(rating) AS avg_rating
       FROM stored_products LEFT JOIN stored_reviews USING (product_id) GROUP BY ALL"""
)
COMPETITORS_BY_PRODUCT = build_stored_rows_query(
    """SELECT product_id, product_name, competitor_name,
              avg(competitor_price) AS avg_competitor_price, avg(our_price) AS avg_our_price
       FROM stored_products LEFT JOIN stored_snapshots USING (product_id) GROUP BY ALL"""
)
INVENTORY_BY_PRODUCT = build_stored_rows_query(
    """SELECT product_id, product_name, CAST(sum(quantity_change) AS BIGINT) AS net_stock_change,
              max(new_stock) AS latest_stock_level
       FROM stored_products LEFT JOIN stored_adjustments USING (product_id) GROUP BY ALL"""
)
PRODUCT_FIRST_LAST_SEEN = build_stored_rows_query(
    """SELECT product_id, source, min(seen) AS first_seen, max(seen) AS last_seen
       FROM product_mentions WHERE product_id IS NOT NULL GROUP BY product_id, source, precedence
       QUALIFY precedence = min(precedence) OVER (PARTITION BY product_id)"""
)
STOCK_READINGS = f"""FROM stored_adjustments WHERE date_pk {IN_CALENDAR}
    AND product_id IS NOT NULL AND warehouse IS NOT NULL AND new_stock IS NOT NULL"""
PRODUCT_SCORECARD = build_stored_rows_query(
    """SELECT product_id,
           (SELECT count(*) FROM stored_reviews WHERE product_id = p.product_id) AS total_reviews,
           (SELECT avg(rating) FROM stored_reviews WHERE product_id = p.product_id) AS avg_rating,
           (SELECT count(DISTINCT competitor_name) FROM stored_snapshots
            WHERE product_id = p.product_id) AS competitors,
           (SELECT avg(our_price / competitor_price) FROM stored_snapshots
            WHERE product_id = p.product_id AND our_price > 0 AND competitor_price > 0)
               AS price_index,
           (SELECT CAST(-sum(quantity_change) AS BIGINT) FROM stored_adjustments
            WHERE product_id = p.product_id AND movement_type = 'sale') AS units_sold,
           (SELECT CAST(sum(new_stock) AS BIGINT) FROM levels WHERE product_id = p.product_id)
               AS current_stock
       FROM stored_products p""",
    levels=f"""{STOCK_READINGS} QUALIFY row_number() OVER (
        PARTITION BY product_id, warehouse ORDER BY adjustment_date DESC, source_seq DESC) = 1""",
)
COMPETITOR_PRICE_POSITION = build_stored_rows_query(
    """SELECT product_id, count(*) OVER (PARTITION BY product_id) AS offers,
              competitor_name AS cheapest_competitor, competitor_price AS lowest_price, our_price,
              CAST(snapshot_date AS DATE) AS snapshot_day,
              CAST(our_price - competitor_price AS DECIMAL(22,2)) AS price_gap
       FROM latest WHERE stock
       QUALIFY row_number() OVER (
           PARTITION BY product_id ORDER BY competitor_price, competitor_name) = 1""",
    latest=f"""FROM stored_snapshots
        WHERE snapshot_date {IN_CALENDAR} AND competitor_price > 0
          AND product_id IS NOT NULL AND competitor_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id, competitor_name
                                   ORDER BY snapshot_date DESC, source_seq DESC) = 1""",
)


def _rating_effect_ctes(iterations: int) -> dict[str, str]:
    def fit_effect_sql(group_key: str, effects_cte: str, join_key: str) -> str:
        return f"""SELECT {group_key}, sum(rating - overall - effect) / (count(*) + 5) AS effect
                   FROM rated JOIN {effects_cte} USING ({join_key}) GROUP BY ALL"""

    ctes = {"harshness_0": "SELECT DISTINCT customer_id, 0 AS effect FROM rated"}
    for step in range(1, iterations + 1):
        ctes[f"quality_{step}"] = fit_effect_sql(
            "product_id", f"harshness_{step - 1}", "customer_id"
        )
        ctes[f"harshness_{step}"] = fit_effect_sql(
            "customer_id", f"quality_{step}", "product_id"
        )
    return ctes


BIAS_ADJUSTED_RATINGS = build_stored_rows_query(
    """SELECT product_id, count(*) AS total_reviews, avg(rating) AS avg_rating,
              any_value(overall + effect) AS adjusted_rating
       FROM rated JOIN quality_10 USING (product_id) GROUP BY ALL""",
    rated="""SELECT product_id, customer_id, rating, avg(rating) OVER () AS overall
             FROM stored_reviews WHERE product_id IS NOT NULL AND rating BETWEEN 1 AND 5""",
    **_rating_effect_ctes(10),
)
MONTHLY_STOCK_BALANCE = build_stored_rows_query(
    """SELECT * EXCLUDE (first_stock),
              CASE WHEN row_number() OVER ledger = 1 THEN first_stock
                   ELSE lag(closing_stock) OVER ledger END AS opening_stock
       FROM month_ends
       WINDOW ledger AS (PARTITION BY product_id, warehouse ORDER BY stock_month)""",
    readings=STOCK_READINGS,
    months="SELECT date_pk AS stock_month FROM calendar WHERE day_of_month = 1",
    month_ends="""
        SELECT product_id, warehouse, stock_month,
               CAST(coalesce(sum(quantity_change)
                   FILTER (quantity_change > 0 AND date_pk >= stock_month), 0) AS BIGINT)
                   AS units_in,
               CAST(coalesce(-sum(quantity_change)
                   FILTER (quantity_change < 0 AND date_pk >= stock_month), 0) AS BIGINT)
                   AS units_out,
               first(previous_stock ORDER BY adjustment_date, source_seq) AS first_stock,
               last(new_stock ORDER BY adjustment_date, source_seq) AS closing_stock
        FROM readings JOIN months ON date_pk <= last_day(stock_month) GROUP BY ALL""",
)

MARKETING_PERFORMANCE = build_stored_rows_query(
    """SELECT campaign_id, count(*) AS emails_sent, count(*) FILTER (opened) AS opens,
              count(*) FILTER (clicked) AS clicks, count(*) FILTER (converted) AS conversions
       FROM stored_sends GROUP BY ALL"""
)
CAMPAIGN_RETURN = build_stored_rows_query(
    """SELECT campaign_id, channel, (revenue_generated - budget) / nullif(budget, 0) AS roi,
              clicks / nullif(impressions, 0) AS click_through_rate,
              budget / nullif(conversions, 0) AS cost_per_conversion,
              count(s.source_seq) AS emails_sent,
              count(s.source_seq) FILTER (bounced IS NOT TRUE) AS delivered,
              count(*) FILTER (bounced IS NOT TRUE AND opened) / nullif(delivered, 0) AS open_rate,
              count(*) FILTER (bounced IS NOT TRUE AND unsubscribed) / nullif(delivered, 0)
                  AS unsubscribe_rate
       FROM stored_campaigns LEFT JOIN stored_sends s USING (campaign_id)
       WHERE campaign_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""
)
CAMPAIGN_AUDIENCE_SIZE = build_stored_rows_query(
    """SELECT campaign_id,
           (SELECT count(*) FROM audience WHERE campaign_id = c.campaign_id) AS audience_size,
           (SELECT count(*) FROM mailed WHERE campaign_id = c.campaign_id) AS mailed_customers,
           (SELECT count(*) FROM (FROM mailed INTERSECT FROM audience)
            WHERE campaign_id = c.campaign_id) AS mailed_in_audience
       FROM stored_campaigns c WHERE campaign_id IS NOT NULL""",
    markets="SELECT *, unnest(target_countries) AS code FROM stored_campaigns",
    audience=f"""
        SELECT DISTINCT campaign_id, customer_id
        FROM markets JOIN stored_customers ON country = {country_name_sql("code")}
        WHERE customer_id IS NOT NULL AND CAST(registration_date AS DATE) <= start_date_pk
          AND year(start_date_pk) - year(birth_date)
              - CAST(strftime(start_date_pk, '%m%d') < strftime(birth_date, '%m%d') AS INT)
              BETWEEN age_min AND age_max""",
    mailed="SELECT DISTINCT campaign_id, customer_id FROM stored_sends",
)
LAST_CLICK_ATTRIBUTION = build_stored_rows_query(
    """SELECT order_id, o.customer_id, total_amount, s.source_seq AS send_seq, campaign_id,
              click_date
       FROM stored_orders o
       LEFT JOIN (FROM stored_sends WHERE clicked) s ON s.customer_id = o.customer_id
           AND click_date BETWEEN order_date - INTERVAL 168 HOUR AND order_date
       WHERE order_date IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY click_date DESC, send_seq) = 1"""
)

_CURRENT_TICKETS = """FROM ticket_records WHERE ticket_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY ticket_id)"""
SUPPORT_RESOLUTION_TIMES = build_stored_rows_query(
    f"""SELECT category, {normalise_sql("priority")} AS priority, count(*) AS tickets,
               count(took) AS resolved_tickets, avg(took) AS avg_hours,
               quantile_cont(took, 0.5) AS median_hours, quantile_cont(took, 0.9) AS p90_hours
        FROM timed GROUP BY ALL""",
    timed=f"""SELECT *, CASE WHEN resolved_at >= created_at
                   THEN (epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9 END AS took
              {_CURRENT_TICKETS}""",
)
SUPPORT_DAILY_BACKLOG = build_stored_rows_query(
    """SELECT date_pk, count(*) FILTER (opens = date_pk) AS tickets_opened,
              count(*) FILTER (closes = date_pk) AS tickets_closed,
              count(opens) FILTER (closes IS NULL OR closes > date_pk) AS tickets_pending
       FROM calendar LEFT JOIN spans ON opens <= date_pk GROUP BY ALL""",
    spans=f"""SELECT CAST(created_at AS DATE) AS opens,
                     CASE WHEN resolved_at IS NOT NULL
                          THEN CAST(greatest(resolved_at, created_at) AS DATE) END AS closes
              {_CURRENT_TICKETS}""",
)
PAYMENT_METHOD_SUMMARY = build_stored_rows_query(
    f"""SELECT CAST(date_trunc('month', date_pk) AS DATE) AS payment_month, payment_method,
               currency, count(*) AS transaction_count,
               CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount,
               CAST(sum({cast_decimal_sql("fees")}) AS DECIMAL(22,2)) AS total_fees,
               count(*) FILTER ({normalise_sql("status")} = 'completed') / count(*) AS success_rate,
               count(*) FILTER ({normalise_sql("status")} = 'refunded') AS refund_count
        FROM latest WHERE date_pk IS NOT NULL GROUP BY ALL""",
    latest="""FROM payment_records WHERE payment_id IS NOT NULL
              QUALIFY source_seq = max(source_seq) OVER (PARTITION BY payment_id)""",
)

# Exact results used to validate the estimates and previews.
EXACT_DISTINCT_BUYERS = build_stored_rows_query(
    f"""SELECT ['month_country', 'month', 'country', 'all'][grouping(order_month, country) + 1]
                   AS level,
               order_month, country, {_TOTAL_ORDERS}, count(DISTINCT customer_id) AS buyers
        FROM dated GROUP BY CUBE (order_month, country)""",
    dated=f"""SELECT *, CAST(date_trunc('month', date_pk) AS DATE) AS order_month
              FROM {_CALENDAR_ORDERS}""",
)
SORTED_AMOUNTS = build_stored_rows_query(
    "SELECT currency, list_sort(list(total_amount)) FROM stored_orders GROUP BY ALL"
)
PAYMENTS_PER_PAYER = build_stored_rows_query(
    "SELECT payer_email, count(*) FROM payment_records WHERE payer_email <> '' GROUP BY ALL"
)
PREVIEWABLE_ROWS = build_stored_rows_query(
    """SELECT 'customers', customer_id, email FROM stored_customers
       UNION ALL SELECT 'orders', order_id, status FROM stored_orders
       UNION ALL SELECT 'products', product_id, NULL FROM stored_products
       UNION ALL SELECT 'dim_date', CAST(date_pk AS VARCHAR), day_name FROM calendar"""
)

_VIEWS = {
    "dim_customers": DIM_CUSTOMERS,
    "products_view": PRODUCTS,
    "vw_avg_ticket": GLOBAL_MEAN_ORDER,
    "vw_sales_by_customer": SALES_BY_CUSTOMER,
    "vw_sales_by_country": SALES_BY_COUNTRY,
    "vw_sales_by_date": SALES_BY_DATE,
    "vw_reviews_by_product": REVIEWS_BY_PRODUCT,
    "vw_competitors_by_product": COMPETITORS_BY_PRODUCT,
    "vw_inventory_by_product": INVENTORY_BY_PRODUCT,
    "vw_marketing_performance": MARKETING_PERFORMANCE,
}
VIEW_SHAPES = union_all(
    f"""SELECT '{view_name}' AS view_name, (SELECT count(*) FROM ({view_sql})) AS row_count,
               string_agg(column_name, ',' ORDER BY column_name) AS column_names
        FROM (DESCRIBE {view_sql})"""
    for view_name, view_sql in _VIEWS.items()
)
SETTLED_ORDERS = build_stored_rows_query(
    f"""SELECT order_id, customer_id, total_amount, currency, status AS stored_status, attempts,
               final_status,
               final_status IS NOT NULL AND final_status IS DISTINCT FROM {normalise_sql("status")}
                   AS status_outdated,
               CAST(IF(final_status = 'completed', total_amount, 0) AS DECIMAL(12,2)) AS net_amount
        FROM stored_orders JOIN settled USING (order_id)""",
    reported=f"""SELECT order_id, count(DISTINCT payment_id) AS attempts,
                        list({normalise_sql("status")}) AS states
                 FROM payment_records GROUP BY order_id""",
    settled="""SELECT *, [s FOR s IN ['refunded', 'completed', 'cancelled', 'pending', 'failed']
                          IF list_contains(states, s)][1] AS final_status
               FROM reported""",
)
ORDERS_WITH_CUSTOMER_VERSION = build_stored_rows_query(
    """SELECT order_id, o.customer_id, order_date, total_amount, version_no,
              v.source_seq AS version_seq, v.received_at AS valid_from, v.email, v.country,
              is_current
       FROM stored_orders o JOIN versions v
           ON v.customer_id = o.customer_id AND (version_no = 1 OR v.received_at <= order_date)
       QUALIFY version_no = max(version_no) OVER (PARTITION BY order_id)""",
    states="""SELECT *, to_json([full_name, email, country, language, CAST(birth_date AS VARCHAR),
                                 CAST(registration_date AS VARCHAR)]) AS state
              FROM customer_records WHERE customer_id IS NOT NULL AND email IS NOT NULL""",
    changes="""FROM states QUALIFY state IS DISTINCT FROM
                   lag(state) OVER (PARTITION BY customer_id ORDER BY source_seq)""",
    versions="""SELECT *, CAST(row_number() OVER person AS INT) AS version_no,
                       lead(source_seq) OVER person IS NULL AS is_current
                FROM changes WINDOW person AS (PARTITION BY customer_id ORDER BY source_seq)""",
)
