"""The silver and gold tables written as DuckDB SQL over the four raw tables.

These statements restate what the Spark builds compute, independently of
them, so that tests can compare the two engines on the same files.  Each is
a ``SELECT`` over views named ``orders_raw``, ``products_raw``, ``users_raw``
and ``country_aliases``; :func:`with_lake_views` prefixes a query with every
table of the lake as a common table expression.
"""

from __future__ import annotations

# Typed order lines: the raw columns plus their parsed values, before validation.
TYPED_ORDER_LINES_SQL = r"""
SELECT o.*,
  CASE WHEN regexp_full_match(o.productid, ' *[+-]?[0-9]+ *')
       THEN TRY_CAST(trim(o.productid) AS INTEGER) END AS product_id,
  CASE WHEN regexp_full_match(o.quantity, ' *[+-]?[0-9]+ *')
       THEN TRY_CAST(trim(o.quantity) AS INTEGER) END AS quantity_value,
  CASE WHEN regexp_full_match(o.unitprice, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *')
       THEN TRY_CAST(trim(o.unitprice) AS DOUBLE) END AS unit_price,
  CASE WHEN regexp_full_match(o.customerid, ' *[+-]?[0-9]+ *')
       THEN TRY_CAST(trim(o.customerid) AS INTEGER) END AS customer_id,
  CASE WHEN o.invoicedate LIKE '%/%' THEN
         CASE WHEN regexp_full_match(o.invoicedate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(o.invoicedate, '%d/%m/%Y') AS DATE) END
       ELSE
         CASE WHEN regexp_full_match(substr(o.invoicedate, 1, 10), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(substr(o.invoicedate, 1, 10) AS DATE) END
  END AS invoice_date,
  COALESCE(a.country_code, 'UNKNOWN') AS country_code
FROM orders_raw o
LEFT JOIN country_aliases a
  ON upper(trim(o.country, ' ' || chr(9) || chr(13) || chr(10))) = a.alias
"""

# Typed lines that pass every validation rule, repeats kept.
VALID_ORDER_LINES_SQL = r"""
SELECT invoiceno, product_id, quantity_value AS quantity, unit_price,
       quantity_value * unit_price AS line_amount, customer_id, country_code AS country,
       (quantity_value < 0 OR starts_with(invoiceno, 'C')) AS is_return, invoice_date, ingestion_date
FROM typed_order_lines
WHERE ingestion_date IS NOT NULL AND quantity_value IS NOT NULL AND unit_price IS NOT NULL
  AND unit_price <> 0 AND invoice_date IS NOT NULL AND NOT (unit_price < 0 AND quantity_value > 0)
"""

SILVER_ORDERS_SQL = r"""
SELECT DISTINCT invoiceno, product_id, quantity, unit_price, line_amount, customer_id, country,
       is_return, invoice_date
FROM valid_order_lines
"""

SILVER_PRODUCTS_SQL = r"""
SELECT DISTINCT CAST(id AS INTEGER) AS product_id, title, category, COALESCE(brand, 'UNKNOWN') AS brand,
       price AS catalog_price,
       CAST(round(CAST(price * (1 - discountPercentage / 100) AS DECIMAL(38,12)), 2) AS DOUBLE) AS discounted_price,
       stock, dimensions.width AS width, dimensions.height AS height, dimensions.depth AS depth
FROM products_raw
"""

SILVER_USERS_SQL = r"""
SELECT DISTINCT CAST(id AS INTEGER) AS customer_id, firstname, lastname, email, address.city AS city,
       address.country AS country, company.name AS company_name
FROM users_raw
"""

DIM_DATE_SQL = r"""
SELECT CAST(strftime(invoice_date, '%Y%m%d') AS INTEGER) AS date_id, invoice_date AS full_date,
       CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       monthname(invoice_date) AS month_name, CAST(day(invoice_date) AS INTEGER) AS day,
       CAST(quarter(invoice_date) AS INTEGER) AS quarter
FROM (SELECT DISTINCT invoice_date FROM silver_orders WHERE invoice_date IS NOT NULL)
"""

DIM_PRODUCT_SQL = r"""
SELECT DISTINCT product_id, title, category, brand, catalog_price, discounted_price FROM silver_products
UNION ALL
SELECT -1, 'Produit inconnu', 'UNKNOWN', 'UNKNOWN', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
"""

DIM_CUSTOMER_SQL = r"""
SELECT DISTINCT * FROM silver_users
UNION ALL
SELECT -1, 'Client', 'Inconnu', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN'
"""

RESOLVED_SILVER_SQL = r"""
SELECT s.invoiceno, CAST(strftime(s.invoice_date, '%Y%m%d') AS INTEGER) AS date_id,
       CASE WHEN s.product_id IN (SELECT product_id FROM dim_product WHERE product_id <> -1)
            THEN s.product_id ELSE -1 END AS product_id,
       CASE WHEN s.customer_id IN (SELECT customer_id FROM dim_customer WHERE customer_id <> -1)
            THEN s.customer_id ELSE -1 END AS customer_id,
       s.country, s.quantity, s.unit_price, s.line_amount, s.is_return
FROM silver_orders s
"""

FACT_SALES_SQL = "SELECT DISTINCT * FROM fact_sales_all_lines"

# Raw lines the validation drops, with the first rule each breaks.
REJECTED_ORDER_LINES_SQL = r"""
SELECT * FROM (
  SELECT invoiceno, productid, quantity, invoicedate, unitprice, customerid, country, ingestion_date,
    CASE WHEN ingestion_date IS NULL THEN 'no_batch'
         WHEN quantity_value IS NULL THEN 'bad_quantity'
         WHEN unit_price IS NULL OR unit_price = 0 THEN 'bad_price'
         WHEN invoice_date IS NULL THEN 'bad_date'
         WHEN unit_price < 0 AND quantity_value > 0 THEN 'negative_price' END AS reason
  FROM typed_order_lines)
WHERE reason IS NOT NULL
"""

# Every table of the lake, in dependency order.
LAKE_VIEWS = {
    "typed_order_lines": TYPED_ORDER_LINES_SQL,
    "valid_order_lines": VALID_ORDER_LINES_SQL,
    "silver_orders": SILVER_ORDERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_users": SILVER_USERS_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "fact_sales_all_lines": RESOLVED_SILVER_SQL,
    "fact_sales": FACT_SALES_SQL,
    "rejected_order_lines": REJECTED_ORDER_LINES_SQL,
}


def with_lake_views(query: str, orders_source: str | None = None, prelude: dict[str, str] | None = None) -> str:
    """Prefix ``query`` with every lake table as a common table expression.

    ``orders_source`` names a relation to build the lake from instead of
    ``orders_raw``; ``prelude`` adds expressions placed before the lake's own.
    """
    views = dict(prelude or {})
    for name, body in LAKE_VIEWS.items():
        if name == "typed_order_lines" and orders_source:
            body = body.replace("FROM orders_raw o", f"FROM {orders_source} o")
        views[name] = body
    ctes = ",\n".join(f"{name} AS ({body.strip()})" for name, body in views.items())
    query = query.strip()
    if query[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{query[5:]}"
    return f"WITH {ctes}\n{query}"


def view_query(name: str) -> str:
    """A self-contained query returning one lake table."""
    return with_lake_views(f"SELECT * FROM {name}")


def table_counts_sql(names: list[str]) -> str:
    """``(table_name, row_count)`` of the named lake tables."""
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM {n}" for n in names)
