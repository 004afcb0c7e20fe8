"""DuckDB reference SQL that defines the expected results of the rental queries in tests."""

from tallyhall.functions import expected_sql as sql

FULL_NAME = "concat(first_name, ' ', surname1, ' ', surname2)"

INCOME_BAND = """
    CASE WHEN income IS NULL OR income < 200000 THEN 'TRAMO 4'
         WHEN income <= 399999 THEN 'TRAMO 3'
         WHEN income < 400000 THEN 'TRAMO 4'
         WHEN income <= 500000 THEN 'TRAMO 2'
         ELSE 'TRAMO 1' END
"""

# Display names for job categories, branches and property types.
CATEGORY = """
    coalesce(MAP {1: 'Gerente', 2: 'Supervisor', 3: 'Ejecutivo de Arriendo', 4: 'Auxiliar'}
             [category_id], 'Otra Categoría')
"""
BRANCH = """
    coalesce(MAP {10: 'Sucursal Las Condes', 20: 'Sucursal Santiago Centro',
                  30: 'Sucursal Providencia', 40: 'Sucursal Vitacura'}[branch_id], 'Otra Sucursal')
"""
PROPERTY_TYPE = """
    coalesce(MAP {'A': 'CASA', 'B': 'DEPARTAMENTO', 'C': 'LOCAL', 'D': 'PARCELA SIN CASA',
                  'E': 'PARCELA CON CASA'}[type_code], 'OTRO TIPO')
"""

_PRICE_CLASS = "if(per_m2 > 10000, 'Alto', if(per_m2 >= 5000, 'Medio', 'Económico'))"

REPORT_CLIENT_INCOME = f"""
    SELECT {sql.tax_id("tax_id", "check_digit")} AS tax_id,
           {sql.title(FULL_NAME)} AS full_name,
           {sql.title("nullif(address, '')")} AS address,
           {sql.format_money("income")} AS income,
           {sql.format_phone("mobile")} AS mobile,
           {INCOME_BAND} AS income_band
    FROM rental_clients
    WHERE mobile IS NOT NULL AND income >= 100000 AND income <= 600000
"""

REPORT_BRANCH_SALARIES = f"""
    WITH peers AS (
        SELECT category_id, branch_id, count(branch_id) AS employee_count,
               {sql.mean_pesos("salary")} AS mean
        FROM employees GROUP BY ALL HAVING sum(salary - 850000) >= 0
    )
    SELECT category_id, {CATEGORY} AS category, employee_count, {BRANCH} AS branch,
           {sql.format_money("mean")} AS avg_salary
    FROM peers
"""

REPORT_PROPERTY_RENTS = f"""
    WITH types AS (
        SELECT type_code, count(type_code) AS property_count, favg(rent / area) AS per_m2,
               {sql.mean_pesos("rent")} AS mean_rent, {sql.mean_pesos("area * 100")} AS mean_area
        FROM rental_properties GROUP BY type_code
    )
    SELECT type_code, {PROPERTY_TYPE} AS property_type, property_count,
           {sql.format_money("mean_rent")} AS avg_rent, {sql.format_hundredths("mean_area")} AS avg_area,
           {sql.format_money("per_m2")} AS rent_per_m2, {_PRICE_CLASS} AS price_class
    FROM types WHERE per_m2 > 1000
"""

INCOME_BAND_SUMMARY = f"""
    SELECT {INCOME_BAND} AS income_band, count(*) AS registrations,
           count(DISTINCT tax_id) AS people,
           count(DISTINCT tax_id) FILTER (mobile IS NOT NULL) AS reachable_people,
           avg(income) AS mean_income, median(CAST(income AS DOUBLE)) AS median_income
    FROM rental_clients GROUP BY 1
"""

SORT_CLIENTS_SPANISH = f"""
    SELECT tax_id, full_name,
           rank() OVER (ORDER BY icu_sort_key(full_name, 'es')) AS spanish_position,
           rank() OVER (ORDER BY full_name) AS binary_position
    FROM (SELECT tax_id, {FULL_NAME} AS full_name FROM rental_clients)
"""

CLIENT_CONTACT_CLUSTERS = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT one.tax_id, other.tax_id AS neighbour
        FROM rental_clients one JOIN rental_clients other USING (mobile)
        WHERE mobile <> 111111111
    ), reach (tax_id, reached) AS (
        SELECT DISTINCT tax_id, tax_id FROM rental_clients
        UNION
        SELECT reach.tax_id, neighbour FROM reach JOIN links ON links.tax_id = reached
    )
    SELECT tax_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY tax_id
"""

EMPLOYEE_PAY_POSITION = """
    SELECT *, salary / nullif(peer_median, 0) AS pay_ratio
    FROM (
        SELECT employee_id, category_id, branch_id, salary, avg(salary) OVER peers AS peer_mean,
               median(CAST(salary AS DOUBLE)) OVER peers AS peer_median
        FROM employees WINDOW peers AS (PARTITION BY category_id, branch_id)
    )
"""

PROPERTY_PRICE_POSITION = f"""
    WITH priced AS (
        SELECT property_id, type_code,
               {sql.rounded_quotient(sql.cents("rent") + " * 100", sql.cents("area"))} * 0.01 AS per_m2
        FROM rental_properties WHERE rent IS NOT NULL AND area > 0
    )
    SELECT property_id, type_code, CAST(per_m2 AS DECIMAL(28,2)) AS rent_per_m2,
           {_PRICE_CLASS} AS price_class, avg(per_m2) OVER alike AS type_mean,
           (rank() OVER (alike ORDER BY per_m2) - 1) / count(*) OVER alike AS cheaper_share
    FROM priced WINDOW alike AS (PARTITION BY type_code)
"""

AFFORDABLE_PROPERTY_COUNTS = """
    WITH budgets AS (SELECT DISTINCT income FROM rental_clients WHERE income > 0),
    answers AS (
        SELECT income, count(property_id) AS affordable_count,
               arg_min(property_id, (-area, rent, property_id)) FILTER (area > 0)
                   AS largest_property_id,
               max(area) FILTER (area > 0) AS largest_area
        FROM budgets
        LEFT JOIN (FROM rental_properties WHERE rent > 0) ON rent + rent <= income
        GROUP BY income
    )
    SELECT DISTINCT tax_id, answers.* FROM rental_clients JOIN answers USING (income)
"""
