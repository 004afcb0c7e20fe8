"""DuckDB reference SQL that defines the expected results of the consulting queries in tests."""

from tallyhall.functions import expected_sql as sql

SURNAMES_FIRST_NAME = "concat(surname1, ' ', surname2, ', ', first_name)"

FEE_STATISTICS = f"""
    count(*) AS engagement_count, CAST(round(sum(fee)) AS BIGINT) AS total_fees,
    {sql.mean_pesos("fee")} AS avg_fee,
    CAST(round(min(fee)) AS BIGINT) AS min_fee, CAST(round(max(fee)) AS BIGINT) AS max_fee
"""

# Tiers and offers depend on ``staffed``, the yearly count of engagements with a professional.
TIER = "if(staffed < 30, 'CLIENTE POCO CONCURRIDO', if(staffed < 66, 'CLIENTE', 'CLIENTE PREMIUM'))"
OFFER = """
    CASE WHEN staffed < 30 THEN 'CAPTAR CLIENTE'
         WHEN staffed < 54 THEN '1 ASESORIA 20% DE DESCUENTO'
         WHEN staffed < 66 THEN '1 ASESORIA 30% DE DESCUENTO'
         WHEN staffed < 78 THEN '1 ASESORIA 40% DE DESCUENTO'
         ELSE '1 ASESORIA GRATIS' END
"""

SALARY_BANDS = """(
    FROM rate_rules
    WHERE kind = 'salary_band' AND salary_min IS NOT NULL AND salary_max IS NOT NULL
)"""

_REPORTABLE_PROFESSIONALS = f"""
    professionals
    JOIN {sql.code_lookup("profession")} USING (profession_id)
    JOIN {sql.code_lookup("district")} USING (district_id)
"""

_REQUIRED_CODE_JOINS = f"""
    JOIN {sql.code_lookup("profession")} USING (profession_id)
    JOIN {sql.code_lookup("insurer")} USING (insurer_id)
    JOIN {sql.code_lookup("contract_type")} USING (contract_type_id)
"""

_PAYROLL_PROFESSIONALS = f"professionals {_REQUIRED_CODE_JOINS}"

# The MAP literal gives the transport bonus for each contract type.
_PAY_COLUMNS = """
    coalesce(commission, 0) AS commission_rate,
    CAST(salary AS DECIMAL(28,2)) * commission_rate AS exact_commission,
    CAST(salary AS DECIMAL(28,2)) * pct * 0.01 AS exact_fee,
    coalesce(MAP {'Indefinido Jornada Completa': 150000, 'Indefinido Jornada Parcial': 120000,
                  'Plazo fijo': 60000, 'Honorarios': 50000}[contract_type], 0) AS bonus,
    CAST(round(salary + exact_commission + exact_fee + bonus) AS BIGINT) AS total_pay
"""

PAY = f"""(
    SELECT *, {_PAY_COLUMNS} FROM {_PAYROLL_PROFESSIONALS}
    LEFT JOIN {SALARY_BANDS} ON salary >= salary_min AND salary <= salary_max
)"""

_STATEMENT_COLUMNS = f"""
    tax_id, {sql.title("concat(first_name, ' ', surname1, ' ', surname2)")} AS full_name,
    profession, insurer, salary, CAST(commission_rate AS DECIMAL(5,4)) AS commission,
    CAST(round(exact_commission) AS BIGINT) AS commission_amount,
    CAST(round(exact_fee) AS BIGINT) AS fee_amount,
    CAST(bonus AS BIGINT) AS transport_bonus, total_pay
"""

RAISES = """(
    SELECT *, CAST(round(CAST(salary AS DECIMAL(28,2)) * if(fees < 1000000, 1.10, 1.15))
                   AS DECIMAL(18,2)) AS raised
    FROM professionals JOIN (
        SELECT professional_id, sum(fee) AS fees FROM engagements
        WHERE strftime(ended_at, '%Y-%m') = '2025-03' GROUP BY ALL
    ) USING (professional_id)
)"""

REPORT_DUAL_SECTOR = f"""
    WITH work AS (
        SELECT professional_id, sector_id, count(*) AS jobs, sum(fee) AS fees
        FROM engagements JOIN companies USING (company_id) GROUP BY ALL
    )
    SELECT professional_id, {SURNAMES_FIRST_NAME} AS full_name,
           bank.jobs AS banking_count, {sql.format_money("coalesce(bank.fees, 0)")} AS banking_fees,
           shop.jobs AS retail_count, {sql.format_money("coalesce(shop.fees, 0)")} AS retail_fees,
           bank.jobs + shop.jobs AS total_count,
           {sql.format_money("coalesce(bank.fees + shop.fees, bank.fees, shop.fees)")} AS total_fees
    FROM professionals
    JOIN (FROM work WHERE sector_id = 3) bank USING (professional_id)
    JOIN (FROM work WHERE sector_id = 4) shop USING (professional_id)
"""

REPORT_MONTHLY_FEES = f"""
    SELECT professional_id, {SURNAMES_FIRST_NAME} AS full_name, profession, district, {FEE_STATISTICS}
    FROM {_REPORTABLE_PROFESSIONALS} JOIN engagements USING (professional_id)
    WHERE strftime(ended_at, '%Y-%m') = '2025-04' GROUP BY ALL
"""

REPORT_FEE_SNAPSHOT = f"""
    SELECT CAST(round(fees) AS BIGINT) AS total_fees, professional_id, tax_id, salary FROM {RAISES}
"""

APPLY_SALARY_RAISE = f"""
    SELECT * EXCLUDE (raised) REPLACE (coalesce(raised, salary) AS salary)
    FROM professionals
    LEFT JOIN (SELECT professional_id, raised FROM {RAISES}) USING (professional_id)
"""

REPORT_PAYROLL = f"SELECT {_STATEMENT_COLUMNS} FROM {PAY}"

REPORT_COMPANY_TIERS = f"""
    WITH customers AS (
        SELECT company_tax_id, company_name, declared_vat, founded_at,
               count(professional_id) AS staffed
        FROM companies JOIN engagements USING (company_id) WHERE year(ended_at) = 2025 GROUP BY ALL
    )
    SELECT company_tax_id, company_name, declared_vat,
           CAST(2026 - year(founded_at) AS INTEGER) AS age_years,
           (staffed + 6) // 12 AS monthly_engagements,
           {sql.rounded_quotient(sql.cents("declared_vat") + " * monthly_engagements", "10000")}
               AS vat_refund,
           {TIER} AS tier, {OFFER} AS offer
    FROM customers
"""

LAYOUT_ENGAGEMENTS_BY_YEAR = """
    SELECT *, CAST(year(ended_at) AS INTEGER) AS end_year FROM engagements
"""

LAYOUT_ENGAGEMENTS_BY_COMPANY = """
    SELECT company_id, company_name, count(*) AS engagement_count,
           CAST(sum(fee) AS DECIMAL(28,2)) AS total_fees
    FROM companies JOIN engagements USING (company_id) GROUP BY ALL
"""

BACKFILL_MONTHLY_FEES = f"""
    SELECT {sql.month("ended_at")} AS end_month, professional_id, {FEE_STATISTICS}
    FROM {_REPORTABLE_PROFESSIONALS} JOIN engagements USING (professional_id)
    WHERE ended_at IS NOT NULL GROUP BY ALL
"""

MERGE_LATE_ENGAGEMENTS = f"""
    SELECT company_id, {sql.month("ended_at")} AS end_month, count(*) AS engagement_count,
           CAST(sum(fee) AS DECIMAL(28,2)) AS total_fees,
           CASE WHEN year(min(recorded_at)) >= 2026 THEN 'inserted'
                WHEN year(max(recorded_at)) < 2026 THEN 'unchanged'
                ELSE 'updated' END AS merge_action
    FROM engagements WHERE company_id IS NOT NULL AND ended_at IS NOT NULL GROUP BY ALL
"""

RECONCILE_MONTHLY_FEES = f"""
    SELECT {sql.month("ended_at")} AS end_month,
           CASE WHEN ended_at IS NULL THEN 'no_end'
                WHEN person.professional_id IS NULL THEN 'no_professional'
                WHEN trade.profession_id IS NULL THEN 'no_profession'
                WHEN home.district_id IS NULL THEN 'no_district'
                ELSE 'reported' END AS outcome,
           count(*) AS engagement_count, CAST(sum(fee) AS DECIMAL(28,2)) AS total_fees
    FROM engagements
    LEFT JOIN professionals person ON person.professional_id = engagements.professional_id
    LEFT JOIN {sql.code_lookup("profession")} trade ON trade.profession_id = person.profession_id
    LEFT JOIN {sql.code_lookup("district")} home ON home.district_id = person.district_id
    GROUP BY ALL
"""

PROFESSIONAL_YEAR_TOTALS = """
    SELECT professional_id, count(engagement_id) AS engagement_count, count(fee) AS fee_count,
           CAST(sum(fee) AS DECIMAL(28,2)) AS total_fees,
           sum(fee) / nullif(salary, 0) AS fees_to_salary
    FROM professionals
    LEFT JOIN (FROM engagements WHERE year(ended_at) = 2025) USING (professional_id)
    GROUP BY professional_id, salary
"""

SORT_PAYROLL_ORDER = f"""
    SELECT professional_id, profession, salary, commission, tax_id,
           row_number() OVER (
               ORDER BY profession NULLS LAST, salary DESC NULLS FIRST, commission NULLS LAST,
                        tax_id NULLS LAST, professional_id
           ) AS sort_position
    FROM {_PAYROLL_PROFESSIONALS}
"""

LIST_PAY_STATEMENTS = f"""
    SELECT DATE '2026-06-01' AS pay_month, sort_position AS statement_number, professional_id,
           {_STATEMENT_COLUMNS}
    FROM {PAY}
    JOIN (SELECT professional_id, sort_position FROM ({SORT_PAYROLL_ORDER})) USING (professional_id)
"""


def _historical_pay_sql(predicate: str) -> str:
    """Build SQL for monthly pay per professional, using the latest terms matching ``predicate``."""
    return f"""(
        SELECT *, {_PAY_COLUMNS}
        FROM (
            FROM (SELECT * REPLACE ({sql.month("pay_month")} AS pay_month) FROM pay_terms)
            WHERE {predicate}
            QUALIFY row_number() OVER (
                PARTITION BY professional_id, pay_month ORDER BY recorded_at DESC, terms_id DESC
            ) = 1
        ) {_REQUIRED_CODE_JOINS}
        LEFT JOIN (FROM rate_history WHERE kind = 'salary_band')
        ON salary BETWEEN salary_min AND salary_max
           AND valid_from <= pay_month AND pay_month < valid_to
    )"""


_PAID_AT_CLOSE = _historical_pay_sql("recorded_at < pay_month + INTERVAL 1 MONTH")

PAYROLL_BACK_PAY = f"""
    WITH compared AS (
        SELECT professional_id, pay_month,
               if(closed.terms_id IS NULL, 0, closed.total_pay) AS paid,
               if(latest.terms_id IS NULL, 0, latest.total_pay) AS owed, owed - paid AS adjustment
        FROM {_PAID_AT_CLOSE} closed
        FULL JOIN {_historical_pay_sql("true")} latest USING (professional_id, pay_month)
    )
    SELECT *, CAST(sum(coalesce(adjustment, 0)) OVER (
                  PARTITION BY professional_id ORDER BY pay_month
              ) AS BIGINT) AS balance
    FROM compared WHERE paid IS DISTINCT FROM owed
"""

PAYROLL_COST_BY_MONTH = f"""
    SELECT pay_month, profession_id, contract_type_id,
           count(*) FILTER (at_close) AS paid_headcount,
           count(*) FILTER (at_close AND total_pay IS NULL) AS paid_unpriced,
           CAST(coalesce(sum(total_pay) FILTER (at_close), 0) AS BIGINT) AS paid,
           count(*) FILTER (NOT at_close) AS owed_headcount,
           count(*) FILTER (NOT at_close AND total_pay IS NULL) AS owed_unpriced,
           CAST(coalesce(sum(total_pay) FILTER (NOT at_close), 0) AS BIGINT) AS owed,
           owed - paid AS adjustment
    FROM (
        SELECT *, true AS at_close FROM {_PAID_AT_CLOSE}
        UNION ALL SELECT *, false FROM {_historical_pay_sql("true")}
    )
    GROUP BY pay_month, profession_id, contract_type_id
"""

PAYROLL_MONTH_CHANGES = f"""
    SELECT professional_id,
           if(a.terms_id IS NULL, 'joined', if(b.terms_id IS NULL, 'left', 'stayed')) AS status,
           a.total_pay AS pay_before, b.total_pay AS pay_after,
           pay_after - pay_before AS pay_change,
           CAST(round(
               CAST(b.salary - a.salary AS DECIMAL(28,2)) * (1 + a.commission_rate + a.pct * 0.01)
           ) AS BIGINT) + 0 * pay_change AS salary_effect,
           CAST(round(CAST(b.salary AS DECIMAL(28,2)) * (b.pct - a.pct) * 0.01) AS BIGINT)
               AS band_effect,
           b.bonus - a.bonus + 0 * pay_change AS contract_effect,
           pay_change - salary_effect - band_effect - contract_effect AS other_effect
    FROM (FROM {_PAID_AT_CLOSE} WHERE pay_month = DATE '2025-12-01') a
    FULL JOIN (FROM {_PAID_AT_CLOSE} WHERE pay_month = DATE '2026-01-01') b USING (professional_id)
"""

PAYROLL_COST_SUMMARY = f"""
    SELECT if(profession_id IS NULL, 'all', if(contract_type_id IS NULL, 'profession', 'contract'))
               AS total_level,
           profession_id, contract_type_id, count(*) AS headcount,
           count(*) - count(total_pay) AS unpaid_count, CAST(sum(total_pay) AS BIGINT) AS total_pay
    FROM {PAY} GROUP BY ROLLUP (profession_id, contract_type_id)
"""

AUDIT_SALARY_BANDS = f"""
    SELECT professional_id, salary, band_count,
           if(salary IS NULL, 'no_salary', if(band_count > 1, 'overlap', 'no_band')) AS problem,
           (SELECT max(salary_max) FROM {SALARY_BANDS} WHERE salary_max < salary)
               AS nearest_max_below,
           (SELECT min(salary_min) FROM {SALARY_BANDS} WHERE salary_min > salary)
               AS nearest_min_above
    FROM (
        SELECT *, (SELECT count(*) FROM {SALARY_BANDS}
                   WHERE salary >= salary_min AND salary <= salary_max) AS band_count
        FROM professionals
    )
    WHERE band_count <> 1
"""


def _pay_without_bonus(salary_expr: str) -> str:
    pct = f"(SELECT pct FROM {SALARY_BANDS} WHERE {salary_expr} BETWEEN salary_min AND salary_max)"
    factor = f"(1 + coalesce(commission, 0) + {pct} * 0.01)"
    return f"CAST(round(CAST({salary_expr} AS DECIMAL(28,2)) * {factor}) AS BIGINT)"


RAISE_PAYROLL_IMPACT = f"""
    SELECT *, pay_after - pay_before AS pay_change
    FROM (
        SELECT professional_id, salary AS salary_before, raised AS salary_after,
               {_pay_without_bonus("salary")} AS pay_before,
               {_pay_without_bonus("raised")} AS pay_after
        FROM {RAISES}
    )
"""

COMPOUND_SALARY_RAISES = """
    WITH RECURSIVE earned AS (
        SELECT professional_id, year(ended_at) AS fee_year, if(sum(fee) < 1000000, 10, 15) AS pct
        FROM engagements WHERE month(ended_at) = 3 GROUP BY ALL
    ), history (professional_id, raise_year, raise_pct, salary_before, salary_after) AS (
        SELECT professional_id, 2022, 0, salary, salary FROM professionals
        UNION ALL
        SELECT history.professional_id, raise_year + 1, coalesce(pct, 0), salary_after,
               coalesce(CAST(round(salary_after * (100 + pct) * 0.01) AS BIGINT), salary_after)
        FROM history LEFT JOIN earned
            ON earned.professional_id = history.professional_id AND fee_year = raise_year + 1
        WHERE raise_year < 2026
    )
    SELECT * FROM history WHERE raise_year >= 2023
"""

COMPANY_TIER_CHANGES = f"""
    WITH years AS (
        SELECT company_id, report_year, count(professional_id) AS staffed
        FROM (SELECT company_id, unnest([2023, 2024, 2025]) AS report_year FROM companies)
        LEFT JOIN (SELECT *, CAST(year(ended_at) AS INTEGER) AS report_year FROM engagements)
            USING (company_id, report_year)
        GROUP BY ALL
    ), rated AS (
        SELECT *, {TIER} AS tier, if(staffed < 30, 0, if(staffed < 66, 1, 2)) AS level FROM years
    )
    SELECT company_id, report_year, (staffed + 6) // 12 AS monthly_engagements, tier,
           lag(tier) OVER by_year AS previous_tier,
           ['down', 'same', 'up'][sign(level - lag(level) OVER by_year) + 2] AS movement
    FROM rated WINDOW by_year AS (PARTITION BY company_id ORDER BY report_year)
"""

LAPSED_COMPANIES = """
    SELECT company_id, company_name,
           max(ended_at) FILTER (year(ended_at) < 2025) AS last_ended_at,
           CAST(sum(fee) FILTER (year(ended_at) < 2025) AS DECIMAL(28,2)) AS earlier_fees,
           CASE WHEN max(ended_at) IS NULL THEN 'never'
                WHEN year(max(ended_at)) < 2025 THEN 'lapsed' ELSE 'active_since' END AS status
    FROM companies
    ANTI JOIN (FROM engagements WHERE year(ended_at) = 2025) USING (company_id)
    LEFT JOIN engagements USING (company_id)
    GROUP BY ALL
"""

COMPANY_TRAILING_FEES = """
    WITH months AS (
        SELECT company_id, CAST(unnest(generate_series(
                   date_trunc('month', min(ended_at)), TIMESTAMP '2026-06-01', INTERVAL 1 MONTH
               )) AS DATE) AS report_month
        FROM engagements JOIN companies USING (company_id) GROUP BY company_id
    )
    SELECT months.company_id, report_month, count(professional_id) AS engagement_count,
           (count(professional_id) + 6) // 12 AS monthly_engagements,
           CAST(coalesce(sum(fee), 0) AS DECIMAL(28,2)) AS total_fees
    FROM months LEFT JOIN engagements
        ON engagements.company_id = months.company_id
        AND date_diff('month', ended_at, report_month) BETWEEN 0 AND 11
    GROUP BY ALL
"""

COMPANY_FEE_CONCENTRATION = """
    WITH ranked AS (
        SELECT company_id, row_number() OVER largest_first AS fee_rank,
               CAST(sum(fee) AS DECIMAL(28,2)) AS total_fees,
               sum(sum(fee)) OVER largest_first AS so_far, sum(sum(fee)) OVER () AS overall
        FROM engagements JOIN companies USING (company_id) WHERE year(ended_at) = 2025
        GROUP BY company_id HAVING sum(fee) > 0
        WINDOW largest_first AS (ORDER BY sum(fee) DESC, company_id)
    )
    SELECT company_id, fee_rank, total_fees, so_far / overall AS cumulative_share,
           CASE WHEN so_far - total_fees < 0.8 * overall THEN 'A'
                WHEN so_far - total_fees < 0.95 * overall THEN 'B' ELSE 'C' END AS account_class
    FROM ranked
"""

COMPANY_COHORT_RETENTION = """
    WITH cohorts AS (
        SELECT company_id, CAST(year(min(ended_at)) AS INTEGER) AS first_year,
               count(*) OVER (PARTITION BY year(min(ended_at))) AS cohort_size,
               max(year(max(ended_at))) OVER () AS last_year
        FROM engagements JOIN companies USING (company_id) GROUP BY company_id
    )
    SELECT first_year, CAST(each_year AS INTEGER) AS end_year,
           count(DISTINCT engagements.company_id) AS active_companies,
           CAST(sum(fee) AS DECIMAL(28,2)) AS total_fees,
           count(DISTINCT engagements.company_id) / min(cohort_size) AS retained_share
    FROM (SELECT *, unnest(generate_series(first_year, last_year)) AS each_year FROM cohorts) years
    LEFT JOIN engagements
    ON engagements.company_id = years.company_id AND year(ended_at) = each_year
    GROUP BY ALL
"""

RETAINED_WORKING_PAIRS = """
    SELECT professional_id, company_id FROM engagements WHERE year(ended_at) IN (2024, 2025)
    GROUP BY professional_id, company_id HAVING count(DISTINCT year(ended_at)) = 2
"""

CONSULTING_NETWORK_RANK = """
    WITH RECURSIVE pairs AS (
        SELECT professional_id, company_id, count(DISTINCT engagement_id) AS weight
        FROM engagements JOIN professionals USING (professional_id)
        JOIN companies USING (company_id) GROUP BY ALL
    ), both_ways (node_type, node_id, to_type, to_id, weight) AS (
        SELECT 'professional', professional_id, 'company', company_id, weight FROM pairs
        UNION ALL
        SELECT 'company', company_id, 'professional', professional_id, weight FROM pairs
    ), links AS (
        SELECT *, weight / sum(weight) OVER (PARTITION BY node_type, node_id) AS portion,
               1 / count(DISTINCT (node_type, node_id)) OVER () AS even
        FROM both_ways
    ), scores (step, node_type, node_id, score) AS (
        SELECT DISTINCT 0, node_type, node_id, even FROM links
        UNION ALL
        SELECT step + 1, to_type, to_id, 0.15 * min(even) + 0.85 * sum(score * portion)
        FROM scores JOIN links USING (node_type, node_id) WHERE step < 20
        GROUP BY step, to_type, to_id
    )
    SELECT node_type, node_id, score FROM scores WHERE step = 20
"""

TOP_PROFESSIONALS_BY_SECTOR = """
    WITH earners AS (
        SELECT sector_id, CAST(year(ended_at) AS INTEGER) AS end_year, professional_id,
               CAST(sum(fee) AS DECIMAL(28,2)) AS total_fees
        FROM engagements JOIN professionals USING (professional_id)
        JOIN companies USING (company_id)
        WHERE fee IS NOT NULL AND ended_at IS NOT NULL AND sector_id IS NOT NULL GROUP BY ALL
    )
    SELECT sector_id, end_year,
           CAST(row_number() OVER (peers ORDER BY total_fees DESC, professional_id) AS INTEGER)
               AS fee_rank,
           professional_id, total_fees,
           total_fees / nullif(sum(total_fees) OVER peers, 0) AS fee_share
    FROM earners WINDOW peers AS (PARTITION BY sector_id, end_year) QUALIFY fee_rank <= 10
"""

SECTOR_PAIR_OVERLAP = """
    WITH staff AS (
        SELECT sector_id, list(DISTINCT professional_id) AS people
        FROM engagements JOIN professionals USING (professional_id)
        JOIN companies USING (company_id) GROUP BY ALL
    )
    SELECT a.sector_id AS sector_a, b.sector_id AS sector_b,
           len(a.people) AS professionals_a, len(b.people) AS professionals_b,
           len(list_intersect(a.people, b.people)) AS shared_professionals,
           shared_professionals / list_unique(a.people || b.people) AS jaccard
    FROM staff a JOIN staff b ON a.sector_id < b.sector_id
    WHERE list_has_any(a.people, b.people)
"""
