"""SQL text fragments for writing the reports' definitions as plain SQL.

The SQL definitions kept beside the jobs state what each report returns in
a second engine (DuckDB), as an independent check of the DataFrame plans.
DuckDB divides decimals in floating point, so ratios here are rounded with
exact integer arithmetic instead.
"""

from __future__ import annotations

from paylens import policy as P


def wide(expr: str, scale: int) -> str:
    """Cast to DECIMAL(38, scale) so products keep full precision."""
    return f"CAST({expr} AS DECIMAL(38,{scale}))"


def round_product(a: str, a_scale: int, b: str, b_scale: int, scale: int, precision: int) -> str:
    return f"CAST(round({wide(a, a_scale)} * {wide(b, b_scale)}, {scale}) AS DECIMAL({precision},{scale}))"


def ratio(num: str, num_scale: int, den: str, den_scale: int, scale: int, precision: int) -> str:
    """round(num / den, scale) half away from zero, exactly; NULL for a zero or NULL den."""
    a = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * CAST({10 ** (scale + den_scale)} AS HUGEINT))"
    b = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * CAST({10 ** num_scale} AS HUGEINT))"
    r = f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"
    unit = f"CAST({10 ** -scale:.{scale}f} AS DECIMAL({scale + 1},{scale}))" if scale else "1"
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST(CAST({r} AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{scale})) END")


def huf_factor(currency: str) -> str:
    branches = " ".join(f"WHEN {currency} = '{code}' THEN {rate}" for code, rate in P.HUF_RATES.items())
    return f"CAST(CASE {branches} ELSE 1 END AS DECIMAL(10,4))"


def corridor(send: str, receive: str) -> str:
    return f"({send} || '{P.CORRIDOR_ARROW}' || {receive})"


def title_case(col: str) -> str:
    runs = rf"regexp_extract_all({col}, '([\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+)')"
    fix = r"lambda x: CASE WHEN regexp_full_match(x, '[\p{L}\p{N}]+') THEN upper(x[1]) || lower(x[2:]) ELSE x END"
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform({runs}, {fix}), '') END"


def month_start(ts: str) -> str:
    return f"CAST(date_trunc('month', {ts}) AS DATE)"


def year_month(d: str) -> str:
    return f"strftime({d}, '%Y-%m')"


# Staging CTEs shared by the definitions of later reports.
CLEAN_TRANSACTIONS_CTE = f"""
SELECT transaction_id, client_id, CAST(transaction_date AS DATE) AS transaction_date,
       CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       {month_start('transaction_date')} AS month_start,
       send_currency, receive_currency, {corridor('send_currency', 'receive_currency')} AS corridor,
       send_amount, receive_amount, fx_rate_applied, processing_fee_pct, status,
       {round_product('send_amount', 2, 'processing_fee_pct', 6, 2, 18)} AS fee_revenue,
       {round_product('send_amount', 2, 'fx_rate_applied', 6, 2, 18)} AS gross_receive_amount
FROM payments WHERE status = 'completed'"""

CLEAN_CLIENTS_CTE = f"""
SELECT client_id, {title_case('company_name')} AS company_name, country, segment, onboarded_date,
       CAST(DATE '{P.REPORT_AS_OF.isoformat()}' - onboarded_date AS INTEGER) AS days_as_client
FROM client_accounts"""

CLEAN_TARGETS_CTE = """
SELECT CAST(strptime(month, '%Y-%m') AS DATE) AS month_start,
       CAST(revenue_target_huf AS DECIMAL(20,2)) AS revenue_target_huf
FROM revenue_targets"""

CLEAN_FEE_SCHEDULE_CTE = """
SELECT corridor, CAST(target_markup_pct AS DECIMAL(7,6)) AS target_markup_pct,
       CAST(min_markup_pct AS DECIMAL(7,6)) AS min_markup_pct,
       CAST(max_markup_pct AS DECIMAL(7,6)) AS max_markup_pct
FROM fee_schedule"""

_MARKUP = f"({wide('t.send_amount', 2)} * {wide('f.target_markup_pct', 6)})"

ENRICHED_CTE = f"""
WITH t AS ({CLEAN_TRANSACTIONS_CTE}),
     c AS ({CLEAN_CLIENTS_CTE}),
     f AS ({CLEAN_FEE_SCHEDULE_CTE})
SELECT t.transaction_id, t.transaction_date, t.year, t.month, t.month_start, t.client_id,
       c.company_name, c.country, c.segment, t.send_currency, t.receive_currency, t.corridor,
       t.send_amount, t.receive_amount, t.fx_rate_applied, t.processing_fee_pct, t.fee_revenue,
       {round_product('t.processing_fee_pct', 6, '100', 0, 4, 9)} AS fx_margin_pct,
       CAST(round({_MARKUP}, 2) AS DECIMAL(18,2)) AS fx_revenue,
       CAST(round({wide('t.fee_revenue', 2)} + {_MARKUP}, 2) AS DECIMAL(18,2)) AS total_revenue,
       CAST(round(({wide('t.fee_revenue', 2)} + {_MARKUP}) * {huf_factor('t.send_currency')}, 2) AS DECIMAL(28,2))
           AS total_revenue_huf,
       f.target_markup_pct, f.min_markup_pct, f.max_markup_pct,
       CASE WHEN t.processing_fee_pct >= f.target_markup_pct THEN '{P.MARGIN_ABOVE}'
            WHEN t.processing_fee_pct >= f.min_markup_pct THEN '{P.MARGIN_WITHIN}'
            ELSE '{P.MARGIN_BELOW}' END AS margin_status
FROM t LEFT JOIN c ON t.client_id = c.client_id LEFT JOIN f ON t.corridor = f.corridor"""
