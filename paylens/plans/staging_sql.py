"""SQL definitions of the staging models (DuckDB dialect), used to cross-check them."""

from paylens.functions import sqltext as S

CLEAN_TRANSACTIONS_SQL = S.CLEAN_TRANSACTIONS_CTE
CLEAN_CLIENTS_SQL = S.CLEAN_CLIENTS_CTE
CLEAN_TARGETS_SQL = S.CLEAN_TARGETS_CTE
CLEAN_FEE_SCHEDULE_SQL = S.CLEAN_FEE_SCHEDULE_CTE
FEE_BAND_SQL = """
SELECT corridor, CAST(target_markup_pct AS DECIMAL(7,6)) AS target_markup_pct,
       CAST(CAST(target_markup_pct AS DECIMAL(7,6)) - 0.005 AS DECIMAL(7,6)) AS min_markup_pct,
       CAST(CAST(target_markup_pct AS DECIMAL(7,6)) + 0.005 AS DECIMAL(7,6)) AS max_markup_pct
FROM fee_schedule"""
