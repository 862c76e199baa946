"""DuckDB SQL equivalents of the `adhoc` queries."""

from carefold.integrity.checks_sql import ALL_TABLE_ROWS_SQL
from carefold.plans.views_sql import V_ANALYSE_RESULTAT

SQL_SELECT_REPORT = f"""
SELECT labo_nom, type_analyse_libelle, count(*) AS n_results,
       count(DISTINCT patient_id) AS n_patients, max(date_resultat) AS last_date
FROM ({V_ANALYSE_RESULTAT})
WHERE date_resultat >= DATE '2025-01-01'
GROUP BY ALL
"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM (SELECT DISTINCT * FROM {rows_sql})"
    for table, rows_sql in ALL_TABLE_ROWS_SQL.items()
)
