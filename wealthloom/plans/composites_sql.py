"""DuckDB SQL queries for the fixed-roster composite reports."""

from wealthloom.plans.common_sql import (
    ID_PAIRS,
    STANDARD_COHORT_ROWS,
    TWRS,
    WEEKDAY_RETURNS,
)
from wealthloom.plans.daily_cohorts_sql import COHORT_COLUMNS, DAILY_COHORT_REPORT_SQL
from wealthloom.plans.returns_sql import FIRST_RETURN_DATE_SQL

FIXED_ROSTER_LOAD_SQL = r"""
WITH lines AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts
    FROM fixed_roster_lines
),
quoted AS (
    SELECT file_name, line_no, unnest(parts) AS part, generate_subscripts(parts, 1) AS nth
    FROM lines
),
cells AS (
    SELECT *, CASE WHEN part LIKE '"%"' THEN replace(part[2:-2], '""', '"') ELSE part END AS cell
    FROM quoted
    WHERE nth > 1
)
SELECT
    regexp_extract(heading.cell, '^(.+) (\d+)$', 1) AS strategy,
    regexp_extract(heading.cell, '^(.+) (\d+)$', 2)::INTEGER AS risk_level,
    body.cell AS external_id,
    count(*) AS times_listed
FROM cells AS heading JOIN cells AS body USING (file_name, nth)
WHERE heading.line_no = 0 AND regexp_full_match(heading.cell, '.+ \d{1,3}')
    AND body.line_no <> 0 AND body.cell <> ''
GROUP BY 1, 2, 3
"""

ELIGIBLE_MEMBERS_SQL = f"""
SELECT strategy, risk_level, external_id
FROM ({FIXED_ROSTER_LOAD_SQL}) JOIN ({FIRST_RETURN_DATE_SQL}) USING (external_id)
WHERE first_dt <= DATE '2022-07-01'
"""

EXCLUDED_MEMBERS_SQL = f"""
WITH {ID_PAIRS}
SELECT
    strategy,
    risk_level,
    external_id,
    CASE
        WHEN first_dt IS NOT NULL THEN 'starts after cutoff'
        WHEN external_id IN (SELECT external_id FROM id_pairs) THEN 'no returns'
        ELSE 'unknown id'
    END AS reason,
    first_dt
FROM ({FIXED_ROSTER_LOAD_SQL}) LEFT JOIN ({FIRST_RETURN_DATE_SQL}) USING (external_id)
WHERE first_dt IS NULL OR first_dt > DATE '2022-07-01'
"""

ELIGIBLE_ROSTER_EXPORT_SQL = f"""
WITH {STANDARD_COHORT_ROWS},
cells AS (
    SELECT
        strategy,
        risk_level,
        external_id AS cell,
        row_number() OVER (PARTITION BY strategy, risk_level ORDER BY external_id) - 1 AS position
    FROM ({ELIGIBLE_MEMBERS_SQL}) JOIN standard_cohorts USING (strategy, risk_level)
)
SELECT position, {COHORT_COLUMNS} FROM cells GROUP BY position
"""

COMPOSITE_RETURNS_SQL = f"""
WITH {ID_PAIRS}, {TWRS}, {WEEKDAY_RETURNS}
SELECT dt, strategy, risk_level, avg(weekday_return) AS twr, count(*) AS contributors
FROM ({ELIGIBLE_MEMBERS_SQL})
JOIN id_pairs USING (external_id)
JOIN weekday_returns USING (portfolio_id)
WHERE dt BETWEEN DATE '2022-07-01' AND DATE '2023-12-31'
GROUP BY 1, 2, 3
"""

COMPOSITE_MATRIX_EXPORT_SQL = f"""
WITH {STANDARD_COHORT_ROWS}
SELECT dt, {COHORT_COLUMNS}
FROM (SELECT *, twr AS cell FROM ({COMPOSITE_RETURNS_SQL}))
JOIN standard_cohorts USING (strategy, risk_level)
GROUP BY dt
"""

COMPOSITE_REPORT_SQL = f"""
WITH sizes AS (
    SELECT strategy, risk_level, count(*) AS member_count
    FROM ({ELIGIBLE_MEMBERS_SQL})
    GROUP BY 1, 2
)
SELECT dt, risk_level, twr, member_count, strategy
FROM ({COMPOSITE_RETURNS_SQL}) JOIN sizes USING (strategy, risk_level)
"""

COMPOSITE_CONTRIBUTIONS_SQL = f"""
WITH {ID_PAIRS}, {TWRS}, {WEEKDAY_RETURNS},
days AS (SELECT *, date_trunc('month', dt)::DATE AS month FROM ({COMPOSITE_RETURNS_SQL})),
linked AS (
    SELECT
        today.*,
        coalesce(product(1 + other.twr) FILTER (other.dt < today.dt), 1) AS grown,
        product(1 + other.twr) - 1 AS composite_return
    FROM days AS today JOIN days AS other USING (strategy, risk_level, month)
    GROUP BY ALL
)
SELECT
    strategy,
    risk_level,
    month,
    portfolio_id,
    count(DISTINCT dt) AS day_count,
    sum(weekday_return / contributors * grown) AS contribution,
    max(composite_return) AS composite_return
FROM ({ELIGIBLE_MEMBERS_SQL})
JOIN id_pairs USING (external_id)
JOIN weekday_returns USING (portfolio_id)
JOIN linked USING (strategy, risk_level, dt)
GROUP BY ALL
"""

COMPOSITE_VS_BENCHMARK_SQL = f"""
WITH curves AS (
    SELECT *, product(1 + twr) OVER so_far AS composite_growth, min(dt) OVER so_far AS first_dt
    FROM ({COMPOSITE_RETURNS_SQL})
    WINDOW so_far AS (PARTITION BY strategy, risk_level ORDER BY dt)
),
compared AS (
    SELECT
        strategy,
        curves.risk_level,
        curves.dt,
        composite_growth,
        coalesce(product(1 + daily_return) FILTER (isfinite(daily_return)), 1) AS benchmark_growth
    FROM curves
    LEFT JOIN benchmark_returns AS benchmark
        ON benchmark.risk_level = curves.risk_level AND benchmark.dt BETWEEN first_dt AND curves.dt
    GROUP BY 1, 2, 3, 4
)
SELECT *, composite_growth - benchmark_growth AS excess_return FROM compared
"""

FIXED_VS_DAILY_ROSTER_GAP_SQL = f"""
WITH fixed AS (
    SELECT
        strategy,
        risk_level,
        date_trunc('month', dt)::DATE AS month,
        product(1 + twr) - 1 AS fixed_return
    FROM ({COMPOSITE_RETURNS_SQL})
    GROUP BY 1, 2, 3
),
daily AS (
    SELECT
        strategy,
        risk_level,
        date_trunc('month', dt)::DATE AS month,
        product(1 + mean_return) - 1 AS daily_roster_return
    FROM ({DAILY_COHORT_REPORT_SQL})
    GROUP BY 1, 2, 3
)
SELECT
    strategy,
    risk_level,
    month,
    fixed_return,
    daily_roster_return,
    fixed_return - daily_roster_return AS gap
FROM daily LEFT JOIN fixed USING (strategy, risk_level, month)
"""
