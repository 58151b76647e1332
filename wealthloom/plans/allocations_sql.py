"""DuckDB reference SQL for the allocation reports, based on a shared recursive tree traversal."""

from wealthloom.plans.common_sql import PORTFOLIO_COHORTS
from wealthloom.plans.lookups_sql import RESOLVE_PORTFOLIO_IDS_SQL
from wealthloom.plans.returns_sql import INVESTED_RETURNS_EXTRACT_SQL

_REPORTS = """
reports AS (
    SELECT portfolio_id, snapshot_dt, CASE WHEN json_valid(payload) THEN payload END::JSON AS report
    FROM (SELECT DISTINCT * FROM allocation_records)
)"""

_NODES = f"""RECURSIVE {_REPORTS},
walk AS (
    SELECT portfolio_id, snapshot_dt, []::INTEGER[] AS steps, report -> '$.resultLine' AS node
    FROM reports
    WHERE json_type(report, '$.resultLine') = 'OBJECT'
    UNION ALL
    SELECT portfolio_id, snapshot_dt, list_append(steps, nth::INTEGER - 1), line
    FROM (
        SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS nth
        FROM (SELECT * EXCLUDE (node), json_extract(node, '$.subLines[*]') AS lines FROM walk)
    )
),
nodes AS (
    SELECT *, CASE WHEN isfinite(number) THEN number END AS value
    FROM (
        SELECT
            *,
            len(steps)::INTEGER AS depth,
            coalesce(array_to_string(steps, '/'), '') AS node_path,
            node ->> '$.name' AS name,
            try_cast(node ->> '$.values[0].rawValue' AS DOUBLE) AS number
        FROM walk
    )
)"""

_CLASS_TOTALS = """
class_totals AS (
    SELECT portfolio_id, snapshot_dt, name AS class_name, sum(value) AS value
    FROM nodes
    WHERE depth = 1 AND name IS NOT NULL AND nodes.value IS NOT NULL
    GROUP BY 1, 2, 3
)"""

ALLOCATION_TOP_LEVEL_SQL = f"""
WITH {_NODES}
SELECT portfolio_id, snapshot_dt, steps[1] AS position, name AS class_name, value
FROM nodes
WHERE depth = 1
"""

ALLOCATION_NODES_SQL = f"""
WITH {_NODES},
numbers AS (
    SELECT
        portfolio_id,
        snapshot_dt,
        node_path,
        generate_subscripts(items, 1)::INTEGER - 1 AS value_index,
        try_cast(unnest(items) ->> '$.rawValue' AS DOUBLE) AS item
    FROM (SELECT *, json_extract(node, '$.values[*]') AS items FROM nodes)
)
SELECT
    portfolio_id,
    snapshot_dt,
    node_path,
    depth,
    name,
    value_index,
    CASE WHEN isfinite(item) THEN item END AS value
FROM nodes LEFT JOIN numbers USING (portfolio_id, snapshot_dt, node_path)
WHERE depth <= 3
"""

MONEY_MARKET_VALUE_SQL = f"""
WITH {_NODES}
SELECT
    portfolio_id,
    snapshot_dt,
    first(value ORDER BY steps) FILTER (name = 'Money Market') AS money_market_value,
    max(name) FILTER (steps = [3]) AS fourth_name,
    max(value) FILTER (steps = [3]) AS fourth_value
FROM reports LEFT JOIN (SELECT * FROM nodes WHERE depth = 1) USING (portfolio_id, snapshot_dt)
GROUP BY 1, 2
"""

ALLOCATION_PROFILE_SQL = f"""
WITH {_REPORTS}
SELECT
    portfolio_id,
    snapshot_dt,
    CASE WHEN json_type(report) = 'OBJECT' THEN json_keys(report) END AS payload_keys,
    CASE WHEN json_type(report, '$.resultLine') = 'OBJECT'
        THEN json_keys(report, '$.resultLine') END AS root_keys,
    CASE WHEN json_type(report, '$.headers') = 'ARRAY'
        THEN json_extract_string(report, '$.headers[*]') END AS headers,
    CASE WHEN json_type(report, '$.resultLine.subLines') = 'ARRAY'
        THEN json_array_length(report, '$.resultLine.subLines')::INTEGER END AS class_count
FROM reports
"""

ALLOCATION_SUM_CHECK_SQL = f"""
WITH {_NODES},
totals AS (
    SELECT portfolio_id, snapshot_dt, steps[1:depth - 1] AS steps, sum(value) AS children_total
    FROM nodes
    WHERE depth BETWEEN 1 AND 3
    GROUP BY 1, 2, 3
    HAVING count(value) = count(*)
)
SELECT portfolio_id, snapshot_dt, node_path, name, value, children_total
FROM nodes JOIN totals USING (portfolio_id, snapshot_dt, steps)
WHERE abs(value - children_total) > 0.005
"""

ALLOCATION_CHANGES_SQL = f"""
WITH {_NODES},
pairs AS (
    SELECT portfolio_id, snapshot_dt, lag(snapshot_dt) OVER history AS previous_dt
    FROM nodes
    WHERE depth = 0
    WINDOW history AS (PARTITION BY portfolio_id ORDER BY snapshot_dt)
    QUALIFY previous_dt IS NOT NULL
),
instruments AS (
    SELECT portfolio_id, snapshot_dt AS held_dt, name AS instrument, sum(value) AS worth
    FROM nodes
    WHERE depth = 3 AND name IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    portfolio_id,
    snapshot_dt,
    instrument,
    previous_dt,
    CASE WHEN count(*) = 2 THEN 'held' WHEN max(held_dt) = snapshot_dt THEN 'opened' ELSE 'closed'
        END AS status,
    max(worth) FILTER (held_dt = previous_dt) AS previous_value,
    max(worth) FILTER (held_dt = snapshot_dt) AS value
FROM pairs JOIN instruments USING (portfolio_id)
WHERE held_dt IN (previous_dt, snapshot_dt)
GROUP BY 1, 2, 3, 4
"""

ALLOCATION_LOOK_THROUGH_SQL = f"""
WITH {_NODES}
SELECT
    snapshot_dt,
    name AS holding,
    sum(value) AS total_value,
    count(DISTINCT portfolio_id) AS portfolio_count,
    max(depth) AS max_depth
FROM nodes
WHERE depth > 0 AND name IS NOT NULL AND len(json_extract(node, '$.subLines[*]')) = 0
GROUP BY 1, 2
"""

COHORT_ALLOCATION_MIX_SQL = f"""
WITH {_NODES}, {_CLASS_TOTALS}, {PORTFOLIO_COHORTS},
mix AS (
    SELECT
        snapshot_dt,
        strategy,
        risk_level,
        class_name,
        sum(value) AS total_value,
        count(*) AS portfolio_count
    FROM class_totals JOIN portfolio_cohorts USING (portfolio_id)
    GROUP BY 1, 2, 3, 4
)
SELECT
    *,
    CASE WHEN sum(total_value) OVER whole > 0
        THEN total_value / sum(total_value) OVER whole END AS share
FROM mix
WINDOW whole AS (PARTITION BY snapshot_dt, strategy, risk_level)
"""

ALLOCATION_DRIFT_FROM_MODEL_SQL = f"""
WITH {_NODES}, {_CLASS_TOTALS}, {PORTFOLIO_COHORTS},
weights AS (
    SELECT portfolio_id AS holder, snapshot_dt, class_name, value / sum(value) OVER whole AS weight
    FROM class_totals
    WINDOW whole AS (PARTITION BY portfolio_id, snapshot_dt)
    QUALIFY sum(value) OVER whole > 0
),
models AS (
    SELECT label, portfolio_id AS model_portfolio_id
    FROM ({RESOLVE_PORTFOLIO_IDS_SQL})
    WHERE list_name = 'model'
),
sides AS (
    SELECT *, unnest([portfolio_id, model_portfolio_id]) AS holder, unnest([1, -1]) AS side
    FROM portfolio_cohorts JOIN models ON label = strategy || ' ' || risk_level
),
differences AS (
    SELECT
        portfolio_id,
        strategy,
        risk_level,
        snapshot_dt,
        model_portfolio_id,
        abs(sum(side * weight)) AS difference,
        bool_or(side = 1) AS in_own,
        bool_or(side = -1) AS in_model
    FROM sides JOIN weights USING (holder)
    GROUP BY 1, 2, 3, 4, 5, class_name
)
SELECT
    portfolio_id,
    strategy,
    risk_level,
    snapshot_dt,
    model_portfolio_id,
    sum(difference) / 2 AS drift
FROM differences
GROUP BY 1, 2, 3, 4, 5
HAVING bool_or(in_own) AND bool_or(in_model)
"""

INVESTED_RETURNS_WITH_MONEY_MARKET_SQL = f"""
WITH {_NODES},
parked AS (
    SELECT
        portfolio_id,
        snapshot_dt,
        first(value ORDER BY steps) FILTER (depth = 1 AND name = 'Money Market') AS amount
    FROM nodes
    GROUP BY 1, 2
),
days AS (SELECT DISTINCT portfolio_id, dt, twr, nav FROM ({INVESTED_RETURNS_EXTRACT_SQL}))
SELECT days.*, snapshot_dt, amount AS money_market_value
FROM days ASOF LEFT JOIN parked ON days.portfolio_id = parked.portfolio_id AND dt >= snapshot_dt
"""
