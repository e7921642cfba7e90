"""Reference SQL (DuckDB dialect) for the per-user metrics and its steps.

Written independently of the DataFrame plans, over the raw extracts
registered as views ``lk_onboarding``, ``dim_users`` and
``bt_users_transactions``; the test suite compares each plan with it.
"""


def parse_date_sql(col: str) -> str:
    """DuckDB expression: the date in the first 10 characters, else NULL."""
    head = f"substr({col}, 1, 10)"
    return (f"CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END")


ONBOARDING_TYPED_CTE = f"""
ob_typed AS (
  SELECT user_id,
         {parse_date_sql('first_login_dt')} AS first_login_dt,
         {parse_date_sql('activacion_dt')} AS activacion_dt,
         {parse_date_sql('setup_dt')} AS setup_dt,
         {parse_date_sql('habito_dt')} AS habito_dt,
         activacion, setup, "return"
  FROM lk_onboarding
  WHERE user_id IS NOT NULL
),
ob AS (
  SELECT user_id, first_login_dt, activacion_dt, setup_dt, habito_dt, activacion, setup, "return"
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id
      ORDER BY first_login_dt NULLS LAST, activacion NULLS LAST, setup NULLS LAST,
               "return" NULLS LAST, activacion_dt NULLS LAST, setup_dt NULLS LAST,
               habito_dt NULLS LAST) AS rn
    FROM ob_typed)
  WHERE rn = 1
)"""

TRANSACTIONS_TYPED_CTE = f"""
tx AS (
  SELECT user_id, {parse_date_sql('transaction_dt')} AS transaction_dt, segment, type, loaded_at
  FROM bt_users_transactions
)"""

ARM_SQL = ("CASE WHEN CAST(('0x' || substr(md5('ab:' || {uid}), 1, 8)) AS BIGINT) % 10000 < 500 "
           "THEN 'control' ELSE 'treatment' END")


def metrics_ctes(tx_source: str = "tx", window_end: int = 30) -> str:
    """CTEs ending in ``metrics`` (plus ``cohort``, ``win``) over a transaction CTE."""
    return f"""
votes AS (
  SELECT user_id, segment, count(*) AS n FROM {tx_source}
  WHERE user_id IS NOT NULL GROUP BY user_id, segment
),
seg AS (
  SELECT user_id, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, segment ASC NULLS LAST) AS rn
    FROM votes) WHERE rn = 1
),
cohort AS (
  SELECT ob.*, seg.segment, {ARM_SQL.format(uid='ob.user_id')} AS ab_group
  FROM ob JOIN seg ON ob.user_id = seg.user_id
  WHERE seg.segment IS NOT NULL
),
win AS (
  SELECT c.user_id, t.transaction_dt, t.type, t.segment, c.segment AS user_segment,
         c.ab_group, CAST(t.transaction_dt - c.first_login_dt AS INTEGER) AS diff_days
  FROM {tx_source} t JOIN cohort c ON t.user_id = c.user_id
  WHERE t.transaction_dt - c.first_login_dt BETWEEN 0 AND {window_end}
),
habit AS (
  SELECT user_id,
         CASE WHEN max(user_segment) = 1 AND count(DISTINCT transaction_dt) >= 5 THEN 1
              WHEN max(user_segment) = 2 AND count(*) FILTER (WHERE type IN (8, 9)) >= 5 THEN 1
              ELSE 0 END AS habito_calc
  FROM win GROUP BY user_id
),
metrics AS (
  SELECT c.user_id, c.segment, c.ab_group,
         CASE WHEN c."return" = 0 THEN 1 ELSE 0 END AS "drop",
         c.activacion, c.setup, COALESCE(h.habito_calc, 0) AS habito_calc
  FROM cohort c LEFT JOIN habit h ON c.user_id = h.user_id
)"""


BASE = f"WITH {ONBOARDING_TYPED_CTE},{TRANSACTIONS_TYPED_CTE},{metrics_ctes()}"

USER_METRICS_SQL = BASE + "\nSELECT * FROM metrics"

ONBOARDING_DEDUP_SQL = f"WITH {ONBOARDING_TYPED_CTE}\nSELECT * FROM ob"

SEGMENT_VOTES_SQL = """
SELECT user_id, segment, count(*) AS segment_count
FROM bt_users_transactions GROUP BY user_id, segment"""

RESOLVED_SEGMENTS_SQL = """
SELECT user_id, segment FROM (
  SELECT user_id, segment, row_number() OVER (
    PARTITION BY user_id ORDER BY n DESC, segment ASC NULLS LAST) AS rn
  FROM (SELECT user_id, segment, count(*) AS n FROM bt_users_transactions
        WHERE user_id IS NOT NULL GROUP BY user_id, segment))
WHERE rn = 1"""

AB_ASSIGNMENT_SQL = f"""
SELECT user_id, {ARM_SQL.format(uid='user_id')} AS ab_group
FROM (SELECT DISTINCT user_id FROM lk_onboarding WHERE user_id IS NOT NULL)"""

HABIT_WINDOW_TRANSACTIONS_SQL = BASE + """
SELECT user_id, transaction_dt, type, segment, user_segment, ab_group, diff_days FROM win"""

HABIT_ACTIVE_DAYS_SQL = BASE + """
SELECT user_id, ab_group, count(DISTINCT transaction_dt) AS active_days,
       CASE WHEN count(DISTINCT transaction_dt) >= 5 THEN 1 ELSE 0 END AS habito_calc
FROM win WHERE user_segment = 1 GROUP BY user_id, ab_group"""

HABIT_COLLECTIONS_SQL = BASE + """
SELECT user_id, ab_group, count(*) AS collections,
       CASE WHEN count(*) >= 5 THEN 1 ELSE 0 END AS habito_calc
FROM win WHERE user_segment = 2 AND type IN (8, 9) GROUP BY user_id, ab_group"""

VALID_SEGMENT_METRICS_SQL = BASE + "\nSELECT * FROM metrics WHERE segment IN (1, 2)"


def _kpi_select(keys: str) -> str:
    """Outcome sums and unrounded rates over ``metrics`` rows, grouped by ``keys``."""
    sums = {"activated_users": "activacion", "setup_users": "setup",
            "habit_users": "habito_calc", "drop_users": '"drop"'}
    body = ", ".join(f"CAST(COALESCE(sum({c}), 0) AS BIGINT) AS {n}" for n, c in sums.items())
    rates = ", ".join(
        f"CAST(COALESCE(sum({c}), 0) AS DOUBLE) / count(*) * 100 AS {r}"
        for r, c in (("activation_rate", "activacion"), ("setup_rate", "setup"),
                     ("habit_rate", "habito_calc"), ("drop_rate", '"drop"')))
    return f"{keys}, CAST(count(*) AS BIGINT) AS total_users, {body}, {rates}"


AB_METRICS_SQL = BASE + f"""
SELECT {_kpi_select('ab_group')} FROM metrics GROUP BY ab_group"""

SEGMENT_LABEL_SQL = "CASE segment WHEN 1 THEN 'Individuals' WHEN 2 THEN 'Sellers' END"

SEGMENT_METRICS_SQL = BASE + f"""
SELECT {_kpi_select('segment_nombre')}
FROM (SELECT *, {SEGMENT_LABEL_SQL} AS segment_nombre FROM metrics)
WHERE segment_nombre IS NOT NULL GROUP BY segment_nombre"""

SEGMENT_AB_METRICS_SQL = BASE + f"""
SELECT {_kpi_select('segment_nombre, ab_group')}
FROM (SELECT *, {SEGMENT_LABEL_SQL} AS segment_nombre FROM metrics)
WHERE segment_nombre IS NOT NULL GROUP BY segment_nombre, ab_group"""

FUNNEL_TOTALS_SQL = BASE + """
SELECT CAST(count(*) AS BIGINT) AS total_users,
       CAST(COALESCE(sum(activacion), 0) AS BIGINT) AS activated_users,
       CAST(COALESCE(sum(setup), 0) AS BIGINT) AS setup_users,
       CAST(COALESCE(sum(habito_calc), 0) AS BIGINT) AS habit_users
FROM metrics"""

FUNNEL_STAGES_SQL = BASE + """,
totals AS (
  SELECT count(*) AS reg, COALESCE(sum(activacion), 0) AS act,
         COALESCE(sum(setup), 0) AS st, COALESCE(sum(habito_calc), 0) AS hab
  FROM metrics)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(n AS BIGINT) AS n_users,
       CASE WHEN reg > 0 THEN CAST(n AS DOUBLE) / reg * 100 END AS pct_of_initial
FROM totals, LATERAL (VALUES (1, 'registration', reg), (2, 'activation', act),
                             (3, 'setup', st), (4, 'habit', hab)) AS s(stage_order, stage, n)"""

SEGMENT_DISTRIBUTION_SQL = BASE + """
SELECT segment, CAST(count(*) AS BIGINT) AS n_users FROM metrics GROUP BY segment"""

AB_DISTRIBUTION_SQL = f"""
SELECT ab_group, CAST(count(*) AS BIGINT) AS n_users
FROM ({AB_ASSIGNMENT_SQL}) GROUP BY ab_group"""

HABIT_BY_GROUP_SQL = BASE + """
SELECT ab_group, CAST(COALESCE(sum(habito_calc), 0) AS BIGINT) AS habit_users,
       CAST(count(habito_calc) AS BIGINT) AS n_users,
       CAST(sum(habito_calc) AS DOUBLE) / count(habito_calc) * 100 AS habit_rate
FROM metrics GROUP BY ab_group"""

POPULATION_OVERVIEW_SQL = BASE + """
SELECT CAST(count(*) FILTER (WHERE segment = 1) AS BIGINT) AS individuals,
       CAST(count(*) FILTER (WHERE segment = 2) AS BIGINT) AS sellers,
       CAST(count(*) FILTER (WHERE ab_group = 'control') AS BIGINT) AS control,
       CAST(count(*) FILTER (WHERE ab_group = 'treatment') AS BIGINT) AS treatment
FROM metrics"""

INPUT_ROW_COUNTS_SQL = """
SELECT 'lk_onboarding' AS dataset, CAST(count(*) AS BIGINT) AS n_rows FROM lk_onboarding
UNION ALL SELECT 'dim_users', CAST(count(*) AS BIGINT) FROM dim_users
UNION ALL SELECT 'bt_users_transactions', CAST(count(*) AS BIGINT) FROM bt_users_transactions"""

DISTINCT_USER_COUNTS_SQL = """
SELECT 'lk_onboarding' AS dataset, CAST(count(*) AS BIGINT) AS n_users
FROM (SELECT DISTINCT user_id FROM lk_onboarding)
UNION ALL SELECT 'dim_users', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT user_id FROM dim_users)
UNION ALL SELECT 'bt_users_transactions', CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT user_id FROM bt_users_transactions)"""

USERS_WITHOUT_TRANSACTIONS_SQL = """
SELECT DISTINCT o.user_id FROM lk_onboarding o
WHERE NOT EXISTS (SELECT 1 FROM bt_users_transactions t WHERE t.user_id = o.user_id)"""

SEGMENT_FILTER_AUDIT_SQL = BASE + """,
counts AS (
  SELECT (SELECT count(DISTINCT user_id) FROM lk_onboarding) AS before_n,
         (SELECT count(*) FROM metrics) AS after_n)
SELECT CAST(before_n AS BIGINT) AS total_before, CAST(after_n AS BIGINT) AS total_after,
       CAST(before_n - after_n AS BIGINT) AS filtered_out
FROM counts"""

METRICS_KEY_AUDIT_SQL = BASE + """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users
FROM metrics"""


AB_DIFFERENCES_SQL = BASE + f""",
arms AS (SELECT {_kpi_select('ab_group')} FROM metrics GROUP BY ab_group)
SELECT t.activation_rate - c.activation_rate AS activation_diff,
       t.setup_rate - c.setup_rate AS setup_diff,
       t.habit_rate - c.habit_rate AS habit_diff,
       t.drop_rate - c.drop_rate AS drop_diff
FROM arms t JOIN arms c ON t.ab_group = 'treatment' AND c.ab_group = 'control'"""

HABIT_SUMMARY_SQL = BASE + """
SELECT CAST(COALESCE(sum(habito_calc), 0) AS BIGINT) AS with_habit,
       CAST(count(*) - COALESCE(sum(habito_calc), 0) AS BIGINT) AS without_habit,
       CASE WHEN count(*) > 0 THEN CAST(sum(habito_calc) AS DOUBLE) / count(*) * 100 END AS with_pct,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - sum(habito_calc) AS DOUBLE) / count(*) * 100 END
         AS without_pct
FROM metrics"""

HABIT_DISTRIBUTION_SQL = BASE + """
SELECT habito_calc, CASE habito_calc WHEN 1 THEN 'Con Hábito' ELSE 'Sin Hábito' END AS label,
       CAST(count(*) AS BIGINT) AS n_users,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 AS pct
FROM metrics GROUP BY habito_calc"""

TOP_TRANSACTORS_SQL = """
WITH per_user AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows FROM bt_users_transactions
  WHERE user_id IS NOT NULL GROUP BY user_id
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, user_id ASC) AS INTEGER) AS rank,
         user_id, n_rows FROM per_user
)
SELECT rank, user_id, n_rows,
       CAST(n_rows AS DOUBLE) / (SELECT count(*) FROM bt_users_transactions) * 100 AS share_pct
FROM ranked WHERE rank <= 20"""

MIXED_SEGMENT_USERS_SQL = """
WITH votes AS (
  SELECT user_id, segment, count(*) AS n FROM bt_users_transactions
  WHERE user_id IS NOT NULL GROUP BY user_id, segment
), winner AS (
  SELECT user_id, segment, n FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, segment ASC NULLS LAST) AS rn
    FROM votes) WHERE rn = 1
), per_user AS (
  SELECT user_id, CAST(sum(n) AS BIGINT) AS n_rows,
         CAST(count(segment) AS INTEGER) AS n_segment_codes
  FROM votes GROUP BY user_id
)
SELECT p.user_id, p.n_rows, p.n_segment_codes, w.segment AS top_segment,
       CAST(w.n AS DOUBLE) / p.n_rows AS top_share
FROM per_user p JOIN winner w ON p.user_id = w.user_id
WHERE p.n_segment_codes >= 2"""

DUPLICATE_TRANSACTION_AUDIT_SQL = """
WITH copies AS (
  SELECT user_id, count(*) AS c FROM bt_users_transactions
  GROUP BY user_id, transaction_dt, segment, type, loaded_at
)
SELECT CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS n_repeat_rows,
       CAST(count(DISTINCT user_id) FILTER (WHERE c > 1) AS BIGINT) AS users_with_repeats
FROM copies"""


MILESTONE_ORDER_CHECK_SQL = f"""WITH {ONBOARDING_TYPED_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_users,
       CAST(count(*) FILTER (WHERE activacion_dt < first_login_dt) AS BIGINT)
         AS activation_before_login,
       CAST(count(*) FILTER (WHERE setup_dt < first_login_dt) AS BIGINT) AS setup_before_login,
       CAST(count(*) FILTER (WHERE setup_dt < activacion_dt) AS BIGINT) AS setup_before_activation,
       CAST(count(*) FILTER (WHERE habito_dt < first_login_dt) AS BIGINT) AS habit_before_login
FROM ob"""

ONBOARDING_CONFLICTS_SQL = """
WITH repeated AS (
  SELECT user_id, count(*) AS n_rows FROM lk_onboarding
  WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2
), versions AS (
  SELECT user_id, count(*) AS n_versions FROM (
    SELECT DISTINCT user_id, first_login_dt, activacion_dt, setup_dt, habito_dt,
                    activacion, setup, "return" FROM lk_onboarding)
  WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT r.user_id, CAST(r.n_rows AS BIGINT) AS n_rows, CAST(v.n_versions AS BIGINT) AS n_versions,
       v.n_versions > 1 AS conflicting
FROM repeated r JOIN versions v ON r.user_id = v.user_id"""

HABIT_THRESHOLD_SWEEP_SQL = BASE + """,
measures AS (
  SELECT m.user_id, m.segment,
         CASE WHEN m.segment = 1 THEN COALESCE(w.days, 0) ELSE COALESCE(w.collections, 0) END
           AS measure
  FROM metrics m LEFT JOIN (
    SELECT user_id, count(DISTINCT transaction_dt) AS days,
           count(*) FILTER (WHERE type IN (8, 9)) AS collections
    FROM win GROUP BY user_id) w ON m.user_id = w.user_id
  WHERE m.segment IN (1, 2)
)
SELECT segment, CAST(t.m AS INTEGER) AS minimum, CAST(count(*) AS BIGINT) AS n_users,
       CAST(count(*) FILTER (WHERE measure >= t.m) AS BIGINT) AS habit_users,
       CAST(count(*) FILTER (WHERE measure >= t.m) AS DOUBLE) / count(*) * 100 AS habit_rate
FROM measures CROSS JOIN range(1, 11) t(m) GROUP BY segment, t.m"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH t AS (
  SELECT CAST(loaded_at AS DATE) AS load_date, {parse_date_sql('transaction_dt')} AS d
  FROM bt_users_transactions
)
SELECT load_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE load_date - d > 1) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE d IS NULL) AS BIGINT) AS undated_rows,
       CAST(max(load_date - d) AS INTEGER) AS max_lateness_days
FROM t GROUP BY load_date"""


CURRENT_USERS_CTE = """
current_users AS (
  SELECT user_id, country, lower(regexp_replace(acquisition_channel, '^\\s+|\\s+$', '', 'g')) AS acquisition_channel
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM dim_users)
  WHERE rn = 1
)"""

_KPI_SQL = """count(*) AS total_users,
  coalesce(sum(activacion), 0)::BIGINT AS activated_users, coalesce(sum(setup), 0)::BIGINT AS setup_users,
  sum(habito_calc)::BIGINT AS habit_users, sum("drop")::BIGINT AS drop_users,
  coalesce(sum(activacion), 0) / count(*) * 100 AS activation_rate, coalesce(sum(setup), 0) / count(*) * 100 AS setup_rate,
  sum(habito_calc) / count(*) * 100 AS habit_rate, sum("drop") / count(*) * 100 AS drop_rate"""

DASHBOARD_CUBE_SQL = BASE + f""",{CURRENT_USERS_CTE},
wide AS (
  SELECT m.*, CASE segment WHEN 1 THEN 'Individuals' WHEN 2 THEN 'Sellers' END AS segment_nombre,
         country, acquisition_channel
  FROM metrics m LEFT JOIN current_users USING (user_id)
)
SELECT concat_ws(',', CASE WHEN grouping(ab_group) = 0 THEN 'ab_group' END,
                 CASE WHEN grouping(segment_nombre) = 0 THEN 'segment_nombre' END,
                 CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(acquisition_channel) = 0 THEN 'acquisition_channel' END) AS grouped_by,
       ab_group, segment_nombre, country, acquisition_channel, {_KPI_SQL}
FROM wide GROUP BY CUBE (ab_group, segment_nombre, country, acquisition_channel)
HAVING grouping(segment_nombre) = 1 OR segment_nombre IS NOT NULL"""

AB_METRICS_BY_CHANNEL_SQL = BASE + f""",{CURRENT_USERS_CTE}
SELECT acquisition_channel, ab_group, {_KPI_SQL}
FROM metrics LEFT JOIN current_users USING (user_id) GROUP BY acquisition_channel, ab_group"""

TRANSACTIONS_WITH_USER_VERSION_SQL = f"WITH {TRANSACTIONS_TYPED_CTE}," + """
versions AS (
  SELECT DISTINCT user_id, updated_at, country, acquisition_channel, device_os FROM dim_users
)
SELECT t.user_id, t.transaction_dt, t.segment, t.type, t.loaded_at, v.country,
       lower(regexp_replace(v.acquisition_channel, '^\\s+|\\s+$', '', 'g')) AS acquisition_channel,
       v.device_os, v.updated_at AS version_updated_at
FROM tx t ASOF LEFT JOIN versions v
  ON t.user_id = v.user_id AND (t.transaction_dt + INTERVAL 1 DAY)::TIMESTAMPTZ > v.updated_at::TIMESTAMPTZ"""

MONTHLY_USER_LIFECYCLE_SQL = BASE + """,
months AS (
  SELECT DISTINCT m.user_id, m.segment, date_trunc('month', t.transaction_dt)::DATE AS month
  FROM metrics m JOIN ob ON ob.user_id = m.user_id JOIN tx t ON t.user_id = m.user_id
  WHERE t.transaction_dt >= ob.first_login_dt
),
placed AS (
  SELECT a.month, a.segment, p.month IS NOT NULL AS was_active, n.month IS NOT NULL AS stays,
         a.month = min(a.month) OVER (PARTITION BY a.user_id) AS is_first
  FROM months a
  LEFT JOIN months p ON p.user_id = a.user_id AND p.month = a.month - INTERVAL 1 MONTH
  LEFT JOIN months n ON n.user_id = a.user_id AND n.month = a.month + INTERVAL 1 MONTH
)
SELECT month AS activity_month, segment, count(*) AS active_users, count(*) FILTER (is_first) AS new_users,
       count(*) FILTER (was_active) AS retained_users,
       count(*) FILTER (NOT was_active AND NOT is_first) AS returning_users,
       CASE WHEN month < (SELECT max(month) FROM months) THEN count(*) FILTER (NOT stays) END AS lost_users
FROM placed GROUP BY month, segment"""


RETENTION_BY_ARM_SQL = BASE + """,
arm AS (
  SELECT m.user_id, m.ab_group, ob.first_login_dt FROM metrics m JOIN ob ON ob.user_id = m.user_id
  WHERE ob.first_login_dt IS NOT NULL
)
SELECT a.ab_group, w.week::INT AS week, count(DISTINCT a.user_id) AS arm_users,
       count(DISTINCT t.user_id) AS active_users,
       count(DISTINCT t.user_id) * 100.0::DOUBLE / count(DISTINCT a.user_id) AS retention_pct
FROM arm a CROSS JOIN range(1, 5) w(week)
LEFT JOIN tx t ON t.user_id = a.user_id
  AND t.transaction_dt - a.first_login_dt BETWEEN 7 * w.week AND 7 * w.week + 6
GROUP BY a.ab_group, w.week"""

SEGMENT_MIGRATION_SQL = """
WITH cutoffs AS (
  SELECT * FROM (VALUES ('before', TIMESTAMPTZ '2024-05-01 00:00:00+00'),
                        ('after', TIMESTAMPTZ '2024-07-01 00:00:00+00')) c(name, cutoff)
),
winners AS (
  SELECT name, user_id, segment FROM (
    SELECT name, user_id, segment, row_number() OVER (
      PARTITION BY name, user_id ORDER BY count(*) DESC, segment ASC NULLS LAST) AS rn
    FROM bt_users_transactions JOIN cutoffs ON loaded_at::TIMESTAMPTZ < cutoff
    WHERE user_id IS NOT NULL GROUP BY name, user_id, segment)
  WHERE rn = 1
)
SELECT b.user_id, b.segment AS segment_before, a.segment AS segment_after
FROM winners b JOIN winners a ON a.user_id = b.user_id AND a.name = 'after'
WHERE b.name = 'before' AND a.segment IS DISTINCT FROM b.segment"""


def oracle_queries() -> dict[str, str]:
    """Reference SQL keyed by the name of the query it states."""
    return {
        "user_metrics": USER_METRICS_SQL,
        "dashboard_cube": DASHBOARD_CUBE_SQL,
        "ab_metrics_by_channel": AB_METRICS_BY_CHANNEL_SQL,
        "transactions_with_user_version": TRANSACTIONS_WITH_USER_VERSION_SQL,
        "monthly_user_lifecycle": MONTHLY_USER_LIFECYCLE_SQL,
        "retention_by_arm": RETENTION_BY_ARM_SQL,
        "segment_migration": SEGMENT_MIGRATION_SQL,
        "milestone_order_check": MILESTONE_ORDER_CHECK_SQL,
        "onboarding_conflicts": ONBOARDING_CONFLICTS_SQL,
        "habit_threshold_sweep": HABIT_THRESHOLD_SWEEP_SQL,
        "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
        "ab_differences": AB_DIFFERENCES_SQL,
        "habit_summary": HABIT_SUMMARY_SQL,
        "habit_distribution": HABIT_DISTRIBUTION_SQL,
        "top_transactors": TOP_TRANSACTORS_SQL,
        "mixed_segment_users": MIXED_SEGMENT_USERS_SQL,
        "duplicate_transaction_audit": DUPLICATE_TRANSACTION_AUDIT_SQL,
        "onboarding_dedup": ONBOARDING_DEDUP_SQL,
        "segment_votes": SEGMENT_VOTES_SQL,
        "resolved_segments": RESOLVED_SEGMENTS_SQL,
        "ab_assignment": AB_ASSIGNMENT_SQL,
        "habit_window_transactions": HABIT_WINDOW_TRANSACTIONS_SQL,
        "habit_active_days": HABIT_ACTIVE_DAYS_SQL,
        "habit_collections": HABIT_COLLECTIONS_SQL,
        "valid_segment_metrics": VALID_SEGMENT_METRICS_SQL,
        "ab_metrics": AB_METRICS_SQL,
        "segment_metrics": SEGMENT_METRICS_SQL,
        "segment_ab_metrics": SEGMENT_AB_METRICS_SQL,
        "funnel_totals": FUNNEL_TOTALS_SQL,
        "funnel_stages": FUNNEL_STAGES_SQL,
        "segment_distribution": SEGMENT_DISTRIBUTION_SQL,
        "ab_distribution": AB_DISTRIBUTION_SQL,
        "habit_by_group": HABIT_BY_GROUP_SQL,
        "population_overview": POPULATION_OVERVIEW_SQL,
        "input_row_counts": INPUT_ROW_COUNTS_SQL,
        "distinct_user_counts": DISTINCT_USER_COUNTS_SQL,
        "users_without_transactions": USERS_WITHOUT_TRANSACTIONS_SQL,
        "segment_filter_audit": SEGMENT_FILTER_AUDIT_SQL,
        "metrics_key_audit": METRICS_KEY_AUDIT_SQL,
    }
