"""Reference SQL (DuckDB dialect) stating what the main jobs return.

Each constant is one self-contained query over the raw tables, registered as views
named ``activity``, ``deal_changes``, ``users``, ``activity_types``, ``stages`` and
``fields``.  The SQL spells out the same rules as the Spark jobs - timestamp forms,
strict casts, version order with NULLS FIRST tie-breaks, MD5-derived version keys -
so the two can be compared row for row.  DuckDB sorts NULLs last by default, hence
the explicit ``NULLS FIRST`` everywhere.
"""

from __future__ import annotations


def _ts(expr: str) -> str:
    """SQL for the shared timestamp rule applied to ``expr``."""
    t = f"trim({expr}, ' ')"
    tail = f"right({t}, 6)"
    offset = (
        f"(CASE WHEN regexp_full_match({tail}, '[+-][0-9]{{2}}:[0-9]{{2}}') "
        f"THEN (CASE WHEN substr({tail}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({tail}, 2, 2) AS INTEGER) * 3600 + CAST(substr({tail}, 5, 2) AS INTEGER) * 60) "
        "ELSE 0 END)"
    )

    def num(pos, n):
        return f"CAST(substr({t}, {pos}, {n}) AS INTEGER)"

    return (
        "(CASE "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN make_timestamp({num(1, 4)}, {num(6, 2)}, {num(9, 2)}, {num(12, 2)}, {num(15, 2)}, {num(18, 2)}) - to_seconds({offset}) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN make_timestamp({num(1, 4)}, {num(6, 2)}, {num(9, 2)}, 0, 0, 0) "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN make_timestamp({num(7, 4)}, {num(4, 2)}, {num(1, 2)}, 0, 0, 0) "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN make_timestamp({num(7, 4)}, {num(4, 2)}, {num(1, 2)}, {num(12, 2)}, {num(15, 2)}, {num(18, 2)}) "
        f"WHEN regexp_full_match({t}, '[0-9]{{9,10}}') "
        f"THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST({t} AS BIGINT)) "
        f"WHEN regexp_full_match({t}, '[0-9]{{8}}') "
        f"THEN make_timestamp({num(1, 4)}, {num(5, 2)}, {num(7, 2)}, 0, 0, 0) "
        f"WHEN regexp_full_match({t}, '[0-9]{{14}}') "
        f"THEN make_timestamp({num(1, 4)}, {num(5, 2)}, {num(7, 2)}, {num(9, 2)}, {num(11, 2)}, {num(13, 2)}) "
        f"WHEN regexp_full_match({t}, '[A-Z][a-z]{{2}}, [0-9]{{2}} [A-Z][a-z]{{2}} [0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} GMT') "
        f"THEN make_timestamp({num(13, 4)}, (instr('JanFebMarAprMayJunJulAugSepOctNovDec', substr({t}, 9, 3)) + 2) // 3, "
        f"{num(6, 2)}, {num(18, 2)}, {num(21, 2)}, {num(24, 2)}) "
        "END)"
    )


def _key(entity: str, start: str) -> str:
    """SQL for the version key: 0x1 plus 15 hex digits of md5('<id>|<start>')."""
    return (
        f"CAST('0x1' || substr(md5(coalesce(CAST({entity} AS VARCHAR), '') || '|' || "
        f"strftime({start}, '%Y-%m-%d %H:%M:%S')), 1, 15) AS BIGINT)"
    )


STAGING_CTES = f"""
stg_users AS (
  SELECT CAST(trim(id, ' ') AS BIGINT) AS user_id, trim(name, ' ') AS user_name,
         lower(trim(email, ' ')) AS email, {_ts('modified')} AS modified_at,
         'crm_system' AS source_system
  FROM users WHERE id IS NOT NULL AND trim(name, ' ') <> ''
),
stg_activities AS (
  SELECT CAST(trim(activity_id, ' ') AS BIGINT) AS activity_id, CAST(trim(deal_id, ' ') AS BIGINT) AS deal_id,
         CAST(trim(assigned_to_user, ' ') AS BIGINT) AS user_id, lower(trim(type, ' ')) AS activity_type_label,
         CAST(CASE WHEN lower(done) = 'true' THEN 1 ELSE 0 END AS INTEGER) AS is_done,
         {_ts('due_to')} AS activity_timestamp, 'crm_system' AS source_system
  FROM activity WHERE activity_id IS NOT NULL
),
stg_activity_types AS (
  SELECT CAST(trim(id, ' ') AS INTEGER) AS activity_type_id, trim(name, ' ') AS activity_name,
         lower(trim(type, ' ')) AS activity_type_key,
         CAST(CASE WHEN lower(active) = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS is_active
  FROM activity_types
),
stg_deal_changes AS (
  SELECT CAST(trim(deal_id, ' ') AS BIGINT) AS deal_id, {_ts('change_time')} AS change_time,
         lower(changed_field_key) AS field_key, trim(new_value, ' ') AS change_value
  FROM deal_changes
),
stg_stages AS (
  SELECT CAST(trim(stage_id, ' ') AS INTEGER) AS stage_id, trim(stage_name, ' ') AS stage_name FROM stages
),
stg_fields AS (
  SELECT f.id, f.field_key, f.name AS field_display_name,
         nullif(json_extract_string(e.elem, '$.id'), '') AS option_id,
         nullif(json_extract_string(e.elem, '$.label'), '') AS option_label
  FROM fields f LEFT JOIN LATERAL (
    SELECT unnest(CASE WHEN json_valid(f.field_value_options) AND json_type(f.field_value_options) = 'ARRAY'
                       THEN json_extract(f.field_value_options, '$[*]') ELSE CAST([] AS JSON[]) END) AS elem
  ) e ON true
),
dim_activity_types AS (SELECT * FROM stg_activity_types),
dim_fields AS (SELECT DISTINCT id, field_key, field_display_name FROM stg_fields),
dim_lost_reasons AS (
  SELECT CAST(option_id AS INTEGER) AS reason_id, option_label AS reason_label,
         CASE WHEN option_label = 'Product Mismatch' THEN 'Product'
              WHEN option_label IN ('Pricing Issues', 'Customer Not Ready') THEN 'Market'
              WHEN option_label IN ('Duplicate Entry', 'Unreachable Customer') THEN 'Process'
              ELSE 'Other' END AS reason_category
  FROM stg_fields WHERE field_key = 'lost_reason'
),
dim_stages AS (
  SELECT s.stage_id, coalesce(s.stage_name, o.option_label) AS stage_name
  FROM stg_stages s LEFT JOIN (SELECT option_id, option_label FROM stg_fields WHERE field_key = 'stage_id') o
    ON CAST(s.stage_id AS VARCHAR) = o.option_id
),
user_versions AS (
  SELECT user_id, user_name, email, modified_at AS valid_from,
         lead(modified_at) OVER (PARTITION BY user_id ORDER BY modified_at ASC NULLS FIRST,
              user_name ASC NULLS FIRST, email ASC NULLS FIRST) AS valid_to
  FROM stg_users
),
dim_users AS (
  SELECT {_key('user_id', 'valid_from')} AS user_snapshot_sk, user_id, user_name, email, valid_from, valid_to,
         CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END AS is_current
  FROM user_versions
),
deal_events AS (
  SELECT deal_id, field_key,
         CASE WHEN field_key = 'add_time' AND change_value IS NOT NULL THEN {_ts('change_value')} END AS add_time_event,
         CASE WHEN field_key = 'stage_id' THEN TRY_CAST(change_value AS INTEGER) END AS stage_id_event,
         CASE WHEN field_key = 'user_id' THEN TRY_CAST(change_value AS INTEGER) END AS user_id_event,
         CASE WHEN field_key = 'lost_reason' THEN TRY_CAST(change_value AS INTEGER) END AS lost_reason_id_event,
         change_time AS valid_from
  FROM stg_deal_changes
),
deal_versions AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY deal_id ORDER BY valid_from ASC NULLS FIRST,
              field_key ASC NULLS FIRST, add_time_event ASC NULLS FIRST, stage_id_event ASC NULLS FIRST,
              user_id_event ASC NULLS FIRST, lost_reason_id_event ASC NULLS FIRST) AS valid_to
  FROM deal_events
),
dim_deal_history AS (
  SELECT {_key('deal_id', 'valid_from')} AS deal_snapshot_sk, deal_id, field_key, add_time_event, stage_id_event,
         user_id_event, lost_reason_id_event, valid_from, valid_to,
         CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END AS is_current
  FROM deal_versions
),
dense_rows AS (
  SELECT row_number() OVER w AS position, deal_snapshot_sk, deal_id, field_key,
         last(add_time_event IGNORE NULLS) OVER w AS created_at,
         last(stage_id_event IGNORE NULLS) OVER w AS stage_id,
         last(user_id_event IGNORE NULLS) OVER w AS owner_id,
         last(lost_reason_id_event IGNORE NULLS) OVER w AS lost_reason_id,
         valid_from, valid_to, is_current
  FROM dim_deal_history
  WINDOW w AS (PARTITION BY deal_id ORDER BY valid_from ASC NULLS FIRST, field_key ASC NULLS FIRST,
               add_time_event ASC NULLS FIRST, stage_id_event ASC NULLS FIRST, user_id_event ASC NULLS FIRST,
               lost_reason_id_event ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
dense_deal_history AS (SELECT * EXCLUDE (position) FROM dense_rows),
deal_states AS (
  SELECT *, CASE WHEN lost_reason_id IS NOT NULL THEN 'lost' WHEN stage_id = 10 THEN 'won' ELSE 'open' END AS outcome
  FROM dense_rows WHERE deal_id IS NOT NULL
),
final_states AS (SELECT * FROM deal_states WHERE is_current = 1),
last_other_state AS (
  SELECT s.deal_id, max(s.position) AS position FROM deal_states s JOIN final_states f ON s.deal_id = f.deal_id
  WHERE s.outcome <> f.outcome GROUP BY 1
),
final_outcome_since AS (
  SELECT s.deal_id, min(s.valid_from) AS closed_at FROM deal_states s LEFT JOIN last_other_state o ON s.deal_id = o.deal_id
  WHERE s.position > coalesce(o.position, 0) GROUP BY 1
),
deal_outcomes AS (
  SELECT f.deal_id, f.outcome, f.created_at, CASE WHEN f.outcome <> 'open' THEN c.closed_at END AS closed_at,
         CASE WHEN f.outcome <> 'open' THEN date_diff('day', f.created_at, c.closed_at) END AS days_to_close,
         f.stage_id, f.owner_id, f.lost_reason_id
  FROM final_states f JOIN final_outcome_since c ON f.deal_id = c.deal_id
)"""


def _with(body: str) -> str:
    return f"WITH {STAGING_CTES}\n{body}"


STG_USERS = _with("SELECT * FROM stg_users")
STG_ACTIVITIES = _with("SELECT * FROM stg_activities")
STG_ACTIVITY_TYPES = _with("SELECT * FROM stg_activity_types")
STG_DEAL_CHANGES = _with("SELECT * FROM stg_deal_changes")
STG_STAGES = _with("SELECT * FROM stg_stages")
STG_FIELDS = _with("SELECT * FROM stg_fields")
DIM_ACTIVITY_TYPES = _with("SELECT * FROM dim_activity_types")
DIM_FIELDS = _with("SELECT * FROM dim_fields")
DIM_LOST_REASONS = _with("SELECT * FROM dim_lost_reasons")
DIM_STAGES = _with("SELECT * FROM dim_stages")
DIM_USERS = _with("SELECT * FROM dim_users")
DIM_DEAL_HISTORY = _with("SELECT * FROM dim_deal_history")
DENSE_DEAL_HISTORY = _with("SELECT * FROM dense_deal_history")

DEAL_STATE_AS_OF = _with(
    """SELECT deal_id, deal_snapshot_sk, created_at, stage_id, owner_id, lost_reason_id,
       TIMESTAMP '2026-01-01 00:00:00' AS as_of
FROM dense_deal_history
WHERE valid_from <= TIMESTAMP '2026-01-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2026-01-01 00:00:00' < valid_to)"""
)


def _fact_activities(strict: bool) -> str:
    user_cond = (
        "a.activity_timestamp >= u.valid_from AND (a.activity_timestamp < u.valid_to OR u.valid_to IS NULL)"
        if strict
        else "((a.activity_timestamp >= u.valid_from AND a.activity_timestamp < u.valid_to) OR u.valid_to IS NULL)"
    )
    return _with(
        f"""SELECT a.activity_id, coalesce(h.deal_snapshot_sk, 0) AS deal_snapshot_sk, a.deal_id,
       coalesce(u.user_snapshot_sk, 0) AS user_snapshot_sk, a.user_id,
       coalesce(t.activity_type_id, 0) AS activity_type_id, a.is_done,
       count(*) OVER w AS user_total_activity_count,
       CAST(sum(a.is_done) OVER w AS BIGINT) AS user_done_activity_count
FROM stg_activities a
LEFT JOIN dim_users u ON a.user_id = u.user_id AND {user_cond}
LEFT JOIN dim_deal_history h ON a.deal_id = h.deal_id AND a.activity_timestamp >= h.valid_from
     AND (a.activity_timestamp < h.valid_to OR h.valid_to IS NULL)
LEFT JOIN dim_activity_types t ON a.activity_type_label = t.activity_type_key
WINDOW w AS (PARTITION BY a.user_id ORDER BY a.activity_timestamp ASC NULLS FIRST, a.activity_id ASC NULLS FIRST,
             a.deal_id ASC NULLS FIRST, a.activity_type_label ASC NULLS FIRST, a.is_done ASC NULLS FIRST,
             u.valid_from ASC NULLS FIRST, coalesce(t.activity_type_id, 0) ASC NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
    )


def _fact_deals(strict: bool) -> str:
    user_cond = (
        "m.valid_from >= u.valid_from AND (m.valid_from < u.valid_to OR u.valid_to IS NULL)"
        if strict
        else "((m.valid_from >= u.valid_from AND m.valid_from < u.valid_to) OR u.valid_to IS NULL)"
    )
    return _with(
        f"""metrics AS (
  SELECT *,
         count(stage_id_event) OVER w AS changed_staged_count,
         count(user_id_event) OVER w AS changed_users_count,
         last(add_time_event IGNORE NULLS) OVER w AS deal_created_at,
         CASE WHEN lost_reason_id_event IS NOT NULL THEN 1 ELSE 0 END AS is_fail,
         CASE WHEN lost_reason_id_event IS NULL AND stage_id_event = 10 THEN 1 ELSE 0 END AS is_passed,
         CASE WHEN lost_reason_id_event IS NULL AND stage_id_event <> 10 THEN 1 ELSE 0 END AS is_inprogress
  FROM dim_deal_history
  WINDOW w AS (PARTITION BY deal_id ORDER BY valid_from ASC NULLS FIRST, field_key ASC NULLS FIRST,
               add_time_event ASC NULLS FIRST, stage_id_event ASC NULLS FIRST, user_id_event ASC NULLS FIRST,
               lost_reason_id_event ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT m.deal_snapshot_sk, m.deal_id, coalesce(f.id, '') AS field_id,
       coalesce(u.user_snapshot_sk, 0) AS user_snapshot_sk, m.user_id_event,
       coalesce(s.stage_id, 0) AS stage_id, coalesce(lr.reason_id, 0) AS lost_reason_id,
       CAST(date_diff('day', CAST(m.deal_created_at AS DATE), CAST(m.valid_from AS DATE)) AS BIGINT) AS day_in_pipeline,
       m.changed_staged_count, m.changed_users_count,
       CAST(m.is_inprogress AS INTEGER) AS is_inprogress, CAST(m.is_passed AS INTEGER) AS is_passed,
       CAST(m.is_fail AS INTEGER) AS is_fail
FROM metrics m
LEFT JOIN dim_fields f ON m.field_key = f.field_key
LEFT JOIN dim_users u ON m.user_id_event = u.user_id AND {user_cond}
LEFT JOIN dim_stages s ON m.stage_id_event = s.stage_id
LEFT JOIN dim_lost_reasons lr ON m.lost_reason_id_event = lr.reason_id"""
    ).replace(f"WITH {STAGING_CTES}\nmetrics", f"WITH {STAGING_CTES},\nmetrics")


FACT_ACTIVITIES = _fact_activities(strict=False)
FACT_ACTIVITIES_STRICT = _fact_activities(strict=True)
FACT_DEALS = _fact_deals(strict=False)
FACT_DEALS_STRICT = _fact_deals(strict=True)

DUPLICATE_ACTIVITY_IDS = _with(
    "SELECT activity_id, count(*) AS n FROM stg_activities GROUP BY activity_id HAVING count(*) > 1"
)

QUALITY_VIOLATIONS = _with(
    """SELECT 'stg_activities' AS table_name, 'activity_id' AS column_name, 'not_null' AS check_name,
       CAST(NULL AS VARCHAR) AS value, CAST(1 AS BIGINT) AS n FROM stg_activities WHERE activity_id IS NULL
UNION ALL SELECT 'stg_activities', 'user_id', 'not_null', NULL, 1 FROM stg_activities WHERE user_id IS NULL
UNION ALL SELECT 'stg_activities', 'user_id', 'relationships', CAST(user_id AS VARCHAR), 1 FROM stg_activities
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'stg_activity_types', 'activity_type_id', 'not_null', NULL, 1 FROM stg_activity_types WHERE activity_type_id IS NULL
UNION ALL SELECT 'stg_activity_types', 'activity_type_id', 'unique', CAST(activity_type_id AS VARCHAR), count(*)
  FROM stg_activity_types WHERE activity_type_id IS NOT NULL GROUP BY activity_type_id HAVING count(*) > 1
UNION ALL SELECT 'stg_deal_changes', 'deal_id', 'not_null', NULL, 1 FROM stg_deal_changes WHERE deal_id IS NULL
UNION ALL SELECT 'stg_fields', 'id', 'not_null', NULL, 1 FROM stg_fields WHERE id IS NULL
UNION ALL SELECT 'stg_stages', 'stage_id', 'not_null', NULL, 1 FROM stg_stages WHERE stage_id IS NULL
UNION ALL SELECT 'stg_stages', 'stage_id', 'unique', CAST(stage_id AS VARCHAR), count(*)
  FROM stg_stages WHERE stage_id IS NOT NULL GROUP BY stage_id HAVING count(*) > 1
UNION ALL SELECT 'stg_users', 'user_id', 'not_null', NULL, 1 FROM stg_users WHERE user_id IS NULL
UNION ALL SELECT 'stg_users', 'user_id', 'unique', CAST(user_id AS VARCHAR), count(*)
  FROM stg_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'stg_users', 'email', 'not_null', NULL, 1 FROM stg_users WHERE email IS NULL"""
)

FIELD_CHANGE_FREQUENCY = _with(
    """SELECT field_key, CAST(date_trunc('month', change_time) AS DATE) AS month, count(*) AS changes,
       count(DISTINCT deal_id) AS deals
FROM stg_deal_changes GROUP BY 1, 2"""
)

UNKNOWN_FIELD_KEYS = _with(
    """SELECT field_key, count(*) AS changes, count(DISTINCT deal_id) AS deals FROM stg_deal_changes
WHERE field_key NOT IN (SELECT field_key FROM dim_fields) GROUP BY field_key"""
)

ORPHAN_ACTIVITY_DEALS = _with(
    """SELECT deal_id, count(*) AS activities FROM stg_activities
WHERE deal_id IS NOT NULL AND deal_id NOT IN (SELECT deal_id FROM stg_deal_changes WHERE deal_id IS NOT NULL)
GROUP BY deal_id"""
)

BACKDATED_DEAL_CREATION = _with(
    """SELECT deal_id, valid_from, add_time_event,
       CAST(date_diff('day', CAST(add_time_event AS DATE), CAST(valid_from AS DATE)) AS BIGINT) AS days_diff
FROM dim_deal_history
WHERE add_time_event IS NOT NULL AND CAST(add_time_event AS DATE) <> CAST(valid_from AS DATE)"""
)

TOP_ACTIVE_USERS = _with(
    """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id ASC) AS INTEGER) AS rank, user_id,
       count(*) AS activities
FROM stg_activities WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY activities DESC, user_id LIMIT 10"""
)

ACTIVITY_DAILY_BY_USER = _with(
    """SELECT user_id, CAST(activity_timestamp AS DATE) AS activity_date, count(*) AS activities,
       CAST(sum(is_done) AS BIGINT) AS done
FROM stg_activities GROUP BY 1, 2"""
)

STAGE_TRANSITIONS = _with(
    """SELECT from_stage, to_stage, count(*) AS transitions FROM (
  SELECT lag(stage_id_event) OVER (PARTITION BY deal_id ORDER BY valid_from ASC NULLS FIRST,
           field_key ASC NULLS FIRST, add_time_event ASC NULLS FIRST, stage_id_event ASC NULLS FIRST,
           user_id_event ASC NULLS FIRST, lost_reason_id_event ASC NULLS FIRST) AS from_stage,
         stage_id_event AS to_stage
  FROM dim_deal_history WHERE deal_id IS NOT NULL AND stage_id_event IS NOT NULL
) GROUP BY 1, 2"""
)

DEAL_STAGE_FUNNEL = _with(
    """SELECT h.stage_id, s.stage_name, h.deals, h.changes FROM (
  SELECT stage_id_event AS stage_id, count(DISTINCT deal_id) AS deals, count(*) AS changes
  FROM dim_deal_history WHERE stage_id_event IS NOT NULL GROUP BY 1
) h LEFT JOIN dim_stages s ON h.stage_id = s.stage_id"""
)

LATEST_DEAL_VALUES = _with(
    """SELECT v.deal_id, v.value, v.value_changed_at, upper(c.currency) AS currency FROM (
  SELECT deal_id, arg_max(CAST(change_value AS DOUBLE), (change_time, CAST(change_value AS DOUBLE))) AS value,
         max(change_time) AS value_changed_at
  FROM stg_deal_changes
  WHERE deal_id IS NOT NULL AND field_key = 'value' AND regexp_full_match(change_value, '-?[0-9]+(\\.[0-9]+)?')
  GROUP BY deal_id
) v LEFT JOIN (
  SELECT deal_id, arg_max(change_value, (change_time, change_value)) AS currency
  FROM stg_deal_changes WHERE deal_id IS NOT NULL AND field_key = 'currency' AND change_value IS NOT NULL
  GROUP BY deal_id
) c ON v.deal_id = c.deal_id"""
)

DEAL_FIELD_HISTORY = _with(
    """SELECT deal_id, field_key, value, previous_value, valid_from, valid_to,
       CAST(valid_to IS NULL AS INTEGER) AS is_current
FROM (
  SELECT *, lead(valid_from) OVER (PARTITION BY deal_id, field_key ORDER BY valid_from) AS valid_to
  FROM (
    SELECT *, lag(value) OVER w AS previous_value, row_number() OVER w AS n
    FROM (
      SELECT deal_id, field_key, change_time AS valid_from, max(change_value) AS value
      FROM stg_deal_changes WHERE deal_id IS NOT NULL GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY deal_id, field_key ORDER BY valid_from)
  )
  WHERE n = 1 OR value IS DISTINCT FROM previous_value
)"""
)

NORMALIZE_TIMESTAMPS = f"""SELECT source_column, raw_value, {_ts('raw_value')} AS parsed_at,
       {_ts('raw_value')} IS NOT NULL AS ok
FROM (
  SELECT DISTINCT * FROM (
    SELECT 'activity.due_to' AS source_column, due_to AS raw_value FROM activity
    UNION ALL SELECT 'deal_changes.change_time', change_time FROM deal_changes
    UNION ALL SELECT 'users.modified', modified FROM users
    UNION ALL SELECT 'deal_changes.new_value', new_value FROM deal_changes WHERE lower(changed_field_key) = 'add_time'
  )
)"""

READABLE_AUDIT_LOG = _with(
    """SELECT deal_id, change_time AS changed_at, field_name,
          CASE WHEN deal_id IS NOT NULL THEN lag(new_value) OVER (
              PARTITION BY deal_id, field_key ORDER BY change_time, change_value NULLS FIRST) END AS old_value,
          new_value
     FROM (SELECT c.*,
                  coalesce((SELECT min(f.field_display_name) FROM stg_fields f WHERE f.field_key = c.field_key),
                           c.field_key) AS field_name,
                  coalesce(CASE WHEN c.field_key = 'user_id'
                           THEN (SELECT min(u.user_name) FROM dim_users u
                                 WHERE u.is_current = 1 AND u.user_id = TRY_CAST(c.change_value AS BIGINT))
                           ELSE (SELECT min(f.option_label) FROM stg_fields f
                                 WHERE f.field_key = c.field_key AND f.option_id = c.change_value) END,
                           c.change_value) AS new_value
           FROM stg_deal_changes c)"""
)

# The state and value of every deal at both ends of every month.
OPEN_VALUE_MOVEMENTS = _with(
    f"""SELECT CAST(month AS DATE) AS month, currency,
          coalesce(sum(v0) FILTER (s0 = 'open'), 0) AS opening_value,
          coalesce(sum(v1) FILTER (s1 IS NOT NULL AND s0 IS NULL OR s0 IN ('won', 'lost') AND s1 = 'open'), 0) AS added_value,
          coalesce(sum(v1 - v0) FILTER (s0 = 'open'), 0) AS changed_value,
          coalesce(sum(v1) FILTER (s1 = 'won' AND coalesce(s0, 'open') = 'open'), 0) AS won_value,
          coalesce(sum(v1) FILTER (s1 = 'lost' AND coalesce(s0, 'open') = 'open'), 0) AS lost_value,
          coalesce(sum(v1) FILTER (s1 = 'open'), 0) AS closing_value
     FROM (SELECT month, currency, state AS s1, value AS v1,
                  lag(state) OVER (PARTITION BY deal_id ORDER BY month) AS s0,
                  lag(value) OVER (PARTITION BY deal_id ORDER BY month) AS v0
           FROM (SELECT m.month, l.deal_id, l.currency,
                        (SELECT max(CASE WHEN d.lost_reason_id IS NOT NULL THEN 'lost' WHEN d.stage_id = 10 THEN 'won' ELSE 'open' END)
                         FROM dense_deal_history d WHERE d.deal_id = l.deal_id AND d.valid_from <= m.month + INTERVAL 1 MONTH
                           AND (d.valid_to IS NULL OR m.month + INTERVAL 1 MONTH < d.valid_to)) AS state,
                        coalesce((SELECT max(struct_pack(t := c.change_time, v := CAST(c.change_value AS DOUBLE))).v
                                  FROM stg_deal_changes c WHERE c.deal_id = l.deal_id AND c.field_key = 'value'
                                    AND regexp_full_match(c.change_value, '-?[0-9]+(\\.[0-9]+)?')
                                    AND c.change_time <= m.month + INTERVAL 1 MONTH), 0) AS value
                 FROM ({LATEST_DEAL_VALUES}) l,
                      (SELECT unnest(generate_series(TIMESTAMP '2024-12-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) AS month) m))
     WHERE month >= TIMESTAMP '2025-01-01' GROUP BY ALL"""
)

DEAL_OUTCOMES = _with("SELECT * FROM deal_outcomes")

STALE_OPEN_DEALS = _with(
    """SELECT o.deal_id, o.stage_id, o.owner_id, max(a.activity_timestamp) AS last_activity_at
     FROM deal_outcomes o LEFT JOIN stg_activities a
       ON a.deal_id = o.deal_id AND a.activity_timestamp < TIMESTAMP '2026-06-30'
     WHERE o.outcome = 'open' GROUP BY ALL
     HAVING coalesce(max(a.activity_timestamp) < TIMESTAMP '2026-06-30' - INTERVAL 30 DAY, true)"""
)

OPEN_VALUE_BY_STAGE = _with(
    f"""SELECT o.stage_id, v.currency, count(*) AS deals, sum(v.value) AS total_value
     FROM deal_outcomes o JOIN ({LATEST_DEAL_VALUES}) v ON o.deal_id = v.deal_id WHERE o.outcome = 'open' GROUP BY 1, 2"""
)

USER_EMAIL_CHANGES = _with(
    """SELECT user_id, valid_from AS changed_at, old_email, email AS new_email
     FROM (SELECT *, lag(email) OVER w AS old_email, row_number() OVER w AS position FROM dim_users
           WINDOW w AS (PARTITION BY user_id ORDER BY valid_from ASC NULLS FIRST, user_name ASC NULLS FIRST, email ASC NULLS FIRST))
     WHERE position > 1 AND email IS DISTINCT FROM old_email"""
)

STAGE_REGRESSIONS = _with(
    """SELECT deal_id, changed_at, from_stage, to_stage
     FROM (SELECT deal_id, valid_from AS changed_at, stage_id_event AS to_stage,
                  lag(stage_id_event) OVER (PARTITION BY deal_id ORDER BY valid_from ASC NULLS FIRST, field_key ASC NULLS FIRST,
                      stage_id_event ASC) AS from_stage
           FROM dim_deal_history WHERE deal_id IS NOT NULL AND stage_id_event IS NOT NULL)
     WHERE to_stage < from_stage"""
)

OWNER_WORKLOAD = _with(
    """SELECT owner_id, count(*) AS open_deals,
          (SELECT count(*) FROM stg_activities a WHERE a.user_id = o.owner_id AND a.activity_timestamp < TIMESTAMP '2026-06-30'
             AND a.activity_timestamp >= TIMESTAMP '2026-06-30' - INTERVAL 30 DAY) AS recent_activities
     FROM deal_outcomes o WHERE outcome = 'open' GROUP BY owner_id"""
)

DEALS_BY_CHANNEL = _with(
    """SELECT c.channel_id, f.option_label AS channel_label, c.deals
     FROM (SELECT channel_id, count(*) AS deals
           FROM (SELECT deal_id, arg_max(change_value, (change_time, change_value)) AS channel_id FROM stg_deal_changes
                 WHERE field_key = 'channel' AND change_value IS NOT NULL AND deal_id IS NOT NULL GROUP BY 1)
           GROUP BY 1) c
     LEFT JOIN stg_fields f ON f.field_key = 'channel' AND f.option_id = c.channel_id"""
)

STAGE_DWELL_TIME = _with(
    """SELECT stage_id, count(DISTINCT deal_id) AS deals,
          sum(greatest(epoch(coalesce(valid_to, TIMESTAMP '2026-06-30')) - epoch(valid_from), 0)) / 86400 AS total_days,
          total_days / deals AS avg_days_per_deal
     FROM dense_deal_history WHERE deal_id IS NOT NULL AND stage_id IS NOT NULL GROUP BY 1"""
)

OWNER_WIN_RATES = _with(
    """SELECT o.owner_id, u.user_name, o.won, o.lost, o.open, o.won / nullif(o.won + o.lost, 0) AS win_rate
     FROM (SELECT owner_id, count(*) FILTER (outcome = 'won') AS won, count(*) FILTER (outcome = 'lost') AS lost,
                  count(*) FILTER (outcome = 'open') AS open FROM deal_outcomes GROUP BY 1) o
     LEFT JOIN dim_users u ON u.is_current = 1 AND u.user_id = o.owner_id"""
)

LOST_REASON_SUMMARY = _with(
    """SELECT o.lost_reason_id, r.reason_label, r.reason_category, o.deals
     FROM (SELECT lost_reason_id, count(*) AS deals FROM deal_outcomes WHERE outcome = 'lost' GROUP BY 1) o
     LEFT JOIN dim_lost_reasons r ON r.reason_id = o.lost_reason_id"""
)

OPEN_DEALS_DAILY_SNAPSHOT = _with(
    """SELECT CAST(d.day AS DATE) AS snapshot_date, s.stage_id, count(*) AS open_deals
     FROM (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-06-29', INTERVAL 1 DAY)) AS day) d
     JOIN deal_states s ON s.valid_from <= d.day + INTERVAL 1 DAY AND (s.valid_to IS NULL OR d.day + INTERVAL 1 DAY < s.valid_to)
     WHERE s.outcome = 'open' GROUP BY 1, 2"""
)

ACTIVITIES_BY_DEAL_STAGE = _with(
    """SELECT d.stage_id, count(*) AS activities, CAST(sum(a.is_done) AS BIGINT) AS done
     FROM stg_activities a LEFT JOIN dense_deal_history d
       ON d.deal_id = a.deal_id AND d.valid_from <= a.activity_timestamp AND (d.valid_to IS NULL OR a.activity_timestamp < d.valid_to)
     GROUP BY 1"""
)

WEEKLY_CLOSED_DEALS = _with(
    """SELECT CAST(date_trunc('week', closed_at) AS DATE) AS week_start, outcome, count(*) AS deals,
          avg(days_to_close) AS avg_days_to_close
     FROM deal_outcomes WHERE outcome <> 'open' GROUP BY 1, 2"""
)

QUERIES = {
    "stg_users": STG_USERS,
    "stg_activities": STG_ACTIVITIES,
    "stg_activity_types": STG_ACTIVITY_TYPES,
    "stg_deal_changes": STG_DEAL_CHANGES,
    "stg_stages": STG_STAGES,
    "stg_fields": STG_FIELDS,
    "dim_activity_types": DIM_ACTIVITY_TYPES,
    "dim_fields": DIM_FIELDS,
    "dim_lost_reasons": DIM_LOST_REASONS,
    "dim_stages": DIM_STAGES,
    "dim_users": DIM_USERS,
    "dim_deal_history": DIM_DEAL_HISTORY,
    "dense_deal_history": DENSE_DEAL_HISTORY,
    "deal_field_history": DEAL_FIELD_HISTORY,
    "deal_state_as_of": DEAL_STATE_AS_OF,
    "fact_activities": FACT_ACTIVITIES,
    "fact_activities_strict": FACT_ACTIVITIES_STRICT,
    "fact_deals": FACT_DEALS,
    "fact_deals_strict": FACT_DEALS_STRICT,
    "duplicate_activity_ids": DUPLICATE_ACTIVITY_IDS,
    "quality_violations": QUALITY_VIOLATIONS,
    "field_change_frequency": FIELD_CHANGE_FREQUENCY,
    "unknown_field_keys": UNKNOWN_FIELD_KEYS,
    "orphan_activity_deals": ORPHAN_ACTIVITY_DEALS,
    "backdated_deal_creation": BACKDATED_DEAL_CREATION,
    "top_active_users": TOP_ACTIVE_USERS,
    "activity_daily_by_user": ACTIVITY_DAILY_BY_USER,
    "stage_transitions": STAGE_TRANSITIONS,
    "deal_stage_funnel": DEAL_STAGE_FUNNEL,
    "latest_deal_values": LATEST_DEAL_VALUES,
    "normalize_timestamps": NORMALIZE_TIMESTAMPS,
    "readable_audit_log": READABLE_AUDIT_LOG,
    "open_value_movements": OPEN_VALUE_MOVEMENTS,
    "deal_outcomes": DEAL_OUTCOMES,
    "stale_open_deals": STALE_OPEN_DEALS,
    "open_value_by_stage": OPEN_VALUE_BY_STAGE,
    "user_email_changes": USER_EMAIL_CHANGES,
    "stage_regressions": STAGE_REGRESSIONS,
    "owner_workload": OWNER_WORKLOAD,
    "deals_by_channel": DEALS_BY_CHANNEL,
    "stage_dwell_time": STAGE_DWELL_TIME,
    "owner_win_rates": OWNER_WIN_RATES,
    "lost_reason_summary": LOST_REASON_SUMMARY,
    "open_deals_daily_snapshot": OPEN_DEALS_DAILY_SNAPSHOT,
    "activities_by_deal_stage": ACTIVITIES_BY_DEAL_STAGE,
    "weekly_closed_deals": WEEKLY_CLOSED_DEALS,
}
