"""Reference SQL for the run-log jobs, written for DuckDB over the ``run_events`` table.

Independent of the Spark code: duplicates are removed with a window, payload
validity comes from DuckDB's own JSON parser, and the latest update from an ordered
``LIMIT 1``.
"""

from __future__ import annotations

EVENTS_CTE = """
WITH ev AS (
  SELECT id, event_type, timestamp, origin.pipeline_name AS pipeline_name,
         origin.update_id AS update_id, origin.flow_name AS flow_name,
         CASE WHEN json_valid(details) THEN details END AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM run_events) WHERE rn = 1
),
progress AS (
  SELECT update_id, json_extract_string(d, '$.update_progress.state') AS state, timestamp, pipeline_name
  FROM ev WHERE event_type = 'update_progress'
),
latest AS (
  SELECT l.update_id, coalesce(l.state, CASE WHEN l.timestamp IS NULL THEN 'UNKNOWN' END) AS state, l.timestamp
  FROM (SELECT 1 AS one) o LEFT JOIN (
    SELECT * FROM progress ORDER BY timestamp DESC NULLS LAST, update_id DESC NULLS LAST, state DESC NULLS LAST LIMIT 1
  ) l ON true
),
flows AS (
  SELECT ev.* FROM ev JOIN latest ON ev.update_id = latest.update_id WHERE ev.event_type = 'flow_progress'
),
results AS (
  SELECT r.dataset, r.name, r.passed_records, r.failed_records
  FROM (SELECT unnest(from_json(json_extract(d, '$.flow_progress.data_quality.expectations'),
        '[{"name":"VARCHAR","dataset":"VARCHAR","passed_records":"BIGINT","failed_records":"BIGINT"}]')) AS r
        FROM flows)
)
"""

LATEST_UPDATE_SQL = EVENTS_CTE + "SELECT update_id, state, timestamp FROM latest"

LATEST_UPDATE_BY_ORIGIN_SQL = EVENTS_CTE + """
SELECT pipeline_name, update_id, state, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY pipeline_name
                               ORDER BY timestamp DESC NULLS LAST, update_id DESC NULLS LAST, state DESC NULLS LAST) AS k
  FROM progress) WHERE k = 1
"""

FLOW_EVENTS_SQL = EVENTS_CTE + """
SELECT id, timestamp, flow_name, json_extract_string(d, '$.flow_progress.status') AS status,
       TRY_CAST(json_extract_string(d, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS num_output_rows
FROM flows
"""

EXPECTATION_RESULTS_SQL = EVENTS_CTE + """
SELECT dataset, name, sum(passed_records) AS passed_records, sum(failed_records) AS failed_records
FROM results GROUP BY ALL
"""

EXPECTATION_VERDICTS_SQL = EVENTS_CTE + """
SELECT dataset, name, sum(failed_records) AS failed_records,
       CASE WHEN coalesce(sum(failed_records), 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM results GROUP BY ALL
"""

ROWS_WRITTEN_SQL = EVENTS_CTE + """
SELECT flow_name AS flow, sum(n) AS rows_written FROM (
  SELECT flow_name, TRY_CAST(json_extract_string(d, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS n
  FROM flows) WHERE n IS NOT NULL GROUP BY ALL
"""

VIOLATION_TOTAL_SQL = EVENTS_CTE + """
SELECT (SELECT update_id FROM latest) AS update_id,
       CAST(coalesce((SELECT sum(coalesce(failed_records, 0)) FROM results), 0) AS BIGINT) AS records_flagged
"""

RUN_STATUS_SQL = EVENTS_CTE + """
, flagged AS (SELECT CAST(coalesce(sum(coalesce(failed_records, 0)), 0) AS BIGINT) AS n FROM results)
SELECT latest.update_id, latest.state, flagged.n AS records_flagged,
       CASE WHEN latest.state = 'COMPLETED' AND flagged.n = 0 THEN 'HEALTHY' ELSE 'ATTENTION NEEDED' END AS overall_status
FROM latest, flagged
"""

UPDATE_TIMELINE_SQL = EVENTS_CTE + """
, per_event AS (
  SELECT update_id, pipeline_name, timestamp, event_type,
         CASE WHEN event_type = 'flow_progress'
              THEN TRY_CAST(json_extract_string(d, '$.flow_progress.metrics.num_output_rows') AS BIGINT) END AS n,
         CASE WHEN event_type = 'flow_progress'
              THEN (SELECT sum(coalesce(CAST(x->>'failed_records' AS BIGINT), 0))
                    FROM (SELECT unnest(json_extract(d, '$.flow_progress.data_quality.expectations[*]')) AS x)) END AS f,
         CASE WHEN event_type = 'update_progress' THEN json_extract_string(d, '$.update_progress.state') END AS state
  FROM ev WHERE update_id IS NOT NULL
)
SELECT update_id, max(pipeline_name) AS pipeline_name, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       arg_max(state, (timestamp, state)) FILTER (WHERE event_type = 'update_progress') AS final_state,
       CAST(floor(epoch_us(max(timestamp) - min(timestamp)) / 1000000) AS BIGINT) AS duration_seconds,
       sum(n) AS rows_written, CAST(coalesce(sum(f), 0) AS BIGINT) AS records_flagged
FROM per_event GROUP BY update_id
"""

RULE_FAILURE_TREND_SQL = EVENTS_CTE + """
, all_results AS (
  SELECT CAST(timestamp AS DATE) AS day, update_id, r.dataset, r.name,
         coalesce(r.passed_records, 0) AS p, coalesce(r.failed_records, 0) AS f
  FROM (SELECT timestamp, update_id,
               unnest(from_json(json_extract(d, '$.flow_progress.data_quality.expectations'),
               '[{"name":"VARCHAR","dataset":"VARCHAR","passed_records":"BIGINT","failed_records":"BIGINT"}]')) AS r
        FROM ev WHERE event_type = 'flow_progress')
),
per_update AS (SELECT day, dataset, name, update_id, sum(p) AS p, sum(f) AS f FROM all_results GROUP BY ALL)
SELECT day, dataset, name, sum(p) AS passed_records, sum(f) AS failed_records,
       count(update_id) AS updates, count(*) FILTER (WHERE update_id IS NOT NULL AND f > 0) AS failing_updates
FROM per_update GROUP BY ALL
"""

MALFORMED_EVENT_DETAILS_SQL = """
SELECT id, event_type, timestamp, origin.update_id AS update_id, origin.flow_name AS flow_name,
       CAST(length(details) AS INTEGER) AS length
FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM run_events)
WHERE rn = 1 AND NOT (CASE WHEN json_valid(details) THEN json_type(details) = 'OBJECT' ELSE false END)
"""

FAILED_UPDATE_CAUSES_SQL = EVENTS_CTE + """
, outcomes AS (
  SELECT update_id, max(struct_pack(t := timestamp, s := state)) AS o
  FROM progress WHERE update_id IS NOT NULL AND state IS NOT NULL GROUP BY 1
),
updates AS (
  SELECT e.update_id, min(pipeline_name) AS pipeline_name, any_value(o.o.t) AS t, any_value(o.o.s) AS s
  FROM ev e JOIN outcomes o ON o.update_id = e.update_id GROUP BY 1
),
broken AS (
  SELECT update_id, list_sort(list(DISTINCT r.name)) AS names
  FROM (SELECT update_id, unnest(from_json(json_extract(d, '$.flow_progress.data_quality.expectations'),
               '[{"name":"VARCHAR","failed_records":"BIGINT"}]')) AS r FROM ev)
  WHERE r.failed_records > 0 AND r.name IS NOT NULL GROUP BY 1
),
failed_flows AS (
  SELECT update_id, arg_max(coalesce(flow_name, ''), (timestamp, coalesce(flow_name, ''))) AS flow_name
  FROM ev WHERE event_type = 'flow_progress' AND json_extract_string(d, '$.flow_progress.status') = 'FAILED'
  GROUP BY 1
)
SELECT u.update_id, u.pipeline_name, u.t AS failed_at, nullif(f.flow_name, '') AS failed_flow,
       coalesce(b.names, []) AS violated_rules,
       (SELECT min(c.t) FROM updates c
        WHERE c.s = 'COMPLETED' AND c.pipeline_name = u.pipeline_name AND c.t > u.t) AS recovered_at
FROM updates u LEFT JOIN broken b ON b.update_id = u.update_id LEFT JOIN failed_flows f ON f.update_id = u.update_id
WHERE u.s = 'FAILED'
"""
