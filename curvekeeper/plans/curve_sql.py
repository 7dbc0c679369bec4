"""Reference SQL for the curve jobs, written for DuckDB over the stored tables.

Each constant states, in plain SQL over views named after the tables, what the job of
the same name returns. The SQL is written independently of the Spark code (maturity
months come from a regular expression here, from the schema there), so the tests that
compare the two catch mistakes in either. The ``{known_at}``-style placeholders are
filled with the same parameters the job gets.
"""

from __future__ import annotations

# Typed long rows, current values and revision history, shared by the queries below.
BASE_CTES = r"""
cells AS (
  UNPIVOT (SELECT date, series, _source_file, _file_modified_at, _ingested_at,
                  COLUMNS('^t_[0-9]+(_[0-9]+)?_(mo|month|months|yr|year|years)$')
           FROM bronze_quotes)
  ON COLUMNS('^t_') INTO NAME column_name VALUE yield_raw
),
long_rows AS (
  SELECT series,
         CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS curve_date,
         CAST(regexp_extract(column_name, '^t_([0-9]+)', 1)
              || CASE WHEN regexp_matches(column_name, '^t_[0-9]+_[0-9]+_')
                      THEN '.' || regexp_extract(column_name, '^t_[0-9]+_([0-9]+)_', 1) ELSE '' END
              AS DOUBLE)
           * CASE WHEN regexp_matches(column_name, '_(yr|year|years)$') THEN 12 ELSE 1 END
           AS maturity_months,
         TRY_CAST(trim(yield_raw) AS DOUBLE) AS yield_pct,
         _source_file, _file_modified_at, _ingested_at
  FROM cells
  WHERE trim(yield_raw) <> ''
),
passing AS (SELECT * FROM long_rows WHERE yield_pct BETWEEN -2 AND 25),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series, curve_date, maturity_months
                               ORDER BY _file_modified_at DESC, _source_file DESC, yield_pct DESC) AS rn
  FROM passing
),
current AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
winners AS (
  SELECT series, curve_date, maturity_months, _file_modified_at,
         arg_max(yield_pct, _source_file || '|' || printf('%020.6f', yield_pct + 100)) AS yield_pct
  FROM passing GROUP BY ALL
),
changes AS (
  SELECT *, lag(yield_pct) OVER (PARTITION BY series, curve_date, maturity_months
                                 ORDER BY _file_modified_at) AS prev_yield
  FROM winners
),
history AS (
  SELECT series, curve_date, maturity_months, yield_pct, _file_modified_at AS __START_AT,
         lead(_file_modified_at) OVER (PARTITION BY series, curve_date, maturity_months
                                       ORDER BY _file_modified_at) AS __END_AT
  FROM changes WHERE prev_yield IS NULL OR prev_yield <> yield_pct
),
daily AS (
  SELECT series, curve_date,
         max(yield_pct) FILTER (WHERE maturity_months = 3) AS y_3m,
         max(yield_pct) FILTER (WHERE maturity_months = 24) AS y_2y,
         max(yield_pct) FILTER (WHERE maturity_months = 120) AS y_10y,
         max(yield_pct) FILTER (WHERE maturity_months = 360) AS y_30y
  FROM current WHERE maturity_months IN (3, 24, 120, 360) GROUP BY ALL
),
spreads AS (
  SELECT *, round(y_10y - y_2y, 4) AS spread_10y_2y, round(y_10y - y_3m, 4) AS spread_10y_3m
  FROM daily
)
"""


def label_sql(months: str) -> str:
    """Display label of a maturity column: whole years from one year up as <n>Y, else months."""
    return (
        f"CASE WHEN {months} >= 12 AND {months} % 12 = 0 "
        f"THEN CAST(CAST({months} / 12 AS BIGINT) AS VARCHAR) || 'Y' "
        f"ELSE regexp_replace(CAST({months} AS VARCHAR), '\\.0$', '') || 'M' END"
    )


def with_base(select: str) -> str:
    """A full statement: the shared CTEs, then ``select``."""
    return "WITH " + BASE_CTES.strip() + "\n" + select


CURVE_DAILY_METRICS_SQL = with_base("""
SELECT series, curve_date, y_3m, y_2y, y_10y, y_30y, spread_10y_2y, spread_10y_3m,
       CASE WHEN spread_10y_2y IS NULL THEN NULL WHEN spread_10y_2y < 0 THEN 'inverted'
            WHEN spread_10y_2y < 0.10 THEN 'flat' ELSE 'normal' END AS curve_shape,
       CASE WHEN curve_date IS NOT NULL
            THEN round(y_10y - lag(y_10y) OVER (PARTITION BY series ORDER BY curve_date), 4) END AS change_1d_10y
FROM spreads
""")

INVERTED_DAYS_SQL = with_base("""
SELECT series, curve_date, spread_10y_2y FROM spreads WHERE spread_10y_2y < 0
""")

KEY_TENOR_PIVOT_SQL = with_base("SELECT * FROM daily")

CURVE_SPREADS_SQL = with_base("SELECT series, curve_date, spread_10y_2y, spread_10y_3m FROM spreads")

CURVE_SHAPE_SQL = with_base("""
SELECT series, curve_date, spread_10y_2y,
       CASE WHEN spread_10y_2y IS NULL THEN NULL WHEN spread_10y_2y < 0 THEN 'inverted'
            WHEN spread_10y_2y < 0.10 THEN 'flat' ELSE 'normal' END AS curve_shape
FROM spreads
""")

DAILY_CHANGE_SQL = with_base("""
SELECT series, curve_date,
       CASE WHEN curve_date IS NOT NULL
            THEN lag(curve_date) OVER (PARTITION BY series ORDER BY curve_date) END AS prev_curve_date, y_10y,
       CASE WHEN curve_date IS NOT NULL
            THEN round(y_10y - lag(y_10y) OVER (PARTITION BY series ORDER BY curve_date), 4) END AS change_1d_10y
FROM daily
""")

INVERSION_EPISODES_SQL = with_base("""
, flagged AS (
  SELECT series, curve_date, spread_10y_2y, coalesce(spread_10y_2y < 0, false) AS inv,
         row_number() OVER (PARTITION BY series ORDER BY curve_date)
         - row_number() OVER (PARTITION BY series, coalesce(spread_10y_2y < 0, false) ORDER BY curve_date) AS grp
  FROM spreads
)
SELECT series, min(curve_date) AS start_date, max(curve_date) AS end_date, count(*) AS days,
       min(spread_10y_2y) AS min_spread
FROM flagged WHERE inv GROUP BY series, grp
""")

SCD2_HISTORY_SQL = with_base("SELECT * FROM history")

SCD2_AS_OF_SQL = with_base("""
SELECT * FROM history
WHERE __START_AT <= TIMESTAMPTZ '{known_at}' AND (__END_AT IS NULL OR __END_AT > TIMESTAMPTZ '{known_at}')
""")

LATEST_OBSERVATION_SQL = with_base("""
SELECT c.series, c.curve_date, c.maturity_months, c.yield_pct, c._source_file, c._file_modified_at,
       s.observations, s.files
FROM current c JOIN (
  SELECT series, curve_date, maturity_months, count(*) AS observations,
         count(DISTINCT _source_file) AS files
  FROM passing GROUP BY ALL) s
ON c.series IS NOT DISTINCT FROM s.series AND c.curve_date IS NOT DISTINCT FROM s.curve_date
   AND c.maturity_months = s.maturity_months
""")

HISTORY_DIFF_SQL = with_base("""
, v1 AS (SELECT * FROM history WHERE __START_AT <= TIMESTAMPTZ '{t1}' AND (__END_AT IS NULL OR __END_AT > TIMESTAMPTZ '{t1}')),
v2 AS (SELECT * FROM history WHERE __START_AT <= TIMESTAMPTZ '{t2}' AND (__END_AT IS NULL OR __END_AT > TIMESTAMPTZ '{t2}'))
SELECT coalesce(v1.series, v2.series) AS series, coalesce(v1.curve_date, v2.curve_date) AS curve_date,
       coalesce(v1.maturity_months, v2.maturity_months) AS maturity_months,
       v1.yield_pct AS value_t1, v2.yield_pct AS value_t2
FROM v1 FULL JOIN v2 ON v1.series IS NOT DISTINCT FROM v2.series
  AND v1.curve_date IS NOT DISTINCT FROM v2.curve_date AND v1.maturity_months = v2.maturity_months
WHERE v1.yield_pct IS DISTINCT FROM v2.yield_pct
""")

REVISION_SUMMARY_SQL = with_base("""
SELECT series, curve_date, maturity_months, count(*) AS versions,
       arg_min(yield_pct, __START_AT) AS first_yield, min(__START_AT) AS first_known_at,
       arg_max(yield_pct, __START_AT) AS current_yield, max(__START_AT) AS last_revised_at,
       round(arg_max(yield_pct, __START_AT) - arg_min(yield_pct, __START_AT), 4) AS net_revision
FROM history GROUP BY ALL HAVING count(*) >= 2
""")

REVISION_STATS_BY_SERIES_SQL = with_base("""
, per_key AS (
  SELECT series, curve_date, maturity_months, count(*) AS versions,
         abs(arg_max(yield_pct, __START_AT) - arg_min(yield_pct, __START_AT)) AS net
  FROM history GROUP BY ALL)
SELECT series, count(*) AS points, count(*) FILTER (WHERE versions >= 2) AS revised_points,
       sum(versions) AS versions, avg(net) FILTER (WHERE versions >= 2) AS mean_abs_revision
FROM per_key GROUP BY series
""")

APPROX_REVISED_KEYS_SQL = with_base("""
, per_key AS (SELECT series, curve_date, maturity_months, count(*) AS versions FROM history GROUP BY ALL)
SELECT series, count(*) AS points, count(*) FILTER (WHERE versions >= 2) AS revised_points
FROM per_key GROUP BY series
""")

EXPECTATION_METRICS_SQL = with_base("""
SELECT 'quotes_long' AS dataset, name, action, count(*) - sum(bad) AS passed_records, sum(bad) AS failed_records
FROM (
  SELECT 'valid_curve_date' AS name, 'fail' AS action, CASE WHEN curve_date IS NULL THEN 1 ELSE 0 END AS bad FROM long_rows
  UNION ALL
  SELECT 'known_maturity', 'fail', CASE WHEN maturity_months IS NULL THEN 1 ELSE 0 END FROM long_rows
  UNION ALL
  SELECT 'yield_in_range', 'drop', CASE WHEN coalesce(yield_pct BETWEEN -2 AND 25, false) THEN 0 ELSE 1 END FROM long_rows
) GROUP BY ALL
""")

EXPECT_WARN_SQL = with_base("""
SELECT 'curve_daily' AS dataset, 'has_10y_and_2y' AS name,
       count(*) FILTER (WHERE y_10y IS NOT NULL AND y_2y IS NOT NULL) AS passed_records,
       count(*) FILTER (WHERE NOT (y_10y IS NOT NULL AND y_2y IS NOT NULL)) AS failed_records
FROM daily
""")

DUPLICATE_KEYS_SQL = with_base("""
SELECT coalesce(sum(n), 0) AS row_count, count(*) FILTER (WHERE n > 1) AS duplicate_keys,
       coalesce(sum(n - 1), 0) AS surplus_rows
FROM (SELECT series, curve_date, maturity_months, count(*) AS n FROM passing GROUP BY ALL)
""")

TABLE_STATS_SQL = with_base("SELECT count(*) AS row_count, max(curve_date) AS latest_curve_date FROM current")

DATA_AGE_SQL = with_base("""
SELECT max(curve_date) AS latest_curve_date,
       CAST(DATE '{today}' - max(curve_date) AS INTEGER) AS age_days
FROM current
""")

TABLE_HEALTH_SQL = with_base("""
SELECT count(*) AS row_count, max(curve_date) AS latest_curve_date, 0 AS duplicate_keys,
       CAST(DATE '{today}' - max(curve_date) AS INTEGER) AS age_days
FROM current
""")

HEALTH_BY_SERIES_SQL = with_base("""
SELECT series, count(*) AS row_count, max(curve_date) AS latest_curve_date, 0 AS duplicate_keys,
       CAST(DATE '{today}' - max(curve_date) AS INTEGER) AS age_days
FROM current GROUP BY series
""")

STALE_SERIES_SQL = with_base("""
SELECT l.series, l.latest_curve_date, l.age_days, s.issuer, s.currency, s.curve_kind
FROM (SELECT series, max(curve_date) AS latest_curve_date,
             CAST(DATE '{today}' - max(curve_date) AS INTEGER) AS age_days
      FROM current GROUP BY series) l
LEFT JOIN curve_series s ON s.series_code = l.series
WHERE l.age_days > {max_age_days}
""")

MATURITY_COVERAGE_SQL = with_base("""
SELECT c.series, year(c.curve_date) AS year, c.maturity_months, count(*) AS dates_with_value,
       any_value(d.series_dates) AS series_dates, count(*) / NULLIF(any_value(d.series_dates), 0) AS coverage
FROM current c JOIN (SELECT series, year(curve_date) AS year, count(DISTINCT curve_date) AS series_dates
                     FROM current GROUP BY ALL) d
  ON c.series IS NOT DISTINCT FROM d.series AND year(c.curve_date) IS NOT DISTINCT FROM d.year
GROUP BY ALL
""")

CURVE_POINTS_SQL = with_base("""
SELECT series, curve_date,
       list(struct_pack(months := maturity_months,
                        label := """ + label_sql("maturity_months") + """,
                        yield_pct := yield_pct) ORDER BY maturity_months) AS points,
       CAST(count(*) AS INTEGER) AS n_points
FROM current GROUP BY ALL
""")

CURVE_SNAPSHOT_SQL = with_base("""
SELECT c.series, c.curve_date, c.maturity_months,
       """ + label_sql("c.maturity_months") + """ AS label, c.yield_pct
FROM current c
JOIN (SELECT series, max(curve_date) AS d FROM current GROUP BY series) m
  ON c.series IS NOT DISTINCT FROM m.series AND c.curve_date = m.d
""")

CURVE_COMPARISON_SQL = with_base("""
, latest AS (SELECT series, max(curve_date) AS l FROM current GROUP BY series),
back AS (SELECT c.series, max(c.curve_date) AS b FROM current c
         JOIN latest ON c.series IS NOT DISTINCT FROM latest.series
         WHERE c.curve_date <= latest.l - INTERVAL 30 DAY GROUP BY c.series)
SELECT c.series, 'latest' AS role, c.curve_date, c.maturity_months, c.yield_pct
FROM current c JOIN latest ON c.series IS NOT DISTINCT FROM latest.series AND c.curve_date = latest.l
UNION ALL
SELECT c.series, 'lookback', c.curve_date, c.maturity_months, c.yield_pct
FROM current c JOIN back ON c.series IS NOT DISTINCT FROM back.series AND c.curve_date = back.b
""")

AS_OF_CURVE_METRICS_SQL = with_base("""
, known AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series, curve_date, maturity_months
                                 ORDER BY _file_modified_at DESC, _source_file DESC, yield_pct DESC) AS k
    FROM passing WHERE _file_modified_at <= TIMESTAMPTZ '{known_at}') WHERE k = 1),
kd AS (
  SELECT series, curve_date,
         max(yield_pct) FILTER (WHERE maturity_months = 24) AS y_2y,
         max(yield_pct) FILTER (WHERE maturity_months = 120) AS y_10y
  FROM known WHERE maturity_months IN (3, 24, 120, 360) GROUP BY ALL)
SELECT series, curve_date, y_2y, y_10y, round(y_10y - y_2y, 4) AS spread_10y_2y,
       CASE WHEN round(y_10y - y_2y, 4) IS NULL THEN NULL WHEN round(y_10y - y_2y, 4) < 0 THEN 'inverted'
            WHEN round(y_10y - y_2y, 4) < 0.10 THEN 'flat' ELSE 'normal' END AS curve_shape
FROM kd
""")

PIT_LOOKUP_SQL = with_base("""
, first_known AS (SELECT series, curve_date, min(__START_AT) AS t FROM history GROUP BY ALL),
resolved AS (
  SELECT r.request_id, r.series, r.maturity_months AS req_m, r.known_at,
         coalesce(r.curve_date, (SELECT max(f.curve_date) FROM first_known f
                                 WHERE f.series = r.series AND f.t <= r.known_at)) AS d
  FROM pit_requests r)
SELECT r.request_id, r.series, h.curve_date, h.maturity_months, h.yield_pct, h.__START_AT
FROM resolved r JOIN history h ON h.series = r.series AND h.curve_date = r.d
WHERE (r.req_m IS NULL OR r.req_m = h.maturity_months)
  AND h.__START_AT <= r.known_at AND (h.__END_AT IS NULL OR h.__END_AT > r.known_at)
""")

def render(statement: str, **params) -> str:
    """Fill ``{name}`` placeholders; other braces (regular expressions) are left alone."""
    for name, value in params.items():
        statement = statement.replace("{" + name + "}", str(value))
    return statement


UNPIVOT_CURVE_SQL = r"""
WITH b AS (SELECT date, series, _source_file, _file_modified_at,
                  COLUMNS('^t_[0-9]+(_[0-9]+)?_(mo|month|months|yr|year|years)$')
           FROM bronze_quotes)
SELECT date, series, column_name, yield_raw, _source_file, _file_modified_at
FROM (FROM b UNPIVOT INCLUDE NULLS (yield_raw FOR column_name IN (COLUMNS('^t_'))))
"""

DROP_BLANK_CELLS_SQL = r"""
SELECT date, series, column_name, trim(yield_raw) AS yield_raw, _source_file, _file_modified_at FROM (
  UNPIVOT (SELECT date, series, _source_file, _file_modified_at,
                  COLUMNS('^t_[0-9]+(_[0-9]+)?_(mo|month|months|yr|year|years)$')
           FROM bronze_quotes)
  ON COLUMNS('^t_') INTO NAME column_name VALUE yield_raw)
WHERE trim(yield_raw) <> ''
"""

TYPED_LONG_SQL = with_base("""
SELECT series, curve_date, maturity_months, """ + label_sql("maturity_months") + """ AS maturity_label,
       yield_pct, _source_file, _file_modified_at, _ingested_at
FROM long_rows
""")

EXPECT_DROP_SQL = with_base("""
SELECT series, curve_date, maturity_months, yield_pct, _source_file, _file_modified_at FROM passing
""")

SCD2_CURRENT_SQL = with_base("""
SELECT series, curve_date, maturity_months, """ + label_sql("maturity_months") + """ AS maturity_label,
       yield_pct, __START_AT, __END_AT
FROM history WHERE __END_AT IS NULL
""")

REJECTED_VALUE_PROFILE_SQL = with_base("""
SELECT trim(c.yield_raw) AS raw_value,
       any_value(CASE WHEN TRY_CAST(trim(c.yield_raw) AS DOUBLE) IS NULL THEN 'unparseable'
                      WHEN isnan(TRY_CAST(trim(c.yield_raw) AS DOUBLE)) THEN 'nan' ELSE 'out_of_range' END) AS kind,
       count(*) AS rows, count(DISTINCT c._source_file) AS files, count(DISTINCT c.series) AS series_count,
       min(c._source_file) AS example_file
FROM cells c
WHERE trim(c.yield_raw) <> ''
  AND NOT coalesce(TRY_CAST(trim(c.yield_raw) AS DOUBLE) BETWEEN -2 AND 25, false)
GROUP BY 1
""")

DUPLICATE_BRONZE_ROWS_SQL = """
SELECT _source_file, date, series, copies
FROM (SELECT *, count(*) AS copies FROM bronze_quotes GROUP BY ALL) WHERE copies > 1
"""

LATE_FILES_SQL = """
WITH f AS (SELECT _source_file, max(_file_modified_at) AS m, min(_ingested_at) AS l, count(*) AS n
           FROM bronze_quotes GROUP BY 1)
SELECT a._source_file, a.m AS _file_modified_at, a.l AS loaded_at, count(*) AS newer_loaded_before,
       CAST(floor(epoch_us(max(b.m) - a.m) / 1000000) AS BIGINT) AS max_gap_seconds, a.n AS rows
FROM f a JOIN f b ON b.l < a.l AND b.m > a.m
GROUP BY a._source_file, a.m, a.l, a.n
"""

TENOR_LABEL_SQL = """
SELECT months, """ + label_sql("months") + """ AS label, CAST(count(*) AS INTEGER) AS columns FROM (
  SELECT CAST(regexp_extract(column_name, '^t_([0-9]+)', 1)
              || CASE WHEN regexp_matches(column_name, '^t_[0-9]+_[0-9]+_')
                      THEN '.' || regexp_extract(column_name, '^t_[0-9]+_([0-9]+)_', 1) ELSE '' END AS DOUBLE)
         * CASE WHEN regexp_matches(column_name, '_(yr|year|years)$') THEN 12 ELSE 1 END AS months
  FROM (SELECT column_name FROM (DESCRIBE SELECT * FROM bronze_quotes)
        WHERE regexp_full_match(column_name, 't_[0-9]+(_[0-9]+)?_(mo|month|months|yr|year|years)')))
GROUP BY months
"""

CURVE_SNAPSHOT_CUTOFF_SQL = with_base("""
SELECT c.series, c.curve_date, c.maturity_months,
       """ + label_sql("c.maturity_months") + """ AS label, c.yield_pct
FROM current c
JOIN (SELECT series, max(curve_date) AS d FROM current WHERE curve_date <= DATE '{cutoff}' GROUP BY series) m
  ON c.series IS NOT DISTINCT FROM m.series AND c.curve_date = m.d
""")

REVISION_LAG_BY_SERIES_SQL = with_base("""
SELECT series, count(*) AS revised_points,
       avg(epoch_us(l - f) / 3600000000.0) AS mean_lag_hours, max(epoch_us(l - f) / 3600000000.0) AS max_lag_hours
FROM (SELECT series, curve_date, maturity_months, min(__START_AT) AS f, max(__START_AT) AS l, count(*) AS v
      FROM history GROUP BY ALL) WHERE v >= 2
GROUP BY series
""")

FIRST_PRINT_SIGNALS_SQL = with_base("""
, known AS (
  SELECT series, curve_date, greatest(min(__START_AT) FILTER (WHERE maturity_months = 24),
                                      min(__START_AT) FILTER (WHERE maturity_months = 120)) AS known_at
  FROM history WHERE maturity_months IN (24, 120) GROUP BY ALL HAVING count(DISTINCT maturity_months) = 2
),
legs AS (
  SELECT k.*, h.maturity_months AS m, h.yield_pct AS y, __END_AT IS NULL AS is_open,
         __START_AT <= known_at AND (__END_AT IS NULL OR __END_AT > known_at) AS is_first
  FROM known k JOIN history h
    ON h.series IS NOT DISTINCT FROM k.series AND h.curve_date IS NOT DISTINCT FROM k.curve_date
),
both_spreads AS (
  SELECT series, curve_date, known_at,
         round(max(y) FILTER (WHERE is_first AND m = 120) - max(y) FILTER (WHERE is_first AND m = 24), 4) AS f,
         round(max(y) FILTER (WHERE is_open AND m = 120) - max(y) FILTER (WHERE is_open AND m = 24), 4) AS c
  FROM legs GROUP BY ALL
),
shapes AS (
  SELECT *, CASE WHEN f < 0 THEN 'inverted' WHEN f < 0.10 THEN 'flat' ELSE 'normal' END AS first_shape,
         CASE WHEN c < 0 THEN 'inverted' WHEN c < 0.10 THEN 'flat' ELSE 'normal' END AS current_shape
  FROM both_spreads
)
SELECT series, curve_date, known_at, f AS first_spread, c AS current_spread, first_shape, current_shape,
       first_shape <> current_shape AS flipped
FROM shapes
""")

RECESSION_SIGNAL_MONTHLY_SQL = with_base("""
, monthly AS (
  SELECT series, CAST(date_trunc('month', curve_date) AS DATE) AS month, count(*) AS days,
         avg(y_10y - y_3m) AS mean_spread
  FROM daily WHERE curve_date IS NOT NULL AND y_10y IS NOT NULL AND y_3m IS NOT NULL GROUP BY 1, 2
),
breaks AS (
  SELECT a.series, a.month, max(b.month) AS last_break
  FROM monthly a JOIN (
    SELECT series, month FROM monthly WHERE round(mean_spread, 6) >= 0
    UNION ALL
    SELECT series, CAST(month - INTERVAL 1 MONTH AS DATE) FROM monthly m
    WHERE NOT EXISTS (SELECT 1 FROM monthly p WHERE p.series IS NOT DISTINCT FROM m.series
                      AND p.month = m.month - INTERVAL 1 MONTH)
  ) b ON a.series IS NOT DISTINCT FROM b.series AND b.month <= a.month
  GROUP BY ALL
)
SELECT m.series, m.month, m.days, m.mean_spread, date_diff('month', last_break, m.month) AS months_inverted
FROM monthly m JOIN breaks b ON m.series IS NOT DISTINCT FROM b.series AND m.month = b.month
""")

SUSPECT_SPIKES_SQL = with_base("""
, beside AS (
  SELECT series, curve_date, maturity_months, yield_pct,
         lag(yield_pct) OVER w AS p, lead(yield_pct) OVER w AS n, _source_file
  FROM current WHERE curve_date IS NOT NULL
  WINDOW w AS (PARTITION BY series, maturity_months ORDER BY curve_date)
)
SELECT * FROM beside
WHERE (round(yield_pct - p, 4) >= 1 AND round(yield_pct - n, 4) >= 1)
   OR (round(p - yield_pct, 4) >= 1 AND round(n - yield_pct, 4) >= 1)
""")
