"""DuckDB reference queries for the expected output of the housekeeping jobs."""

from featureloom.jobs.shared_sql import nan_to_null

_SAVES = "(SELECT DISTINCT * FROM feature_saves)"

_LATEST_SAVES = f"""(
  SELECT *, count(*) OVER (PARTITION BY identifier) AS n_saves FROM {_SAVES}
  QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY creation_timestamp DESC, save_id DESC) = 1)"""

_INPUT_SOURCES = """(
  SELECT reader.definition_id, name, max(source.definition_id) AS source_id
  FROM (SELECT definition_id, list_id, unnest([value_column, group_column, date_column]) AS name
        FROM feature_definitions) reader
  LEFT JOIN feature_definitions source
    ON source.list_id = reader.list_id AND source.feature_name = name AND source.definition_id < reader.definition_id
  GROUP BY ALL)"""

CURRENT_ENTRIES = f"SELECT md5(identifier) AS feature_key, filename, creation_timestamp, n_saves FROM {_LATEST_SAVES}"

RESOLVED_REQUESTS = f"""
SELECT request_id, md5(identifier) AS feature_key, save_id IS NOT NULL AS registered, filename,
       if(registered AND force_calculation IS NOT TRUE, 'loaded', 'calculated') AS method
FROM feature_requests LEFT JOIN {_LATEST_SAVES} USING (identifier)
"""

REQUESTS_AS_OF = f"""
SELECT request_id, count(save_id) OVER (PARTITION BY request_id) AS n_versions, save_id, filename
FROM feature_requests request
LEFT JOIN {_SAVES} save ON save.identifier = request.identifier AND creation_timestamp <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY creation_timestamp DESC, save_id DESC) = 1
"""

FILE_STATUSES = f"""
SELECT filename,
       CASE WHEN modified_at IS NULL THEN 'dangling' WHEN is_current AND size_bytes = 0 THEN 'empty'
            WHEN is_current THEN 'live' WHEN filename IN (SELECT filename FROM feature_saves) THEN 'superseded'
            ELSE 'stray' END AS status,
       size_bytes
FROM feature_files FULL JOIN (SELECT DISTINCT filename, true AS is_current FROM {_LATEST_SAVES}) USING (filename)
"""

CATALOG = f"""
WITH parsed AS (
  SELECT md5(identifier) AS feature_key, try_cast(identifier AS JSON) AS doc, doc -> '$.inputs[0]' AS first_input
  FROM (SELECT DISTINCT identifier FROM feature_saves)),
kinds AS (
  SELECT *, CASE
    WHEN (first_input ->> 'source_feature_name') IS NOT NULL
      THEN ['rolling_avg', 'source_feature_name', 'source_identifier']
    WHEN (first_input ->> 'feature_to_average_name') IS NOT NULL
      THEN ['group_avg', 'feature_to_average_name', 'feature_to_average_identifier']
    WHEN (first_input ->> 'source_feature_name_for_trend') IS NOT NULL
      THEN ['daily_trend', 'source_feature_name_for_trend', 'data_identifier_feature_for_trend']
    END AS fields, try_cast(first_input ->> fields[3] AS JSON) AS figures
  FROM parsed)
SELECT feature_key, coalesce(doc ->> 'name', doc ->> 'label') AS feature_name, coalesce(fields[1], 'custom') AS kind,
       first_input ->> fields[2] AS value_column,
       coalesce(first_input ->> 'feature_to_group_by_name', first_input ->> 'source_feature_name_to_group')
         AS group_column,
       try_cast([json_extract_string(p, 'param_value') FOR p IN json_extract(doc, '$.parameters[*]')
                 IF json_extract_string(p, 'param_name') = 'window'][1] AS INT) AS window_size,
       try_cast(figures ->> 'n_rows' AS BIGINT) AS input_rows,
       {nan_to_null("try_cast(figures ->> 'mean' AS DOUBLE)")} AS input_mean
FROM kinds
"""

USAGE = """
WITH asked AS (
  SELECT identifier, count(*) AS n, count(*) FILTER (force_calculation) AS forced, max(requested_at) AS latest
  FROM feature_requests GROUP BY ALL),
saved AS (SELECT identifier, count(DISTINCT save_id) AS n FROM feature_saves GROUP BY ALL),
sized AS (
  SELECT identifier, sum(size_bytes)::BIGINT AS bytes
  FROM (SELECT DISTINCT identifier, filename FROM feature_saves) JOIN feature_files USING (filename) GROUP BY ALL)
SELECT md5(identifier) AS feature_key, coalesce(asked.n, 0) AS n_requests, coalesce(forced, 0) AS n_forced,
       latest AS last_requested_at, coalesce(saved.n, 0) AS n_saves, coalesce(bytes, 0) AS stored_bytes
FROM asked FULL JOIN saved USING (identifier) LEFT JOIN sized USING (identifier)
"""

TIME_BY_METHOD = f"""
SELECT *, row_number() OVER (ORDER BY total_time DESC, method)::INT AS place
FROM (SELECT method, count(*) AS n_rows, coalesce(sum({nan_to_null("time")}), 0) AS total_time
      FROM run_timings GROUP BY ALL)
"""

TIME_BY_FEATURE = f"""
SELECT feature_label, data_length, count(DISTINCT run_id) AS n_runs,
       avg({nan_to_null("time")}) FILTER (method = 'calculated') AS calculated_time,
       avg({nan_to_null("time")}) FILTER (method = 'loaded') AS loaded_time,
       calculated_time / nullif(loaded_time, 0) AS speedup
FROM run_timings GROUP BY feature_label, data_length
"""

DEFINITION_STATUSES = """
WITH context AS (
  SELECT *,
    list_concat(
      ['id', 'item_id', 'dept_id', 'cat_id', 'store_id', 'state_id', 'date', 'sales', 'revenue', 'sell_price_per_week'],
      list(feature_name) OVER (
        PARTITION BY list_id ORDER BY definition_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS known,
    CASE kind WHEN 'group_avg' THEN [value_column, group_column]
              WHEN 'daily_trend' THEN [value_column, group_column, date_column] ELSE [value_column] END AS needed,
    CASE kind WHEN 'rolling_avg' THEN 1 WHEN 'daily_trend' THEN 2 END AS smallest_window
  FROM feature_definitions)
SELECT definition_id, list_id,
       CASE WHEN list_count(needed) < len(needed) OR smallest_window > 0 AND window_size IS NULL THEN 'missing_setting'
            WHEN window_size < smallest_window THEN 'bad_window'
            WHEN NOT list_has_all(known, needed) THEN 'unknown_input'
            WHEN list_contains(known, feature_name) THEN 'replaces_column' ELSE 'ok' END AS status
FROM context
"""

ANCESTORS = f"""
WITH RECURSIVE edges AS MATERIALIZED (SELECT * FROM {_INPUT_SOURCES} WHERE source_id IS NOT NULL),
paths(definition_id, ancestor_id, steps) AS (
  SELECT definition_id, source_id, 1 FROM edges
  UNION
  SELECT paths.definition_id, source_id, steps + 1 FROM paths JOIN edges ON edges.definition_id = ancestor_id)
SELECT definition_id, ancestor_id, min(steps) AS distance FROM paths GROUP BY ALL
"""

RECOMPUTE_WAVES = f"""
WITH RECURSIVE edges AS MATERIALIZED (SELECT * FROM {_INPUT_SOURCES}),
stale(definition_id, steps) AS (
  SELECT definition_id, 1 FROM edges WHERE name = 'sales' AND source_id IS NULL
  UNION
  SELECT edges.definition_id, steps + 1 FROM stale JOIN edges ON source_id = stale.definition_id)
SELECT definition_id, list_id, feature_name, max(steps) AS wave
FROM stale JOIN feature_definitions USING (definition_id) GROUP BY ALL
"""
