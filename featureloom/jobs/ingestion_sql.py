"""DuckDB reference queries for the expected output of the ingestion jobs."""

from featureloom.jobs.shared_sql import LATEST_REPORTS, LONG_SALES, PRICES

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def _parse_records(table: str) -> str:
    """Build a subquery that parses the non-empty CSV lines after each file's header.

    Each row has `line_id`, `header`, `fields` (null for missing values) and a `well_shaped` flag.
    """
    return f"""(
  WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(',' || line, '(?:,(?:{_FIELD_PATTERN}))+') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1)] END AS texts,
      min(line_id) OVER (PARTITION BY file_name) AS header_id
    FROM {table})
  SELECT record.line_id, head.texts AS header, coalesce(len(record.texts) = len(head.texts), false) AS well_shaped,
         [if(text IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, text) FOR text IN record.texts] AS fields
  FROM split record JOIN split head ON head.line_id = record.header_id
  WHERE record.line_id > record.header_id AND record.line != '')"""


def _select_fields(*columns: str) -> str:
    return ", ".join(
        f"fields[list_position(header, '{column}')] AS {column}" for column in columns
    )


PRICE_LINES = rf"""
WITH checked AS (
  SELECT *, CASE WHEN NOT well_shaped THEN 'bad_shape'
                 WHEN NOT regexp_full_match(wm_yr_wk, '[0-9]{{1,18}}')
                   OR NOT regexp_full_match(sell_price, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_value'
                 WHEN store_id IS NULL OR item_id IS NULL OR wm_yr_wk IS NULL THEN 'missing_key'
                 ELSE 'ok' END AS status
  FROM (SELECT line_id, well_shaped, {_select_fields("store_id", "item_id", "wm_yr_wk", "sell_price")}
        FROM {_parse_records("price_csv_lines")}))
SELECT line_id, status, if(status = 'ok', store_id, NULL) AS store_id, if(status = 'ok', item_id, NULL) AS item_id,
       if(status = 'ok', wm_yr_wk, NULL)::BIGINT AS wm_yr_wk, if(status = 'ok', sell_price, NULL)::DOUBLE AS sell_price
FROM checked
"""

SALES_LINES = f"""
WITH cells AS (
  SELECT line_id, {_select_fields("id", "item_id", "store_id")}, name, fields[list_position(header, name)] AS cell
  FROM (SELECT *, unnest(list_distinct(header)) AS name FROM {_parse_records("sales_csv_lines")} WHERE well_shaped)
  WHERE regexp_full_match(name, 'd_[0-9]{{1,5}}')),
accepted AS MATERIALIZED (
  SELECT * FROM cells WHERE id IS NOT NULL
  QUALIFY bool_and(cell IS NULL OR regexp_full_match(cell, '-?[0-9]{{1,18}}')) OVER (PARTITION BY line_id))
SELECT line_id, id, item_id, store_id, DATE '2011-01-29' + (name[3:]::INT - 1) AS date, cell::BIGINT AS sales
FROM accepted
"""

MERGED_SALES = f"""
WITH stored AS (SELECT * FROM {LONG_SALES} WHERE line_no IN (SELECT max(line_no) FROM sales_wide GROUP BY id))
SELECT id, date, if(report_id IS NULL, stored.sales, changes.sales) AS sales, report_id,
       CASE WHEN report_id IS NULL THEN 'kept' WHEN line_no IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM stored FULL JOIN {LATEST_REPORTS} changes USING (id, date)
"""

MERGED_PRICES = f"""
WITH changes AS (
  SELECT * FROM ({PRICE_LINES}) WHERE status = 'ok'
  QUALIFY line_id = max(line_id) OVER (PARTITION BY store_id, item_id, wm_yr_wk))
SELECT store_id, item_id, wm_yr_wk, if(line_id IS NULL, stored.sell_price, changes.sell_price) AS sell_price,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN known THEN 'updated' ELSE 'inserted' END AS action
FROM (SELECT *, true AS known FROM {PRICES}) stored FULL JOIN changes USING (store_id, item_id, wm_yr_wk)
"""

REPUBLISHED_LINES = f"""
WITH lines AS (
  SELECT line_no, id, item_id, dept_id, cat_id, store_id, state_id FROM sales_wide
  QUALIFY line_no = max(line_no) OVER (PARTITION BY id)),
changes AS (SELECT *, date - DATE '2011-01-28' AS day FROM {LATEST_REPORTS} WHERE date >= DATE '2011-01-29'),
series AS (
  SELECT * FROM lines UNION ALL
  SELECT NULL, id, item_id, dept_id, cat_id, store_id, state_id FROM changes ANTI JOIN lines USING (id)
  QUALIFY day = max(day) OVER (PARTITION BY id)),
days AS (SELECT unnest(generate_series(1, greatest(max(day), 1913))) AS day FROM changes)
SELECT s.id, s.item_id, s.dept_id, s.cat_id, s.store_id, s.state_id, count(*)::INT AS n_days,
       string_agg(coalesce(if(c.id IS NULL, h.sales, c.sales)::VARCHAR, ''), ',' ORDER BY d.day) AS day_cells
FROM series s CROSS JOIN days d
LEFT JOIN {LONG_SALES} h ON h.line_no = s.line_no AND h.day = d.day LEFT JOIN changes c ON c.id = s.id AND c.day = d.day
GROUP BY ALL"""
