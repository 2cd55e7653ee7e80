"""DuckDB reference queries for the ingestion jobs, over ``csv_lines`` and the stored tables.

Each line is unpivoted to one row per field, validated field by field, and pivoted back.
"""

from heatfeat.schemas import CSV_COLUMN_NAMES, DECLARED_TABLES, ENTITY_SCHEMAS

_DECLARED_COLUMNS = ",\n".join(
    f"('{table.name}', '{table.entity}', '{table.dataset}', {position}, '{field.name}', "
    f"'{CSV_COLUMN_NAMES.get(field.name, field.name)}', '{field.dataType.typeName()}', {field.nullable})"
    for table in DECLARED_TABLES
    for position, field in enumerate(table.schema)
)

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

# CTEs that produce ``cells`` (one row per field) and ``verdicts`` (one validation result per line).
PARSED_LINES = rf"""
declared (table_name, entity, dataset, column_no, column_name, heading, kind, optional) AS (
    VALUES {_DECLARED_COLUMNS}
), lines AS MATERIALIZED (
    SELECT *, regexp_extract(file_path, '([^/]*)\.csv$', 1) AS table_name,
           CASE WHEN regexp_full_match(line_text, '{_FIELD}(?:,{_FIELD})*') THEN list_transform(
               regexp_extract_all(line_text || ',', '({_FIELD}),', 1),
               lambda it: if(starts_with(it, '"'), replace(it[2:-2], '""', '"'), it)
           ) END AS fields
    FROM csv_lines
    WHERE ends_with(file_path, '.csv')
), headers AS (
    SELECT file_path, list_transform(fields, lambda it: lower(it)) AS headings
    FROM lines
    JOIN (SELECT table_name, list(lower(heading)) AS wanted FROM declared GROUP BY ALL)
         USING (table_name)
    WHERE line_no = 1 AND list_sort(headings) = list_sort(wanted)
), cells AS MATERIALIZED (
    SELECT file_path, line_no, declared.*,
           fields[list_position(headings, lower(heading))] AS field,
           regexp_replace(field, '^ +| +$', '', 'g') AS bare,
           lower(bare) IN ('', 'na', 'n/a', 'none', 'null', '.') AS is_empty,
           if(is_empty, NULL, field) AS as_string,
           CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(bare AS DOUBLE))
                THEN try_cast(bare AS DOUBLE) END AS as_double,
           if(as_double IS NULL, NULL, try_cast(bare AS DECIMAL(38, 18))) AS exact,
           CASE WHEN exact % 1 = 0 AND (exact <> 0) = regexp_matches(bare, '^[^eE]*[1-9]')
                THEN try_cast(exact AS BIGINT) END AS as_long,
           CASE WHEN regexp_full_match(bare, '\d{{4}}(-\d\d){{2}} \d\d(:\d\d){{2}}(\.\d{{1,6}})?')
                 AND try_cast(bare[:19] AS TIMESTAMP)::VARCHAR = bare[:19]
                THEN try_cast(bare AS TIMESTAMP) END AS as_timestamp_ntz,
           CASE kind WHEN 'double' THEN as_double IS NULL
                     WHEN 'long' THEN as_long IS NULL
                     WHEN 'timestamp_ntz' THEN as_timestamp_ntz IS NULL END AS is_unreadable
    FROM lines JOIN headers USING (file_path) JOIN declared USING (table_name)
    WHERE len(fields) = len(headings)
), verdicts AS MATERIALIZED (
    SELECT file_path, line_no, line_text, coalesce(invalid, missing) AS bad_column,
           CASE WHEN table_name NOT IN (SELECT table_name FROM declared) THEN 'unknown_table'
                WHEN faults.line_no IS NULL THEN 'bad_layout'
                WHEN invalid IS NOT NULL THEN 'bad_value'
                WHEN missing IS NOT NULL THEN 'missing_value' END AS reason
    FROM lines
    LEFT JOIN (
        SELECT file_path, line_no,
               arg_min(column_name, column_no) FILTER (is_unreadable AND NOT is_empty) AS invalid,
               arg_min(column_name, column_no) FILTER (is_empty AND NOT optional) AS missing
        FROM cells GROUP BY ALL
    ) faults USING (file_path, line_no)
    WHERE line_no > 1 AND line_text <> ''
)
"""


def accepted_rows(entity: str) -> str:
    """Build SQL over ``PARSED_LINES`` for an entity's valid rows, with file, line and dataset."""
    columns_sql = ", ".join(
        f"any_value(as_{field.dataType.typeName()}) FILTER (column_name = '{field.name}') AS {field.name}"
        for field in ENTITY_SCHEMAS[entity]
    )
    return f"""
    SELECT file_path, line_no, dataset, {columns_sql}
    FROM cells JOIN verdicts USING (file_path, line_no)
    WHERE entity = '{entity}' AND reason IS NULL
    GROUP BY file_path, line_no, dataset
    """


FILE_REPORT = f"""
WITH {PARSED_LINES}
SELECT file_path, table_name, count(line_no) - count(reason) AS loaded_rows,
       count(reason) AS rejected_rows
FROM (SELECT DISTINCT file_path, table_name FROM lines) LEFT JOIN verdicts USING (file_path)
GROUP BY file_path, table_name
"""

TABLE_TOTALS = f"""
SELECT table_name, count(*) AS files, sum(loaded_rows)::BIGINT AS loaded_rows,
       sum(rejected_rows)::BIGINT AS rejected_rows
FROM ({FILE_REPORT})
GROUP BY table_name
"""

QUARANTINED_LINES = f"""
WITH {PARSED_LINES}
SELECT file_path, line_no, reason, bad_column, line_text FROM verdicts WHERE reason IS NOT NULL
"""

DELIVERED_GAS = f"WITH {PARSED_LINES} {accepted_rows('gas')}"
DELIVERED_OPERATIONS = f"WITH {PARSED_LINES} {accepted_rows('chronom')}"

UPSERTED_HEAT_RECORDS = f"""
WITH {PARSED_LINES}, latest AS (
    SELECT * EXCLUDE (file_path, line_no)
    FROM ({accepted_rows("plavki")})
    QUALIFY row_number() OVER (PARTITION BY dataset, nplv ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT *, 'inserted' AS merge_action FROM latest ANTI JOIN plavki USING (dataset, nplv)
UNION ALL BY NAME
SELECT *, 'updated' AS merge_action FROM latest SEMI JOIN plavki USING (dataset, nplv)
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action FROM plavki ANTI JOIN latest USING (dataset, nplv)
"""

GAS_MERGE_REPORT = f"""
WITH {PARSED_LINES}, delivered AS MATERIALIZED (
    SELECT * EXCLUDE (file_path, line_no) FROM ({accepted_rows("gas")})
), added AS (
    SELECT * FROM delivered EXCEPT SELECT dataset, * EXCLUDE (dataset) FROM gas
)
SELECT dataset, nplv, coalesce(old, 0) AS stored_rows, delivered_rows,
       coalesce(fresh, 0) AS added_rows, stored_rows + added_rows AS final_rows
FROM (SELECT dataset, nplv, count(*) AS delivered_rows FROM delivered GROUP BY ALL)
LEFT JOIN (SELECT dataset, nplv, count(*) AS old FROM gas GROUP BY ALL) USING (dataset, nplv)
LEFT JOIN (SELECT dataset, nplv, count(*) AS fresh FROM added GROUP BY ALL) USING (dataset, nplv)
"""

TABLE_LISTING = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name,
           (SELECT count(*) FROM (DESCRIBE {table.entity}) WHERE column_name <> 'dataset')::INT
               AS column_count,
           count(*) AS row_count,
           if(table_name = 'sample_submission', NULL, 'DROP TABLE {table.name};') AS drop_statement
    FROM {table.entity}
    """ + ("" if table.name == table.entity else f"WHERE dataset = '{table.dataset}'")
    for table in DECLARED_TABLES
)
