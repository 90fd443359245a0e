-- Reference result of the export_manifest job over the input tables.
WITH manifest AS (
  SELECT object_key,
    TRY_CAST(CASE WHEN regexp_full_match(substr(object_key, 21, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN substr(object_key, 21, 10) END AS DATE) AS export_day,
    list_contains(list_transform(string_split(split_part(body, chr(10), 1), ';'), lambda x: trim(x)), 'Mrg_Ebit.1') AS legacy,
    CAST(len(string_split(split_part(body, chr(10), 1), ';')) AS INTEGER) AS header_fields,
    CAST(len(list_filter(string_split(body, chr(10))[2:], lambda x: length(x) > 0)) AS BIGINT) AS data_lines,
    last_modified
  FROM export_objects WHERE starts_with(object_key, 'raw-data/fato_acoes_')
)
SELECT * FROM manifest
