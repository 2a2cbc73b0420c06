-- Each source row bound by position, with the first test that it fails.
WITH bound AS (
    SELECT row_id, chart_id, cells,
        CASE WHEN cells[1] SIMILAR TO ' *[+-]?[0-9]+(\.0+)? *'
            THEN try_cast(split_part(cells[1], '.', 1) AS BIGINT) END AS id,
        nullif(cells[2], '') AS value, nullif(cells[3], '') AS url
    FROM source_rows
), tested AS (
    SELECT *,
        CASE WHEN cells IS NULL OR len(cells) NOT BETWEEN 3 AND 20 THEN 'bad_columns'
            WHEN nullif(cells[1], '') IS NULL THEN 'missing_id'
            WHEN id IS NULL OR id < 1 THEN 'bad_id'
            WHEN strlen(value) > 4000 OR strlen(url) > 4000 THEN 'too_long' END AS problem
    FROM bound
)
SELECT row_id, chart_id, id, value, url, coalesce(problem,
    CASE WHEN count(*) OVER (PARTITION BY chart_id, id, problem) > 1 THEN 'repeated_id'
        ELSE 'ok' END) AS status
FROM tested
