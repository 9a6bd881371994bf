-- csv_file_check: per raw CSV file, line counts by kind, missing tokens, line ends and readability.
WITH l AS (
    SELECT DISTINCT path, line_no, line FROM raw_lines
), p AS (
    SELECT path, line_no, suffix(line, chr(13)) AS crlf,
           regexp_replace(line, chr(13) || '$', '') AS text
    FROM l
), f AS (
    SELECT *, list_transform(string_split(text, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fields,
           regexp_replace(text, '^\s+|\s+$', '', 'g') = '' AS blank,
           min(line_no) OVER (PARTITION BY path) AS first_no
    FROM p
), c AS (
    SELECT *, line_no = first_no AND len(fields) = 4
              AND list_transform(fields, lambda x: lower(x)) = ['time', 'ax', 'ay', 'az'] AS is_header
    FROM f
), d AS (
    SELECT *, NOT blank AND NOT is_header AS data FROM c
), tok AS (
    SELECT *,
           len(list_filter(fields, lambda x: x IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
               '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS n_missing,
           len(list_filter(fields[2:4], lambda x: NOT (x IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
               '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
               AND NOT regexp_full_match(x, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)'))) AS n_bad
    FROM d
), agg AS (
    SELECT path, count(*) AS lines, bool_or(is_header) AS header,
           count(*) FILTER (WHERE blank) AS blank_lines,
           count(*) FILTER (WHERE data) AS data_lines,
           count(*) FILTER (WHERE data AND len(fields) < 4) AS short_lines,
           count(*) FILTER (WHERE data AND len(fields) > 4) AS long_lines,
           CAST(coalesce(sum(n_missing) FILTER (WHERE data), 0) AS BIGINT) AS missing_values,
           bool_or(crlf) AS crlf,
           count(*) FILTER (WHERE data AND n_bad > 0) AS bad_lines
    FROM tok GROUP BY 1
)
SELECT a.path, r.recording_id, a.lines, a.header, a.blank_lines, a.data_lines, a.short_lines, a.long_lines,
       a.missing_values, a.crlf, a.long_lines = 0 AND a.bad_lines = 0 AS readable
FROM agg a LEFT JOIN recordings r ON r.source_path = a.path
