-- check_manifest: effective settings of each manifest recording and whether it can run.
WITH files AS (
    SELECT path FROM raw_lines GROUP BY 1
), with_rows AS (
    SELECT DISTINCT recording_id FROM samples
), eff AS (
    SELECT r.recording_id, r.source_kind, r.source_path,
           r.profile_id IS NULL OR s.profile_id IS NOT NULL AS known,
           CASE WHEN r.profile_id IS NULL THEN '3T' ELSE s.binsize END AS binsize,
           CASE WHEN r.profile_id IS NULL THEN TRUE ELSE s.apply_filter END AS apply_filter,
           coalesce(s.sample_rate, r.sample_rate, 100.0) AS sample_rate,
           coalesce(s.low_cutoff, 0.5) AS low_cutoff,
           coalesce(s.high_cutoff, 20.0) AS high_cutoff
    FROM recordings r LEFT JOIN settings s ON r.profile_id = s.profile_id
), chk AS (
    SELECT e.*,
           (e.source_kind = 'csv' AND e.source_path NOT IN (SELECT path FROM files))
             OR (e.source_kind = 'table' AND e.recording_id NOT IN (SELECT recording_id FROM with_rows))
             OR e.source_kind NOT IN ('csv', 'table') AS missing,
           CASE
             WHEN binsize IS NULL OR binsize = '' THEN 'missing_binsize'
             WHEN NOT (
                 (regexp_full_match(binsize, '(\d+)?(W(-(MON|TUE|WED|THU|FRI|SAT|SUN))?|MS|ME|M|QS|QE|Q|YS|YE|Y|B)')
                  AND coalesce(TRY_CAST(nullif(regexp_extract(binsize, '^(\d*)', 1), '') AS BIGINT), 1) > 0)
                 OR (regexp_full_match(binsize, '((\d+(\.\d+)?)?(min|ms|us|D|H|h|T|S|s|L|U))+')
                     AND list_sum(list_transform(
                             regexp_extract_all(binsize, '(\d+(\.\d+)?)?(min|ms|us|D|H|h|T|S|s|L|U)', 1),
                             lambda c: coalesce(TRY_CAST(nullif(c, '') AS DOUBLE), 1.0))) > 0)
             ) THEN 'bad_binsize'
             WHEN apply_filter IS NULL THEN 'missing_filter_flag'
             WHEN isnan(sample_rate) OR sample_rate <= 0 OR isinf(sample_rate) THEN 'bad_rate'
             WHEN apply_filter AND (isnan(low_cutoff) OR low_cutoff <= 0 OR isinf(low_cutoff)
                                    OR isnan(high_cutoff) OR high_cutoff <= 0 OR isinf(high_cutoff)) THEN 'bad_cutoff'
             WHEN apply_filter AND low_cutoff >= high_cutoff THEN 'cutoff_order'
             WHEN apply_filter AND high_cutoff >= sample_rate / 2 THEN 'above_nyquist'
           END AS reason
    FROM eff e
)
, lines AS (
    SELECT path, line_no,
           list_transform(string_split(regexp_replace(line, chr(13) || '$', ''), ','),
                          lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fields,
           regexp_replace(regexp_replace(line, chr(13) || '$', ''), '^\s+|\s+$', '', 'g') = '' AS blank,
           min(line_no) OVER (PARTITION BY path) AS first_no
    FROM (SELECT DISTINCT path, line_no, line FROM raw_lines)
), data AS (
    SELECT * FROM lines
    WHERE NOT blank
      AND NOT (line_no = first_no AND len(fields) = 4
               AND list_transform(fields, lambda x: lower(x)) = ['time', 'ax', 'ay', 'az'])
), readable AS (
    SELECT path, bool_and(len(fields) <= 4 AND len(list_filter(fields[2:4], lambda x: NOT (x IN ('', '#N/A',
               '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA',
               'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
               AND NOT regexp_full_match(x, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)'))) = 0)
           AS readable
    FROM data GROUP BY 1
)
SELECT c.recording_id,
       CASE WHEN c.missing THEN 'missing_source'
            WHEN c.source_kind = 'csv' AND NOT coalesce(rd.readable, TRUE) THEN 'unreadable_file'
            WHEN NOT c.known THEN 'unknown_profile'
            WHEN c.reason IS NOT NULL THEN 'invalid_settings'
            ELSE 'ok' END AS status,
       CASE WHEN c.known THEN c.binsize END AS binsize,
       CASE WHEN c.known THEN c.apply_filter END AS apply_filter,
       CASE WHEN c.known THEN c.sample_rate END AS sample_rate,
       CASE WHEN c.known THEN c.low_cutoff END AS low_cutoff,
       CASE WHEN c.known THEN c.high_cutoff END AS high_cutoff
FROM chk c LEFT JOIN readable rd ON rd.path = c.source_path
