-- parse_sample_time: wall-clock time of each distinct sample; invalid texts give null.
WITH d AS (
    SELECT DISTINCT recording_id, sample_idx, time_text, ax, ay, az FROM samples
), s AS (
    SELECT *, regexp_replace(time_text, '^\s+|\s+$', '', 'g') AS txt FROM d
), t AS (
    SELECT recording_id, sample_idx,
           CASE WHEN regexp_full_match(txt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN TRY_CAST(regexp_replace(txt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?).*$', '\1 \2') AS TIMESTAMP)
           END AS "Time",
           ax AS Ax, ay AS Ay, az AS Az,
           CASE WHEN ax IS NULL OR ay IS NULL OR az IS NULL OR isnan(ax) OR isnan(ay) OR isnan(az) THEN NULL
                ELSE greatest(0.0, sqrt(ax * ax + ay * ay + az * az) - 1.0) END AS SVM
    FROM s
)
SELECT recording_id, sample_idx, "Time" FROM t
