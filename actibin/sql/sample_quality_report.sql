-- sample_quality_report: per-recording counts of repeated, lost, missing and bad values and the time range.
WITH d AS (
    SELECT DISTINCT recording_id, sample_idx, time_text, ax, ay, az FROM samples
), s AS (
    SELECT *, regexp_replace(time_text, '^\s+|\s+$', '', 'g') AS txt FROM d
), t AS (
    SELECT *,
           CASE WHEN regexp_full_match(txt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN TRY_CAST(regexp_replace(txt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?).*$', '\1 \2') AS TIMESTAMP)
           END AS "Time"
    FROM s
), raw AS (
    SELECT recording_id, count(*) AS rows FROM samples GROUP BY 1
), dist AS (
    SELECT recording_id,
           count(*) AS distinct_samples,
           max(sample_idx) - min(sample_idx) + 1 - count(*) AS lost_samples,
           count(*) FILTER (WHERE "Time" IS NULL) AS missing_time,
           count(*) FILTER (WHERE "Time" IS NULL AND time_text IS NOT NULL) AS bad_time,
           count(*) FILTER (WHERE ax IS NULL OR isnan(ax)) AS missing_ax,
           count(*) FILTER (WHERE ay IS NULL OR isnan(ay)) AS missing_ay,
           count(*) FILTER (WHERE az IS NULL OR isnan(az)) AS missing_az,
           count(*) FILTER (WHERE isinf(ax)) + count(*) FILTER (WHERE isinf(ay)) + count(*) FILTER (WHERE isinf(az)) AS infinite_values,
           min("Time") AS first_time, max("Time") AS last_time
    FROM t GROUP BY 1
)
SELECT raw.recording_id, raw.rows, dist.distinct_samples, raw.rows - dist.distinct_samples AS repeated_rows,
       dist.lost_samples, dist.missing_time, dist.bad_time, dist.missing_ax, dist.missing_ay, dist.missing_az,
       dist.infinite_values, dist.first_time, dist.last_time,
       raw.recording_id IN (SELECT recording_id FROM recordings) AS in_manifest
FROM raw JOIN dist USING (recording_id)
