-- epoch_gaps: runs of empty 3-minute bins between each recording's first and last occupied bin.
WITH d AS (
    SELECT DISTINCT recording_id, sample_idx, time_text FROM samples
), s AS (
    SELECT *, regexp_replace(time_text, '^\s+|\s+$', '', 'g') AS txt FROM d
), t AS (
    SELECT recording_id,
           CASE WHEN regexp_full_match(txt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN TRY_CAST(regexp_replace(txt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?).*$', '\1 \2') AS TIMESTAMP)
           END AS "Time"
    FROM s
), o AS (
    SELECT recording_id, date_trunc('day', min("Time")) AS origin FROM t WHERE "Time" IS NOT NULL GROUP BY 1
), bins AS (
    SELECT DISTINCT t.recording_id, o.origin,
           CAST(floor((epoch_us(t."Time") - epoch_us(o.origin)) / 180000000) AS BIGINT) AS k
    FROM t JOIN o USING (recording_id) WHERE t."Time" IS NOT NULL
), nxt AS (
    SELECT *, lead(k) OVER (PARTITION BY recording_id ORDER BY k) AS k_next FROM bins
)
SELECT recording_id,
       origin + to_microseconds((k + 1) * 180000000) AS gap_start,
       origin + to_microseconds((k_next - 1) * 180000000) AS gap_end,
       k_next - k - 1 AS empty_bins
FROM nxt WHERE k_next - k > 1
