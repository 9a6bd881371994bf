-- daily_activity: means per 86400000000-microsecond bin from 00:00 of each recording's first day, empty bins filled.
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
), o AS (
    SELECT recording_id, date_trunc('day', min("Time")) AS origin FROM t WHERE "Time" IS NOT NULL GROUP BY 1
), b AS (
    SELECT t.*, o.origin, CAST(floor((epoch_us(t."Time") - epoch_us(o.origin)) / 86400000000) AS BIGINT) AS k
    FROM t JOIN o USING (recording_id) WHERE t."Time" IS NOT NULL
), agg AS (
    SELECT recording_id, k, any_value(origin) AS origin,
           avg(CASE WHEN isnan(Ax) THEN NULL ELSE Ax END) AS Ax,
           avg(CASE WHEN isnan(Ay) THEN NULL ELSE Ay END) AS Ay,
           avg(CASE WHEN isnan(Az) THEN NULL ELSE Az END) AS Az,
           avg(CASE WHEN isnan(SVM) THEN NULL ELSE SVM END) AS SVM
    FROM b GROUP BY 1, 2
), rng AS (
    SELECT recording_id, any_value(origin) AS origin, min(k) AS kmin, max(k) AS kmax FROM agg GROUP BY 1
), g AS (
    SELECT recording_id, origin, unnest(generate_series(kmin, kmax)) AS k FROM rng
)
SELECT g.recording_id, g.origin + to_microseconds(g.k * 86400000000) AS "Time",
       CASE WHEN isnan(a.Ax) THEN NULL ELSE a.Ax END AS Ax,
       CASE WHEN isnan(a.Ay) THEN NULL ELSE a.Ay END AS Ay,
       CASE WHEN isnan(a.Az) THEN NULL ELSE a.Az END AS Az,
       CASE WHEN isnan(a.SVM) THEN NULL ELSE a.SVM END AS SVM
FROM g LEFT JOIN agg a USING (recording_id, k)
