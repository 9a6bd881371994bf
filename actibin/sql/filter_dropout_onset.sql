-- filter_dropout_onset: first null, NaN or infinite value per recording and axis, and the samples from it on.
WITH d AS (
    SELECT DISTINCT recording_id, sample_idx, ax, ay, az FROM samples
), bad AS (
    SELECT recording_id, 'ax' AS axis, sample_idx FROM d WHERE ax IS NULL OR isnan(ax) OR isinf(ax)
    UNION ALL
    SELECT recording_id, 'ay', sample_idx FROM d WHERE ay IS NULL OR isnan(ay) OR isinf(ay)
    UNION ALL
    SELECT recording_id, 'az', sample_idx FROM d WHERE az IS NULL OR isnan(az) OR isinf(az)
), first_bad AS (
    SELECT recording_id, axis, min(sample_idx) AS first_sample_idx FROM bad GROUP BY 1, 2
)
SELECT f.recording_id, f.axis, f.first_sample_idx,
       (SELECT count(*) FROM d WHERE d.recording_id = f.recording_id AND d.sample_idx >= f.first_sample_idx) AS lost_samples
FROM first_bad f
