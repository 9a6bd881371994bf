-- validate_settings: the first failing check of each processing profile, or valid.
WITH p AS (
    SELECT profile_id, binsize, apply_filter,
           coalesce(sample_rate, 100.0) AS rate,
           coalesce(low_cutoff, 0.5) AS lo,
           coalesce(high_cutoff, 20.0) AS hi
    FROM settings
), r AS (
    SELECT profile_id, CASE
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
        WHEN isnan(rate) OR rate <= 0 OR isinf(rate) THEN 'bad_rate'
        WHEN apply_filter AND (isnan(lo) OR lo <= 0 OR isinf(lo) OR isnan(hi) OR hi <= 0 OR isinf(hi)) THEN 'bad_cutoff'
        WHEN apply_filter AND lo >= hi THEN 'cutoff_order'
        WHEN apply_filter AND hi >= rate / 2 THEN 'above_nyquist'
    END AS reason
    FROM p
)
SELECT profile_id, reason IS NULL AS valid, reason FROM r
