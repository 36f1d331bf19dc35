WITH texts AS (
    SELECT unnest([created, closed]) AS text FROM job UNION SELECT unnest([created, closed]) FROM job_change
),
fields AS (
    SELECT text, unnest(regexp_extract(
        text, '^(\d{4}-\d\d-\d\d)(?:[ T](\d\d):(\d\d)(?::(\d\d)(?:\.\d+)?)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['date_text', 'n_hours', 'n_minutes', 'n_seconds', 'sign', 'n_zone_hours', 'n_zone_minutes']
    ))
    FROM texts
),
numbers AS (SELECT text, date_text, sign, coalesce(try_cast(COLUMNS('^n_') AS INT), 0) FROM fields)
SELECT text,
       try_cast(date_text AS DATE) + to_seconds(
           3600 * n_hours + 60 * n_minutes + n_seconds - if(sign = '-', -60, 60) * (60 * n_zone_hours + n_zone_minutes)
       ) AS moment
FROM numbers
WHERE date_text >= '0001' AND n_hours < 24 AND n_minutes < 60 AND n_seconds < 60 AND n_zone_hours < 15
    AND n_zone_minutes < 60
