-- uses: marked_descriptions
SELECT job_id, marked, try_cast(regexp_extract(marked, ' (\d+)\)$', 1) AS BIGINT) AS recovered_id,
       try_cast(regexp_extract(description, ' (\d+)\)$', 1) AS BIGINT) AS stray_id
FROM marked_descriptions JOIN job ON id = job_id
