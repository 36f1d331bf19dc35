-- uses: job_times, marked_descriptions
SELECT job_id, topic AS subject, marked AS description, created_on,
       if(closed IS NOT NULL AND (status_id > 4 OR resolution <> ''), closed_on, created_on) AS updated_on,
       created AS start_date
FROM job_times JOIN marked_descriptions USING (job_id) JOIN job ON id = job_id
