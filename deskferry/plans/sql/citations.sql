SELECT citing.id AS job_id, cited.id AS cited_id, cited.topic AS cited_topic, cited.resolution AS cited_resolution,
       regexp_matches(citing.description, ' \(Tickets id : \d+\)$') AS full_marker
FROM job citing JOIN job cited ON cited.id = try_cast(regexp_extract(citing.description, ' (\d+)\)$', 1) AS BIGINT)
