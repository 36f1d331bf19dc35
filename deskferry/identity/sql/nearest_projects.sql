-- uses: similar_projects
SELECT sweep.id AS sweep_id, min(project_id) FILTER (best) AS project_id, max(similarity) AS similarity,
       count(*) FILTER (best) AS ties, count(origin) AS candidates
FROM sweep LEFT JOIN similar_projects ON similar_projects.sweep_id = sweep.id AND origin = 'live'
GROUP BY sweep.id
