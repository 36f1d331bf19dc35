-- uses: citations, target_issues
SELECT *, ['citing_job', 'cited_job', 'both_jobs'][(issue_id IS NULL)::INT + 2 * (cited_issue_id IS NULL)::INT]
          || '_dropped' AS problem
FROM (
    SELECT citing.id AS issue_id, min(cited.id) AS cited_issue_id, citations.job_id, cited_id
    FROM citations
    LEFT JOIN target_issues citing ON citing.job_id = citations.job_id
    LEFT JOIN target_issues cited ON cited.job_id = cited_id
    WHERE citations.job_id <> cited_id
    GROUP BY ALL
)
