-- uses: project_hierarchy, target_trackers
SELECT project.id AS project_id, tracker.id AS tracker_id
FROM project_hierarchy project JOIN target_trackers tracker ON tracker.id > 3
