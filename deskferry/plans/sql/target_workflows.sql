-- uses: target_trackers, target_roles, target_statuses
SELECT tracker.id AS tracker_id, origin.id AS old_status_id, destination.id AS new_status_id, manager.id AS role_id,
       'WorkflowTransition' AS type
FROM target_statuses origin
JOIN target_statuses destination ON origin.id <> destination.id
JOIN target_trackers tracker ON tracker.id > 3
JOIN target_roles manager ON manager.name = 'Manager'
