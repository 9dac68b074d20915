SELECT
    line.* EXCLUDE (created_at),
    (SELECT count(*) FROM delivery_paths AS path WHERE path.move_id = line.move_id) AS weight
FROM done_move_lines AS line
WHERE move_id IN (SELECT move_id FROM delivery_paths)
