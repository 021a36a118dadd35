-- Every prepared request with its decision (shared by the admission SQL).
WITH p AS (SELECT * FROM {{_resolved_requests}}),
     led AS (SELECT worker_id, shift_date, arg_min_null(project, seq) AS booked_project
             FROM (SELECT DISTINCT * FROM shifts) GROUP BY 1, 2),
     win AS (SELECT worker_id, shift_date, MIN(seq) AS win_seq, arg_min_null(project_title, seq) AS win_project
             FROM p WHERE worker_id IS NOT NULL AND shift_date IS NOT NULL AND time_status = 'VALID'
             GROUP BY 1, 2),
     d AS (SELECT p.*, led.booked_project, win.win_seq, win.win_project,
                  CASE WHEN p.worker_id IS NULL THEN 'UNKNOWN_WORKER'
                       WHEN p.shift_date IS NULL THEN 'INVALID_DATE'
                       WHEN led.booked_project IS NOT NULL OR p.seq > win.win_seq THEN 'CONFLICT'
                       WHEN p.seq = win.win_seq THEN 'ACCEPTED'
                       ELSE p.time_status END AS outcome
           FROM p LEFT JOIN led ON led.worker_id = p.worker_id AND led.shift_date = p.shift_date
                  LEFT JOIN win ON win.worker_id = p.worker_id AND win.shift_date = p.shift_date)
SELECT d.*,
       CASE WHEN outcome = 'ACCEPTED' THEN CAST(round(minutes / 60.0, 2) AS DECIMAL(6,2)) END AS hours,
       CASE WHEN outcome = 'CONFLICT' THEN COALESCE(booked_project, win_project) END AS conflict_project,
       CASE WHEN outcome = 'ACCEPTED' THEN project_title END AS accepted_project
FROM d
