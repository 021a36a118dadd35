-- Distinct submissions with worker, date and time checks (shared by the admission SQL).
WITH r AS (SELECT DISTINCT * FROM shift_requests),
     w AS (SELECT DISTINCT * FROM staff),
     byname AS (SELECT lower(name) AS k, arg_min(worker_id, pos) AS id, arg_min(name, pos) AS nm FROM w GROUP BY 1),
     t AS (SELECT r.*, regexp_replace(worker_ref, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ref_t,
                  regexp_full_match(regexp_replace(worker_ref, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') AS is_id,
                  CASE WHEN regexp_full_match(start_time, '[0-9]{1,2}:[0-9]{1,2}')
                        AND CAST(split_part(start_time, ':', 1) AS INT) <= 23
                        AND CAST(split_part(start_time, ':', 2) AS INT) <= 59
                       THEN CAST(split_part(start_time, ':', 1) AS INT) * 60 + CAST(split_part(start_time, ':', 2) AS INT) END AS s_min,
                  CASE WHEN regexp_full_match(end_time, '[0-9]{1,2}:[0-9]{1,2}')
                        AND CAST(split_part(end_time, ':', 1) AS INT) <= 23
                        AND CAST(split_part(end_time, ':', 2) AS INT) <= 59
                       THEN CAST(split_part(end_time, ':', 1) AS INT) * 60 + CAST(split_part(end_time, ':', 2) AS INT) END AS e_min,
                  COALESCE(regexp_full_match(date_text, '[0-9]{2}-[0-9]{2}'), false) AS date_shape
           FROM r)
SELECT t.seq, t.submitted_at, t.worker_ref, t.project, t.date_text, t.start_time, t.end_time,
       COALESCE(w.worker_id, byname.id) AS worker_id,
       COALESCE(w.name, byname.nm) AS worker_name,
       CASE WHEN w.worker_id IS NOT NULL THEN 'id' WHEN byname.id IS NOT NULL THEN 'name' END AS matched_by,
       CASE WHEN t.date_shape THEN CAST(try_strptime('2026-' || substr(t.date_text, 4, 2) || '-' || substr(t.date_text, 1, 2), '%Y-%m-%d') AS DATE) END AS shift_date,
       CASE WHEN NOT t.date_shape THEN 'BAD_FORMAT'
            WHEN try_strptime('2026-' || substr(t.date_text, 4, 2) || '-' || substr(t.date_text, 1, 2), '%Y-%m-%d') IS NULL THEN 'BAD_DATE'
            ELSE 'VALID' END AS date_status,
       CAST(t.e_min - t.s_min AS INTEGER) AS minutes,
       CASE WHEN t.s_min IS NULL OR t.e_min IS NULL THEN 'INVALID_TIME'
            WHEN t.e_min - t.s_min <= 0 THEN 'NON_POSITIVE_DURATION' ELSE 'VALID' END AS time_status,
       array_to_string(list_transform(regexp_extract_all(t.project, '(\pL+|\PL+)'),
           lambda x: CASE WHEN regexp_matches(x, '^\pL') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS project_title
FROM t
LEFT JOIN w ON t.is_id AND w.worker_id = TRY_CAST(t.ref_t AS BIGINT)
LEFT JOIN byname ON NOT t.is_id AND t.worker_ref <> '' AND byname.k = lower(t.worker_ref)
