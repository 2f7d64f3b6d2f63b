-- One row per landed snapshot: completeness, files, lines, bytes, last change, current.
WITH status AS (
  SELECT snapshot,
    count(*) FILTER (WHERE kind = 'marker') > 0 AS complete,
    CAST(count(*) FILTER (WHERE kind = 'data') AS BIGINT) AS data_files,
    CAST(coalesce(sum(n_bytes) FILTER (WHERE kind = 'data'), 0) AS BIGINT) AS n_bytes,
    max(modified_at) AS last_modified
  FROM landing_manifest GROUP BY snapshot
),
lines AS (
  SELECT m.snapshot, CAST(count(l.line_no) AS BIGINT) AS data_lines
  FROM landing_manifest m LEFT JOIN landing_lines l ON l.path = m.path AND l.line_no > 1
  WHERE m.kind = 'data'
  GROUP BY m.snapshot
),
newest AS (SELECT max(snapshot) AS s FROM status WHERE complete)
SELECT s.snapshot, s.complete, s.data_files, CAST(coalesce(l.data_lines, 0) AS BIGINT) AS data_lines,
  s.n_bytes, s.last_modified, coalesce(s.snapshot = (SELECT s FROM newest), false) AS current
FROM status s LEFT JOIN lines l ON s.snapshot = l.snapshot
