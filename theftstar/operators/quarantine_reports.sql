-- Rejected candidates with their reason; a valid candidate that is not first
-- in arrival order among valid ones with its (title, occurred_at) is a duplicate.
WITH ranked AS (
    SELECT *, CASE WHEN pre_reason IS NULL THEN row_number() OVER (
                  PARTITION BY title, occurred_at, pre_reason IS NULL
                  ORDER BY landed_file, position) END AS rn
    FROM classified
)
SELECT landed_file, position, id,
       CASE WHEN pre_reason IS NOT NULL THEN pre_reason ELSE 'duplicate' END AS reason
FROM ranked WHERE pre_reason IS NOT NULL OR rn > 1
