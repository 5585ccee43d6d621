-- Scheduled windows ending at or below the watermark with no success row of the same bounds.
WITH w AS (SELECT coalesce(max(loaded_until) FILTER (WHERE success), 1) AS watermark FROM load_ledger),
windows AS (
    SELECT 1514764800 + 432000 * k AS window_from, 1514764800 + 432000 * (k + 1) AS window_until
    FROM w, range(0, greatest(0, (w.watermark - 1514764800) // 432000 + 1)) t(k)
)
SELECT window_from, window_until FROM windows, w
WHERE window_until <= w.watermark
  AND NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.success AND l.loaded_from = window_from
                  AND l.loaded_until = window_until)
