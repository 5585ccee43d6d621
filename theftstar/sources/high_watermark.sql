-- Latest successful window end, or 1.
SELECT coalesce(max(loaded_until) FILTER (WHERE success), 1)::BIGINT AS watermark FROM load_ledger
