SELECT isodow(ts)::INTEGER AS num_day_in_week,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(ts)] AS name_day_en,
       count(*) AS thefts, count(*) / (SELECT count(*) FROM facts) AS share
FROM facts GROUP BY ALL
