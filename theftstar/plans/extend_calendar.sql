-- Days outside 2008-2021 between the earliest and latest accepted report dates.
WITH span AS (
    SELECT least(min(CAST(make_timestamp(occurred_at * 1000000) AS DATE)), DATE '2008-01-01') AS lo,
           greatest(max(CAST(make_timestamp(occurred_at * 1000000) AS DATE)), DATE '2021-12-31') AS hi
    FROM accepted
), days AS (
    SELECT CAST(d AS DATE) AS day FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) t(d)
)
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS id, CAST(day AS TIMESTAMP) AS date,
       strftime(day, '%m/%d/%Y') AS date_us_format,
       month(day) || '/' || day(day) || '/' || year(day) AS date_us_short_format,
       strftime(day, '%Y-%m-%d') AS date_iso_format, year(day)::INTEGER AS num_year,
       month(day)::INTEGER AS num_month_in_year, week(day)::INTEGER AS num_week_in_year,
       (week(day) - week(date_trunc('month', day)) + 1)::INTEGER AS num_week_in_month,
       dayofyear(day)::INTEGER AS num_day_in_year, day(day)::INTEGER AS num_day_in_month,
       isodow(day)::INTEGER AS num_day_in_week,
       ['January','February','March','April','May','June','July','August','September','October',
        'November','December'][month(day)] AS name_month_en,
       substring(['January','February','March','April','May','June','July','August','September',
        'October','November','December'][month(day)], 1, 3) AS name_month_abbreviated_en,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(day)] AS name_day_en,
       substring(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(day)], 1, 2)
           AS name_day_abbreviated_en
FROM days WHERE day NOT BETWEEN DATE '2008-01-01' AND DATE '2021-12-31'
