-- Facts with their members; a location member holds its first report's values.
WITH tagged AS (
    SELECT *, 1514764800 + 432000 * CAST(floor((occurred_at - 1514764800) / 432000.0) AS BIGINT) AS w
    FROM facts
), member AS (
    SELECT address_postal AS postal, address_city AS city, address_country AS country,
           address_lat AS lat, address_lon AS long FROM (
        SELECT *, row_number() OVER (PARTITION BY address_postal ORDER BY w, landed_file, position) AS rn
        FROM tagged) WHERE rn = 1
)
SELECT f.title, f.occurred_at, f.model, f.manufacturer_name,
       f.manufacturer_frame_maker AS frame_maker, m.postal, m.city, m.country, m.lat, m.long,
       f.date_key, strftime(f.ts, '%Y-%m-%d') AS date_iso_format, year(f.ts)::INTEGER AS num_year,
       month(f.ts)::INTEGER AS num_month_in_year,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(f.ts)] AS name_day_en
FROM facts f JOIN member m ON m.postal = f.address_postal
