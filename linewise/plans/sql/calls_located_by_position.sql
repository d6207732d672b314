-- Calls whose zip is not listed, with the nearest zip row out of all of them.
WITH c AS ({{ingest_calls}}), z AS ({{ingest_zipcodes}}),
lost AS (SELECT * FROM c WHERE zip NOT IN (SELECT zip FROM z)),
near AS (SELECT l.line_no, z.zip, state, city, z.line_no AS place_no,
                2 * 6371 * asin(least(1, sqrt(sin(radians(z.latitude - l.latitude) / 2) ** 2
                    + cos(radians(l.latitude)) * cos(radians(z.latitude)) * sin(radians(z.longitude - l.longitude) / 2) ** 2))) AS km
         FROM lost l JOIN z ON abs(l.latitude) <= 90 AND abs(l.longitude) <= 180 AND abs(z.latitude) <= 90 AND abs(z.longitude) <= 180
         QUALIFY row_number() OVER (PARTITION BY l.line_no ORDER BY km, z.zip, place_no) = 1)
SELECT lost.line_no, lost.zip, category, near.zip AS near_zip, state, city, km AS distance_km
FROM lost LEFT JOIN near USING (line_no)
