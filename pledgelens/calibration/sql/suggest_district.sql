-- Measures every stray point against every district.
-- uses: judged
WITH strays AS (SELECT row_no, snapshot, appraisal_id, parcel_id, read_latitude AS lat, read_longitude AS lon
    FROM judged WHERE place_outcome = 'TOO_FAR'),
covering AS (
    SELECT row_no, province, canton, district,
        12742 * asin(sqrt(least(1, greatest(0, pow(sin(radians(lat - centre_lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(centre_lat)) * pow(sin(radians(lon - centre_lon) / 2), 2))))) AS km
    FROM strays JOIN districts ON centre_lat + centre_lon IS NOT NULL WHERE km <= radius_km
)
SELECT snapshot, appraisal_id, parcel_id, CAST(count(km) OVER (PARTITION BY row_no) AS INT) AS candidates,
    province AS suggested_province, canton AS suggested_canton, district AS suggested_district, km AS distance_km
FROM strays LEFT JOIN covering USING (row_no)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY km, province, canton, district) = 1
