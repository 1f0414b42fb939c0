-- uses: read_appraisals
WITH rounded AS (
    SELECT snapshot, coalesce(parcel_id, '') AS parcel, read_latitude + read_longitude IS NOT NULL AS readable,
        unnest([3, 4, 5, 6]) AS digits,
        unnest([TRY_CAST(COLUMNS('^text_(.*tude)$') AS DECIMAL(35, 3)),
            TRY_CAST(COLUMNS('^text_(.*tude)$') AS DECIMAL(36, 4)),
            TRY_CAST(COLUMNS('^text_(.*tude)$') AS DECIMAL(37, 5)),
                TRY_CAST(COLUMNS('^text_(.*tude)$') AS DECIMAL(38, 6))]) AS "\1"
    FROM read_appraisals
),
points AS (SELECT snapshot, digits, readable, count(*) AS n, count(DISTINCT parcel) AS parcels FROM rounded
    GROUP BY snapshot, digits, readable, latitude, longitude)
SELECT snapshot, digits, CAST(coalesce(sum(n) FILTER (readable), 0) AS BIGINT) AS evaluated,
    count(*) FILTER (readable) AS points,
    count(*) FILTER (readable AND parcels > 1) AS shared_points,
    CAST(coalesce(sum(n) FILTER (readable AND parcels > 1), 0) AS BIGINT) AS failed,
        coalesce(max(parcels) FILTER (readable), 0) AS most_parcels
FROM points GROUP BY ALL
