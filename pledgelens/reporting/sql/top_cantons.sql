-- uses: collateral
WITH cantons AS (
    SELECT currency, province, canton, sum(unreliable_exposure) AS exposure
    FROM collateral WHERE snapshot = (SELECT max(snapshot) FROM appraisals) AND unreliable_exposure IS NOT NULL
    GROUP BY ALL
),
ranks AS (
    SELECT currency, CAST(rank() OVER (PARTITION BY currency ORDER BY exposure DESC, province,
        canton) AS INT) AS canton_rank,
        province, canton, exposure AS unreliable_exposure,
            exposure / sum(exposure) OVER (PARTITION BY currency) AS canton_share
    FROM cantons
)
SELECT *, sum(canton_share) OVER (PARTITION BY currency) AS top_share FROM ranks WHERE canton_rank <= 3
