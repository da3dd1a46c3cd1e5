WITH ${leads},
medians AS (
    SELECT id AS lead_id, if(whole_budget > 0, whole_budget, NULL) AS own,
        if(compound_id IS NOT NULL AND count(own) OVER compound >= 5, quantile_disc(own, 0.5) OVER compound, NULL)
            AS of_compound,
        if(area_id IS NOT NULL AND count(own) OVER area >= 5, quantile_disc(own, 0.5) OVER area, NULL) AS of_area,
        quantile_disc(own, 0.5) OVER () AS overall
    FROM leads
    WINDOW compound AS (PARTITION BY compound_id), area AS (PARTITION BY area_id)
)
SELECT lead_id, coalesce(own, of_compound, of_area, overall) AS budget, CASE
    WHEN own IS NOT NULL THEN 'own'
    WHEN of_compound IS NOT NULL THEN 'compound'
    WHEN of_area IS NOT NULL THEN 'area'
    ELSE 'overall' END AS basis
FROM medians
