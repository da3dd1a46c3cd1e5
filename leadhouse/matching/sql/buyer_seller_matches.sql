WITH ${leads},
parties AS (
    SELECT id, area_id, commercial IS TRUE AS commercial, whole_budget AS amount, seller IS TRUE AS sells,
        buyer IS TRUE AND NOT sells AS buys
    FROM leads
    WHERE area_id IS NOT NULL AND (status_name IN ('Won', 'Lost')) IS NOT TRUE AND whole_budget > 0
)
SELECT seller.id AS seller_lead_id, count(buyer.id) AS match_count,
    first(buyer.id ORDER BY abs(buyer.amount - seller.amount), buyer.id) AS best_buyer_lead_id,
    first(buyer.amount ORDER BY abs(buyer.amount - seller.amount), buyer.id) AS best_budget
FROM parties AS seller
LEFT JOIN (FROM parties WHERE buys) AS buyer
    ON buyer.area_id = seller.area_id AND buyer.commercial = seller.commercial
    AND buyer.amount BETWEEN 0.9 * seller.amount AND 1.1 * seller.amount
WHERE seller.sells
GROUP BY seller.id
