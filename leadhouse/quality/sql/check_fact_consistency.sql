WITH ${leads},
${sales}
SELECT 'lead_updated_before_created' AS rule, id FROM leads WHERE updated_at < created_at
UNION ALL
SELECT 'lead_area_mismatch', id FROM leads JOIN compounds USING (compound_id)
WHERE leads.area_id != compounds.area_id
UNION ALL
SELECT 'lead_developer_mismatch', id FROM leads JOIN compounds USING (compound_id)
WHERE leads.developer_id != compounds.developer_id
UNION ALL
SELECT 'sale_area_mismatch', id FROM sales JOIN compounds USING (compound_id)
WHERE sales.area_id != compounds.area_id
UNION ALL
SELECT 'sale_signed_before_reserved', id FROM sales WHERE date_of_contraction::DATE < date_of_reservation::DATE
UNION ALL
SELECT 'sale_before_lead', sales.id FROM sales JOIN leads ON leads.id = lead_id
WHERE date_of_reservation::DATE < created_at::DATE
