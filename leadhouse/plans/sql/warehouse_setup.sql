SELECT *
FROM (
    VALUES
        ('fct_sales', 'sale_id', 11, 5, 0),
        ('fct_leads', 'lead_id', 21, 4, 0),
        ('dim_customer', 'customer_id', 5, 0, 0),
        ('dim_date', 'date_id', 7, 0, 0),
        ('dim_user', 'user_id', 3, 0, (SELECT count(*) FROM agents)),
        ('dim_compound', 'compound_id', 4, 2, (SELECT count(*) FROM compounds)),
        ('dim_area', 'area_id', 3, 0, (SELECT count(*) FROM areas)),
        ('dim_developer', 'developer_id', 2, 0, (SELECT count(*) FROM developers)),
        ('dim_lead_type', 'lead_type_id', 3, 0, (SELECT count(*) FROM lead_types)),
        ('dim_property_type', 'property_type_id', 2, 0, (SELECT count(*) FROM property_types))
) AS stored (table_name, primary_key, column_count, foreign_keys, row_count)
