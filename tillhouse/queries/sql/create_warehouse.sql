SELECT layer, object_name, kind, column_count,
       CASE WHEN layer <> 'target' THEN (SELECT count(*) FROM landing_sales)
            WHEN object_name = 'd_date' THEN (SELECT count(*) FROM calendar)
            ELSE 0 END AS row_count
FROM (VALUES
    ('landing', 'landing_sales', 'table', 21),
    ('stage', 'stg_d_customer', 'view', 3),
    ('stage', 'stg_d_product', 'view', 4),
    ('stage', 'stg_d_location', 'view', 5),
    ('stage', 'stg_d_ship_mode', 'view', 1),
    ('stage', 'stg_f_sales', 'view', 16),
    ('target', 'd_customer', 'table', 7),
    ('target', 'd_product', 'table', 8),
    ('target', 'd_location', 'table', 9),
    ('target', 'd_ship_mode', 'table', 5),
    ('target', 'd_date', 'table', 11),
    ('target', 'f_sales', 'table', 12)
) AS objects(layer, object_name, kind, column_count)
