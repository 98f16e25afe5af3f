SELECT location_key AS prior_key,
       if(s.postal_code IS NULL, d.country, s.country) AS country,
       if(s.postal_code IS NULL, d.region, s.region) AS region,
       if(s.postal_code IS NULL, d.state, s.state) AS state,
       if(s.postal_code IS NULL, d.city, s.city) AS city,
       d.postal_code,
       is_current, effective_from, strftime(effective_to, '%Y-%m-%d %H:%M:%S.%g') AS effective_to,
       if(s.postal_code IS NULL, 'kept', 'updated') AS action
FROM star_location d LEFT JOIN last_locations s ON s.postal_code = d.postal_code
UNION ALL
SELECT NULL, *, true, TIMESTAMP '2027-01-01', '9999-12-31 23:59:59.999', 'inserted'
FROM (
    SELECT country, region, state, city, postal_code FROM last_locations ANTI JOIN star_location USING (postal_code)
    UNION SELECT country, region, state, city, postal_code FROM lines WHERE postal_code IS NULL
)
