WITH source AS (
    SELECT DISTINCT country, region, state, city, postal_code FROM lines
),
judged AS (
    SELECT *, is_current AND EXISTS (
        FROM source s
        WHERE s.postal_code IS NOT DISTINCT FROM d.postal_code
          AND (s.country IS DISTINCT FROM d.country
               OR s.region IS DISTINCT FROM d.region
               OR s.state IS DISTINCT FROM d.state
               OR s.city IS DISTINCT FROM d.city)
    ) AS expires
    FROM star_location d
)
SELECT location_key AS prior_key, country, region, state, city, postal_code,
       is_current AND NOT expires AS is_current, effective_from,
       if(expires, '2027-01-01 00:00:00.000', strftime(effective_to, '%Y-%m-%d %H:%M:%S.%g')) AS effective_to
FROM judged
UNION ALL
SELECT NULL, *, true, TIMESTAMP '2027-01-01', '9999-12-31 23:59:59.999'
FROM (FROM source EXCEPT SELECT country, region, state, city, postal_code FROM judged WHERE is_current AND NOT expires)
