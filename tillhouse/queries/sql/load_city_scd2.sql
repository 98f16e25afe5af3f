WITH source AS (
    SELECT DISTINCT city AS city_name, postal_code, member_key AS state_key
    FROM lines JOIN dim_names ON is_current AND dimension = 'state' AND member_name = state
),
judged AS (
    SELECT *, is_current AND EXISTS (
        FROM source s
        WHERE s.city_name IS NOT DISTINCT FROM d.city_name
          AND s.postal_code IS NOT DISTINCT FROM d.postal_code
          AND (s.state_key IS DISTINCT FROM d.state_key)
    ) AS expires
    FROM dim_city d
)
SELECT city_key AS prior_key, city_name, postal_code, state_key,
       is_current AND NOT expires AS is_current, effective_from,
       if(expires, '2027-01-01 00:00:00.000', strftime(effective_to, '%Y-%m-%d %H:%M:%S.%g')) AS effective_to
FROM judged
UNION ALL
SELECT NULL, *, true, TIMESTAMP '2027-01-01', '9999-12-31 23:59:59.999'
FROM (FROM source EXCEPT SELECT city_name, postal_code, state_key FROM judged WHERE is_current AND NOT expires)
