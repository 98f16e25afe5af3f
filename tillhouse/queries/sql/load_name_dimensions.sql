SELECT member_key AS prior_key, dimension, member_name, is_current, effective_from,
       strftime(effective_to, '%Y-%m-%d %H:%M:%S.%g') AS effective_to
FROM dim_names
UNION ALL
SELECT NULL, *, true, TIMESTAMP '2027-01-01', '9999-12-31 23:59:59.999' FROM new_names
