SELECT date_key, day AS full_date, year(day)::INT AS year, quarter(day)::INT AS quarter,
       month(day)::INT AS month, strftime(day, '%b') AS month_name, week(day)::INT AS week,
       dayofmonth(day)::INT AS day, dayofweek(day)::INT AS day_of_week,
       strftime(day, '%a') AS day_name, dayofweek(day) IN (0, 6) AS is_weekend,
       (SELECT count(*) FROM lines WHERE order_date = calendar.day) AS ordered_lines,
       (SELECT count(*) FROM lines WHERE ship_date = calendar.day) AS shipped_lines
FROM calendar
