WITH states AS ({{demographics_state_summary}})
SELECT f.* EXCLUDE (visa_type_key), v.visatype, d.arrival_year, d.arrival_month, d.arrival_week, d.arrival_weekday,
       c.country_name, c.average_temperature, s.population AS state_population,
       s.foreign_born_share AS state_foreign_born_share
FROM {{fact_arrivals}} f
LEFT JOIN {{dim_visa}} v ON f.visa_type_key = v.visa_type_key
LEFT JOIN {{dim_arrival_date}} d ON f.arrdate = d.arrdate
LEFT JOIN {{dim_country}} c ON f.country_residence_code = c.country_code
LEFT JOIN states s ON f.state_code = s.state_code
