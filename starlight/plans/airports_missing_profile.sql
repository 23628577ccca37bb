SELECT column_name, missing_count, CASE WHEN n > 0 THEN missing_count / n END AS missing_ratio
FROM (
SELECT 'ident' AS column_name, CAST(count(*) FILTER (WHERE ident IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM airports WHERE iso_country = 'US'
UNION ALL SELECT 'type' AS column_name, CAST(count(*) FILTER (WHERE type IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM airports WHERE iso_country = 'US'
UNION ALL SELECT 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM airports WHERE iso_country = 'US'
UNION ALL SELECT 'elevation_ft' AS column_name, CAST(count(*) FILTER (WHERE elevation_ft IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM airports WHERE iso_country = 'US'
UNION ALL SELECT 'continent' AS column_name, CAST(count(*) FILTER (WHERE continent IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM airports WHERE iso_country = 'US'
UNION ALL SELECT 'iso_country' AS column_name, CAST(count(*) FILTER (WHERE iso_country IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM airports WHERE iso_country = 'US'
UNION ALL SELECT 'iso_region' AS column_name, CAST(count(*) FILTER (WHERE iso_region IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM airports WHERE iso_country = 'US'
UNION ALL SELECT 'municipality' AS column_name, CAST(count(*) FILTER (WHERE municipality IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM airports WHERE iso_country = 'US'
UNION ALL SELECT 'gps_code' AS column_name, CAST(count(*) FILTER (WHERE gps_code IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM airports WHERE iso_country = 'US'
UNION ALL SELECT 'iata_code' AS column_name, CAST(count(*) FILTER (WHERE iata_code IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM airports WHERE iso_country = 'US'
UNION ALL SELECT 'local_code' AS column_name, CAST(count(*) FILTER (WHERE local_code IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM airports WHERE iso_country = 'US'
UNION ALL SELECT 'coordinates' AS column_name, CAST(count(*) FILTER (WHERE coordinates IS NULL) AS BIGINT) AS missing_count, count(*) AS n FROM airports WHERE iso_country = 'US'
)
