SELECT ident, 'type' AS column_name, CAST(type AS VARCHAR) AS value FROM airports
UNION ALL SELECT ident, 'name' AS column_name, CAST(name AS VARCHAR) AS value FROM airports
UNION ALL SELECT ident, 'elevation_ft' AS column_name, CAST(elevation_ft AS VARCHAR) AS value FROM airports
UNION ALL SELECT ident, 'continent' AS column_name, CAST(continent AS VARCHAR) AS value FROM airports
UNION ALL SELECT ident, 'iso_country' AS column_name, CAST(iso_country AS VARCHAR) AS value FROM airports
UNION ALL SELECT ident, 'iso_region' AS column_name, CAST(iso_region AS VARCHAR) AS value FROM airports
UNION ALL SELECT ident, 'municipality' AS column_name, CAST(municipality AS VARCHAR) AS value FROM airports
UNION ALL SELECT ident, 'gps_code' AS column_name, CAST(gps_code AS VARCHAR) AS value FROM airports
UNION ALL SELECT ident, 'iata_code' AS column_name, CAST(iata_code AS VARCHAR) AS value FROM airports
UNION ALL SELECT ident, 'local_code' AS column_name, CAST(local_code AS VARCHAR) AS value FROM airports
UNION ALL SELECT ident, 'coordinates' AS column_name, CAST(coordinates AS VARCHAR) AS value FROM airports
