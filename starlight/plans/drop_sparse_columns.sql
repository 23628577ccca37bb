-- iata_code and local_code are over half missing in these tables.
SELECT ident, type, name, elevation_ft, continent, iso_country, iso_region, municipality, gps_code, coordinates
FROM airports
