SELECT * FROM airports WHERE iso_country = 'US'
