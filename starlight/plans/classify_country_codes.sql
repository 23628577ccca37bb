SELECT Code, Name,
       CASE WHEN starts_with(Name, 'INVALID:') THEN 'invalid'
            WHEN starts_with(Name, 'Collapsed') THEN 'collapsed'
            WHEN starts_with(Name, 'No Country Code') THEN 'unassigned'
            ELSE 'valid' END AS status
FROM country_codes
