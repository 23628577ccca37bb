SELECT * FROM temperatures WHERE year(dt) = (SELECT max(year(dt)) FROM temperatures)
