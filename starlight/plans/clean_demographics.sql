-- Cleaned demographics: no sparse column here; complete rows only; one row per
-- (city, state, state_code, race), the smallest on the other columns.
SELECT city, state, median_age, male_population, female_population, total_population,
       number_of_veterans, foreign_born, average_household_size, state_code, race, "count"
FROM (
  SELECT *, row_number() OVER (PARTITION BY city, state, state_code, race
      ORDER BY median_age NULLS LAST, male_population NULLS LAST, female_population NULLS LAST,
               total_population NULLS LAST, number_of_veterans NULLS LAST, foreign_born NULLS LAST,
               average_household_size NULLS LAST, "count" NULLS LAST) AS rn
  FROM demographics
  WHERE city IS NOT NULL AND state IS NOT NULL AND median_age IS NOT NULL AND NOT isnan(median_age)
    AND male_population IS NOT NULL AND female_population IS NOT NULL AND total_population IS NOT NULL
    AND number_of_veterans IS NOT NULL AND foreign_born IS NOT NULL
    AND average_household_size IS NOT NULL AND NOT isnan(average_household_size)
    AND state_code IS NOT NULL AND race IS NOT NULL AND "count" IS NOT NULL
) WHERE rn = 1
