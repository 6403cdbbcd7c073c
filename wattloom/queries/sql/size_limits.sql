-- The extremes and quartiles of the floor areas in the enclosing statement's measured_rows.
SELECT min(square_feet)::DOUBLE AS min_area,
       quantile_cont(square_feet::DOUBLE, 0.25) AS q1,
       quantile_cont(square_feet::DOUBLE, 0.5) AS q2,
       quantile_cont(square_feet::DOUBLE, 0.75) AS q3,
       max(square_feet)::DOUBLE AS max_area
FROM measured_rows
