-- The size class of every registered building.
SELECT building_id, square_feet,
       CASE WHEN square_feet >= min_area AND square_feet < q1 THEN 'small'
            WHEN square_feet >= q1 AND square_feet < q2 THEN 'medium'
            WHEN square_feet >= q2 AND square_feet < q3 THEN 'big'
            WHEN square_feet >= q3 AND square_feet < max_area
                THEN 'huge' END AS square_feet_profile,
       CASE WHEN square_feet = max_area THEN 'huge'
           ELSE square_feet_profile END AS profile_with_max,
       limits.*
FROM buildings, {{training_size_limits}} limits
