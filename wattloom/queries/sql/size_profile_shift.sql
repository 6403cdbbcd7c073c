-- Each requested building's size class under the training and the scoring limits.
SELECT building_id, square_feet, request_count, square_feet_profile AS training_profile,
       CASE WHEN square_feet >= s.min_area AND square_feet < s.q1 THEN 'small'
            WHEN square_feet >= s.q1 AND square_feet < s.q2 THEN 'medium'
            WHEN square_feet >= s.q2 AND square_feet < s.q3 THEN 'big'
            WHEN square_feet >= s.q3 AND square_feet < s.max_area
                THEN 'huge' END AS scoring_profile,
       training_profile IS DISTINCT FROM scoring_profile AS changed
FROM {{building_size_profiles}}
JOIN (SELECT building_id, count(*) AS request_count FROM requests GROUP BY ALL) USING (building_id),
{{scoring_size_limits}} s
